"""Helpers for running NumPy code in Spark tasks on size-bounded slices of Arrow batches.

A *kernel* takes the Arrow columns of a slice of rows and returns the result columns. Its memory
usage therefore scales with the largest row or group rather than with Spark's batch size.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import lengths_to_offsets, run_offsets

SLICE_BYTES = 1 << 19

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_BYTES = 64
_VARIABLE_WIDTH_TYPES = pa.string(), pa.large_string(), pa.binary(), pa.large_binary()

Kernel = Callable[..., Sequence]
Batches = Iterable[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with batches limited to a few megabytes."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_slices(
    df: DataFrame, kernel: Kernel, schema: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply ``kernel`` to each slice of ``df``, producing any number of rows of ``schema``."""
    arrow_schema = _to_arrow_schema(schema)

    def apply_kernel(batches: Batches) -> Batches:
        return (
            _typed(kernel(*batch.columns), arrow_schema)
            for batch in slice_batches(batches, slice_bytes)
        )

    return map_batches(df, apply_kernel, schema)


def kernel_column(
    kernel: Kernel, schema: str, *columns: Column | str, slice_bytes: int = SLICE_BYTES
) -> Column:
    """Apply a kernel that returns one row per input row, and return the result as a struct."""
    arrow_schema = _to_arrow_schema(schema)

    def apply_kernel(*arrays: pa.Array) -> pa.Array:
        slices = slice_batches(
            [pa.record_batch(list(arrays), [""] * len(arrays))], slice_bytes
        )
        results = [
            _typed(kernel(*batch.columns), arrow_schema).to_struct_array()
            for batch in slices
        ]
        return pa.concat_arrays(results)

    _limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for each filter on its result.
    return F.arrow_udf(apply_kernel, schema).asNondeterministic()(*columns)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Kernel,
    schema: str,
    group_index: Column | None = None,
) -> DataFrame:
    """Like ``map_slices``, but never splits a group, so each group must be of bounded size.

    The kernel's first argument is the group offsets within the slice. This lets many small groups
    share one call, whereas ``applyInArrow`` makes one call per group. Keys must not be null. Groups
    are partitioned round-robin by ``group_index`` if given, and hash-partitioned by key otherwise.
    """
    arrow_schema = _to_arrow_schema(schema)

    def group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        return run_offsets(*(batch[key].to_numpy(zero_copy_only=False) for key in keys))

    def iter_complete_groups(batches: Batches) -> Batches:
        pending = []
        for batch in slice_batches(batches):
            batch = pa.concat_batches([*pending, batch])
            last_group_start = group_offsets(batch)[-2]
            pending = [batch[last_group_start:]]
            if last_group_start:
                yield batch[:last_group_start]
        yield from pending

    def apply_kernel(batches: Batches) -> Batches:
        for batch in iter_complete_groups(batches):
            yield _typed(kernel(group_offsets(batch), *batch.columns), arrow_schema)

    partitioned_df = (
        df.repartition(*keys)
        if group_index is None
        else repartition_round_robin(df, group_index)
    )
    return map_batches(partitioned_df.sortWithinPartitions(*keys), apply_kernel, schema)


def repartition_round_robin(df: DataFrame, index: Column) -> DataFrame:
    """Repartition by ``index`` modulo the partition count, avoiding skew from hash collisions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(
        num_partitions, F.pmod(index, F.lit(num_partitions)).cast("int")
    )


def slice_batches(
    batches: Batches, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``slice_bytes``."""
    for batch in batches:
        row_sizes = np.full(len(batch), _ROW_BYTES)
        for column in batch.columns:
            if column.type in _VARIABLE_WIDTH_TYPES:
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        for start, end in pairwise(
            run_offsets(lengths_to_offsets(row_sizes)[:-1] // slice_bytes)
        ):
            yield batch[start:end]


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package with its class. Each Python worker loads it once."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit, unless the session already sets one.

    A task holds several copies of a batch, so Spark's default 64 MB of text uses hundreds of
    megabytes. The setting is read at execution time, so it is left in place on the session.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "4m")


def _to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _typed(columns: Sequence, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.record_batch(arrays, arrow_schema)
