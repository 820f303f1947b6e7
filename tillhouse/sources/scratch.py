"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

An intermediate result that is read more than once, or whose lineage would keep growing, is
written there as a table. It then survives the loss of any executor, and later joins are planned
from its true size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import sql_default
from tillhouse.sources.files import ManagedFolder

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{_get_local_root().name}"


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create a scratch folder that is deleted when the Spark application exits."""
    folder = _create_folder(spark)
    folder.remove_at_exit()
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` and store the result until the Spark application exits."""
    return _materialize_to_parquet(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose results are deleted when the block exits."""
    folder = _create_folder(spark)
    try:
        yield lambda rows: _materialize_to_parquet(rows, folder)
    finally:
        folder.remove()


@cache
def _get_local_root() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="tillhouse-", ignore_cleanup_errors=True)


def _create_folder(spark: SparkSession) -> ManagedFolder:
    return ManagedFolder(
        spark, f"{get_scratch_root(spark).rstrip('/')}/tillhouse-{uuid4().hex}"
    )


def _materialize_to_parquet(rows: DataFrame, folder: ManagedFolder) -> DataFrame:
    path = f"{folder.path}/{uuid4().hex}"
    # Shuffle files aren't needed after the write and would otherwise fill the disks until a GC.
    with sql_default(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
