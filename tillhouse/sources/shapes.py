"""Inspect and merge the physical schemas of a table's files, which may differ between files."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from hashlib import sha256
from math import ceil
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    NullType,
    StructField,
    StructType,
)

from tillhouse.sources.schemas import STRING

_FILES_PER_TASK = 500
# Within each chain, Spark can losslessly widen a type to any later type on read.
_TYPE_WIDENING_CHAINS = (
    ("tinyint", "smallint", "int", "bigint"),
    ("tinyint", "smallint", "int", "double"),
    ("float", "double"),
)


class LossyTypeError(ValueError):
    """Raised when a column has two types and neither can be losslessly widened to the other."""


class SchemaGroup(NamedTuple):
    """A group of files that share the same schema."""

    schema: StructType
    files: list[str]


def group_files_by_schema(
    spark: SparkSession, uris: Sequence[str], file_format: str
) -> list[list[str]]:
    """Group files by schema, reading their footers on the executors.

    Spark only reports the merged schema, which hides columns that are missing from some files.
    A file that PyArrow can't read gets its own group, so the result is correct on any file system.
    """

    def add_schema_fingerprints(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterable[pa.RecordBatch]:
        from pyarrow.dataset import dataset

        def fingerprint_schema(uri: str) -> str:
            try:
                schema = dataset(re.sub("^s3a:", "s3:", uri), format=file_format).schema
            except (OSError, pa.ArrowException):
                return uri
            return sha256(schema.remove_metadata().serialize()).hexdigest()

        for batch in batches:
            yield batch.append_column(
                "footer", pa.array(map(fingerprint_schema, batch["uri"].to_pylist()))
            )

    file_fingerprints = [(uri, "") for uri in uris]
    if len(uris) > 1:
        files_df = spark.createDataFrame(pa.table({"uri": uris}))
        coalesced_df = files_df.coalesce(ceil(len(uris) / _FILES_PER_TASK))
        file_fingerprints = coalesced_df.mapInArrow(
            add_schema_fingerprints, "uri string, footer string"
        ).collect()
    groups = defaultdict(list)
    for uri, fingerprint in sorted(file_fingerprints):
        groups[fingerprint].append(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)))
    return list(groups.values())


def merge_schemas(schemas: Iterable[StructType], or_text: bool = False) -> StructType:
    """Merge schemas by column name, using the narrowest lossless common type for each column.

    Incompatible types raise ``LossyTypeError``, or fall back to string if ``or_text`` is set.
    """
    types_by_column = defaultdict(list)
    for schema in schemas:
        for field in schema.toNullable():
            types_by_column[field.name].append(field.dataType)

    def get_common_type(name: str) -> DataType:
        try:
            return reduce(_get_wider_type, types_by_column[name])
        except LossyTypeError as error:
            if or_text:
                return STRING
            raise LossyTypeError(f"Column {name}: {error}") from None

    return StructType(
        [StructField(name, get_common_type(name)) for name in types_by_column]
    )


def _get_wider_type(one: DataType, other: DataType) -> DataType:
    if one == other:
        return one
    match one, other:
        case (NullType(), known_type) | (known_type, NullType()):
            return known_type
        case ArrayType(), ArrayType():
            return ArrayType(_get_wider_type(one.elementType, other.elementType))
        case StructType(), StructType():
            return merge_schemas([one, other])
        case DecimalType(), DecimalType() if one.scale == other.scale:
            return DecimalType(max(one.precision, other.precision), one.scale)
    for chain in _TYPE_WIDENING_CHAINS:
        if {one.simpleString(), other.simpleString()} <= set(chain):
            return max(
                one, other, key=lambda data_type: chain.index(data_type.simpleString())
            )
    raise LossyTypeError(
        f"neither {one.simpleString()} nor {other.simpleString()} holds the other"
    )
