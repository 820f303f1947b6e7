"""A file-based table with a declared schema, and its read and write operations."""

from __future__ import annotations

import secrets
from collections.abc import Callable, Collection, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.keys import named
from tillhouse.operators.dedupe import find_surplus_rows
from tillhouse.operators.joins import without_keys
from tillhouse.session import sql_default
from tillhouse.sources.files import Location, ManagedFolder, list_input_files
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.shapes import SchemaGroup, group_files_by_schema, merge_schemas

_VISIBLE_FILES_GLOB = "[!_.]*"
_BUCKET_PREFIX = "bucket_of_"
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_PARTITION_SIZE_CONF = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


class MissingColumnsError(ValueError):
    """Raised when a table's files are missing columns that its schema requires."""


class WriterConflictError(RuntimeError):
    """Raised when both batch jobs and a stream would write to the same table."""


@dataclass(frozen=True)
class Partitioning:
    """Partitioning by the column ``name``, or by a derived value that is hidden from readers."""

    name: str
    derive: Callable[[], Column] | None = None

    def value(self) -> Column:
        return self.derive() if self.derive else F.col(self.name)


BY_DAY = Partitioning("utc_date")


def partition_by_hash(key: str, num_buckets: int) -> Partitioning:
    """Hash-partition by ``key``, so that updating a few keys rewrites only their buckets."""
    return Partitioning(
        f"{_BUCKET_PREFIX}{num_buckets}",
        lambda: F.pmod(F.xxhash64(key), F.lit(num_buckets)),
    )


def maximize_write_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Keep AQE from coalescing small partitions into one task, as each still needs its own file."""
    return sql_default(spark, _MIN_PARTITION_SIZE_CONF, "1KB")


@dataclass(frozen=True)
class Table:
    """A table that supports one writer at a time and reads as empty until its first write.

    ``optional`` lists columns that may be missing from files and are then read as null. ``nested``
    enables recursive file lookup, e.g. for a staging area with one directory per fetch. Disable
    ``rebalance`` to skip the shuffle when the input comes directly from an identically partitioned
    table, or pass a function that repartitions the rows across write tasks.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partitioning: Partitioning | None = None
    sort_by: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    nested: bool = False
    rebalance: bool | Callable[[DataFrame], DataFrame] = True
    read_only: bool = False
    file_format: str = "parquet"

    def exists(self) -> bool:
        return Location(self.spark, self.path).holds(_VISIBLE_FILES_GLOB)

    def is_stream_sink(self) -> bool:
        return Location(self.spark, f"{self.path}/_spark_metadata").exists()

    def read(self, partitions: Collection | None = None, **options: str) -> DataFrame:
        """Read the declared columns. If ``partitions`` is given, list and read only their files."""
        paths = self._paths(partitions)
        if not paths:
            return create_literal_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).options(**options)
        return self._load(reader, paths).select(*map(named, self.schema.names))

    def shapes(self, partitions: Collection | None = None) -> list[SchemaGroup]:
        """Group the files of all or the given partitions by physical schema."""
        return self._shapes_of(self.read(partitions))

    def file_schema(self) -> StructType:
        """Return the merged schema of all data files."""
        return merge_schemas(group.schema for group in self.shapes())

    def file_sizes(self, partitions: Collection | None = None) -> DataFrame:
        """Return the partition and ``length`` in bytes of each data file, without opening it."""
        output_schema = StructType([self.schema[self.partitioning.name]]).add(
            "length", "long"
        )
        if not (paths := self._paths(partitions)):
            return create_literal_df(self.spark, [], output_schema)
        files_df = replace(self, file_format="binaryFile")._load(self.spark.read, paths)
        return files_df.to(output_schema.toNullable())

    def read_as_delivered(self, schema_groups: Sequence[SchemaGroup]) -> DataFrame:
        """Read all columns, including undeclared ones, casting incompatible types to string."""
        if not schema_groups:
            return self.read([])
        merged_schema = merge_schemas(
            (group.schema for group in schema_groups), or_text=True
        )

        def read_and_cast(group: SchemaGroup) -> DataFrame:
            df = self._load(self.spark.read.schema(group.schema), group.files)
            names = group.schema.names
            return df.select(
                *(named(name).cast(merged_schema[name].dataType) for name in names)
            )

        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            map(read_and_cast, schema_groups),
        )

    def read_checked(self, partitions: Collection | None = None) -> DataFrame:
        """Read a job's input, raising if the table is missing or a file lacks a required column."""
        return self.read_with_shapes(partitions)[0]

    def read_with_shapes(
        self, partitions: Collection | None = None
    ) -> tuple[DataFrame, list]:
        """Like ``read_checked``, but also return the validated schema groups."""
        if not Location(self.spark, self.path).exists():
            raise FileNotFoundError(f"There is no table at {self.path}")
        df = self.read(partitions)
        schema_groups = self._shapes_of(df)
        for group in schema_groups:
            if missing := set(self.schema.names) - {
                *group.schema.names,
                *self.optional,
            }:
                raise MissingColumnsError(
                    f"{group.files[0]} lacks {', '.join(sorted(missing))}"
                )
        return df, schema_groups

    def read_for_merge(self, partitions: Collection | None = None) -> DataFrame:
        """Like ``read``, but first finish publishing any interrupted merge."""
        self.publish_pending()
        return self.read(partitions)

    def partitions(self) -> list[str]:
        """List the existing partition values as they appear in directory names."""
        prefix = f"{self.partitioning.name}="
        partition_dirs = Location(self.spark, self.path).names(f"{prefix}*")
        return [dir_name.removeprefix(prefix) for dir_name in partition_dirs]

    def buckets(self) -> int | None:
        """Return the number of hash buckets that the table was written with, if any."""
        bucket_dirs = Location(self.spark, self.path).names(f"{_BUCKET_PREFIX}*")
        return (
            int(bucket_dirs[0].removeprefix(_BUCKET_PREFIX).partition("=")[0])
            if bucket_dirs
            else None
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of ``df``, collecting one row per partition."""
        values_df = df.select(self.partitioning.value().cast("string")).distinct()
        return sorted(row[0] for row in values_df.collect())

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self.publish_pending()
        self._write(df, "overwrite", partitionOverwriteMode="static")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others untouched."""
        self.publish_pending()
        self._put_in_place(df)

    def append(self, df: DataFrame, **options: str) -> None:
        """Append ``df`` to the table as new files."""
        self.publish_pending()
        # With the default attempt ID, the job commit would also pick up task output that a
        # killed application left in the table's temporary directory, duplicating those rows.
        attempt_options = {
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31 - 1) + 1
        }
        self._write(df, "append", **attempt_options, **options)

    def append_once(
        self, df: DataFrame, batch_id: int, ignoring: Sequence[str] = ()
    ) -> None:
        """Append a micro-batch idempotently, so a replay adds only the rows not yet written.

        The batch's files share a name prefix. Columns in ``ignoring``, such as the load timestamp,
        are excluded when comparing against the rows in those files.
        """
        marker_file = self._append_note()
        marker = marker_file.read_json() or {}
        if marker.get("batch_id") != batch_id:
            marker = {
                "batch_id": batch_id,
                "name": f"part-{uuid4().hex}",
                "done": False,
            }
            marker_file.write_json(marker)
        elif marker["done"]:
            return
        else:
            affected_partitions = self.partitions_of(df) if self.partitioning else None
            written_df = self.read(
                affected_partitions, pathGlobFilter=f"{marker['name']}-*"
            )
            df = find_surplus_rows(df.select(*written_df.columns), written_df, ignoring)
        self.append(df, **{"mapreduce.output.basename": marker["name"]})
        marker_file.write_json({**marker, "done": True})

    def has_tried_append(self, batch_id: int) -> bool:
        """Return whether ``append_once`` has already started or finished this micro-batch."""
        return (self._append_note().read_json() or {}).get("batch_id") == batch_id

    def merge(
        self,
        df: DataFrame,
        on: Sequence[str],
        retired: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Upsert ``df`` by the key columns ``on`` and delete the keys in ``retired``.

        Only partitions present in ``df`` or ``retired`` are rewritten, so if a key can move between
        partitions, its existing rows must be included in ``retired``. Key matching is null-safe.
        """
        changes_df = df.withColumn("_stays", F.lit(True))
        if retired is not None:
            deletes_df = retired.withColumn("_stays", F.lit(False))
            changes_df = changes_df.unionByName(deletes_df, allowMissingColumns=True)
        affected_partitions, may_empty = None, []
        if self.partitioning:
            partition_col = self.partitioning.value().cast("string")
            affected_partitions = dict(
                changes_df.groupBy(partition_col).agg(F.some("_stays")).collect()
            )
            may_empty = [
                value
                for value, has_upserts in affected_partitions.items()
                if not has_upserts
            ]
        existing_df = self.read_for_merge(affected_partitions)
        if affected_partitions != {}:
            merged_df = without_keys(existing_df, changes_df, on).unionByName(
                df.select(*self.schema.names)
            )
            self.rewrite(merged_df, may_empty, batch_id)

    def rewrite(
        self,
        df: DataFrame,
        may_empty: Collection = (),
        batch_id: int | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the table, or its partitions in ``df`` or ``may_empty``, with ``df``.

        ``df`` may be derived from the rows it replaces. It is written to a staging directory, where
        ``verify`` can reject it by raising, and only then published. An interrupted run therefore
        loses no data: the next write or ``read_for_merge`` retries the publish.
        """
        last_batch_id = self.publish_pending().get("batch_id")
        df = self._as_stored(df)
        # The manifest fully describes the staged data, so any job can publish all of its columns.
        manifest = {
            "draft": uuid4().hex,
            "schema": df.schema.jsonValue(),
            "folders": self.partitioning and self.partitioning.name,
            "may_empty": list(map(str, may_empty)),
            "batch_id": last_batch_id if batch_id is None else batch_id,
        }
        staging_table = replace(self._draft(manifest["draft"]), schema=df.schema)
        staging_dir = ManagedFolder(self.spark, staging_table.path)
        try:
            staging_table._write(df, "append")
            if verify:
                verify(staging_table.read())
        except Exception:
            staging_dir.remove()
            raise
        self._merge_note().write_json({**manifest, "published": False})
        self.publish_pending()
        staging_dir.remove()

    def leftover_drafts(self) -> list[str]:
        """List staging directories of interrupted runs, which are safe to delete once published."""
        names = Location(self.spark, f"{self.path}.merge").names("[0-9a-f]" * 32)
        return [self._draft(name).path for name in names]

    def compact(self) -> None:
        """Compact the small files produced by appends into fewer, larger files."""
        self.rewrite(self.read_for_merge())

    def has_merged(self, batch_id: int) -> bool:
        """Return whether this micro-batch was the last one merged, so a replay must skip it."""
        return self.publish_pending().get("batch_id") == batch_id

    def publish_pending(self) -> dict[str, Any]:
        """Finish publishing any pending or interrupted rewrite and return its manifest."""
        manifest = self._merge_note().read_json() or {"published": True}
        if manifest["published"]:
            return manifest
        partitioning = manifest["folders"] and Partitioning(manifest["folders"])
        table = replace(
            self,
            schema=StructType.fromJson(manifest["schema"]),
            partitioning=partitioning,
        )
        staged_df = table._draft(manifest["draft"]).read()
        table._put_in_place(staged_df)
        if manifest["may_empty"]:
            empty_df = staged_df.drop(partitioning.name).limit(0)
            for partition in set(manifest["may_empty"]) - set(
                table.partitions_of(staged_df)
            ):
                empty_df.write.save(
                    table._folder(partition), self.file_format, "overwrite"
                )
        self._merge_note().write_json({**manifest, "published": True})
        return manifest

    def _put_in_place(self, df: DataFrame) -> None:
        self._write(df, "overwrite", partitionOverwriteMode="dynamic")

    def _shapes_of(self, df: DataFrame) -> list[SchemaGroup]:
        hidden_columns = (
            [self.partitioning.name]
            if self.partitioning and self.partitioning.derive
            else []
        )
        return [
            SchemaGroup(
                self._load(self.spark.read, files[:1]).drop(*hidden_columns).schema,
                files,
            )
            for files in group_files_by_schema(
                self.spark, list_input_files(df), self.file_format
            )
        ]

    def _draft(self, name: str) -> Table:
        return replace(
            self, path=f"{self.path}.merge/{name}", partitioning=None, sort_by=()
        )

    def _append_note(self) -> Location:
        return Location(self.spark, f"{self.path}.merge/append.json")

    def _merge_note(self) -> Location:
        return Location(self.spark, f"{self.path}.merge/note.json")

    def _folder(self, partition: object) -> str:
        return f"{self.path}/{self.partitioning.name}={partition}"

    def _paths(self, partitions: Collection | None) -> list[str]:
        if partitions is None:
            return [self.path] if self.exists() else []
        requested = set(map(str, partitions))
        return [
            self._folder(value) for value in self.partitions() if value in requested
        ]

    def _load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        if self.partitioning:
            reader = reader.option("basePath", self.path)
        # Spark defaults to one listing task per directory, whose overhead exceeds the listing time.
        with sql_default(
            self.spark,
            _LISTING_PARALLELISM_CONF,
            self.spark.sparkContext.defaultParallelism,
        ):
            return reader.load(paths, self.file_format, recursiveFileLookup=self.nested)

    def _write(self, df: DataFrame, mode: str, **options: object) -> None:
        if self.read_only:
            raise PermissionError(f"{self.path} belongs to the source and is only read")
        if self.is_stream_sink():
            raise WriterConflictError(
                f"{self.path} is written by a stream, which hides other rows"
            )
        with (
            maximize_write_parallelism(df.sparkSession)
            if self.partitioning
            else nullcontext()
        ):
            self._writer(df).save(self.path, self.file_format, mode, **options)

    def _as_stored(self, df: DataFrame) -> DataFrame:
        df = df.select(*map(named, self.schema.names)).to(self.schema.toNullable())
        partitioning = self.partitioning
        return (
            df.withColumn(partitioning.name, partitioning.value())
            if partitioning
            else df
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = self._as_stored(df)
        if not self.partitioning:
            return (df.orderBy(*self.sort_by) if self.sort_by else df).write
        partition_col = self.partitioning.name
        if callable(self.rebalance):
            df = self.rebalance(df)
        elif self.rebalance:
            # Write one file per small partition and split skewed partitions across tasks.
            df = df.hint("rebalance", partition_col)
        return df.sortWithinPartitions(partition_col, *self.sort_by).write.partitionBy(
            partition_col
        )
