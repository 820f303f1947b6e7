"""Compact the small files that frequent appends leave in a date-partitioned table."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import replace
from datetime import date
from functools import partial
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.quality.drift import find_mismatched_days
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.schemas import BIGINT, DATE, schema
from tillhouse.sources.shapes import merge_schemas
from tillhouse.sources.table import Table

TARGET_FILE_BYTES = 128 << 20

# Data shrinks when small files are compacted, so the first pass can miss the target file size.
_MAX_PASSES = 5
_FILE_COUNTS_SCHEMA = schema(utc_date=DATE, files_before=BIGINT, files_after=BIGINT)


class CompactionError(RuntimeError):
    """Raised when a compacted partition differs from the original, which is left in place."""


def compact_partitions(
    table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact partitions with multiple files averaging under a quarter of the target size.

    Each partition is copied with the merged schema of its files, and the copy's row count and
    checksum are verified before it replaces them. Other partitions are untouched. Call again to
    resume an interrupted run. Returns ``files_before`` and ``files_after`` for each day.
    """
    if target_bytes < 1:
        raise ValueError("The target size must be positive")
    current_stats = initial_stats = _get_file_stats_by_day(table)
    if table.leftover_drafts():
        table.publish_pending()
        current_stats = _get_file_stats_by_day(table)
        initial_stats = current_stats | initial_stats
    unchanged_days = set()
    for _ in range(_MAX_PASSES):
        target_file_counts = {}
        for day, stats in current_stats.items():
            too_small = 4 * stats.bytes < stats.files * target_bytes
            too_large = stats != initial_stats[day] and stats.largest > 2 * target_bytes
            num_files = min(ceil(stats.bytes / target_bytes), initial_stats[day].files)
            if (too_small or too_large) and num_files != stats.files:
                target_file_counts[day] = num_files
        if not target_file_counts:
            break
        # Only an empty partition keeps its files after a rewrite. Deferring this rare case to the
        # next pass avoids an extra scan of every other partition's copy.
        _rewrite_partitions(
            table,
            target_file_counts,
            may_empty=unchanged_days.intersection(target_file_counts),
        )
        compacted_stats = _get_file_stats_by_day(table, target_file_counts)
        unchanged_days = {
            day for day in compacted_stats if compacted_stats[day] == current_stats[day]
        }
        current_stats = current_stats | compacted_stats
    file_counts = (
        (day, initial_stats[day].files, current_stats[day].files)
        for day in initial_stats
    )
    return create_literal_df(table.spark, file_counts, _FILE_COUNTS_SCHEMA)


def _get_file_stats_by_day(
    table: Table, days: Collection[date] | None = None
) -> dict[date, Row]:
    stats_df = (
        table.file_sizes(days)
        .groupBy("utc_date")
        .agg(
            F.count("*").alias("files"),
            F.sum("length").alias("bytes"),
            F.max("length").alias("largest"),
        )
    )
    return {row.utc_date: row for row in stats_df.collect()}


def _rewrite_partitions(
    table: Table, files: Mapping[date, int], may_empty: Collection[date]
) -> None:
    merged_schema = merge_schemas(group.schema for group in table.shapes(files))
    table = replace(
        table, schema=merged_schema, rebalance=partial(_repartition_by_file, files)
    )
    original_df = table.read(files)

    def verify(compacted_df: DataFrame) -> None:
        if mismatch := find_mismatched_days(original_df, compacted_df).first():
            raise CompactionError(
                f"The copy of {table.path} differs on {mismatch.utc_date}"
            )

    table.rewrite(original_df, may_empty=may_empty, verify=verify)


def _repartition_by_file(files: Mapping[date, int], rows: DataFrame) -> DataFrame:
    offsets = accumulate(files.values(), initial=0)
    entries = (
        f"DATE '{day}', array({offset}, {files[day]})"
        for day, offset in zip(files, offsets)
    )
    partition_range = F.expr(f"map({', '.join(entries)})[utc_date]")
    # Hash on row position rather than content so that many duplicate rows don't cause skew.
    partition_id = partition_range[0] + F.pmod(
        F.hash(F.monotonically_increasing_id()), partition_range[1]
    )
    repartitioned_df = rows.withColumn("_task", partition_id).repartitionById(
        sum(files.values()), "_task"
    )
    return repartitioned_df.drop("_task")
