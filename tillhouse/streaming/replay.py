"""Replay historical data through a stream to backfill a live table or test a streaming job."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import pairwise
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import all_of
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.table import Table
from tillhouse.streaming.live import LiveTable, arrivals


def replay(
    job: Callable[..., LiveTable], lake: Lake, *sources: Table, batches: int = 3
) -> DataFrame:
    """Run ``job(lake, *streams)`` over the source tables and return the target table's contents.

    The query is stopped after its first micro-batch. A new query then resumes from the checkpoint
    and processes the remaining files.
    """
    if batches < 1:
        raise ValueError("There must be at least one batch")
    streams = run_concurrently(
        lake.spark, (partial(_read_as_stream, source, batches) for source in sources)
    )
    job(lake, *streams).run_one_batch()
    resumed = job(lake, *streams)
    resumed.catch_up()
    return resumed.table.read()


def _read_as_stream(history: Table, batches: int) -> DataFrame:
    """Stream ``history`` in place, or from a copy if it has too few files for the batch count."""
    num_files = len(history.read_checked().inputFiles())
    if num_files < max(batches, 2):
        history = _copy_in_date_order(history, batches)
        num_files = len(history.read().inputFiles())
    return arrivals(history, files_per_batch=ceil(num_files / batches))


def _copy_in_date_order(history: Table, min_files: int) -> Table:
    """Copy ``history`` in date order into at least ``min_files`` files, given enough rows."""
    df, date_col = history.read(), F.col("utc_date")
    quantiles = [(i + 1) / min_files for i in range(min_files)]
    row_count, boundary_dates = df.agg(
        F.count("*"), F.percentile_approx(date_col, quantiles)
    ).first()
    scratch_table = Table(
        history.spark, create_scratch_folder(history.spark).path, history.schema
    )
    for lower, upper in pairwise([None, *sorted(set(boundary_dates or []))[:-1], None]):
        predicates = ([date_col > lower] if lower else []) + (
            [date_col <= upper] if upper else []
        )
        writer = df.filter(all_of(predicates)).write.option(
            "maxRecordsPerFile", ceil(row_count / min_files)
        )
        writer.parquet(scratch_table.path, "append")
    return scratch_table
