"""Streaming ingestion of the source feeds into the bronze and silver layers."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.dedupe import fingerprint, latest_per_key, find_new_rows
from tillhouse.plans.dimensions import current_users
from tillhouse.plans.silver import (
    SILVER_STREAM,
    has_streaming_writer,
    to_silver,
    unreadable_timestamps,
)
from tillhouse.sources.lake import Lake
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.revised import MergeOnReadTable
from tillhouse.sources.schemas import BIGINT, schema
from tillhouse.sources.table import Table, WriterConflictError
from tillhouse.streaming.live import LiveTable, create_foreach_batch_table

log = logging.getLogger(__name__)

TIMESTAMP_COUNTS = schema(
    batch_id=BIGINT, source_rows=BIGINT, unreadable_timestamps=BIGINT
)


def clickstream_to_bronze(lake: Lake, hits: DataFrame) -> LiveTable:
    """Append hits to bronze, dropping exact duplicates regardless of how late they arrive.

    The stream keeps a fingerprint of each row in state. Rows written to bronze before its first
    run are not in state, so only hits in those date partitions are deduplicated against the table.
    """
    job_name = "clickstream_to_bronze"
    bronze = replace(lake.bronze("clickstream"), schema=hits.schema)

    def get_preexisting_partitions() -> set[str]:
        progress_file = lake.progress_note(job_name)
        if not progress_file.exists():
            progress_file.write_json(bronze.partitions())
        return set(progress_file.read_json())

    def is_single_pass(batch_id: int) -> bool:
        """Return whether the batch will be scanned exactly once.

        Deduplicating against the table scans it several times, and a replay may skip it.
        """
        return not get_preexisting_partitions() and not bronze.has_tried_append(
            batch_id
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partitions = get_preexisting_partitions()
        if partitions := partitions and partitions.intersection(
            bronze.partitions_of(batch_df)
        ):
            batch_df = find_new_rows(batch_df, bronze.read_for_merge(partitions))
        bronze.append_once(batch_df, batch_id)

    fingerprinted_df = hits.withColumn("_print", F.struct(*fingerprint(hits.schema)))
    deduplicated_df = fingerprinted_df.dropDuplicates(["_print"])
    return create_foreach_batch_table(
        lake,
        job_name,
        deduplicated_df.drop("_print"),
        bronze,
        process_batch,
        is_single_pass,
    )


def transactions_to_silver(
    lake: Lake, transactions: DataFrame, run_date: date | None = None
) -> LiveTable:
    """Append each transaction to silver exactly once and count unparseable timestamps.

    ``last_modified`` is ``run_date`` if given, otherwise each micro-batch's processing date. The
    stream ingests every source file, so it must start from an empty table, which batch loads must
    not write to afterwards.
    """
    silver = lake.silver_transactions()
    if silver.exists() and not has_streaming_writer(lake):
        raise WriterConflictError(
            f"{silver.path} was written by batch jobs, so it isn't empty"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        silver.append_once(
            to_silver(batch_df, run_date), batch_id, ignoring=["last_modified"]
        )
        row_count, invalid_count = batch_df.agg(
            F.count("*"), unreadable_timestamps()
        ).first()
        counts_df = create_literal_df(
            lake.spark, [(batch_id, row_count, invalid_count)], TIMESTAMP_COUNTS
        )
        get_timestamp_counts_table(lake).append_once(counts_df, batch_id)
        if invalid_count:
            log.warning(
                "Batch %d: %d of %d timestamps are unreadable",
                batch_id,
                invalid_count,
                row_count,
            )

    observed_df = transactions.observe("timestamps", unreadable_timestamps())
    return create_foreach_batch_table(
        lake, SILVER_STREAM, observed_df, silver, process_batch
    )


def get_timestamp_counts_table(lake: Lake) -> Table:
    """Return the data quality table with one row per ``transactions_to_silver`` micro-batch."""
    return lake.gold("quality/stream_timestamps", TIMESTAMP_COUNTS)


def users_to_current(
    lake: Lake, versions: DataFrame, fold_after: int = MergeOnReadTable.fold_after
) -> LiveTable:
    """Upsert the latest version of each user, regardless of arrival order.

    Each batch writes only its own rows; the merge-on-read table resolves the latest version.
    """
    table = replace(current_users(lake), fold_after=fold_after)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.revise(latest_per_key(batch_df, ["user_id"], "updated_at"))

    return create_foreach_batch_table(
        lake, "users_to_current", versions, table, process_batch
    )
