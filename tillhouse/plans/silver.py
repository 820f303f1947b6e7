"""Build silver transactions with a fixed schema, a parsed timestamp and the load date."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    utc_date_in,
    parse_timestamp,
    to_utc_date,
    utc_today,
)
from tillhouse.operators.dedupe import compare_rows, find_new_rows
from tillhouse.operators.joins import with_keys, without_keys
from tillhouse.quality.drift import find_mismatched_days
from tillhouse.session import run_concurrently
from tillhouse.sources.files import Location
from tillhouse.sources.lake import Lake
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.schemas import (
    BIGINT,
    DATE,
    SILVER_TRANSACTIONS,
    TRANSACTIONS,
    schema,
)
from tillhouse.sources.scratch import short_lived
from tillhouse.sources.table import WriterConflictError

log = logging.getLogger(__name__)

WriteStep = Callable[[Lake, DataFrame, date], None]

SILVER_STREAM = "transactions_to_silver"

_ORDER_KEY = ["order_id"]
_TIMESTAMP_COUNTS_SCHEMA = schema(
    utc_date=DATE, source_rows=BIGINT, unreadable_timestamps=BIGINT
)


def to_silver(transactions: DataFrame, run_date: date | None = None) -> DataFrame:
    """Convert to the silver schema. No rows are dropped; unparseable timestamps become null."""
    load_date = F.lit(run_date) if run_date else to_utc_date(F.current_timestamp())
    return transactions.withColumns(
        {
            "timestamp": parse_timestamp("transaction_timestamp"),
            "last_modified": load_date.cast("string"),
        }
    ).select(*SILVER_TRANSACTIONS.names)


def unreadable_timestamps() -> Column:
    """Return an aggregate that counts source rows with a non-null, unparseable timestamp."""
    raw_timestamp = F.col("transaction_timestamp")
    is_invalid = raw_timestamp.isNotNull() & parse_timestamp(raw_timestamp).isNull()
    return F.count_if(is_invalid).alias("unreadable_timestamps")


def write_silver(
    lake: Lake,
    transactions: DataFrame,
    mode: str = "overwrite",
    run_date: date | None = None,
) -> int:
    """Write source rows to silver and return the number of unparseable timestamps.

    overwrite     replaces the whole table
    replace_days  overwrites the date partitions present in the input
    append        inserts new orders and leaves existing rows unchanged
    merge         upserts new and changed orders, regardless of partition

    Append and merge match on order ID, so they quarantine rows where it is null.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"Unknown mode {mode!r}; choose from {', '.join(WRITE_MODES)}")
    return _load(lake, transactions, run_date or utc_today(), *WRITE_MODES[mode])


def refresh_silver(lake: Lake, watermark: date | None, run_date: date) -> int:
    """Sync silver with bronze after a load, rewriting only the partitions that may be stale.

    These are partitions on or after the watermark, any missing from silver, and silver's latest
    partition, which a bronze load without a refresh may have completed since it was written.
    """
    bronze = lake.bronze("transaction_log")
    start_day = (watermark or date.min).isoformat()
    synced_days = {
        day for day in lake.silver_transactions().partitions()[:-1] if day < start_day
    }
    stale_days = (
        [day for day in bronze.partitions() if day not in synced_days]
        if synced_days
        else None
    )
    return _load(lake, bronze.read_checked(stale_days), run_date, _copy_days)


def repair_silver(lake: Lake, run_date: date) -> DataFrame:
    """Reconcile all of silver with bronze, then rewrite and return the mismatched days.

    Run this after historical bronze partitions change, such as after a backfill. Bronze is the
    source of truth, so this also reverts anything appended or merged directly from staging.
    """
    _require_no_streaming_writer(lake)
    bronze = lake.bronze("transaction_log")
    silver = lake.silver_transactions()
    expected_df = to_silver(bronze.read_checked(), run_date)
    mismatches_df = find_mismatched_days(
        expected_df.drop("last_modified"), silver.read_for_merge()
    )
    mismatches_df = mismatches_df.toDF("utc_date", "bronze_rows", "silver_rows")
    mismatches_df = lake.store_findings(
        "silver_repairs", "transaction_log", run_date, mismatches_df
    )
    if days := [day for (day,) in mismatches_df.select("utc_date").collect()]:
        silver.rewrite(expected_df.filter(utc_date_in(days)), may_empty=days)
    return mismatches_df


def has_streaming_writer(lake: Lake) -> bool:
    """Return whether a streaming checkpoint exists for silver transactions."""
    return Location(lake.spark, lake.stream_checkpoint(SILVER_STREAM)).exists()


def _require_no_streaming_writer(lake: Lake) -> None:
    if has_streaming_writer(lake):
        raise WriterConflictError(
            "Silver is written by a stream, so a load would double its rows"
        )


def _load(
    lake: Lake, transactions: DataFrame, run_date: date, *write_steps: WriteStep
) -> int:
    _require_no_streaming_writer(lake)
    transactions = transactions.select(*TRANSACTIONS.names)
    actions = (_report_invalid_timestamps, *write_steps)
    invalid_count, *_ = run_concurrently(
        lake.spark,
        (partial(action, lake, transactions, run_date) for action in actions),
    )
    return invalid_count


def _overwrite(lake: Lake, transactions: DataFrame, run_date: date) -> None:
    lake.silver_transactions().overwrite(to_silver(transactions, run_date))


def _replace_days(lake: Lake, transactions: DataFrame, run_date: date) -> None:
    lake.silver_transactions().replace_partitions(to_silver(transactions, run_date))


def _copy_days(lake: Lake, bronze_df: DataFrame, run_date: date) -> None:
    silver = replace(lake.silver_transactions(), rebalance=False)
    silver.replace_partitions(to_silver(bronze_df, run_date))


def _append(lake: Lake, transactions: DataFrame, run_date: date) -> None:
    silver = lake.silver_transactions()
    incoming_df = _drop_null_order_ids(transactions)
    # Filter silver to the incoming IDs first so a small batch can be joined without shuffling silver.
    existing_df = with_keys(silver.read_for_merge(), incoming_df, _ORDER_KEY)
    silver.append(
        to_silver(
            without_keys(incoming_df, existing_df, _ORDER_KEY).distinct(), run_date
        )
    )


def _merge(lake: Lake, transactions: DataFrame, run_date: date) -> None:
    silver = lake.silver_transactions()
    with short_lived(lake.spark) as materialize:
        incoming_df = materialize(
            to_silver(_drop_null_order_ids(transactions), run_date).distinct()
        )
        # Find the affected partitions by order ID alone, so only those are read in full.
        affected_days = silver.partitions_of(
            with_keys(silver.read_for_merge(), incoming_df, _ORDER_KEY)
        )
        existing_df = materialize(
            with_keys(silver.read(affected_days), incoming_df, _ORDER_KEY)
        )
        comparison_df = compare_rows(
            existing_df.drop("last_modified"), incoming_df.drop("last_modified")
        )
        changed_keys_df = materialize(
            comparison_df.filter(F.col("in_left") != F.col("in_right")).select(
                *_ORDER_KEY
            )
        )
        silver.merge(
            with_keys(incoming_df, changed_keys_df, _ORDER_KEY),
            _ORDER_KEY,
            retired=with_keys(existing_df, changed_keys_df, _ORDER_KEY),
        )


def _drop_null_order_ids(transactions: DataFrame) -> DataFrame:
    return transactions.filter(F.col("order_id").isNotNull())


def _quarantine_null_order_ids(
    lake: Lake, transactions: DataFrame, _run_date: date
) -> None:
    """Quarantine rows with a null order ID, deduplicating within and across loads."""
    quarantine = lake.quarantine("transactions_without_order_id", TRANSACTIONS)
    quarantine.append(
        find_new_rows(
            transactions.filter(F.col("order_id").isNull()), quarantine.read()
        )
    )


def _report_invalid_timestamps(
    lake: Lake, transactions: DataFrame, run_date: date
) -> int:
    """Record unparseable timestamp counts and return the total for this load.

    Counts are upserted by day, so a rerun over fewer days preserves the other days' counts.
    """
    daily_counts = (
        transactions.groupBy("utc_date")
        .agg(F.count("*"), unreadable_timestamps())
        .collect()
    )
    table = lake.findings_table(
        "timestamps", "transaction_log", run_date, _TIMESTAMP_COUNTS_SCHEMA
    )
    previous_counts = table.read().collect() if table.exists() else []
    counts_by_day = {row.utc_date: row for row in (*previous_counts, *daily_counts)}
    table.overwrite(
        create_literal_df(lake.spark, counts_by_day.values(), _TIMESTAMP_COUNTS_SCHEMA)
    )
    total_count, invalid_count = (
        sum(row[index] for row in daily_counts) for index in (1, 2)
    )
    if invalid_count:
        log.warning(
            "%d of %d transactions have an unreadable timestamp",
            invalid_count,
            total_count,
        )
    return invalid_count


WRITE_MODES: dict[str, list[WriteStep]] = {
    "overwrite": [_overwrite],
    "replace_days": [_replace_days],
    "append": [_append, _quarantine_null_order_ids],
    "merge": [_merge, _quarantine_null_order_ids],
}
