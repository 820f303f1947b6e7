"""Promote staged data to the bronze layer.

The watermark is the latest date in bronze transactions. That day was incomplete when it was
loaded, so fact feeds are loaded from the watermark inclusive, overwriting each loaded partition.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_date_in
from tillhouse.functions.keys import complete
from tillhouse.operators.dedupe import distinct_rows, find_new_rows
from tillhouse.operators.joins import with_keys, without_keys
from tillhouse.operators.unions import union_with_label
from tillhouse.plans.checks import check_stage, record_loaded_schema
from tillhouse.plans.fetch import build_fetch_phase, filter_since
from tillhouse.plans.progress import Phase, RunProgress
from tillhouse.quality.reconcile import check_daily_completeness
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import FEEDS, Lake, get_feed
from tillhouse.sources.scratch import short_lived
from tillhouse.sources.table import BY_DAY, Table


def get_latest_partition_date(table: Table) -> date | None:
    """Return the date of the latest non-empty daily partition, without scanning earlier ones."""
    for day in reversed(table.partitions()):
        if not table.read([day]).isEmpty():
            return date.fromisoformat(day)
    return None


def select_rows_to_promote(
    table_name: str, staged_df: DataFrame, watermark: date | None
) -> DataFrame:
    """Return the distinct staged rows to load into bronze. Dimensions ignore the watermark."""
    return _filter_by_watermark(table_name, staged_df, watermark).distinct()


def preview_partition_overwrite(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return a fact table's contents after promoting the incoming rows, without writing them."""
    return without_keys(existing_df, incoming_df, ["utc_date"]).unionByName(
        incoming_df, allowMissingColumns=True
    )


def promote(
    lake: Lake,
    table_name: str,
    watermark: date | None,
    fetch: str | None = None,
    lookback_days: int = 0,
) -> None:
    """Load a staged table, or a single fetch of it, into bronze without modifying the stage.

    Undeclared columns are dropped with a warning. For fact feeds, the ``lookback_days`` before the
    watermark are already complete, so they are upserted rather than overwritten.
    """
    feed = get_feed(table_name)
    bronze = lake.bronze(table_name)
    staged_df, schema_groups = lake.stage(table_name, fetch).read_with_shapes()
    incoming_df = select_rows_to_promote(table_name, staged_df, watermark)
    if feed.version_key:
        merge_versions(bronze, incoming_df, feed.version_key)
    else:
        bronze.replace_partitions(incoming_df)
        if watermark and lookback_days:
            days = [
                watermark - timedelta(days=offset + 1)
                for offset in range(lookback_days)
            ]
            _apply_corrections(bronze, staged_df, feed.row_id, days)
    record_loaded_schema(lake, table_name, schema_groups)


def merge_versions(
    table: Table, versions_df: DataFrame, key_cols: Sequence[str]
) -> None:
    """Upsert distinct versions, replacing all existing rows with the same key.

    New keys are appended, so a partition is rewritten only for a corrected or duplicated version.
    """
    existing_df = table.read_for_merge(
        table.partitions_of(versions_df) if table.partitioning else None
    )
    row = F.struct(*existing_df.columns)
    matched = with_keys(existing_df, versions_df, key_cols).groupBy(*key_cols)
    matched = matched.agg(F.count("*").alias("_copies"), F.first(row).alias("_stored"))
    is_unchanged = F.col("_copies").eqNullSafe(1) & F.col("_stored").eqNullSafe(row)
    with short_lived(table.spark) as persist:
        changes_df = persist(
            versions_df.join(matched, list(key_cols), "left").filter(~is_unchanged)
        )
        if not (updates_df := changes_df.filter(F.isnotnull("_copies"))).isEmpty():
            table.merge(updates_df, key_cols)
        if not (inserts_df := changes_df.filter(F.isnull("_copies"))).isEmpty():
            table.append(inserts_df)


def _apply_corrections(
    table: Table, staged_df: DataFrame, key_cols: Sequence[str], days: Sequence[date]
) -> None:
    """Upsert the staged rows for ``days`` by key, keeping existing rows absent from the fetch."""
    incoming_df = staged_df.filter(utc_date_in(days))
    existing_df = table.read_for_merge(days)
    keyed_df = incoming_df.filter(complete(*key_cols)).distinct()
    unkeyed_df = find_new_rows(incoming_df.filter(~complete(*key_cols)), existing_df)
    merged_df = (
        without_keys(existing_df, keyed_df, key_cols).union(keyed_df).union(unkeyed_df)
    )
    table.rewrite(
        merged_df, may_empty=set(map(str, days)).intersection(table.partitions())
    )


def get_load_start_date(watermark: date | None, lookback_days: int) -> date | None:
    """Return the earliest date that a load can modify in the fact feeds."""
    if lookback_days < 0:
        raise ValueError("The lookback must not be negative")
    return watermark and watermark - timedelta(days=lookback_days)


def begin_load(lake: Lake, run_key: str) -> tuple[RunProgress, date | None]:
    """Start or resume a load, and return its progress tracker and watermark.

    The watermark is saved before any write. Otherwise a load interrupted after writing the
    transactions would compute a later watermark on restart and skip days in the other tables.
    """
    progress = RunProgress(lake, "load", run_key)
    return progress, progress.watermark(
        lambda: get_latest_partition_date(lake.bronze("transaction_log"))
    )


def build_bronze_phases(
    lake: Lake,
    run_date: date,
    watermark: date | None,
    fail_on: Collection[str] = (),
    sources: Mapping[str, DataFrame] | None = None,
    lookback_days: int = 0,
) -> list[Phase]:
    """Build phases that fetch ``sources``, validate the clickstream and promote staged tables.

    Validation compares against bronze clickstream, so it finishes before that table is written.
    Transactions wait for validation only if it is blocking, and are loaded before the last phase.
    """
    sources = sources or {}
    staged_tables = [
        name for name in FEEDS if name in sources or lake.stage(name).exists()
    ]
    check_steps = {}
    transaction_steps = {}
    other_steps = {}
    if "clickstream" in staged_tables:
        check_steps["check_clickstream"] = partial(
            check_stage, lake, "clickstream", run_date, fail_on
        )
    for name in staged_tables:
        phase = transaction_steps if name == "transaction_log" else other_steps
        phase[f"bronze_{name}"] = partial(
            promote, lake, name, watermark, None, lookback_days
        )
    initial_phases = (
        [check_steps, transaction_steps]
        if fail_on
        else [check_steps | transaction_steps]
    )
    start_date = get_load_start_date(watermark, lookback_days)
    return [
        build_fetch_phase(lake, sources, run_date, start_date),
        *initial_phases,
        other_steps,
    ]


def update_bronze(
    lake: Lake, run_date: date, fail_on: Collection[str] = (), lookback_days: int = 0
) -> date | None:
    """Promote all staged tables, resuming any unfinished load, and return the watermark used."""
    progress, watermark = begin_load(lake, f"bronze {run_date}")
    progress.run(
        build_bronze_phases(
            lake, run_date, watermark, fail_on, lookback_days=lookback_days
        )
    )
    return watermark


def update_bronze_with_counts(
    lake: Lake, run_date: date, fail_on: Collection[str] = ()
) -> DataFrame:
    """Run ``update_bronze`` and return each table's before, staged, promoted and after counts."""
    counts_before = run_concurrently(
        lake.spark, (lake.bronze(name).read().count for name in FEEDS)
    )
    watermark = update_bronze(lake, run_date, fail_on)

    def count_rows(df: DataFrame) -> Column:
        return df.agg(F.count("*")).scalar()

    def summarize_load(name: str, rows_before: int) -> DataFrame:
        staged_df = lake.stage(name).read()
        bronze_df = lake.bronze(name).read()
        stats_df = bronze_df.agg(
            F.count("*").alias("rows_after"), F.max("utc_date").alias("last_date")
        )
        return stats_df.select(
            F.lit(watermark).cast("date").alias("watermark"),
            F.lit(rows_before).cast("long").alias("rows_before"),
            count_rows(staged_df).alias("rows_staged"),
            count_rows(
                distinct_rows(_filter_by_watermark(name, staged_df, watermark))
            ).alias("rows_taken"),
            "*",
        )

    return union_with_label(
        "table_name", dict(zip(FEEDS, map(summarize_load, FEEDS, counts_before)))
    )


def promote_complete_days(
    lake: Lake,
    run_date: date,
    allowed_shortfall: float = 0.1,
    watermark: date | None = None,
) -> DataFrame:
    """Promote staged clickstream days that pass the completeness check, and quarantine the rest.

    Returns each day's verdict, distinct staged row count and bronze row count after the load.
    """
    staged_df = filter_since(lake.stage("clickstream").read_checked(), watermark)
    completeness_df = check_daily_completeness(
        staged_df, lake.control_totals().read(), allowed_shortfall
    )
    completeness_df = lake.store_findings(
        "day_verdicts", "clickstream", run_date, completeness_df
    )
    verdict_by_day = dict(completeness_df.select("utc_date", "verdict").collect())
    is_quarantined = utc_date_in(
        day for day, verdict in verdict_by_day.items() if verdict == "held"
    )

    bronze = lake.bronze("clickstream")
    quarantine = lake.quarantine("held_clickstream", bronze.schema, partitioning=BY_DAY)
    writes = (
        partial(quarantine.replace_partitions, staged_df.filter(is_quarantined)),
        partial(
            bronze.replace_partitions, staged_df.filter(~is_quarantined).distinct()
        ),
    )
    run_concurrently(lake.spark, writes)

    def count_by_day(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("utc_date").agg(F.count("*").alias(count_col))

    return (
        count_by_day(distinct_rows(staged_df, "utc_date"), "distinct_rows")
        .join(completeness_df, "utc_date")
        .join(
            count_by_day(bronze.read(verdict_by_day), "bronze_rows"), "utc_date", "left"
        )
        .fillna({"bronze_rows": 0})
    )


def _filter_by_watermark(
    table_name: str, staged_df: DataFrame, watermark: date | None
) -> DataFrame:
    return (
        staged_df
        if get_feed(table_name).version_key
        else filter_since(staged_df, watermark)
    )
