"""Entry points that run the batch jobs against a folder of extracts.

Each query creates a scratch lake, runs the production job on it and returns the result.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.dedupe import count_duplicates, with_fingerprint
from tillhouse.operators.unions import union_with_label
from tillhouse.plans import bronze, checks, dimensions, gold, traffic
from tillhouse.plans.backfill import backfill
from tillhouse.plans.compaction import compact_partitions
from tillhouse.plans.daily import run_daily
from tillhouse.plans.erasure import erase_closed_accounts
from tillhouse.plans.evolution import EvolvingBronzeTable
from tillhouse.plans.fetch import build_fetch_phase
from tillhouse.plans.silver import repair_silver, write_silver
from tillhouse.quality.drift import columns_of
from tillhouse.quality.rules import TRANSACTION_RULES
from tillhouse.quality.volume import count_daily_rows
from tillhouse.sales.report import REPORT_PRODUCT, build_product_report
from tillhouse.session import run_concurrently
from tillhouse.sources.extracts import (
    EXTRACT_SCHEMAS,
    HISTORY_RUN_DATE,
    RUN_DATE,
    STAGE_SUFFIX,
    get_extract_table,
    read_extract,
    read_extracts,
    create_scratch_lake,
)
from tillhouse.sources.lake import FEEDS
from tillhouse.sources.schemas import HIT_KEY, VISITOR_KEY
from tillhouse.web.audience import estimate_visitors_per_period

log = logging.getLogger(__name__)

_TRANSACTION_TABLES = ("transaction_log", "transaction_log_stage")
_CLICKSTREAM_TABLES = ("clickstream", "clickstream_stage")
_BACKFILL_RANGE = (date(2020, 3, 1), date(2023, 2, 28))
_NUM_APPENDS = 3


class SimulatedInterruptError(RuntimeError):
    """Raised to interrupt a run deliberately and exercise its restart logic."""


def medallion_daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily pipeline end to end, from staged data to one product's published report."""
    return run_daily(
        create_scratch_lake(spark, folder, *EXTRACT_SCHEMAS), REPORT_PRODUCT, RUN_DATE
    )


def medallion_run_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt a daily run between two table writes, restart it, and return daily row counts."""

    def interrupt_before_clickstream(step: str) -> None:
        if step == "bronze_clickstream":
            raise SimulatedInterruptError(f"Stopped before {step}")

    lake = create_scratch_lake(
        spark, folder, *_TRANSACTION_TABLES, *_CLICKSTREAM_TABLES
    )
    try:
        run_daily(lake, None, RUN_DATE, before_step=interrupt_before_clickstream)
    except SimulatedInterruptError as exc:
        log.warning("%s; restarting", exc)
        run_daily(lake, None, RUN_DATE)
    return count_daily_rows(
        {
            "bronze_transactions": lake.bronze("transaction_log").read(),
            "bronze_clickstream": lake.bronze("clickstream").read(),
            "silver_transactions": lake.silver_transactions().read(),
        }
    )


def bronze_layer_update(spark: SparkSession, folder: str) -> DataFrame:
    """Promote all four staging tables to bronze and return their row counts."""
    return bronze.update_bronze_with_counts(
        create_scratch_lake(spark, folder, *EXTRACT_SCHEMAS), RUN_DATE
    )


def bronze_range_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill three years of both fact feeds into an empty bronze layer, one year at a time."""
    lake = create_scratch_lake(spark)

    def backfill_table(name: str) -> DataFrame:
        return backfill(lake, name, read_extract(spark, folder, name), *_BACKFILL_RANGE)

    return _for_each_table(spark, backfill_table, "transaction_log", "clickstream")


def daily_source_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily fetch from source to staging and return row counts per table and day."""
    lake = create_scratch_lake(spark, folder, "users", "products")
    sources = dict(
        zip(
            FEEDS,
            read_extracts(spark, folder, *(name + STAGE_SUFFIX for name in FEEDS)),
        )
    )
    run_concurrently(
        spark,
        build_fetch_phase(
            lake, sources, RUN_DATE, _get_watermark(spark, folder)
        ).values(),
    )
    return count_daily_rows({name: lake.stage(name).read() for name in FEEDS})


def clickstream_bronze_promotion(spark: SparkSession, folder: str) -> DataFrame:
    """Validate a staged clickstream batch with schema drift and merge it into bronze."""
    lake = create_scratch_lake(spark, folder, *_CLICKSTREAM_TABLES, "control_totals")
    checks.check_stage(lake, "clickstream", RUN_DATE)
    bronze.promote(lake, "clickstream", _get_watermark(spark, folder))
    return lake.bronze("clickstream").read()


def clickstream_gated_promotion(spark: SparkSession, folder: str) -> DataFrame:
    """Promote only the staged clickstream days that look complete; return each day's status."""
    lake = create_scratch_lake(spark, folder, "clickstream_stage", "control_totals")
    return bronze.promote_complete_days(lake, RUN_DATE)


def bronze_schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Fully load two clickstream batches with different schemas; return daily column coverage."""
    evolving_table = EvolvingBronzeTable(create_scratch_lake(spark), "clickstream")
    for load_number, name in enumerate(_CLICKSTREAM_TABLES, start=1):
        evolving_table.load(get_extract_table(spark, folder, name), load_number)
    return evolving_table.coverage()


def bronze_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact bronze clickstream after three appends and return file and row counts per day."""
    hits_df = read_extract(spark, folder, "clickstream")
    table = replace(
        create_scratch_lake(spark).bronze("clickstream"), schema=hits_df.schema
    )
    for bucket in range(_NUM_APPENDS):
        table.append(
            hits_df.filter(
                F.pmod(F.xxhash64(*hits_df.columns), F.lit(_NUM_APPENDS)) == bucket
            )
        )
    file_counts_df = compact_partitions(table)
    rows_by_date = count_duplicates(with_fingerprint(table.read(), "utc_date")).groupBy(
        "utc_date"
    )
    row_counts_df = rows_by_date.agg(
        F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows")
    )
    return file_counts_df.join(row_counts_df, "utc_date")


def customer_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Erase closed accounts from bronze and silver and return row counts per table and email."""
    lake = create_scratch_lake(spark, folder, "users", "transaction_log", "clickstream")
    write_silver(
        lake, read_extract(spark, folder, "transaction_log"), "overwrite", RUN_DATE
    )
    erase_closed_accounts(lake, RUN_DATE)
    tables = {
        "bronze_users": lake.bronze("users"),
        "bronze_transactions": lake.bronze("transaction_log"),
        "bronze_clickstream": lake.bronze("clickstream"),
        "silver_transactions": lake.silver_transactions(),
    }
    emails_by_table = {
        name: table.read().select("email") for name, table in tables.items()
    }
    rows_by_email = union_with_label("table_name", emails_by_table).groupBy(
        "table_name", "email"
    )
    return rows_by_email.agg(F.count("*").alias("row_count"))


def latest_transaction_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest stored transaction date (the next load's watermark), or null if none."""
    return read_extract(spark, folder, "transaction_log").agg(
        F.max("utc_date").alias("last_date")
    )


def incremental_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged transactions for the next load: those on or after the watermark."""
    staged_df = read_extract(spark, folder, "transaction_log_stage")
    return bronze.select_rows_to_promote(
        "transaction_log", staged_df, _get_watermark(spark, folder)
    )


def transactions_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load bronze transactions incrementally, starting from the latest, incomplete day."""
    lake = create_scratch_lake(spark, folder, *_TRANSACTION_TABLES)
    bronze.update_bronze(lake, RUN_DATE)
    return lake.bronze("transaction_log").read()


def transactions_lookback_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load bronze transactions with a seven-day lookback to pick up source corrections."""
    lake = create_scratch_lake(spark, folder, *_TRANSACTION_TABLES)
    bronze.update_bronze(lake, RUN_DATE, lookback_days=7)
    return lake.bronze("transaction_log").read()


def silver_transactions_build(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver transactions from the full history."""
    lake = create_scratch_lake(spark)
    write_silver(
        lake, read_extract(spark, folder, "transaction_log"), "overwrite", RUN_DATE
    )
    return lake.silver_transactions().read()


def silver_transactions_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append new staged orders to silver transactions and return the table."""
    return _load_staged_to_silver(spark, folder, "append")


def silver_transactions_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new and corrected staged orders into silver transactions and return the table."""
    return _load_staged_to_silver(spark, folder, "merge")


def silver_transactions_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair silver after a bronze-only load and return the days that were rewritten."""
    lake = create_scratch_lake(spark, folder, *_TRANSACTION_TABLES)
    history_df = read_extract(spark, folder, "transaction_log")
    write_silver(lake, history_df, "overwrite", HISTORY_RUN_DATE)
    bronze.update_bronze(lake, RUN_DATE)
    repaired_days_df = repair_silver(lake, RUN_DATE)
    rewritten_df = (
        lake.silver_transactions()
        .read()
        .filter(F.col("last_modified") == str(RUN_DATE))
    )
    row_counts_df = rewritten_df.groupBy("utc_date").agg(
        F.count("*").alias("rewritten_rows")
    )
    return repaired_days_df.join(row_counts_df, "utc_date", "full")


def users_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert staged users and return the current users with each row's outcome."""
    lake = create_scratch_lake(spark)
    dimensions.rebuild_current_users(lake, read_extract(spark, folder, "users"))
    return dimensions.upsert_users(lake, read_extract(spark, folder, "users_stage"))


def products_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert staged product snapshots and return the current products with each row's outcome."""
    lake = create_scratch_lake(spark)
    dimensions.rebuild_current_products(lake, read_extract(spark, folder, "products"))
    return dimensions.upsert_products(
        lake, read_extract(spark, folder, "products_stage")
    )


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 price history of every product, including staged snapshots."""
    lake = create_scratch_lake(spark, folder, "products", "products_stage")
    bronze.promote(lake, "products", None)
    return dimensions.rebuild_price_history(lake)


def users_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge staged user versions, including late-arriving ones, into the SCD Type 2 history."""
    lake = create_scratch_lake(spark, folder, "users")
    dimensions.rebuild_user_history(lake)
    return dimensions.merge_user_history(
        lake, read_extract(spark, folder, "users_stage")
    )


def mom_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one product's month-over-month sales, net of returns, to gold."""
    lake = create_scratch_lake(spark, folder, "products")
    write_silver(
        lake, read_extract(spark, folder, "transaction_log"), "overwrite", RUN_DATE
    )
    return gold.publish_product_report(lake, REPORT_PRODUCT)


def mom_sales_report_all_products(spark: SparkSession, folder: str) -> DataFrame:
    """Publish month-over-month sales for all products to gold."""
    input_dfs = read_extracts(spark, folder, "transaction_log", "products")
    return gold.publish_all_products_report(create_scratch_lake(spark), *input_dfs)


def sales_fact_build(spark: SparkSession, folder: str) -> DataFrame:
    """Publish order lines with their account, category, list price and allocated amount."""
    input_dfs = read_extracts(spark, folder, "transaction_log", "users", "products")
    return gold.publish_sales_facts(create_scratch_lake(spark), *input_dfs, RUN_DATE)


def sales_report_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export one product's report to CSV and read it back."""
    input_dfs = read_extracts(spark, folder, "transaction_log", "products")
    report_df = build_product_report(*input_dfs, REPORT_PRODUCT)
    return gold.export_product_report(
        create_scratch_lake(spark), REPORT_PRODUCT, report_df
    )


def gold_report_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published product months whose net units are restated by staged transactions."""
    lake = create_scratch_lake(spark)
    existing_df = read_extract(spark, folder, "transaction_log")
    gold.publish_monthly_units(lake, existing_df)
    updated_df = bronze.preview_partition_overwrite(
        existing_df, incremental_slice(spark, folder)
    )
    return gold.restate_monthly_units(lake, updated_df)


def clickstream_stage_qa(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the staged clickstream and return one result per check."""
    table_names = *_CLICKSTREAM_TABLES, "control_totals"
    existing_table, *input_tables = (
        get_extract_table(spark, folder, name) for name in table_names
    )
    known_columns = columns_of(existing_table.shapes())
    return checks.validate_fetch(
        create_scratch_lake(spark),
        "clickstream",
        RUN_DATE,
        known_columns,
        *input_tables,
    )


def clickstream_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the clickstream for nulls, duplicates, types, categorical values and time ranges."""
    return _write_and_read_profiles(spark, folder, "clickstream").drop("table_name")


def transactions_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile transactions for null and missing values, duplicate order IDs and negative amounts."""
    return _to_finding_counts(
        _write_and_read_profiles(spark, folder, "transaction_log")
    ).drop("table_name")


def dimension_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile users and products for missing values, duplicates, versions and negative prices."""
    return _to_finding_counts(
        _write_and_read_profiles(spark, folder, "users", "products")
    )


def transactions_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid transactions and return each with the validation rules it failed."""
    transactions_df = read_extract(spark, folder, "transaction_log")
    lake = create_scratch_lake(spark)
    return checks.quarantine_invalid(
        lake, "transaction_log", transactions_df, TRANSACTION_RULES, RUN_DATE
    )


def clickstream_dedup_by_hit_id(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate by hit ID, returning the first record of each hit and its occurrence count."""
    clickstream_df = read_extract(spark, folder, "clickstream")
    hits_df = traffic.rebuild_unique_hits(create_scratch_lake(spark), clickstream_df)
    return hits_df.select(
        *HIT_KEY, "utc_date", "hit_time_gmt", *VISITOR_KEY, "pagename", "copies"
    )


def visit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return the silver visits table."""
    return traffic.rebuild_visits(
        create_scratch_lake(spark), read_extract(spark, folder, "clickstream")
    )


def visitor_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Write a 10% visitor sample and return the row count for each sampled visitor."""
    clickstream_df = read_extract(spark, folder, "clickstream")
    sample_df = traffic.rebuild_visitor_sample(
        create_scratch_lake(spark), clickstream_df
    )
    return sample_df.groupBy(*VISITOR_KEY).agg(F.count("*").alias("row_count"))


def approx_visitor_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct visitors per day, week, month and overall from stored daily sketches."""
    clickstream_df = read_extract(spark, folder, "clickstream")
    return estimate_visitors_per_period(
        traffic.update_visitor_sketches(create_scratch_lake(spark), clickstream_df)
    )


def _get_watermark(spark: SparkSession, folder: str) -> date | None:
    table = get_extract_table(spark, folder, "transaction_log")
    if table.partitioning:
        return bronze.get_latest_partition_date(table)
    return latest_transaction_date(spark, folder).first().last_date


def _load_staged_to_silver(spark: SparkSession, folder: str, mode: str) -> DataFrame:
    lake = create_scratch_lake(spark)
    history_df, staged_df = read_extracts(spark, folder, *_TRANSACTION_TABLES)
    write_silver(lake, history_df, "overwrite", HISTORY_RUN_DATE)
    write_silver(lake, staged_df, mode, RUN_DATE)
    return lake.silver_transactions().read()


def _write_and_read_profiles(
    spark: SparkSession, folder: str, *table_names: str
) -> DataFrame:
    lake = create_scratch_lake(spark)

    def profile_table(name: str) -> DataFrame:
        df = read_extract(spark, folder, name)
        return checks.write_profile(lake, name, df, RUN_DATE).findings

    return _for_each_table(spark, profile_table, *table_names)


def _for_each_table(
    spark: SparkSession, job: Callable[[str], DataFrame], *table_names: str
) -> DataFrame:
    results = run_concurrently(spark, (partial(job, name) for name in table_names))
    return union_with_label("table_name", dict(zip(table_names, results)))


def _to_finding_counts(findings_df: DataFrame) -> DataFrame:
    return findings_df.drop("text_value").withColumnRenamed("amount", "findings")
