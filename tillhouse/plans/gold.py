"""Publish the sales reports and the sales fact table to the gold layer."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import DateRange, month_start
from tillhouse.sales import facts, report
from tillhouse.sales.report import MONTH_COLUMNS, PRODUCT_MONTH_COLUMNS, REPORT_WINDOW
from tillhouse.sources.csv_file import read_csv_file, write_csv_file
from tillhouse.sources.lake import Lake, publish
from tillhouse.sources.schemas import SALES_REPORT
from tillhouse.sources.scratch import materialize, short_lived
from tillhouse.sources.table import Partitioning, Table

log = logging.getLogger(__name__)


def publish_product_report(
    lake: Lake, product_name: str, window: DateRange = REPORT_WINDOW
) -> DataFrame:
    """Publish a product's report from silver transactions and bronze prices, and read it back."""
    input_dfs = (
        lake.silver_transactions().read_checked(),
        lake.bronze("products").read_checked(),
    )
    report_df = report.build_product_report(*input_dfs, product_name, window)
    _product_report_table(lake, product_name).overwrite(report_df)
    return read_product_report(lake, product_name)


def read_product_report(lake: Lake, product_name: str) -> DataFrame:
    return _product_report_table(lake, product_name).read().orderBy(*MONTH_COLUMNS)


def _product_report_table(lake: Lake, product_name: str) -> Table:
    return lake.gold(
        f"sales_report_{product_name}", SALES_REPORT, sort_by=MONTH_COLUMNS
    )


def publish_all_products_report(
    lake: Lake,
    transactions_df: DataFrame,
    products_df: DataFrame,
    window: DateRange = REPORT_WINDOW,
) -> DataFrame:
    """Publish the report for all products, partitioned by product ID, and read it back."""
    report_df = report.build_all_products_report(transactions_df, products_df, window)
    layout = {"partitioning": Partitioning("product_id"), "sort_by": MONTH_COLUMNS}
    # Empty-string partition values are read back as null. The report has no null IDs, so restore them.
    return publish(
        lake.gold("sales_reports", report_df.schema, **layout), report_df
    ).fillna({"product_id": ""})


def export_product_report(
    lake: Lake, product_name: str, report_df: DataFrame
) -> DataFrame:
    """Write a product's report to gold as a single CSV file, and read it back."""
    path = f"{lake.gold_root}/sales_report_{product_name}.csv"
    write_csv_file(report_df, path, MONTH_COLUMNS)
    return read_csv_file(lake.spark, path, report_df.schema)


def publish_sales_facts(
    lake: Lake,
    transactions_df: DataFrame,
    users_df: DataFrame,
    products_df: DataFrame,
    run_date: date,
) -> DataFrame:
    """Publish the order lines, partitioned by month, and read them back.

    Counts of orders missing a product, an account or a valid amount are stored as quality findings.
    """
    with short_lived(lake.spark) as persist:
        orders_df = persist(facts.join_orders_to_accounts(transactions_df, users_df))
        gap_counts_df = lake.store_findings(
            "order_gaps", "sales_facts", run_date, facts.order_gaps(orders_df)
        )
        log.info("Sales facts: %s", gap_counts_df.first().asDict())
        order_lines_df = facts.build_order_lines(orders_df, products_df)
        by_month = Partitioning("month", month_start)
        return publish(
            lake.gold("sales_facts", order_lines_df.schema, partitioning=by_month),
            order_lines_df,
        )


def publish_monthly_units(
    lake: Lake, transactions_df: DataFrame, window: DateRange = REPORT_WINDOW
) -> DataFrame:
    """Publish a full refresh of monthly net units per product, and read it back."""
    monthly_units_df = report.compute_net_units_in_window(transactions_df, window)
    return publish(_monthly_units_table(lake, monthly_units_df), monthly_units_df)


def restate_monthly_units(
    lake: Lake, transactions_df: DataFrame, window: DateRange = REPORT_WINDOW
) -> DataFrame:
    """Update the published monthly net units and return the months that changed.

    Any month can be updated or deleted, since a new return cancels that customer's earlier
    purchases. ``items_before`` is null for an inserted month and ``items_after`` for a deleted one.
    """
    recomputed_df = report.compute_net_units_in_window(transactions_df, window)
    table = _monthly_units_table(lake, recomputed_df)
    items_before = F.col("items_before")
    items_after = F.col("items_after")
    published_df = table.read_for_merge().withColumnRenamed(
        "total_items_sold", "items_before"
    )
    current_df = recomputed_df.withColumnRenamed("total_items_sold", "items_after")
    changes_df = materialize(
        published_df.join(current_df, list(PRODUCT_MONTH_COLUMNS), "full").filter(
            ~items_before.eqNullSafe(items_after)
        )
    )
    upserts_df = changes_df.filter(items_after.isNotNull()).withColumn(
        "total_items_sold", items_after
    )
    table.merge(
        upserts_df,
        PRODUCT_MONTH_COLUMNS,
        retired=changes_df.filter(items_after.isNull()),
    )
    return changes_df


def _monthly_units_table(lake: Lake, monthly_units_df: DataFrame) -> Table:
    by_year = Partitioning("transaction_year")
    return lake.gold("monthly_net_units", monthly_units_df.schema, partitioning=by_year)
