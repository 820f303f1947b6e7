"""CLI command handlers. Each handler's docstring is used as its help text."""

from __future__ import annotations

import inspect
import json
from argparse import Namespace
from dataclasses import replace

from pyspark.sql import DataFrame

from tillhouse.functions.dates import DateRange
from tillhouse.models import jobs
from tillhouse.plans import bronze, checks, dimensions, gold, silver, traffic
from tillhouse.plans.backfill import backfill
from tillhouse.plans.compaction import compact_partitions
from tillhouse.plans.daily import run_daily
from tillhouse.plans.erasure import erase_closed_accounts
from tillhouse.plans.evolution import EvolvingBronzeTable
from tillhouse.quality.rules import TRANSACTION_RULES
from tillhouse.registry import discover_queries
from tillhouse.session import build_session
from tillhouse.sources.extracts import import_extracts
from tillhouse.sources.lake import LAYERS, Lake
from tillhouse.streaming import ingest
from tillhouse.streaming import sales as live_sales
from tillhouse.streaming import traffic as live_traffic
from tillhouse.streaming.live import arrivals

_HITS, _ORDERS = "clickstream", "transaction_log"

# Stream name -> (job, source feeds).
STREAMS = {
    "clickstream-to-bronze": (ingest.clickstream_to_bronze, [_HITS]),
    "transactions-to-silver": (ingest.transactions_to_silver, [_ORDERS]),
    "current-users": (ingest.users_to_current, ["users"]),
    "monthly-net-sales": (live_sales.monthly_net_sales, [_ORDERS]),
    "order-confirmations": (live_sales.order_confirmations, [_HITS, _ORDERS]),
    "daily-reconciliation": (live_traffic.daily_reconciliation, [_HITS]),
    "hourly-page-traffic": (live_traffic.hourly_page_traffic, [_HITS]),
    "visitor-sessions": (live_traffic.visitor_sessions, [_HITS]),
}

# Model name -> (job, bronze input tables, whether the job takes a training cutoff date).
MODELS = {
    "forecast": (jobs.publish_forecast, [_ORDERS], True),
    "recommendations": (jobs.publish_recommendations, [_ORDERS], True),
    "return-risk": (jobs.predict_returns, [_ORDERS, "products"], True),
    "conversion": (jobs.predict_conversions, [_HITS], True),
    "repeat-purchase": (jobs.predict_repeat_purchases, [_ORDERS], True),
    "segments": (jobs.segment_customers, [_ORDERS], False),
    "robots": (jobs.detect_robots, [_HITS], False),
}


def import_folder(args: Namespace) -> None:
    """Initialize a new lake's bronze and staging layers from a folder of extracts."""
    import_extracts(_build_lake(args), args.extracts)


def daily_run(args: Namespace) -> DataFrame | None:
    """Run or resume the daily pipeline, from staging through to the product report."""
    lake = _build_lake(args)
    return run_daily(
        lake,
        args.product,
        args.run_date,
        _get_date_range(args),
        args.fail_on,
        sources={name: _read_source(lake, name, path) for name, path in args.source},
        lookback_days=args.lookback_days,
    )


def check_table(args: Namespace) -> DataFrame:
    """Run data quality checks on a staged table and store the results."""
    return checks.check_stage(
        _build_lake(args), args.table, args.run_date, args.fail_on
    )


def update_bronze(args: Namespace) -> DataFrame:
    """Promote staged data to bronze and report row counts."""
    return bronze.update_bronze_with_counts(
        _build_lake(args), args.run_date, args.fail_on
    )


def gate_clickstream(args: Namespace) -> DataFrame:
    """Promote only the staged clickstream dates that pass the completeness check."""
    return bronze.promote_complete_days(
        _build_lake(args), args.run_date, args.allowed_shortfall
    )


def backfill_range(args: Namespace) -> DataFrame:
    """Backfill a bronze table over a date range, one year at a time."""
    lake = _build_lake(args)
    source_df = _read_source(lake, args.table, args.source)
    return backfill(lake, args.table, source_df, args.start, args.end)


def declare_columns(args: Namespace) -> None:
    """Have a table's loads keep further columns, given like 'browser string, width int'."""
    _build_lake(args).declare_columns(args.table, args.columns)


def load_evolving(args: Namespace) -> DataFrame:
    """Load source files with all their columns into a bronze table with schema evolution."""
    lake = _build_lake(args)
    return EvolvingBronzeTable(lake, args.table).load(
        lake.delivery(args.source), args.number
    )


def compact_table(args: Namespace) -> DataFrame:
    """Compact small files in the date partitions of a bronze fact table."""
    return compact_partitions(
        _build_lake(args).bronze(args.table), args.target_mib << 20
    )


def erase_accounts(args: Namespace) -> DataFrame:
    """Erase closed accounts and their emails from bronze and silver."""
    return erase_closed_accounts(_build_lake(args), args.run_date)


def quarantine_transactions(args: Namespace) -> DataFrame:
    """Split bronze transactions into valid and quarantined rows."""
    rules = json.loads(args.rules.read_text()) if args.rules else TRANSACTION_RULES
    lake = _build_lake(args)
    return checks.quarantine_invalid(
        lake, _ORDERS, _read_bronze(lake, _ORDERS), rules, args.run_date
    )


def write_silver(args: Namespace) -> None:
    """Write silver transactions from bronze in overwrite mode, or from staging in other modes."""
    lake = _build_lake(args)
    source_layer = lake.bronze if args.mode == "overwrite" else lake.stage
    silver.write_silver(
        lake, source_layer(_ORDERS).read_checked(), args.mode, args.run_date
    )


def repair_silver(args: Namespace) -> DataFrame:
    """Rewrite the dates on which silver transactions differ from bronze."""
    return silver.repair_silver(_build_lake(args), args.run_date)


def rebuild_dimensions(args: Namespace) -> None:
    """Rebuild the current user and product dimensions and their history tables from bronze."""
    lake = _build_lake(args)
    dimensions.rebuild_current_users(lake, _read_bronze(lake, "users"), args.buckets)
    dimensions.rebuild_current_products(lake, _read_bronze(lake, "products"))
    dimensions.rebuild_user_history(lake, args.buckets)
    dimensions.rebuild_price_history(lake)


def rebuild_traffic(args: Namespace) -> None:
    """Rebuild the deduplicated hits, visits and daily visitor sketches from bronze."""
    lake = _build_lake(args)
    clickstream_df = _read_bronze(lake, _HITS)
    traffic.rebuild_unique_hits(lake, clickstream_df)
    traffic.rebuild_visits(lake, clickstream_df)
    traffic.update_visitor_sketches(lake, clickstream_df)


def report_product(args: Namespace) -> DataFrame:
    """Publish one product's month-over-month sales from silver."""
    lake = _build_lake(args)
    report_df = gold.publish_product_report(lake, args.product, _get_date_range(args))
    return (
        gold.export_product_report(lake, args.product, report_df)
        if args.csv
        else report_df
    )


def report_all_products(args: Namespace) -> DataFrame:
    """Publish every product's month-over-month sales from silver."""
    lake = _build_lake(args)
    input_dfs = lake.silver_transactions().read_checked(), _read_bronze(
        lake, "products"
    )
    return gold.publish_all_products_report(lake, *input_dfs, _get_date_range(args))


def restate_months(args: Namespace) -> DataFrame:
    """Restate the published monthly net units from silver and list the months that changed."""
    lake = _build_lake(args)
    transactions_df = lake.silver_transactions().read_checked()
    return gold.restate_monthly_units(lake, transactions_df, _get_date_range(args))


def publish_facts(args: Namespace) -> DataFrame:
    """Publish the order line fact table from bronze."""
    lake = _build_lake(args)
    input_dfs = (_read_bronze(lake, name) for name in (_ORDERS, "users", "products"))
    return gold.publish_sales_facts(lake, *input_dfs, args.run_date)


def run_stream(args: Namespace) -> DataFrame:
    """Run a streaming job that updates a table from newly staged files."""
    lake = _build_lake(args)
    job, feeds = STREAMS[args.name]
    stream = job(
        lake, *(arrivals(lake.stage(feed), args.files_per_batch) for feed in feeds)
    )
    if args.every:
        stream.start(args.every).awaitTermination()
    else:
        stream.catch_up()
    return stream.table.read()


def run_model(args: Namespace) -> DataFrame:
    """Train a model on bronze data, save it to gold and return its predictions."""
    lake = _build_lake(args)
    job, feeds, has_cutoff = MODELS[args.name]
    cutoff_args = [args.cutoff] if has_cutoff else []
    return job(lake, *(_read_bronze(lake, feed) for feed in feeds), *cutoff_args)


def run_query(args: Namespace) -> DataFrame:
    """Run a predefined query on a folder of extracts or a lake without modifying the input."""
    return discover_queries()[args.name](build_session(), args.folder)


def list_queries(_args: Namespace) -> None:
    """List the predefined queries."""
    for name, query in discover_queries().items():
        print(f"{name:<34}{inspect.getdoc(query)}")


def _build_lake(args: Namespace) -> Lake:
    roots = (getattr(args, layer) or f"{args.lake}/{layer}" for layer in LAYERS)
    return Lake(build_session(), *roots, args.format)


def _read_bronze(lake: Lake, name: str) -> DataFrame:
    return lake.bronze(name).read_checked()


def _read_source(lake: Lake, name: str, path: str) -> DataFrame:
    """Validate that each source file has the feed's required columns, then read all columns."""
    feed = lake.feed(name)
    source = replace(lake.delivery(path), schema=feed.schema, optional=feed.optional)
    return source.read_as_delivered(source.read_with_shapes()[1])


def _get_date_range(args: Namespace) -> DateRange:
    return DateRange(args.first_day, args.last_day)
