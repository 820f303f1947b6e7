"""Command-line interface: ``python -m tillhouse COMMAND``."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from tillhouse import commands
from tillhouse.functions.dates import utc_today
from tillhouse.plans.checks import DataQualityError
from tillhouse.plans.compaction import TARGET_FILE_BYTES
from tillhouse.plans.silver import WRITE_MODES
from tillhouse.registry import discover_queries
from tillhouse.sales.report import REPORT_PRODUCT, REPORT_WINDOW
from tillhouse.sources.lake import FEEDS, LAYERS
from tillhouse.sources.table import WriterConflictError

Command = Callable[[Namespace], DataFrame | None]
OptionsAdder = Callable[[ArgumentParser], None]

_DATE_ARG_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_USER_ERRORS = (
    ValueError,
    FileExistsError,
    FileNotFoundError,
    DataQualityError,
    WriterConflictError,
)


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        result_df = args.command(args)
    except _USER_ERRORS as error:
        print(f"tillhouse: {error}", file=sys.stderr)
        return 1
    if result_df is not None:
        if args.output:
            result_df.write.parquet(args.output)
            result_df = result_df.sparkSession.read.parquet(args.output)
        result_df.show(args.show, truncate=False)
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("tillhouse", description="A web shop's lakehouse on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *option_adders: OptionsAdder
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for add_options in option_adders:
            add_options(subparser)
        return subparser

    add_command("import", commands.import_folder, _add_lake_options).add_argument(
        "extracts"
    )

    daily_parser = add_command(
        "daily",
        commands.daily_run,
        *_DATED_JOB_OPTIONS,
        _add_quality_gate_options,
        _add_date_range_options,
        _add_product_option,
    )
    daily_parser.add_argument(
        "--source",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "PATH"),
        help="first fetch this table into the stage",
    )
    daily_parser.add_argument(
        "--lookback-days", type=int, default=0, help="stored days to correct"
    )

    check_parser = add_command(
        "check", commands.check_table, *_DATED_JOB_OPTIONS, _add_quality_gate_options
    )
    check_parser.add_argument("table", choices=FEEDS)
    add_command(
        "bronze", commands.update_bronze, *_DATED_JOB_OPTIONS, _add_quality_gate_options
    )
    gate_parser = add_command("gate", commands.gate_clickstream, *_DATED_JOB_OPTIONS)
    gate_parser.add_argument(
        "--allowed-shortfall", type=float, default=0.1, metavar="SHARE"
    )

    backfill_parser = add_command(
        "backfill", commands.backfill_range, _add_lake_options, _add_output_options
    )
    backfill_parser.add_argument("table", choices=FEEDS)
    backfill_parser.add_argument("source", help="the files to load from")
    backfill_parser.add_argument("--start", required=True, **_DATE_ARG_KWARGS)
    backfill_parser.add_argument(
        "--end", help="yesterday by default", **_DATE_ARG_KWARGS
    )

    declare_parser = add_command("declare", commands.declare_columns, _add_lake_options)
    declare_parser.add_argument("table", choices=FEEDS)
    declare_parser.add_argument("columns")
    evolve_parser = add_command(
        "evolve", commands.load_evolving, _add_lake_options, _add_output_options
    )
    evolve_parser.add_argument("table", help="the name of the table in bronze")
    evolve_parser.add_argument("source", help="the delivered files")
    evolve_parser.add_argument(
        "--number", type=int, required=True, help="of this load, from 1"
    )
    compact_parser = add_command(
        "compact", commands.compact_table, _add_lake_options, _add_output_options
    )
    compact_parser.add_argument("table", choices=["clickstream", "transaction_log"])
    compact_parser.add_argument(
        "--target-mib", type=int, default=TARGET_FILE_BYTES >> 20
    )
    add_command("erase", commands.erase_accounts, *_DATED_JOB_OPTIONS)

    quarantine_parser = add_command(
        "quarantine", commands.quarantine_transactions, *_DATED_JOB_OPTIONS
    )
    quarantine_parser.add_argument(
        "--rules", type=Path, help="a JSON file of names and SQL conditions"
    )
    silver_parser = add_command(
        "silver", commands.write_silver, _add_lake_options, _add_run_date_option
    )
    silver_parser.add_argument("--mode", default="overwrite", choices=WRITE_MODES)
    add_command("repair", commands.repair_silver, *_DATED_JOB_OPTIONS)
    dimensions_parser = add_command(
        "dimensions", commands.rebuild_dimensions, _add_lake_options
    )
    dimensions_parser.add_argument(
        "--buckets", type=int, help="folders that the users are dealt to"
    )
    add_command("traffic", commands.rebuild_traffic, _add_lake_options)

    report_parser = add_command(
        "report", commands.report_product, *_REPORT_OPTIONS, _add_product_option
    )
    report_parser.add_argument(
        "--csv", action="store_true", help="also write it as one CSV file"
    )
    add_command("report-all", commands.report_all_products, *_REPORT_OPTIONS)
    add_command("restate", commands.restate_months, *_REPORT_OPTIONS)
    add_command("facts", commands.publish_facts, *_DATED_JOB_OPTIONS)

    stream_parser = add_command(
        "stream", commands.run_stream, _add_lake_options, _add_output_options
    )
    stream_parser.add_argument("name", choices=commands.STREAMS)
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=1000)

    model_parser = add_command(
        "model", commands.run_model, _add_lake_options, _add_output_options
    )
    model_parser.add_argument("name", choices=commands.MODELS)
    model_parser.add_argument(
        "--cutoff",
        default=utc_today().replace(day=1),
        help="learn from the days before this one; the first of this month by default",
        **_DATE_ARG_KWARGS,
    )

    query_parser = add_command("query", commands.run_query, _add_output_options)
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument("folder")
    add_command("list", commands.list_queries)
    return parser


def _add_lake_options(parser: ArgumentParser) -> None:
    parser.add_argument("lake", help="the folder that holds the four layers")
    for layer in LAYERS:
        parser.add_argument(
            f"--{layer}", metavar="ROOT", help=f"instead of LAKE/{layer}"
        )
    parser.add_argument("--format", default="parquet", choices=["parquet", "orc"])


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--output", metavar="FOLDER", help="a new folder for all rows as Parquet"
    )


def _add_run_date_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--run-date", default=utc_today(), help="today by default", **_DATE_ARG_KWARGS
    )


def _add_quality_gate_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--fail-on", nargs="+", default=(), metavar="CHECK", help="blocking checks"
    )


def _add_date_range_options(parser: ArgumentParser) -> None:
    parser.add_argument("--first-day", default=REPORT_WINDOW.first, **_DATE_ARG_KWARGS)
    parser.add_argument("--last-day", default=REPORT_WINDOW.last, **_DATE_ARG_KWARGS)


def _add_product_option(parser: ArgumentParser) -> None:
    parser.add_argument("--product", default=REPORT_PRODUCT, help="a product's name")


_DATED_JOB_OPTIONS = (_add_lake_options, _add_output_options, _add_run_date_option)
_REPORT_OPTIONS = (_add_lake_options, _add_output_options, _add_date_range_options)
