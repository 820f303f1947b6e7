"""Run the daily pipeline from source through stage, bronze and silver to the gold sales report."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.functions.dates import DateRange, utc_today
from tillhouse.plans.bronze import begin_load, build_bronze_phases, get_load_start_date
from tillhouse.plans.gold import publish_product_report, read_product_report
from tillhouse.plans.progress import StepListener
from tillhouse.plans.silver import refresh_silver
from tillhouse.sales.catalogue import get_product_id
from tillhouse.sales.report import REPORT_WINDOW
from tillhouse.sources.lake import Lake


def run_daily(
    lake: Lake,
    product_name: str | None,
    run_date: date | None = None,
    window: DateRange = REPORT_WINDOW,
    fail_on: Collection[str] = (),
    sources: Mapping[str, DataFrame] | None = None,
    lookback_days: int = 0,
    before_step: StepListener | None = None,
) -> DataFrame | None:
    """Load the staged data and return the product's report, or stop at silver if there is no product.

    Tables listed in ``sources`` are first fetched into the stage. Fact feeds are loaded from the
    watermark inclusive, with corrections applied to the preceding ``lookback_days``. Clickstream
    check results are stored, and only the checks named in ``fail_on`` block the load. Call again
    with the same arguments to resume an interrupted run from its unfinished steps.
    """
    if product_name is not None:
        get_product_id(product_name)
    run_date = run_date or utc_today()

    run_key = f"daily {run_date} {product_name} {window}"
    progress, watermark = begin_load(lake, run_key)
    *phases, last_bronze_phase = build_bronze_phases(
        lake, run_date, watermark, fail_on, sources, lookback_days
    )
    silver_step = partial(
        refresh_silver, lake, get_load_start_date(watermark, lookback_days), run_date
    )
    phases.append({**last_bronze_phase, "silver_transactions": silver_step})
    if product_name is not None:
        phases.append(
            {"gold_report": partial(publish_product_report, lake, product_name, window)}
        )
    progress.run(phases, before_step)
    return None if product_name is None else read_product_report(lake, product_name)
