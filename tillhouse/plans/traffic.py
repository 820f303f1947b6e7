"""Tables derived from the clickstream."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tillhouse.functions.keys import complete
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake, publish
from tillhouse.sources.schemas import HIT_KEY, VISIT_KEY
from tillhouse.sources.scratch import short_lived
from tillhouse.sources.table import BY_DAY
from tillhouse.web.audience import build_daily_visitor_sketches
from tillhouse.web.hits import deduplicate_by_hit_id, sample_visitors
from tillhouse.web.visits import summarize_visits


def rebuild_unique_hits(lake: Lake, clickstream_df: DataFrame) -> DataFrame:
    """Write hits to silver, deduplicated by hit ID, and quarantine rows with an incomplete ID."""
    missing_id_df = clickstream_df.filter(~complete(*HIT_KEY))
    hits_df = deduplicate_by_hit_id(clickstream_df)
    table = lake.silver("hits", hits_df.schema, partitioning=BY_DAY, sort_by=VISIT_KEY)
    quarantine = lake.quarantine("hits_without_id", missing_id_df.schema)
    writes = partial(table.overwrite, hits_df), partial(
        quarantine.overwrite, missing_id_df
    )
    run_concurrently(lake.spark, writes)
    return table.read()


def rebuild_visits(lake: Lake, clickstream_df: DataFrame) -> DataFrame:
    """Write one row per visit to silver and return the table."""
    visits_df = summarize_visits(clickstream_df)
    return publish(
        lake.silver("visits", visits_df.schema, partitioning=BY_DAY, sort_by=VISIT_KEY),
        visits_df,
    )


def rebuild_visitor_sample(
    lake: Lake, clickstream_df: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Write all hits for a deterministic sample of visitors to silver and return the table."""
    sample_df = sample_visitors(clickstream_df, fraction, seed)
    return publish(lake.silver("clickstream_sample", sample_df.schema), sample_df)


def update_visitor_sketches(lake: Lake, clickstream_df: DataFrame) -> DataFrame:
    """Upsert daily visitor sketches and return the full table. Input days must be complete."""
    with short_lived(lake.spark) as materialize:
        sketches_df = materialize(build_daily_visitor_sketches(clickstream_df))
        table = lake.gold("visitor_sketches", sketches_df.schema)
        table.merge(sketches_df, ["utc_date"])
    return table.read()
