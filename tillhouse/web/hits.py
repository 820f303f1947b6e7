"""Filtering, deduplication and sampling of clickstream hits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import complete, nulls_last_sort_key
from tillhouse.operators.dedupe import distinct_rows
from tillhouse.sources.schemas import HIT_KEY, VISITOR_KEY

HIT_TIME_COLUMN = "hit_time_gmt"


def is_confirmation() -> Column:
    return F.col("event_name") == "purchase"


def filled(name: str) -> Column:
    """Return the named column with empty strings converted to null."""
    return F.nullif(F.col(name), F.lit(""))


def filter_valid_hits(clickstream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep rows with no nulls in the hit time or ``key_columns`` (the visitor or visit key)."""
    return clickstream.filter(complete(*key_columns, HIT_TIME_COLUMN))


def select_distinct_hits(
    clickstream: DataFrame, key_columns: Sequence[str], *columns: str
) -> DataFrame:
    """Select the key, hit time and ``columns`` of valid hits, dropping exact duplicate hits."""
    return distinct_rows(
        filter_valid_hits(clickstream, key_columns),
        *key_columns,
        HIT_TIME_COLUMN,
        *columns,
    )


def deduplicate_by_hit_id(clickstream: DataFrame) -> DataFrame:
    """Return the earliest record for each non-null hit ID, with its row count in ``copies``.

    A retried hit has a different timestamp, so dropping exact duplicates isn't enough. Using an
    aggregation lets heavily duplicated hits be combined map-side before the shuffle.
    """
    payload = F.struct(*(name for name in clickstream.columns if name not in HIT_KEY))
    sort_key = nulls_last_sort_key(
        "utc_date", HIT_TIME_COLUMN, *VISITOR_KEY, "pagename"
    )
    return (
        clickstream.filter(complete(*HIT_KEY))
        .groupBy(*HIT_KEY)
        .agg(F.min_by(payload, sort_key).alias("first"), F.count("*").alias("copies"))
        .select(*HIT_KEY, "first.*", "copies")
    )


def sample_visitors(clickstream: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Return all rows for approximately ``fraction`` of the visitors, without a shuffle.

    Sampling depends only on the visitor ID and the seed, so it is deterministic across reruns and
    dates, and a larger sample is a superset of a smaller one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("The share must be from 0 to 1")
    normalized_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed).cast("long"), *VISITOR_KEY), 11
    ) / float(2**53)
    return clickstream.filter(complete(*VISITOR_KEY) & (normalized_hash < fraction))
