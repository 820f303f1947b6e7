"""Page-to-page navigation analysis within visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import SECONDS_PER_HOUR, floor_div
from tillhouse.operators.graphs import page_rank
from tillhouse.operators.neighbours import count_transitions
from tillhouse.sources.schemas import VISIT_KEY
from tillhouse.sources.scratch import materialize
from tillhouse.web.hits import HIT_TIME_COLUMN, select_distinct_hits, filter_valid_hits


def compute_page_transitions(clickstream: DataFrame) -> DataFrame:
    """Compute the count, share and mean dwell time of each page transition, including exits."""
    page_views_df = select_distinct_hits(
        clickstream.filter(F.col("pagename").isNotNull()), VISIT_KEY, "pagename"
    )
    transition_count = F.col("moves")
    return count_transitions(
        page_views_df,
        VISIT_KEY,
        HIT_TIME_COLUMN,
        "pagename",
        floor_div(HIT_TIME_COLUMN, SECONDS_PER_HOUR),
    ).select(
        F.col("state").alias("from_page"),
        F.col("next_state").alias("to_page"),
        transition_count,
        (
            transition_count / F.sum(transition_count).over(Window.partitionBy("state"))
        ).alias("move_share"),
        (F.col("seconds") / transition_count).alias("mean_seconds"),
    )


def compute_page_rank(clickstream: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank of each page in the page transition graph, excluding self-loops."""
    # No deduplication needed: duplicate rows only add self-loops, which are filtered out below.
    page_views_df = filter_valid_hits(clickstream, VISIT_KEY).filter(
        F.col("pagename").isNotNull()
    )
    transitions_df = materialize(
        count_transitions(
            page_views_df,
            VISIT_KEY,
            HIT_TIME_COLUMN,
            "pagename",
            floor_div(HIT_TIME_COLUMN, SECONDS_PER_HOUR),
        )
        .select("state", "next_state", "moves")
        .toDF("source", "target", "weight")
    )
    nodes_df = transitions_df.select(F.col("source").alias("node")).distinct()
    edges_df = transitions_df.filter(F.col("source") != F.col("target"))
    return page_rank(nodes_df, edges_df, damping).toDF("pagename", "importance")
