"""Predict whether a visit will end in a purchase, using only what is known at its start."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.models.classifier import train_classifier
from tillhouse.operators.joins import lookup
from tillhouse.sources.schemas import VISIT_KEY, VISITOR_KEY
from tillhouse.web.hits import (
    HIT_TIME_COLUMN,
    filled,
    is_confirmation,
    filter_valid_hits,
)

FEATURES = ("channel", "landing", "system", "signed_in", "first_visit", "bought_before")


def build_visit_examples(clickstream: DataFrame) -> DataFrame:
    """Build one example per visit, labelled with ``converted``.

    Features come from one of the visit's earliest hits and from the visitor's prior orders.
    """

    def normalise(col_name: str) -> Column:
        return F.lower(F.trim(col_name))

    signed_in = filled("email").isNotNull().alias("signed_in")
    hit_struct = F.struct(
        HIT_TIME_COLUMN, "campaign", "pagename", "os", "visit_num", signed_in
    )
    hits = filter_valid_hits(clickstream, VISIT_KEY)
    visits = hits.groupBy(*VISIT_KEY).agg(
        F.min(hit_struct).alias("opening"),
        (F.count_if(is_confirmation()) > 0).alias("converted"),
    )
    first_orders = (
        hits.filter(is_confirmation())
        .groupBy(*VISITOR_KEY)
        .agg(F.min(HIT_TIME_COLUMN).alias("first_order"))
    )
    derived_features = {
        "channel": F.substring_index(normalise("campaign"), "_", 1),
        "landing": F.substring_index(normalise("pagename"), "/", 1),
        "system": normalise("os"),
        "first_visit": F.col("visit_num") == 1,
        "bought_before": F.coalesce(
            F.col("first_order") < F.col(HIT_TIME_COLUMN), F.lit(False)
        ),
    }
    return (
        lookup(
            visits.select(*VISIT_KEY, "converted", "opening.*"),
            first_orders,
            list(VISITOR_KEY),
        )
        .withColumns(derived_features)
        .select(*VISIT_KEY, "converted", *FEATURES)
    )


def train_conversion_model(clickstream: DataFrame, cutoff: int) -> PipelineModel:
    """Train on visits that started before ``cutoff``, given in epoch seconds."""
    training_hits = clickstream.filter(F.col("visit_start_time_gmt") < cutoff)
    return train_classifier(build_visit_examples(training_hits), "converted", FEATURES)
