"""Summarize a fetch's quality findings as one pass/fail result per check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maps each profile check that counts defects to the check name it is aggregated under.
_DEFECT_CHECKS = {
    "nulls": "null_values",
    "missing": "missing_values",
    "duplicate_rows": "duplicate_rows",
    "duplicate_keys": "duplicate_keys",
    "negative": "negative_values",
}


def verdicts(
    schema_drift: DataFrame, profile: DataFrame, reconciliation: DataFrame | None
) -> DataFrame:
    """Summarize schema drift, profile and reconciliation as ``(check_name, findings, passed)``."""
    changed_count = F.count_if(F.col("status") != "unchanged")
    counts = (
        profile.filter(F.col("check_name").isin(*_DEFECT_CHECKS))
        .replace(_DEFECT_CHECKS, subset=["check_name"])
        .groupBy("check_name")
        .agg(F.sum("amount").alias("findings"))
        .union(schema_drift.agg(F.lit("schema"), changed_count))
    )
    if reconciliation is not None:
        counts = counts.union(_count_unreconciled_days(reconciliation))
    return counts.withColumn("passed", F.col("findings") == 0)


def _count_unreconciled_days(reconciliation: DataFrame) -> DataFrame:
    is_mismatch = F.col("difference") != 0
    metric = F.col("metric")
    unchecked_day = F.when(F.col("expected").isNull(), F.col("utc_date"))
    return reconciliation.agg(
        F.count_if(is_mismatch & (metric == "visitors")).alias("visitor_days"),
        F.count_if(is_mismatch & (metric == "hits")).alias("hit_days"),
        F.count_distinct(unchecked_day).alias("unchecked_days"),
    ).unpivot([], None, "check_name", "findings")
