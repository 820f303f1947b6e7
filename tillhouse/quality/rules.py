"""Row-level validation rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maps each rule name to a SQL predicate that is true when a row violates the rule.
TRANSACTION_RULES = {
    "no_order_id": "order_id IS NULL OR order_id = ''",
    "bad_type": "transaction_type IS NULL OR transaction_type NOT IN ('purchase', 'return')",
    "bad_items": "items IS NULL OR size(items) = 0 OR exists(items, item -> item IS NULL)",
    "bad_quantity": "items IS NOT NULL AND total_item_quantity IS DISTINCT FROM size(items)",
    "bad_amount": (
        "total_purchase_usd IS NULL OR isnan(total_purchase_usd)"
        " OR total_purchase_usd < 0 OR total_purchase_usd = double('inf')"
    ),
}


def split_valid_invalid(
    df: DataFrame, rules: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Split into valid and invalid rows, listing violated rules in comma-separated ``reasons``.

    A condition that evaluates to null is not a violation.
    """
    if not all(name and "," not in name for name in rules):
        raise ValueError("A rule's name must not be empty or hold a comma")
    violations = (F.when(F.expr(condition), name) for name, condition in rules.items())
    checked_df = df.withColumn("reasons", F.concat_ws(",", *violations))
    is_valid = F.col("reasons") == ""
    return checked_df.filter(is_valid).drop("reasons"), checked_df.filter(~is_valid)


def count_rule_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Count the rows violating each rule in a single pass, including rules with no violations."""
    counts = (F.count_if(F.expr(condition)) for condition in rules.values())
    counts_by_rule = F.map_from_arrays(
        F.lit(list(rules)).cast("array<string>"), F.array(*counts).cast("array<bigint>")
    )
    counts_df = df.agg(counts_by_rule.alias("by_rule"))
    return counts_df.select(F.explode("by_rule").alias("rule", "row_count"))
