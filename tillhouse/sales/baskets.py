"""Market basket analysis. A basket is the set of products in one purchase."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import total
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.sales.units import is_purchase, deduplicate_transactions
from tillhouse.sources.scratch import materialize


def count_baskets(transactions: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct non-empty basket in the deduplicated purchases."""
    return (
        deduplicate_transactions(transactions.filter(is_purchase()))
        .groupBy(
            F.sort_array(F.array_compact(F.array_distinct("items"))).alias("items")
        )
        .agg(F.count("*").alias("baskets"))
        .filter(F.size("items") > 0)
    )


def compute_pair_affinity(transactions: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Compute confidence and lift for product pairs found in at least ``min_baskets`` baskets."""
    baskets = materialize(count_baskets(transactions))
    itemsets = frequent_itemsets(baskets, min_baskets, max_size=2)
    first_item = F.get("items", 0)
    second_item = F.get("items", 1)
    product_counts = itemsets.filter(second_item.isNull()).select(first_item, "baskets")
    pair_counts = itemsets.filter(second_item.isNotNull()).select(
        first_item, second_item, "baskets"
    )
    confidence = F.col("pair_baskets") / F.col("baskets_a")
    lift = confidence * baskets.agg(F.sum("baskets")).scalar() / F.col("baskets_b")
    return (
        pair_counts.toDF("product_a", "product_b", "pair_baskets")
        .join(product_counts.toDF("product_a", "baskets_a"), "product_a")
        .join(product_counts.toDF("product_b", "baskets_b"), "product_b")
        .select("product_a", "product_b", "pair_baskets", "baskets_a", "baskets_b")
        .withColumns({"confidence": confidence, "lift": lift})
    )


def find_frequent_product_sets(
    transactions: DataFrame, min_baskets: int = 10, support_divisor: int = 5000
) -> DataFrame:
    """Find itemsets in at least ``min_baskets`` baskets with support >= ``1 / support_divisor``."""
    baskets = materialize(count_baskets(transactions))
    (basket_count,) = baskets.agg(total("baskets")).first()
    return frequent_itemsets(
        baskets, max(min_baskets, ceil(basket_count / support_divisor))
    ).select(
        F.array_join("items", ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        "baskets",
        F.try_divide("baskets", F.lit(basket_count)).alias("support"),
    )
