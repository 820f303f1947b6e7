"""Frequent itemset mining by level-wise pattern growth.

The pattern tree is stored as a table. Each row holds a frequent prefix, the suffix of later items
in the baskets that contain it, and the count of those baskets. Identical rows are combined before
each shuffle. Spark's built-in FP-growth would instead hold all baskets for an item in one task's
memory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize, short_lived


def frequent_itemsets(
    baskets_df: DataFrame, min_support_count: int, max_size: int | None = None
) -> DataFrame:
    """Return every itemset that occurs in at least ``min_support_count`` baskets.

    Input and output have the same two columns: ``items``, a sorted array of distinct items, and
    ``baskets``, its count. Only frequent itemsets are extended, so the subsets of a large basket
    are never fully enumerated.
    """
    prefixes_df = _init_empty_prefixes(baskets_df)
    support_count = F.sum("baskets").alias("baskets")
    level_dfs = []
    with short_lived(baskets_df.sparkSession) as checkpoint:
        while True:
            candidates_df = _extend_prefixes(prefixes_df)
            support_df = candidates_df.groupBy("items").agg(support_count)
            level_dfs.append(
                materialize(support_df.filter(F.col("baskets") >= min_support_count))
            )
            if len(level_dfs) == max_size or level_dfs[-1].isEmpty():
                return reduce(DataFrame.union, level_dfs)
            if len(level_dfs) == 1:
                candidates_df = _extend_prefixes(
                    _init_empty_prefixes(
                        _prune_infrequent_items(baskets_df, level_dfs[0])
                    )
                )
            extendable_df = candidates_df.filter(F.size("tail") > 0).join(
                level_dfs[-1], "items", "left_semi"
            )
            prefixes_df = checkpoint(
                extendable_df.groupBy("items", "tail").agg(support_count)
            )


def _init_empty_prefixes(baskets_df: DataFrame) -> DataFrame:
    return baskets_df.withColumns(
        {"tail": F.col("items"), "items": F.slice("items", 1, 0)}
    )


def _prune_infrequent_items(
    baskets_df: DataFrame, frequent_items_df: DataFrame
) -> DataFrame:
    """Remove infrequent items from each basket.

    They cannot be in a frequent itemset, but would still be paired with every other basket item.
    """
    basket_hashes = (F.xxhash64(F.lit(seed), "items") for seed in (1, 2))
    items = F.sort_array(F.collect_set("item"))
    basket_count = F.call_function("div", F.sum("baskets"), F.size(items))
    return (
        baskets_df.withColumn("basket", F.array(*basket_hashes))
        .select("basket", "baskets", F.explode("items").alias("item"))
        .join(
            frequent_items_df.select(F.col("items")[0].alias("item")),
            "item",
            "left_semi",
        )
        .groupBy("basket")
        .agg(items.alias("items"), basket_count.alias("baskets"))
    )


def _extend_prefixes(prefixes_df: DataFrame) -> DataFrame:
    """Extend each prefix by each item in its ``tail``, keeping the later items as the new tail."""
    return prefixes_df.select("*", F.posexplode("tail").alias("place", "item")).select(
        F.array_append("items", F.col("item")).alias("items"),
        F.slice("tail", F.col("place") + 2, F.size("tail")).alias("tail"),
        "baskets",
    )
