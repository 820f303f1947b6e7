"""Recommend products based on the purchases of customers with the same favourite product.

A product's score is the fraction of those peers who bought it, smoothed towards its overall
purchase rate when there are few peers. Unlike counting all co-purchased pairs or scoring every
product for every customer, the cost is linear in the number of purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.sales.customers import filter_customer_purchases
from tillhouse.sources.scratch import materialize

# Weight of the prior (the overall purchase rate), as an equivalent number of peers.
_PRIOR_CUSTOMERS = 50


def recommend(transactions: DataFrame, top_k: int = 5) -> DataFrame:
    """Return each customer's ``top_k`` highest-scoring products, excluding those already bought.

    These always fall within the first ``top_k + products_owned`` positions of either the ranking
    for the customer's favourite or the overall ranking. Only those positions are looked up, and the
    result is still exact.
    """
    customer_products = materialize(
        filter_customer_purchases(transactions)
        .select(
            "email",
            F.explode(F.array_compact(F.array_distinct("items"))).alias("product_id"),
        )
        .groupBy("email", "product_id")
        .agg(F.count("*").alias("orders"))
    )
    popularity = customer_products.groupBy("product_id").agg(
        F.count("*").alias("buyers")
    )
    favourite = F.max(F.struct("orders", "buyers", "product_id"))["product_id"]
    customers = materialize(
        lookup(customer_products, popularity, "product_id")
        .groupBy("email")
        .agg(
            favourite.alias("favourite"),
            F.count("*").cast("int").alias("products_owned"),
        )
    )

    peer_counts = customers.groupBy("favourite").agg(F.count("*").alias("peers"))
    candidate_ranks = F.sequence(F.lit(1), F.col("products_owned") + top_k)
    candidate_keys = (
        lookup(customers, peer_counts, "favourite")
        .withColumn("wanted_ranking", F.explode(F.array("favourite", F.lit(None))))
        .withColumn("wanted_place", F.explode(candidate_ranks))
    )
    join_condition = F.col("wanted_ranking").eqNullSafe(F.col("ranking")) & (
        F.col("wanted_place") == F.col("place")
    )
    score_window = Window.partitionBy("email").orderBy(F.desc("score"), "product_id")
    return (
        lookup(
            candidate_keys,
            _rank_products(customer_products, customers, popularity),
            join_condition,
        )
        .filter(F.col("product_id").isNotNull())
        .groupBy("email", "product_id")
        .agg(F.max(F.col("votes") / (F.col("peers") + _PRIOR_CUSTOMERS)).alias("score"))
        .join(customer_products, ["email", "product_id"], "left_anti")
        .withColumn("recommendation_rank", F.row_number().over(score_window))
        .filter(F.col("recommendation_rank") <= top_k)
        .select("email", "recommendation_rank", "product_id", "score")
    )


def _rank_products(
    customer_products: DataFrame, customers: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Rank products by ``votes`` for each favourite. The null ``ranking`` uses only the prior."""
    prior = _PRIOR_CUSTOMERS * F.col("buyers") / customers.agg(F.count("*")).scalar()
    rank_window = Window.partitionBy("ranking").orderBy(F.desc("votes"), "product_id")
    return (
        customer_products.join(customers, "email")
        .groupBy(F.col("favourite").alias("ranking"), "product_id")
        .count()
        .union(popularity.select(F.lit(None), "product_id", F.lit(0)))
        .join(popularity, "product_id")
        .select("ranking", "product_id", (F.col("count") + prior).alias("votes"))
        .withColumn("place", F.row_number().over(rank_window))
    )
