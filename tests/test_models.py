"""Tests for model accuracy on holdout data and for leakage of future data."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    day,
    run_duckdb,
    make_df,
    orders,
    sorted_rows,
)
from tests.tiny_shop import hit
from tillhouse.models import jobs, queries
from tillhouse.models.classifier import train_classifier, predict_probability
from tillhouse.models.conversion import build_visit_examples
from tillhouse.models.forecast import forecast_units
from tillhouse.models.return_risk import build_purchase_examples
from tillhouse.sales.sql import PURCHASE_SUMMARIES, UNITS_CTE
from tillhouse.sources.extracts import read_extract, read_extracts
from tillhouse.sources.schemas import CLICKSTREAM_V1
from tillhouse.web.sql import HITS, VISIT_KEY
from tillhouse.web.visits import detect_bot_days


def assert_prediction_quality(
    scores: pd.DataFrame, label_col: str, min_auc: float
) -> None:
    """Assert a minimum ROC AUC and a mean predicted probability close to the positive rate."""
    y_true = scores[label_col]
    y_prob = scores["probability"]
    n_pos, n_neg = y_true.sum(), (~y_true).sum()
    assert y_prob.between(0, 1).all()
    assert (y_prob.rank()[y_true].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    ) >= min_auc
    assert abs(y_prob.mean() - y_true.mean()) <= 0.04


def test_return_propensity_model_accuracy(spark, shop):
    scores_df = queries.return_propensity_model(spark, shop)
    labels_sql = f"""
        WITH {UNITS_CTE}
        SELECT p.email, p.product_id, p.utc_date AS purchase_date, count(r.email) > 0 AS returned
        FROM units p LEFT JOIN units r ON r.email = p.email AND r.product_id = p.product_id
            AND NOT r.bought AND r.utc_date - p.utc_date BETWEEN 0 AND 30
        WHERE p.bought AND p.email IS NOT NULL AND p.utc_date BETWEEN '2022-08-01' AND '2023-01-31'
        GROUP BY ALL
    """
    assert_matches_sql(scores_df.drop("probability"), shop, labels_sql)
    assert_prediction_quality(scores_df.toPandas(), "returned", 0.65)


def test_return_features_do_not_leak_future_rows_or_same_day_returns(
    spark, awkward_shop
):
    transactions_df, products_df = read_extracts(
        spark, awkward_shop, "transaction_log", "products"
    )
    cutoff = day("2022-08-01")
    utc_date = F.col("utc_date")
    is_known = (utc_date < cutoff) | (
        (utc_date == cutoff) & (F.col("transaction_type") == "purchase")
    )

    def build_features(*dfs):
        return (
            build_purchase_examples(*dfs)
            .filter(F.col("purchase_date") == cutoff)
            .drop("returned")
        )

    point_in_time_rows = sorted_rows(
        build_features(
            transactions_df.filter(is_known), products_df.filter(utc_date <= cutoff)
        )
    )
    assert point_in_time_rows
    assert_rows_equal(build_features(transactions_df, products_df), point_in_time_rows)


def test_conversion_model_is_accurate_and_saved_model_reproduces_scores(
    spark, lake, shop
):
    hits_df = read_extract(spark, shop, "clickstream")
    scores_df = jobs.predict_conversions(lake, hits_df, day("2023-02-01"))
    labels_sql = f"""
        WITH {HITS}
        SELECT {VISIT_KEY}, count(*) FILTER (event_name = 'purchase') > 0 AS converted
        FROM hits WHERE visit_start_time_gmt >= 1675209600 GROUP BY ALL
    """
    assert_matches_sql(scores_df.drop("probability"), shop, labels_sql)
    assert_prediction_quality(scores_df.toPandas(), "converted", 0.75)

    holdout_df = build_visit_examples(hits_df).filter(
        "visit_start_time_gmt >= 1675209600"
    )
    saved_model = PipelineModel.load(lake.model_path("conversion"))
    assert_rows_equal(
        predict_probability(saved_model, holdout_df, *scores_df.columns[:-1]),
        sorted_rows(scores_df),
    )


def test_visit_features_use_only_visit_start_and_prior_orders(spark):
    def make_hit(visit_start, hit_time, **overrides):
        return hit(
            hit_time,
            "2023-03-01",
            visit_start_time_gmt=visit_start,
            hit_time_gmt=hit_time,
            **overrides,
        )

    # The email address is synthetic test data.
    hits = [
        make_hit(10, 10, pagename="home"),
        make_hit(
            10, 11, pagename="cart", email="ann@mail.example", event_name="purchase"
        ),
        make_hit(50, 50, pagename=" Detail/product0"),
    ]
    examples_df = build_visit_examples(make_df(spark, CLICKSTREAM_V1, hits))
    assert_rows_equal(
        examples_df.select("converted", "landing", "signed_in", "bought_before"),
        [(True, "home", False, False), (False, "detail", False, True)],
    )


def test_repeat_purchase_model_is_accurate_without_leakage(spark, lake, shop):
    scores_df = queries.repeat_purchase_model(spark, shop)
    labels_sql = """
        SELECT email, bool_or(utc_date BETWEEN '2022-12-01' AND '2023-02-28') AS bought_again
        FROM transaction_log WHERE transaction_type = 'purchase' AND email IS NOT NULL
        GROUP BY email HAVING min(utc_date) < '2022-12-01'
    """
    assert_matches_sql(scores_df.drop("probability"), shop, labels_sql)
    assert_prediction_quality(scores_df.toPandas(), "bought_again", 0.82)

    history_df = read_extract(spark, shop, "transaction_log").filter(
        "utc_date < '2022-12-01'"
    )
    point_in_time_df = jobs.predict_repeat_purchases(
        lake, history_df, day("2022-12-01")
    )
    assert_rows_equal(
        point_in_time_df.drop("bought_again"),
        sorted_rows(scores_df.drop("bought_again")),
        1e-6,
    )


def test_classifier_handles_single_class_training_data_and_unseen_categories(spark):
    model = train_classifier(
        make_df(spark, "kind string, won boolean", [("a", False)] * 9), "won", ["kind"]
    )
    test_df = make_df(spark, "kind string", [("a",), ("b",), (None,)])
    probabilities = sorted_rows(predict_probability(model, test_df))
    assert len(probabilities) == 3 and all(
        0 < probability < 1 for (probability,) in probabilities
    )


def test_forecast_beats_naive_baseline_without_leakage(spark, shop):
    forecast_df = queries.monthly_sales_forecast(spark, shop)
    units_sql = f"""
        WITH {UNITS_CTE} SELECT product_id, month_start, count(*) FROM units WHERE bought GROUP BY ALL
    """
    units = Counter(
        {
            (product, month): count
            for product, month, count in sorted_rows(run_duckdb(shop, units_sql))
        }
    )
    months = [day("2022-12-01"), day("2023-01-01"), day("2023-02-01")]
    known_products = {product for product, month in units if month < months[0]}
    actuals = [
        (product, month, units[product, month])
        for product in known_products
        for month in months
    ]
    assert_rows_equal(forecast_df.drop("forecast_units"), actuals)

    forecast_error = sum(
        abs(actual - predicted) for _, _, actual, predicted in sorted_rows(forecast_df)
    )
    last_train_month = day("2022-11-01")
    naive_error = sum(
        abs(actual - units[product, last_train_month]) for product, _, actual in actuals
    )
    assert forecast_error < 0.9 * min(
        naive_error, sum(actual for _, _, actual in actuals)
    )

    history_df = read_extract(spark, shop, "transaction_log").filter(
        F.col("utc_date") < months[0]
    )
    point_in_time_df = forecast_units(history_df, months[0])
    assert_rows_equal(
        point_in_time_df.drop("actual_units"),
        sorted_rows(forecast_df.drop("actual_units")),
    )


def test_forecast_captures_seasonality(spark):
    history = [
        (
            "a",
            "purchase",
            ["product0"] * (6 if month == 12 else 2),
            f"{year}-{month:02}-15",
        )
        for year in (2020, 2021, 2022)
        for month in range(1, 13)
    ][11:-1]
    forecast_df = forecast_units(orders(spark, history), day("2022-12-01"))
    monthly_df = forecast_df.select(F.month("month_start"), "forecast_units")
    assert_rows_equal(monthly_df, [(12, 6.0), (1, 2.0), (2, 2.0)])


def purchases(data_dir: str, date_predicate: str) -> dict[str, Counter]:
    query = f"""
        SELECT email, unnest(list_distinct(items)) FROM transaction_log
        WHERE transaction_type = 'purchase' AND email IS NOT NULL AND utc_date {date_predicate}
    """
    by_customer = defaultdict(Counter)
    for email, product in sorted_rows(run_duckdb(data_dir, query)):
        by_customer[email][product] += 1
    return by_customer


@pytest.mark.parametrize("extracts", ["awkward_shop", "small_shop"])
def test_recommendations_match_brute_force_scoring(spark, request, extracts):
    data_dir = request.getfixturevalue(extracts)
    history = purchases(data_dir, "< '2022-09-01'")
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    top_product = {
        email: max(
            purchased,
            key=lambda product: (purchased[product], buyer_counts[product], product),
        )
        for email, purchased in history.items()
    }
    expected = []
    for email, purchased in history.items():
        peers = [
            history[other]
            for other in history
            if top_product[other] == top_product[email]
        ]
        smoothed_counts = {
            product: sum(product in peer for peer in peers) + 50 * count / len(history)
            for product, count in buyer_counts.items()
            if product not in purchased
        }
        top_k = sorted(
            smoothed_counts, key=lambda product: (-smoothed_counts[product], product)
        )[:5]
        expected += [
            (email, rank, product, smoothed_counts[product] / (len(peers) + 50))
            for rank, product in enumerate(top_k, 1)
        ]
    assert_rows_equal(queries.product_recommendations(spark, data_dir), expected)


def test_recommendations_beat_popularity_baseline(spark, shop):
    history = purchases(shop, "< '2022-09-01'")
    holdout = purchases(shop, ">= '2022-09-01'")
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    best_sellers = [product for product, _ in buyer_counts.most_common()]
    baseline_hits = sum(
        any(
            product in holdout[email]
            for product in [p for p in best_sellers if p not in purchased][:5]
        )
        for email, purchased in history.items()
    )
    recommendations = sorted_rows(queries.product_recommendations(spark, shop))
    assert (
        len(
            {
                email
                for email, _, product, _ in recommendations
                if product in holdout[email]
            }
        )
        > baseline_hits
    )


def test_segments_have_low_within_cluster_variance(spark, lake, shop):
    segments_df = jobs.segment_customers(
        lake, read_extract(spark, shop, "transaction_log")
    )
    assert_matches_sql(segments_df.drop("segment"), shop, PURCHASE_SUMMARIES)

    customers = segments_df.toPandas()
    features = np.log1p(customers[["recency_days", "purchase_count", "spend_usd"]])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers["segment"]).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(customers)), customers["segment"]
    ]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert assigned_sq_distances.sum() <= 0.33 * (features.to_numpy() ** 2).sum()
    assert (
        len(PipelineModel.load(lake.model_path("segments")).stages[-1].clusterCenters())
        == 5
    )


def test_single_customer_yields_one_segment(spark, lake):
    orders_df = orders(spark, [("a", "purchase", ["product0"], "2023-01-01")])
    assert_rows_equal(jobs.segment_customers(lake, orders_df), [("a", 0, 1, 0.0, 0)])


def test_detects_bots_below_rate_thresholds(spark, lake, shop):
    # Simulate a monitoring bot that loads one page every ten minutes for 24 hours.
    monitor_hits = [
        hit(
            hit_id,
            "2023-03-01",
            visid_high=-1,
            hit_time_gmt=1_677_628_800 + 600 * hit_id,
        )
        for hit_id in range(144)
    ]
    hits_df = read_extract(spark, shop, "clickstream").union(
        make_df(spark, CLICKSTREAM_V1, monitor_hits)
    )
    rate_based_bots = {row[:2] for row in sorted_rows(detect_bot_days(hits_df))}
    assert rate_based_bots and (-1, 1) not in rate_based_bots

    visitors_df = jobs.detect_robots(lake, hits_df)
    flagged_visitors = {
        row[:2] for row in sorted_rows(visitors_df.filter("is_automated"))
    }
    assert flagged_visitors >= {*rate_based_bots, (-1, 1)}
    assert len(flagged_visitors) < visitors_df.count() / 100
