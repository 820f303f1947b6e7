"""Test the generic operators against brute-force results on random data with many ties and nulls."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, day, make_df
from tillhouse.functions.dates import floor_div
from tillhouse.operators.asof import as_of_join
from tillhouse.operators.cube import distinct_cube
from tillhouse.operators.dedupe import distinct_rows, find_new_rows
from tillhouse.operators.graphs import (
    connected_components,
    compute_hitting_probabilities,
    page_rank,
)
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.operators.joins import join_within_days
from tillhouse.operators.near_text import join_within_one_edit
from tillhouse.operators.neighbours import count_transitions, with_next_value
from tillhouse.operators.ranking import with_quantile_scores
from tillhouse.operators.sequences import compute_peak_rate, steps_reached
from tillhouse.operators.sessions import assign_session_numbers


@pytest.fixture
def random() -> Random:
    return Random(7)


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return groups


def test_distinct_rows_preserves_rows_that_collide_under_naive_hashing(spark):
    rows = [
        (1, "x", None, None),
        (1, None, "x", None),
        (1, "", "x", None),
        (1, "x", "", None),
        (1, None, None, []),
        (1, None, None, [None]),
        (1, None, None, ["x", None]),
        (1, None, None, [None, "x"]),
    ]
    df = make_df(spark, "id int, a string, b string, list array<string>", rows * 2)
    assert_rows_equal(distinct_rows(df, "id"), [(1,)] * len(rows))


def test_find_new_rows_uses_null_safe_and_nan_safe_equality(spark):
    existing_df = make_df(spark, "value double", [(None,), (float("nan"),), (1.0,)])
    incoming_df = make_df(
        spark, "value double", [(None,), (float("nan"),), (2.0,), (2.0,)]
    )
    assert_rows_equal(find_new_rows(incoming_df, existing_df), [(2.0,)])


@pytest.mark.parametrize("tolerance", [None, 0, 1, 7])
def test_as_of_join_matches_latest_record_even_if_value_is_null(
    spark, random, tolerance
):
    def generate_rows():
        return {
            (random.choice(["a", "b", None]), random.randrange(-40, 40))
            for _ in range(60)
        }

    left_rows = generate_rows()
    right_rows = [
        (key, time, random.choice([None, time])) for key, time in generate_rows()
    ]

    def get_latest_value(key, time):
        max_lag = 100 if tolerance is None else tolerance
        matches = [
            (t, v)
            for k, t, v in right_rows
            if key and k == key and 0 <= time - t <= max_lag
        ]
        return max(matches)[1] if matches else None

    joined_df = as_of_join(
        make_df(spark, "key string, time long", left_rows),
        make_df(spark, "key string, time long, value long", right_rows),
        *(["key"], "time", tolerance),
    )
    assert_rows_equal(
        joined_df, [(key, time, get_latest_value(key, time)) for key, time in left_rows]
    )


@pytest.mark.parametrize("offsets", [(0, 0), (0, 7), (-1, 3), (-9, -2)])
def test_date_range_join_returns_each_matching_pair_once(spark, random, offsets):
    def generate_rows():
        dates = [
            day("1970-01-01") + timedelta(days=random.randrange(-20, 20))
            for _ in range(40)
        ]
        return [(random.choice("ab"), date) for date in dates]

    left_rows = generate_rows()
    right_rows = generate_rows()
    joined_df = join_within_days(
        make_df(spark, "key string, here date", left_rows),
        make_df(spark, "key string, there date", right_rows),
        *(["key"], "here", "there", offsets, "inner"),
    )
    expected = [
        (left_key, left_date, right_date)
        for (left_key, left_date), (right_key, right_date) in product(
            left_rows, right_rows
        )
        if left_key == right_key
        and offsets[0] <= (right_date - left_date).days <= offsets[1]
    ]
    assert_rows_equal(joined_df, expected)


@pytest.mark.parametrize("backwards", [False, True])
def test_with_next_value_crosses_bucket_boundaries(spark, random, backwards):
    rows = {
        (random.choice(["a", "b", None]), random.randrange(300)) for _ in range(200)
    }
    order_by = [F.desc("time") if backwards else "time"]
    df = make_df(spark, "key string, time long", rows)
    expected = [
        (key, time, next_time)
        for key, times in group_by_key(rows).items()
        for (time,), (next_time,) in pairwise(
            [*sorted(times, reverse=backwards), (None,)]
        )
    ]
    result_df = with_next_value(
        df, "next", F.col("time"), ["key"], order_by, floor_div("time", 10)
    )
    assert_rows_equal(result_df, expected)


def test_count_transitions_includes_simultaneous_events(spark, random):
    rows = [
        (random.randrange(5), random.randrange(30), random.choice("xyz"))
        for _ in range(300)
    ]
    counts, total_seconds = Counter(), Counter()
    for events in group_by_key(rows).values():
        for (time, state), (next_time, next_state) in pairwise(
            [*sorted(events), (0, None)]
        ):
            counts[state, next_state] += 1
            total_seconds[state, next_state] += next_time - time
    df = make_df(spark, "key int, time long, page string", rows)
    assert_rows_equal(
        count_transitions(df, ["key"], "time", "page", floor_div("time", 4)),
        [
            (*pair, count, pair[1] and float(total_seconds[pair]))
            for pair, count in counts.items()
        ],
    )


def test_sessionization_measures_gap_from_running_max_end_time(spark):
    spans = [
        (0, 100, 1),
        (10, 20, 1),
        (105, 105, 1),
        (111, 112, 2),
        (111, 111, 2),
        (200, 200, 3),
    ]
    df = make_df(
        spark, "key int, start long, end long", [(1, *span[:2]) for span in spans]
    )
    assert_rows_equal(
        assign_session_numbers(df, ["key"], "start", "end", 5).drop("key"), spans
    )


def test_funnel_steps_are_matched_across_hour_boundaries(spark, random):
    steps = ["a", "b", "c", "d", "e"]
    rows = [
        (
            random.randrange(40),
            random.randrange(-6, 6) * 1200,
            random.choice([*steps, "z", None]),
        )
        for _ in range(900)
    ]

    def count_completed_steps(events):
        last_step_time = float("-inf")
        for completed, step in enumerate(steps):
            times = [
                time
                for time, event in events
                if event == step and time >= last_step_time
            ]
            if not times:
                return completed
            last_step_time = min(times)
        return len(steps)

    expected = [
        (key, count_completed_steps(events))
        for key, events in group_by_key(rows).items()
    ]
    assert len({completed for _, completed in expected}) >= 5
    df = make_df(spark, "key int, time long, event string", rows)
    assert_rows_equal(steps_reached(df, ["key"], "time", "event", steps), expected)


def test_peak_rate_window_crosses_hour_boundaries(spark, random):
    rows = [
        (random.randrange(20), random.choice([0, 3600]) + random.randrange(-70, 70))
        for _ in range(600)
    ]
    expected = [
        (
            key,
            len(times),
            max(sum(0 <= t - start < 60 for (t,) in times) for (start,) in times),
        )
        for key, times in group_by_key(rows).items()
    ]
    assert_rows_equal(
        compute_peak_rate(
            make_df(spark, "key int, time long", rows), ["key"], "time", 60
        ),
        expected,
    )


def test_distinct_cube_counts_single_cell_and_multi_cell_ids(spark, random):
    rows = [
        (
            random.choice(["x", None]),
            random.randrange(3),
            random.choice([None, 0, row_id, row_id]),
        )
        for row_id in range(100)
    ]
    df = make_df(spark, "a string, b int, id int", rows)
    builtin_cube_df = df.cube("a", "b").agg(
        F.grouping_id().alias("code"), F.count_distinct("id").alias("n")
    )
    expected = builtin_cube_df.select("code", "a", "b", "n").collect()
    assert_rows_equal(
        distinct_cube(df, ["a", "b"], {"n": F.col("id")}), map(tuple, expected)
    )


def test_quantile_scores_use_count_of_strictly_smaller_values(spark, random):
    values = [
        random.choice([0, -3, 1e6 + random.random(), random.gauss(0, 50)])
        for _ in range(203)
    ]
    df = make_df(spark, "value double", [(float(value),) for value in values])
    expected = [
        (float(v), 1 + 7 * sum(other < v for other in values) // 203) for v in values
    ]
    assert_rows_equal(
        with_quantile_scores(df, {"score": F.col("value")}, 7), expected, 1e-5
    )


def test_fuzzy_join_finds_all_pairs_within_edit_distance_one(spark):
    texts = [
        "".join(chars) for size in range(1, 5) for chars in product("aé😀", repeat=size)
    ]

    def levenshtein(left, right):
        costs = list(range(len(right) + 1))
        for i, left_char in enumerate(left, 1):
            prev_costs, costs = costs, [i]
            for j, right_char in enumerate(right):
                substitution_cost = prev_costs[j] + (left_char != right_char)
                costs.append(
                    min(substitution_cost, prev_costs[j + 1] + 1, costs[-1] + 1)
                )
        return costs[-1]

    df = make_df(spark, "text string", [(text,) for text in texts])
    pairs_df = join_within_one_edit(
        df.toDF("typed"), df.toDF("known"), "typed", "known"
    )
    distances = [
        (left, right, levenshtein(left, right))
        for left, right in product(texts, repeat=2)
    ]
    assert_rows_equal(pairs_df, [pair for pair in distances if pair[2] <= 1])


@pytest.mark.parametrize("max_size", [2, None])
def test_frequent_itemsets_match_brute_force_counts(spark, random, max_size):
    sizes = [random.choice([1, 2, 4, 6]) for _ in range(40)]
    baskets = [
        (sorted(random.sample(range(9), size)), random.choice([1, 3])) for size in sizes
    ]
    support_counts = Counter()
    for items, weight in [*baskets, (range(9), 1)]:
        for size in range(1, (max_size or len(items)) + 1):
            support_counts.update(dict.fromkeys(combinations(items, size), weight))
    expected = [
        (list(items), count) for items, count in support_counts.items() if count >= 9
    ]

    # This basket is too large to enumerate all of its subsets.
    bulk_order = (list(range(300)), 1)
    df = make_df(spark, "items array<int>, baskets long", [*baskets, bulk_order])
    assert_rows_equal(frequent_itemsets(df, 9, max_size), expected)
    assert max(len(items) for items, _ in expected) >= (max_size or 3)


def test_connected_components_handles_long_path_and_star_graphs(spark, random):
    path_nodes = random.sample(range(200), 200)
    star_edges = [(2000, leaf) for leaf in range(1000, 1100)]
    edges_df = make_df(
        spark,
        "a int, b int",
        [*pairwise(path_nodes), *star_edges, *star_edges, (5000, 5000)],
    )
    expected = [(node, 0) for node in range(1, 200)]
    expected += [(node, 1000) for node in (*range(1001, 1100), 2000)]
    assert_rows_equal(connected_components(edges_df), expected)


def test_page_rank_handles_cycles_dangling_nodes_and_isolated_nodes(spark):
    edges = [(0, 1, 3), (1, 0, 1), (2, 0, 1), (2, 3, 4)]
    transition_matrix = np.full((5, 5), 1 / 5)
    transition_matrix[:3] = 0
    for source, target, weight in edges:
        transition_matrix[source, target] = weight
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(5) - 0.5 * transition_matrix.T, np.full(5, 0.5 / 5)
    )

    nodes_df = make_df(spark, "node int", [(node,) for node in range(5)])
    ranks_df = page_rank(
        nodes_df, make_df(spark, "source int, target int, weight long", edges), 0.5
    )
    assert_rows_equal(ranks_df, enumerate(expected.tolist()), 1e-8)


def assert_markov_arrivals(
    spark,
    transition_matrix: np.ndarray,
    goal_probs: np.ndarray,
    mass: float,
    tolerance: float,
):
    transitions = [
        (int(a), int(b), transition_matrix[a, b])
        for a, b in zip(*np.nonzero(transition_matrix))
    ]
    transitions += [
        (state, None, prob) for state, prob in enumerate(goal_probs) if prob
    ]
    result_df = compute_hitting_probabilities(
        make_df(
            spark,
            "origin int, mass double",
            [(state, mass) for state in range(len(goal_probs))],
        ),
        make_df(spark, "state int, next_state int, chance double", transitions),
        tolerance,
    )
    visits = np.linalg.inv(np.eye(len(goal_probs)) - transition_matrix)
    assert_rows_equal(
        result_df,
        enumerate((mass * visits @ goal_probs / visits.diagonal()).tolist()),
        tolerance,
    )


def test_hitting_probabilities_converge_on_cycle_with_low_exit_probability(spark):
    transition_matrix = np.array(
        [[0, 1, 0, 0], [0.999, 0, 0.0005, 0], [0, 0, 0.5, 0], [0.5, 0, 0, 0]]
    )
    assert_markov_arrivals(
        spark, transition_matrix, np.array([0, 0.0002, 0.1, 0]), 1.0, 1e-8
    )


def test_hitting_probabilities_meet_tolerance_on_large_sparse_chain(spark):
    num_states, rng = 2000, np.random.default_rng(0)
    transition_matrix = np.zeros((num_states, num_states))
    for _ in range(2):
        transition_matrix[np.arange(num_states), rng.permutation(num_states)] += 0.35
    assert_markov_arrivals(
        spark, transition_matrix, rng.uniform(0, 0.3, num_states), 8 / num_states, 5e-4
    )
