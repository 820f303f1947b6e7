"""Test the Chosen Path similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random
from unittest.mock import Mock

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
    split_words,
)
from tests.support import assert_rows_equal, make_df
from tillhouse.llm import near_duplicates
from tillhouse.llm.near_duplicates import (
    LshForest,
    SearchConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tillhouse.llm.shingles import Similarity
from tillhouse.llm.templates import comparison_groups
from tillhouse.sources.scratch import materialize


def brute_force_groups(texts: list[str | None], shingle_size: int) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = split_words(text and text.encode().lower().decode())
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    roots = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and roots[i] != roots[j]
            and 100 * len(left & right) >= 80 * len(left | right)
        ):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(roots)
    ]


def corpus() -> list[str | None]:
    """Build texts with a large noisy cluster, an edit chain, a shared passage and borderline pairs."""
    rng = Random(4)
    hot_doc = random_words(rng, 80)
    passage = random_words(rng, 50)
    chain = [random_words(rng, 80)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        *chain,
        *[hot_doc] * 30,
        *(apply_random_edits(rng, hot_doc, rng.randint(1, 8)) for _ in range(70)),
    ]
    texts += [passage + random_words(rng, rng.randint(5, 25)) for _ in range(30)]
    at_threshold = random_words(rng, 11)
    below_threshold = random_words(rng, 101)
    long_doc = random_words(rng, 20_000)
    texts += [
        at_threshold,
        at_threshold[:9],
        below_threshold,
        below_threshold[:80],
        long_doc,
        apply_random_edits(rng, long_doc, 50),
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "É",
        "é",
        "a\tB  c",
        "A b\nC",
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "width, search",
    [(5, SearchConfig()), (2, SearchConfig(leaf_size=3, depth=1))],
    ids=["leaves", "crowded"],
)
def test_groups_match_brute_force(spark, monkeypatch, width, search):
    monkeypatch.setattr(near_duplicates, "_BLOCK_WEIGHT", 12_000)
    docs = documents(spark, enumerate(corpus()), "node", "kept", "digest")
    assert_rows_equal(
        near_duplicate_groups(docs, Similarity(width), search),
        brute_force_groups(corpus(), width),
    )


def test_templated_pages_match_brute_force(spark, monkeypatch):
    rng = Random(6)
    template = random_words(rng, 204)
    pages = [template + random_words(rng, rng.randint(22, 60)) for _ in range(120)]
    pages += [apply_random_edits(rng, page, 2) for page in pages[:20]]
    texts = [*map(" ".join, pages), *EDGE_CASE_TEXTS]
    comparison_groups_spy = Mock(wraps=comparison_groups)
    monkeypatch.setattr(near_duplicates, "comparison_groups", comparison_groups_spy)

    search = SearchConfig(leaf_size=2, depth=2)
    groups_df = near_duplicate_groups(
        documents(spark, enumerate(texts), "group"), search=search
    )
    assert_rows_equal(groups_df, brute_force_groups(texts, 5))
    comparison_groups_spy.assert_called_once()


def test_comparison_groups_prune_only_pairs_below_threshold(spark):
    def make_page(doc_id: int, group: int, num_unique_words: int) -> tuple:
        words = [
            *(f"t{n}" for n in range(40)),
            *(f"own{group}.{n}" for n in range(num_unique_words)),
        ]
        return doc_id, group, " ".join(words)

    # With 40 shared words, two pages match if they have at most 10 non-shared words in total.
    similar = [make_page(1, 1, 5), make_page(2, 2, 5)]
    dissimilar = [make_page(3, 3, 6), make_page(4, 4, 10)]
    mixed = [
        make_page(6, 6, 0),
        make_page(7, 6, 9),
        make_page(8, 8, 9),
        make_page(8, 8, 1),
    ]
    rows = [*similar, *dissimilar, make_page(5, 5, 11), *mixed, (9, 9, None)]
    docs = make_df(spark, "doc_id long, group long, text string", rows)
    groups_df = comparison_groups(docs, Similarity(1), materialize)
    assert_rows_equal(
        groups_df, [(1, 1), (2, 2), (3, 3), (4, 3), (6, 6), (7, 6), (8, 8)]
    )
    assert comparison_groups(docs.limit(0), Similarity(1), materialize).isEmpty()


def test_keeps_null_ids_and_treats_duplicate_ids_as_one_document(spark):
    rows = [
        (None, "a b"),
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "c"),
        (3, "a b"),
        (3, "c"),
    ]
    docs = documents(spark, rows, "kept", "component_id")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), rows[:4])


def test_empty_input_produces_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_higher_recall_requires_more_trees_at_any_threshold():
    for threshold in (0.2, 0.8, 1.0):
        low_recall_trees, high_recall_trees = (
            LshForest(threshold, SearchConfig(recall)).trees for recall in (0.9, 0.999)
        )
        assert 1 < low_recall_trees < high_recall_trees < 99
    with pytest.raises(ValueError):
        Similarity(threshold=0)
