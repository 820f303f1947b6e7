"""Tests for repeated passage removal against a brute-force reference that indexes every window."""

from __future__ import annotations

from random import Random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
    split_words,
)
from tests.support import assert_rows_equal
from tillhouse.llm.repeated_passages import (
    remove_repeated_passages,
    find_repeated_spans,
)


def reference_remove_passages(rows: list[tuple], k: int) -> list[tuple]:
    def sliding_windows(words):
        return [tuple(words[start : start + k]) for start in range(len(words) - k + 1)]

    min_doc_ids, results = {}, []
    for doc_id, text in rows:
        for window in sliding_windows(split_words(text)) if doc_id is not None else []:
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    for doc_id, text in rows:
        words, removed_indices = split_words(text), set()
        for start, window in enumerate(
            sliding_windows(words) if doc_id is not None else []
        ):
            removed_indices.update(
                range(start, start + k) if min_doc_ids[window] < doc_id else ()
            )
        remaining_words = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
        results.append(
            (
                doc_id,
                len(words),
                len(removed_indices),
                None if text is None else remaining_words,
            )
        )
    return results


@pytest.mark.parametrize("k, vocabulary", [(2, 40), (9, 2), (50, 5000)])
def test_removal_matches_brute_force_reference(spark, k, vocabulary):
    rng = Random(k)
    passages = [
        random_words(rng, size, vocabulary) for size in (k - 1, k, k + 1, 3 * k, 5 * k)
    ]
    word_lists = [
        ["a"] * (k + 5),
        ["a"] * k,
        ["a", "b"] * k,
        ["b", "a"] * k,
        *[random_words(rng, 9000)] * 2,
    ]
    for _ in range(60):
        parts = [
            apply_random_edits(rng, part, len(part) // 99)
            for part in rng.choices(passages, k=2)
        ]
        word_lists.append(
            parts[0][rng.randrange(3) :] + random_words(rng, 3, vocabulary) + parts[1]
        )
    texts = [
        "".join(word + rng.choice([" ", "\n", " \t"]) for word in words)
        for words in word_lists
    ]
    rows = [*zip(rng.sample(range(-50, 50), 80), texts + EDGE_CASE_TEXTS)]
    rows += [
        (None, texts[9]),
        (60, texts[9]),
        (60, texts[9]),
        (60, texts[10]),
        (60, "short"),
    ]

    docs = documents(spark, rows, "n_words", "spans", "cut", "text_hash")
    result = remove_repeated_passages(docs, k)
    assert result.columns == [*docs.columns, "n_removed", "removed"]
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            None if row.text is None else split_words(row.text),
        )
        for row in result.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        reference_remove_passages(rows, k), key=repr
    )


def test_spans_split_at_branch_points_and_remaining_text_keeps_whitespace(spark):
    texts = "a b c d e f g", " x\n\nb c d e f g\ty\n", "e f g", "a b c"
    docs = documents(spark, enumerate(texts))
    spans = find_repeated_spans(docs, 3).drop("text_hash")
    assert_rows_equal(spans, [(1, 1, 5, 0), (1, 4, 3, 0), (2, 0, 3, 0), (3, 0, 3, 0)])
    deduplicated = remove_repeated_passages(docs, 3).filter("doc_id IN (1, 2)")
    assert_rows_equal(
        deduplicated.select("text", "removed.start"), [(" x\n\ny\n", [1]), ("", [0])]
    )


@pytest.mark.parametrize("rows", [[], [(1, "")]])
def test_input_without_words_is_unchanged(spark, rows):
    assert_rows_equal(
        remove_repeated_passages(documents(spark, rows)).select("doc_id", "text"), rows
    )
