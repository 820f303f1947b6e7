"""Test benchmark leak detection against a reference edit distance, and recall on edited copies."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
)
from tests.support import assert_rows_equal, run_duckdb, make_df, sorted_rows
from tillhouse.llm.decontamination import (
    ITEMS_AND_EXCERPTS,
    MatchConfig,
    flag_contaminated,
    drop_contaminated,
    find_leaks,
)
from tillhouse.llm.edit_hashing import EditHasher, occurrences
from tillhouse.llm.queries import benchmark_contamination

# A synthetic benchmark question.
QUESTION = "Which Straße leads from the old harbour to the market, and how long is it?"


def benchmark(spark, rows):
    return make_df(spark, "item_id long, text string", rows).coalesce(1)


def least_edits(item: list, text: list, anywhere: bool = True) -> int:
    row = [0 if anywhere else pos for pos in range(len(text) + 1)]
    for item_word in item:
        prev_row, row = row, [row[0] + 1]
        for pos, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[pos] + (item_word != text_word),
                    prev_row[pos + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def test_occurrences_finds_minimum_edit_distance_match():
    rng = Random(1)
    for _ in range(300):
        item, text = (rng.choices(range(3), k=rng.randint(4, size)) for size in (8, 14))
        matches = list(occurrences(np.array(item), np.array(text), 2))
        assert min([3, *(edits for *_, edits in matches)]) == min(
            3, least_edits(item, text)
        )
        for start, end, edits in matches:
            assert least_edits(item, text[start:end], anywhere=False) == edits


def test_embedding_maps_early_insertion_to_small_hamming_distance():
    words = np.random.default_rng(0).integers(1, 2**64, 201, np.uint64)
    starts = np.array([0, 1])
    embeddings = EditHasher.drawn(200, range(50)).embed(words, starts, starts + 200)
    assert np.median((embeddings[..., 0] != embeddings[..., 1]).sum(axis=0)) < 15


def test_copies_at_edit_limit_meet_recall_without_false_positives(spark):
    rng, config = Random(2), MatchConfig()
    items = [random_words(rng, length) for length in (8, 14, 20, 33, 47, 79, 81, 200)]
    injected_copies = []
    for doc_id in range(480):
        item_id = doc_id % len(items)
        edits = config.edits(len(items[item_id])) * (1 if doc_id < 400 else 2)
        edited_copy = apply_random_edits(rng, items[item_id], edits)
        prefix = random_words(rng, rng.choice([0, 9]))
        suffix = random_words(rng, doc_id % 3)
        injected_copies.append((item_id, prefix + edited_copy + suffix))
    expected = {
        (doc_id, item_id, edits)
        for doc_id, (item_id, words) in enumerate(injected_copies)
        if (edits := least_edits(items[item_id], words))
        <= config.edits(len(items[item_id]))
    }

    docs = documents(spark, enumerate(" ".join(words) for _, words in injected_copies))
    leaks = find_leaks(
        docs, benchmark(spark, enumerate(map(" ".join, items))), block_bytes=1500
    )
    actual = set(sorted_rows(leaks.select("doc_id", "item_id", "edits")))
    assert actual <= expected and len(actual) >= config.recall * len(expected)


def test_detects_long_excerpts_at_any_offset_and_ignores_short_ones(spark):
    rng = Random(4)
    item = random_words(rng, 120)
    excerpts = [item[start : start + size] for size in (31, 17) for start in range(90)]
    texts = [
        random_words(rng, 12) + words + random_words(rng, 12)
        for words in (*excerpts, item)
    ]
    docs = documents(
        spark,
        [*enumerate(map(" ".join, texts)), *((-1, text) for text in EDGE_CASE_TEXTS)],
    )
    benchmark_df = benchmark(spark, [(6, QUESTION), (7, " ".join(item)), (8, None)])

    leaks = find_leaks(docs, benchmark_df, ITEMS_AND_EXCERPTS).select(
        "doc_id", "item_id", "whole"
    )
    assert_rows_equal(
        leaks.distinct(),
        [*((doc_id, 7, False) for doc_id in range(90)), (180, 7, True)],
    )
    assert_rows_equal(
        find_leaks(docs, benchmark_df).select("doc_id", "whole"), [(180, True)]
    )


def test_excerpt_shared_by_many_items_is_reported_once(spark):
    rng = Random(6)
    prompt = random_words(rng, 21)
    items = [
        (item_id, " ".join(prompt + random_words(rng, 30)))
        for item_id in range(300, 0, -1)
    ]
    docs = documents(spark, [(1, " ".join(prompt)), (2, items[0][1])])
    leaks = find_leaks(docs, benchmark(spark, items), ITEMS_AND_EXCERPTS)
    expected = [(1, 1, False), (2, 1, False), (2, 300, True)]
    assert_rows_equal(leaks.select("doc_id", "item_id", "whole"), expected)


def test_edited_excerpts_meet_recall_without_false_positives(spark):
    rng, config = Random(5), ITEMS_AND_EXCERPTS
    item = random_words(rng, 90)
    texts = [
        apply_random_edits(rng, item[i % 55 :][:35], 3 + i % 6) for i in range(300)
    ]
    excerpts = [item[start : start + 21] for start in (0, 11, 22, 33, 44, 55, 66, 69)]
    expected = {
        n
        for n, text in enumerate(texts)
        if any(least_edits(e, text) <= 3 for e in excerpts)
    }

    docs = documents(spark, enumerate(map(" ".join, texts)))
    leaks = find_leaks(docs, benchmark(spark, [(1, " ".join(item))]), config)
    actual = {leak.doc_id for leak in leaks.collect()}
    assert actual <= expected < set(range(300)) and len(actual) >= config.recall * len(
        expected
    )
    with pytest.raises(ValueError):
        MatchConfig(excerpt_words=2)


def test_flags_and_drops_contaminated_edge_case_rows(spark):
    uppercase_text = f"Intro!! “{QUESTION.upper().replace(' ', '—')}”!!"
    long_text = " ".join([*random_words(Random(3), 60_000), QUESTION])
    first_half = QUESTION[:40]
    second_half = QUESTION[40:]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, uppercase_text),
        (10, uppercase_text),
        (11, long_text),
        (None, QUESTION),
    ]
    rows += [
        (12, first_half),
        (13, second_half),
        (14, "yes it is"),
        (15, "他问：这条河有多少公里长？"),
    ]
    docs = documents(spark, rows, "item_id", "edits")
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, QUESTION),
        (3, None),
        (4, ""),
        (5, "yes it is"),
    ]
    leaks = find_leaks(docs, benchmark(spark, [*items, (None, "这条河有多少公里长")]))

    clean_ids = [*range(len(EDGE_CASE_TEXTS)), 12, 13, 14]
    contaminated_rows = [(doc_id, True, [1, 2], 0) for doc_id in (10, 10, 11, None)] + [
        (15, True, [], 0)
    ]
    assert_rows_equal(
        flag_contaminated(docs, leaks),
        [(n, False, [], None) for n in clean_ids] + contaminated_rows,
    )
    assert_rows_equal(
        leaks.filter("doc_id = 11").select("start", "length"), [(60_000, 15)] * 2
    )
    clean_df = drop_contaminated(docs, leaks)
    assert clean_df.columns == docs.columns
    assert_rows_equal(clean_df.select("doc_id"), zip(clean_ids))


def test_empty_documents_or_benchmark_produce_no_leaks(spark):
    assert find_leaks(documents(spark, []), benchmark(spark, [(1, QUESTION)])).isEmpty()
    assert find_leaks(documents(spark, [(1, QUESTION)]), benchmark(spark, [])).isEmpty()
    assert find_leaks(
        documents(spark, [(1, None)]), benchmark(spark, [(1, QUESTION)])
    ).isEmpty()
    with pytest.raises(ValueError):
        MatchConfig(edit_rate=0.9)


def test_sample_corpus_contamination_matches_substring_search(spark, shop):
    search_sql = """SELECT DISTINCT doc_id FROM documents d, benchmark b
                WHERE contains(lower(d.text), lower(b.text))"""
    contaminated_df = (
        benchmark_contamination(spark, shop).filter("contaminated").select("doc_id")
    )
    assert (
        sorted_rows(contaminated_df) == sorted_rows(run_duckdb(shop, search_sql)) != []
    )
