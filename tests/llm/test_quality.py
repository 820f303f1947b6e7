"""Test quality counts against a Python reference, and quality rules at their thresholds."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

from tests.llm.support import EDGE_CASE_TEXTS, documents, random_words, split_words
from tests.support import assert_rows_equal, get_executed_plan
from tillhouse.llm.quality import QualityRule, evaluate_quality

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    rng = Random(1)
    fragments = ["a ", "a ", "a ", "b\n", "<é>\r\n", " \n", "😀\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(70))) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "a " * 9,
        " ".join(random_words(rng, 15_000) * 2),
    ]
    rows = [*enumerate(texts), (None, "no id")]
    quality_df = evaluate_quality(documents(spark, rows, "quality", "words", "n_words"))
    counts_df = quality_df.select(
        "doc_id", *(f"quality.{name}" for name in COUNT_COLUMNS)
    )
    assert_rows_equal(counts_df, [(doc_id, *counts(text)) for doc_id, text in rows])


def test_low_quality_texts_fail_expected_rules_in_single_projection(spark):
    lines = [f"the line number{n} tells of thing{n} and more{n}" for n in range(10)]
    clean_text = "\n".join(lines)
    expected_failures = {
        clean_text: [],
        lines[0]: ["length"],
        clean_text.replace("thing", "thing" * 20): ["word_length"],
        clean_text.replace("line", "###"): ["symbols"],
        clean_text.upper(): ["stop_words"],
        " ".join(lines * 2): ["repeated_words"],
        "\nHome\n".join(lines): ["repeated_lines"],
        "\n".join(f"• {line}" for line in lines): ["bullet_lines"],
        "... \n".join(lines): ["ellipsis_lines"],
        None: ["length", "word_length", "stop_words"],
    }
    quality_df = evaluate_quality(documents(spark, enumerate(expected_failures)))
    result_df = quality_df.select("text", "quality.failed_rules", "quality.kept")
    assert_rows_equal(
        result_df,
        [(text, failed, not failed) for text, failed in expected_failures.items()],
    )
    assert not re.search("Exchange|Python|Generate", get_executed_plan(result_df))


def test_rule_bounds_are_inclusive_and_empty_input_produces_no_rows(spark):
    rules = [QualityRule("symbols", "n_symbols", "n_words", low=0.1, high=0.3)]
    docs = documents(spark, [(n, "# " * n + "a " * (10 - n)) for n in range(5)])
    assert_rows_equal(
        evaluate_quality(docs, rules).filter("quality.kept").select("doc_id"),
        zip([1, 2, 3]),
    )
    assert evaluate_quality(documents(spark, []), []).collect() == []
