"""Test language identification on held-out documents, mixed-language text and edge cases."""

from __future__ import annotations

from random import Random
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents
from tests.support import assert_rows_equal, make_df
from tillhouse.llm.language import (
    fit_language_model,
    identify_languages,
    filter_known_languages,
)
from tillhouse.llm.queries import document_languages
from tillhouse.llm.tables import read_table

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ta ko mi ra ne",
    "bb": "sch un ger ich ne",
    "cc": "ou lé ra qui eau",
}


def generate_text(language: str, num_words: int, seed: int = 0) -> str:
    rng = Random(seed)
    syllables = SYLLABLES[language].split()
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(lang, 200, seed), lang)
        for lang in SYLLABLES
        for seed in range(1, 30)
    ]
    rows += [
        (None, "tako", None),
        (40, None, "dd"),
        (41, "123", "ee"),
        (42, "tako", "und"),
    ]
    return fit_language_model(
        make_df(spark, LABELLED_SCHEMA, rows).coalesce(2), documents_per_language=20
    )


def test_handles_mixed_languages_and_edge_case_rows(spark, model):
    texts = {
        1: generate_text("aa", 40_000),
        2: f"{generate_text('bb', 150)} {generate_text('cc', 50)}",
        3: " ".join(generate_text(lang, 60) for lang in SYLLABLES),
        4: "Это совсем другой язык, которого модель не знает. " * 5,
        5: "ne",
        6: f"{generate_text('cc', 200).upper()} schunger",
        None: generate_text("bb", 9),
        7: None,
        8: "",
        9: "12 + 3 = 15 😀",
    }
    docs = documents(spark, [*texts.items(), (5, "ne")], "language", "lang")
    rows = identify_languages(docs, model).select("doc_id", "language.*").collect()
    predictions = {row.doc_id: row for row in rows}
    shares = {doc_id: dict(row.mixture) for doc_id, row in predictions.items()}

    assert model.languages == tuple(SYLLABLES) and len(rows) == len(texts) + 1
    assert (
        shares[1] == {"aa": 1} and shares[6] == {"cc": 1} and shares[None] == {"bb": 1}
    )
    letter_counts = [
        len(generate_text(lang, size).replace(" ", ""))
        for lang, size in (("bb", 150), ("cc", 50))
    ]
    assert list(shares[2]) == ["bb", "cc"] and set(shares[3]) == set(SYLLABLES)
    assert shares[2]["bb"] == pytest.approx(
        letter_counts[0] / sum(letter_counts), abs=0.02
    )
    assert (
        shares[4] == {"und": 1}
        and predictions[4].lang_pred in SYLLABLES
        and predictions[4].score < 0.01
    )
    assert 0.3 < predictions[5].score < 0.9 < predictions[1].score <= 1
    assert [tuple(predictions[doc_id])[1:] for doc_id in (7, 8, 9)] == [
        ("und", 0.0, [])
    ] * 3

    filtered_df = filter_known_languages(docs, model)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "language"),
        [(n, "mine") for n in (1, 2, 3, 5, 5, 6, None)],
    )


def test_handles_empty_input_null_text_and_empty_model(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    assert filter_known_languages(documents(spark, [(1, None)]), model).collect() == []
    empty_model = fit_language_model(make_df(spark, LABELLED_SCHEMA, []))
    docs = documents(spark, [(1, "tako mira"), (2, "42")])
    assert_rows_equal(
        identify_languages(docs, empty_model).select("language.lang_pred"),
        [("und",)] * 2,
    )
    assert_rows_equal(
        filter_known_languages(docs, empty_model).select("doc_id"), [(1,)]
    )


def test_rejects_too_many_labels_before_collecting_training_data(spark):
    docs = spark.range(300).select(F.col("id").cast("string").alias("lang"))
    with pytest.raises(ValueError, match="languages"):
        fit_language_model(docs)


def test_held_out_accuracy_on_sample_corpus(spark, shop):
    labels = read_table(spark, shop, "documents").select("doc_id", "lang")
    rows = document_languages(spark, shop).join(labels, "doc_id").collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows)
    is_correct = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 100
