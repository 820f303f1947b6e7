"""Test the corpus pipeline on synthetic documents that each target a specific stage."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import apply_random_edits, random_words
from tests.support import make_df
from tillhouse.llm.surrogates import SECRET_CONFIG_KEY
from tillhouse.sources.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = " ".join(random_words(Random(0), 30))


@pytest.fixture
def folder(spark, tmp_path, configure) -> str:
    configure({SECRET_CONFIG_KEY: "made up"})
    benchmark_df = make_df(spark, "item_id long, text string", [(1, BENCHMARK_ITEM)])
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_affects_only_its_target_documents(spark, folder):
    rng = Random(1)
    original = random_words(rng, 300)
    texts = {
        1: " ".join(original),
        2: None,
        3: "",
        4: "Совсем другой язык " * 9,
        5: " ".join(apply_random_edits(rng, original, 2)),
        6: f"{' '.join(random_words(rng, 50))} {BENCHMARK_ITEM}",
        7: f"{' '.join(random_words(rng, 50))} Elizabeth Oxbury, jo@mail.example",
        8: " ".join([*BENCHMARK_ITEM.split()[:22], *random_words(rng, 50)]),
        None: " ".join(random_words(rng, 20_000)),
    }
    rows = [
        (n, text, "ww" if n == 1 else None, None, None) for n, text in texts.items()
    ]
    colliding_columns = {
        name: F.lit("mine") for name in ("kept", "replaced", "language", "others")
    }
    docs = (
        make_df(spark, DOCUMENTS_SCHEMA, [*rows, rows[0]])
        .coalesce(2)
        .withColumns(colliding_columns)
    )

    input_dtypes = docs.dtypes
    remaining_ids = set(texts)
    dropped_by_stage = []
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, folder))
        rows_by_id = {row.doc_id: row for row in docs.collect()}
        assert docs.dtypes == input_dtypes
        dropped_by_stage.append(remaining_ids - set(rows_by_id))
        remaining_ids = set(rows_by_id)

    assert dropped_by_stage == [{2, 3, 4}, {5}, {6, 8}, set()]
    assert tuple(rows_by_id[1]) == (*rows[0], *["mine"] * len(colliding_columns))
    assert "Oxbury" not in rows_by_id[7].text and "jo@mail" not in rows_by_id[7].text
    assert rows_by_id[7].n_chars == len(rows_by_id[7].text)
    first_pieces = pack(spark, docs, folder).filter("piece = 0").collect()
    assert sorted((row.doc_id for row in first_pieces), key=repr) == [1, 1, 7, None]


def test_empty_corpus_produces_no_sequences(spark, folder):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
