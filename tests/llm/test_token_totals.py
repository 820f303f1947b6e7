"""Tests for incrementally maintained token totals against a full recount."""

from __future__ import annotations

from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, reference_token_ids
from tests.support import assert_rows_equal, list_data_files, make_df
from tillhouse.llm.queries import corpus_token_totals
from tillhouse.llm.token_totals import (
    TokenTotals,
    count_tokens,
    deleted,
    inserted,
    compute_revision_deltas,
)
from tillhouse.llm.tokens import DEFAULT_VOCABULARY, Encoder, vocabulary_path
from tillhouse.sources.files import Location

COUNTS_SCHEMA = (
    "source string, lang string, tokenizer string, n_tokens long, n_bytes long"
)


@pytest.fixture
def totals(spark, tmp_path) -> TokenTotals:
    return TokenTotals(spark, str(tmp_path / "totals"))


def reference_totals(
    rows: list[tuple], vocab_name: str = DEFAULT_VOCABULARY
) -> list[tuple]:
    version = Encoder(vocabulary_path(vocab_name)).version
    sums = {}
    for (_, text, source, lang), ids in zip(
        rows, reference_token_ids([row[1] for row in rows], vocab_name)
    ):
        counts = np.array([1, len(ids), len((text or "").encode())])
        sums[source, lang] = sums.get((source, lang), 0) + counts
    return [(*group, version, *counts.tolist()) for group, counts in sums.items()]


def test_totals_match_full_recount_after_inserts_revisions_and_deletes(spark, totals):
    def make_counts(rows, vocab_name=DEFAULT_VOCABULARY):
        docs = make_df(
            spark, "doc_id long, text string, source string, lang string", rows
        )
        conflicting_columns = {
            name: F.lit("mine") for name in ("n_tokens", "tokenizer", "sign")
        }
        return count_tokens(
            docs.coalesce(1).withColumns(conflicting_columns),
            vocabulary_path(vocab_name),
        )

    unchanged = [(None, text, "web", None) for text in EDGE_CASE_TEXTS] + [
        (1, "twice over", None, "en")
    ] * 2
    draft = [(2, "a draft", "web", "de")]
    final = [(2, "the final, longer text", "web", "en")]
    removed = [(3, "not licensed", "books", "en")]
    other_vocab = "byte_bpe_50k.json"
    totals.commit("first", inserted(make_counts(unchanged + draft + removed)))
    deltas = compute_revision_deltas(make_counts(draft), make_counts(final)).union(
        deleted(make_counts(removed))
    )
    totals.commit("second", deltas.union(inserted(make_counts(final, other_vocab))))

    assert_rows_equal(
        totals.read(),
        reference_totals(unchanged + final) + reference_totals(final, other_vocab),
    )
    assert_rows_equal(
        totals.read(after="first"), reference_totals(unchanged + draft + removed)
    )
    assert_rows_equal(
        totals.rolled_up().select("n_docs"), [(len(unchanged) + 1,), (1,)]
    )


def test_batch_is_applied_exactly_once_across_failures_and_replays(
    spark, totals, monkeypatch
):
    def fail_write(*_):
        raise OSError("stopped for the test")

    batch = inserted(make_df(spark, COUNTS_SCHEMA, [("web", "en", "v1", 5, 20)]))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "write_json", fail_write)
        totals.commit("one", batch)
    assert totals.read().isEmpty()
    assert totals.commit("one", batch) and totals.commit("empty", batch.limit(0))
    files = list_data_files(totals.path)
    assert not totals.commit("one", batch)

    with pytest.raises(ValueError, match="never added"):
        totals.commit(
            "wrong",
            deleted(make_df(spark, COUNTS_SCHEMA, [("web", "en", "v1", 4, 20)])),
        )
    assert list_data_files(totals.path) == files
    assert_rows_equal(totals.read(), [("web", "en", "v1", 1, 5, 20)])


def test_accepts_date_as_batch_id_and_ignores_null_counts(spark, totals):
    rows = [("web", "en", "v1", None, 20, 1), ("books", "en", "v1", 5, 20, None)]
    batch = make_df(spark, f"{COUNTS_SCHEMA}, sign int", rows)
    batch_date = date(2024, 5, 1)
    assert totals.commit(batch_date, batch) and not totals.commit("2024-05-01", batch)
    assert_rows_equal(totals.read(after=batch_date), [("web", "en", "v1", 1, 0, 20)])


def test_rejects_commit_on_concurrent_write_conflict(spark, totals, monkeypatch):
    batch = inserted(make_df(spark, COUNTS_SCHEMA, [("web", "en", "v1", 5, 20)]))

    def read_with_concurrent_commit(self):
        monkeypatch.undo()
        stale_df = self.read()
        self.commit("quick", batch)
        return stale_df

    monkeypatch.setattr(TokenTotals, "read", read_with_concurrent_commit)
    with pytest.raises(RuntimeError, match="Another writer"):
        totals.commit("slow", batch)
    assert totals.commit("slow", batch)
    assert_rows_equal(totals.read(), [("web", "en", "v1", 2, 10, 40)])


def test_sample_corpus_totals_match_reference_tokenizer(spark, small_shop):
    columns = ["doc_id", "text", "source", "lang"]
    table = pq.read_table(f"{small_shop}/documents.parquet", columns=columns)
    expected = reference_totals(list(zip(*table.to_pydict().values())))
    assert_rows_equal(corpus_token_totals(spark, small_shop), expected)
