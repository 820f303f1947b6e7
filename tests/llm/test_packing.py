"""Test best-fit packing against a linear search, and check that token ids round-trip exactly."""

from __future__ import annotations

from collections import defaultdict
from math import ceil
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    random_words,
)
from tests.support import assert_rows_equal
from tillhouse.llm import packing, tokens
from tillhouse.llm.queries import packed_pieces
from tillhouse.llm.tokens import Encoder, vocabulary_path


def reference_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    pieces = []
    for (doc_id, _), ids in zip(rows, reference_token_ids([text for _, text in rows])):
        for piece_index, start in enumerate(range(0, len(ids) + 1, capacity)):
            piece_tokens = np.array(
                [*ids[start : start + capacity], 0][:capacity], "<u4"
            )
            pieces.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    return pieces


def sequence_lengths(pieces) -> list[int]:
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@pytest.mark.parametrize("capacity", [1, 7, 64])
def test_best_fit_packer_matches_linear_search(capacity):
    rng, packer, free_space = Random(capacity), packing.BestFitPacker(capacity), []
    for _ in range(600):
        length = rng.randint(1, capacity)
        best_fit = min(
            (space for space in free_space if space >= length), default=capacity
        )
        sequence_id, offset = packer.place(length)
        free_space += [capacity] * (sequence_id == len(free_space))
        assert free_space[sequence_id] == best_fit == capacity - offset
        free_space[sequence_id] -= length
    with pytest.raises(ValueError):
        packer.place(capacity + 1)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_under_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 10_000)
    rng = Random(1)
    encoder = Encoder(vocabulary_path(name))
    fragments = [
        *"aAΣİé\u0301'.,7😀中\0\x1c\x85\u00a0  \t\n\v\f\r",
        "'s",
        "'ll",
        "<|endoftext|>",
        "word",
    ]
    for _ in range(30):
        texts = [None, *("".join(rng.choices(fragments, k=size)) for size in range(25))]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(texts, name)


def test_edge_case_tokens_round_trip_through_sequences(spark):
    rng = Random(2)
    texts = [" ".join(random_words(rng, rng.randrange(30))) for _ in range(60)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *texts, "a " * 63, "a " * 64]),
        (None, "a"),
        (3, "x"),
        (3, "x"),
    ]
    pieces_df = packing.split_into_pieces(
        documents(spark, rows, "length", "ids"), vocabulary_path(), 64
    )
    packed_df = packing.pack_pieces(
        pieces_df.withColumn("offset", F.lit("mine")), 3, 64
    ).cache()
    expected = reference_pieces(rows, 64)
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    assert max(sequence_lengths(packed_df.collect())) == 64

    unpacked = [
        (doc_id, bytes(row.ids[4 * start : 4 * end]))
        for row in packing.build_training_sequences(packed_df).collect()
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], row.length]
        )
    ]
    assert sorted(unpacked, key=repr) == sorted(
        [(p[0], p[-1]) for p in expected], key=repr
    )
    packed_df.unpersist()


def test_empty_input_produces_no_pieces_and_null_text_produces_one(spark):
    assert (
        packing.pack_documents(documents(spark, []), vocabulary_path()).collect() == []
    )
    packed_df = packing.pack_documents(documents(spark, [(1, None)]), vocabulary_path())
    assert_rows_equal(packed_df, [(1, 0, 0, 1, bytes(4), 0, 0)])


def test_sample_corpus_packs_within_one_sequence_of_lower_bound(spark, small_shop):
    table = pq.read_table(f"{small_shop}/documents.parquet", columns=["doc_id", "text"])
    expected = reference_pieces(list(zip(*table.to_pydict().values())), 2048)
    pieces = packed_pieces(spark, small_shop).collect()
    assert sorted(piece[:5] for piece in pieces) == sorted(
        (*p[:4], crc32(p[4])) for p in expected
    )
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 2048 and len(lengths) <= ceil(sum(lengths) / 2048) + 1
