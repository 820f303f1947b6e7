"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import make_df
from tillhouse.llm.tokens import DEFAULT_VOCABULARY, vocabulary_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "é\u00a0ü\u2003ß \x1c 😀",
    "y" * 70_000,
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *colliding_columns: str
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame with extra columns to test for name collisions."""
    extra_columns = {
        name: F.lit("mine") for name in (*colliding_columns, "row", "odd.name")
    }
    return (
        make_df(spark, "doc_id long, text string", rows)
        .coalesce(2)
        .withColumns(extra_columns)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_token_ids(
    texts: list, vocabulary_name: str = DEFAULT_VOCABULARY
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def random_words(rng: Random, length: int, vocabulary_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary_size)}" for _ in range(length)]


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random insertions, deletions or substitutions."""
    words = list(words)
    for _ in range(num_edits):
        pos, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[pos : pos + num_deleted] = [f"new{rng.randrange(10**9)}"] * num_inserted
    return words
