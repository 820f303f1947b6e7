"""Token totals by source, language and tokenizer version, updated incrementally from deltas.

A delta is a row of counts with a sign: +1 inserts a document, -1 retracts it, and a revision does
both. Every total is a sum, so a batch costs one aggregation over its own rows, regardless of the
size of the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.batches import broadcast, kernel_column
from tillhouse.llm.tokens import ENCODED_AT_ONCE, Encoder
from tillhouse.sources.files import Location, ManagedFolder
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.schemas import BIGINT, STRING, schema

GROUP = "source", "lang", "tokenizer"
MEASURES = "n_docs", "n_tokens", "n_bytes"
TOTALS_SCHEMA = schema(
    **dict.fromkeys(GROUP, STRING), **dict.fromkeys(MEASURES, BIGINT)
)


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Count the tokens and bytes in each document.

    Returns ``doc_id``, ``source``, ``lang``, ``tokenizer``, ``n_tokens`` and ``n_bytes``. The
    tokenizer version is its file name and checksum. Null text is treated as empty. Duplicate rows
    are counted separately, other columns are ignored, and empty input returns no rows.
    """
    encoder = Encoder(vocabulary_path)
    broadcast_encoder = broadcast(docs.sparkSession, encoder)

    def count_batch(texts: pa.Array) -> tuple:
        return (np.diff(broadcast_encoder.value.encode(texts)[1]),)

    token_counts = kernel_column(
        count_batch, "n long", F.make_valid_utf8("text"), slice_bytes=ENCODED_AT_ONCE
    )
    return docs.select(
        "doc_id",
        "source",
        "lang",
        F.lit(encoder.version).alias("tokenizer"),
        token_counts["n"].alias("n_tokens"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
    )


def inserted(counts: DataFrame) -> DataFrame:
    """Return the deltas for inserted documents."""
    return counts.select(*GROUP, "n_tokens", "n_bytes", F.lit(1).alias("sign"))


def deleted(counts: DataFrame) -> DataFrame:
    """Return the deltas for deleted documents, given their previously committed counts."""
    return inserted(counts).withColumn("sign", F.lit(-1))


def compute_revision_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the deltas for documents that were edited, relabelled or recounted."""
    return deleted(before).union(inserted(after))


@dataclass(frozen=True)
class TokenTotals:
    """Versioned token totals stored under ``path``. Supports one writer at a time.

    Each batch writes a new version of the totals, which becomes visible only after an atomic rename
    adds it to the commit log. A run that fails before that point is safe to retry.
    """

    spark: SparkSession
    path: str

    def commit(self, batch_id: object, changes: DataFrame) -> bool:
        """Apply a batch of changes and return True, or return False if its id is already committed.

        A null source or language forms its own group, and emptied groups are dropped. An empty
        batch leaves the totals unchanged. A batch that retracts more than a group contains is
        rejected entirely. Batch ids are compared as strings, so dates and micro-batch numbers both
        work. Null counts are treated as 0, and rows with a null sign have no effect. If another
        writer commits during aggregation, the batch is rejected and can be retried.
        """
        commits = self._commits()
        if str(batch_id) in commits:
            return False
        sign = F.col("sign")
        deltas = changes.select(
            *GROUP, sign, sign * F.col("n_tokens"), sign * F.col("n_bytes")
        )
        totals = _sum_measures(self.read().union(deltas), GROUP)

        version = uuid4().hex
        folder = ManagedFolder(self.spark, f"{self.path}/{version}")
        has_nonzero_total = F.exists(F.array(*MEASURES), lambda total: total != 0)
        totals.filter(has_nonzero_total).write.parquet(folder.path, "append")
        is_invalid = (F.least(*MEASURES) < 0) | (F.col("n_docs") == 0)
        if invalid_group := self._version(version).filter(is_invalid).first():
            folder.remove()
            raise ValueError(
                f"Batch {batch_id} takes back counts that were never added: {invalid_group}"
            )
        if self._commits() != commits:
            folder.remove()
            raise RuntimeError(
                f"Another writer committed to {self.path} before batch {batch_id}"
            )
        self._log().write_json({**commits, str(batch_id): version})
        return True

    def read(self, after: object = None) -> DataFrame:
        """Read the latest totals (empty before any commit), or those as of batch id ``after``."""
        commits = self._commits()
        if after is None and not commits:
            return create_literal_df(self.spark, [], TOTALS_SCHEMA)
        return self._version(
            commits[next(reversed(commits)) if after is None else str(after)]
        )

    def rolled_up(self, *group_cols: str) -> DataFrame:
        """Aggregate the latest totals by tokenizer and, optionally, by source or language."""
        return _sum_measures(self.read(), ["tokenizer", *group_cols])

    def _commits(self) -> dict[str, str]:
        return self._log().read_json() or {}

    def _log(self) -> Location:
        return Location(self.spark, f"{self.path}/commits.json")

    def _version(self, version: str) -> DataFrame:
        return self.spark.read.schema(TOTALS_SCHEMA).parquet(f"{self.path}/{version}")


def _sum_measures(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in MEASURES)
    )
