"""Pack documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split, as in Ding et al., "Fewer Truncations Improve
Language Modeling" (2024). The pieces are distributed evenly across shards, Spark sorts each shard
by length, and a task packs them in a single streaming pass.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from tillhouse.llm.batches import Batches, broadcast, map_batches, map_slices
from tillhouse.llm.tokens import ENCODED_AT_ONCE, ID_TYPE, Encoder

SEQUENCE_CAPACITY = 2048
DOCUMENTS_PER_SHARD = 10_000

_SEQUENCE_BITS = 32


class BestFitPacker:
    """Best-fit bin packer that indexes open sequences by remaining capacity.

    Leaf ``r`` of a segment tree holds ``r`` if some sequence has that much free space, and each
    internal node holds the maximum of its subtree. One root-to-leaf traversal finds the best fit.
    """

    def __init__(self, capacity: int) -> None:
        self.sequences = 0
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._by_room: defaultdict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece where it leaves the least free space and return its sequence and offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece must have 1 to {self._capacity} tokens, not {length}"
            )
        if self._most_room[1] < length:
            sequence = self.sequences
            free_space = self._capacity
            self.sequences += 1
        else:
            free_space = self._tightest(length)
            sequence = self._by_room[free_space].pop()
            self._refresh(free_space)
        if remaining := free_space - length:
            self._by_room[remaining].append(sequence)
            self._refresh(remaining)
        return sequence, self._capacity - free_space

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._leaves

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        max_free = free_space if self._by_room[free_space] else 0
        while node and self._most_room[node] != max_free:
            self._most_room[node] = max_free
            node, max_free = node // 2, max(max_free, self._most_room[node ^ 1])


def pack_documents(
    docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_CAPACITY, end_id: int = 0
) -> DataFrame:
    """Split and pack ``(doc_id, text)`` rows into pieces with token ids, sequence and offset."""
    return pack_pieces(
        split_into_pieces(docs, vocabulary, capacity, end_id),
        compute_shard_count(docs),
        capacity,
    )


def split_into_pieces(
    docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_CAPACITY, end_id: int = 0
) -> DataFrame:
    """Tokenize and split ``(doc_id, text)`` rows into ``(doc_id, piece, start, length, ids)``.

    ``end_id`` is appended to each document's tokens, so a null or empty text yields one piece with
    one id. A document longer than ``capacity`` is split into full pieces plus any remainder.
    ``ids`` holds little-endian unsigned 32-bit integers. Rows with a null or duplicate ``doc_id``
    are processed too. Other columns are ignored, and empty input returns no pieces.
    """
    encoder = broadcast(docs.sparkSession, Encoder(vocabulary))

    def tokenize_and_split(doc_ids: pa.Array, texts: pa.Array) -> tuple:
        ids, offsets = encoder.value.encode(texts)
        ids = np.insert(ids, offsets[1:], end_id).astype(ID_TYPE)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = (doc_lengths + capacity - 1) // capacity
        doc_index = parent_indices(piece_counts)
        piece_index = concat_ranges(0, piece_counts)
        start = piece_index * capacity
        length = np.minimum(doc_lengths[doc_index] - start, capacity)
        return (
            doc_ids.take(doc_index),
            piece_index,
            start,
            length,
            to_binary_array(ids, lengths_to_offsets(length)),
        )

    texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(texts, tokenize_and_split, schema, ENCODED_AT_ONCE)


def compute_shard_count(
    docs: DataFrame, documents_per_shard: int = DOCUMENTS_PER_SHARD
) -> int:
    """Return the number of shards. Each adds about one sequence compared with global packing."""
    return docs.count() // documents_per_shard or 1


def pack_pieces(
    pieces: DataFrame, num_shards: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    A sequence is filled from offset 0 without gaps. Ties in length are broken by document and
    piece, so the result is deterministic. Duplicate rows are placed separately. Existing
    ``sequence_id`` and ``offset`` columns are replaced, and all other columns are passed through.
    """

    def pack_partition(batches: Batches) -> Batches:
        current_base_id, packer = None, None
        for batch in batches:
            placements = np.empty((2, len(batch)), np.int64)
            base_ids = batch["sequence_id"].to_pylist()
            lengths = batch["length"].to_pylist()
            for row, (base_id, length) in enumerate(zip(base_ids, lengths)):
                if base_id != current_base_id:
                    current_base_id = base_id
                    packer = BestFitPacker(capacity)
                sequence, offset = packer.place(length)
                placements[:, row] = base_id + sequence, offset
            yield pa.record_batch(
                [*batch.columns[:-1], *placements], [*batch.schema.names, "offset"]
            )

    # Until a piece is placed, its sequence_id holds the base (first) sequence id of its shard.
    shard = F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(num_shards))
    sharded = pieces.drop("sequence_id", "offset").withColumn(
        "sequence_id", F.shiftleft(shard, _SEQUENCE_BITS)
    )
    sort_keys = "sequence_id", F.desc("length"), "doc_id", "piece"
    # Assign shards to partitions round-robin; hash partitioning would skew some tasks with several.
    num_partitions = min(
        num_shards, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    longest_first = sharded.repartitionById(
        num_partitions, shard.cast("int")
    ).sortWithinPartitions(*sort_keys)
    return map_batches(
        longest_first,
        pack_partition,
        StructType(list(sharded.schema)).add("offset", "long"),
    )


def build_training_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            ids.alias("ids"),
        )
    )
