"""Deduplicate long passages across documents using De Bruijn graph compaction.

Each ``k``-gram of words is an edge from the node of its first ``k - 1`` words to the node of its
last ``k - 1``, and a document is a walk. A node is a *junction* unless all walks enter and leave it
by the same edges. A nonbranching path between two junctions, a *unitig*, is therefore traversed in
full or not at all, so a single deduplication decision covers all of its edges.

1. Use minimizers to find candidate *regions* that another document may share. Equal edges have
   equal minimizers, so no duplicate is missed, and most text never enters the graph. Identical
   regions are traversed only once.
2. Aggregate the regions' node visits to find the junctions.
3. Join the junctions back to split each walk into unitigs.
4. Re-read the words at each unitig's source offsets, and remove them only if their SHA-256 digest
   matches that of a passage in an earlier document.

To handle skew, hot passages are partially aggregated within each task before a shuffle, and Spark
can split the skewed partitions of every join.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.batches import map_slices, kernel_column
from tillhouse.llm.tables import find_conflicting_keys
from tillhouse.llm.words import Words
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import Materializer, materialize, short_lived

PASSAGE_WORDS = 50

# The text hash distinguishes rows with the same doc_id.
_ROW_KEY = ["doc_id", "text_hash"]
_DIGEST_BYTES = 16
_SPAN_SCHEMA = "doc_id long, text_hash long, start int, length int, digest binary"
_REMOVAL_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start int, length int>>"


def remove_repeated_passages(docs: DataFrame, k: int = PASSAGE_WORDS) -> DataFrame:
    """Remove from ``text`` every word in a ``k``-gram that also occurs under a smaller ``doc_id``.

    Words are compared exactly, ignoring the whitespace between them, and matches are computed on
    the original input. The remaining text keeps its whitespace. Adds ``n_words`` (before removal),
    ``n_removed`` and the ``removed`` spans in words, overwriting existing columns with these names.

    A null text stays null and has zero words. Duplicates within a document are kept, including
    across rows with the same ID; each such row is processed separately. Rows with a null ID are
    neither modified nor used as a source. Empty input produces empty output.
    """
    with short_lived(docs.sparkSession) as materialize_temp:
        spans = materialize(
            _collect_spans(_find_repeats(docs, k, materialize_temp), *_ROW_KEY)
        )
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    deduplicated = rows.join(spans, _ROW_KEY, "left").select(
        "row",
        kernel_column(_remove_spans, _REMOVAL_SCHEMA, "row.text", "spans").alias("cut"),
    )
    row = F.col("row").withField(
        "text", F.when(F.col("row.text").isNotNull(), F.col("cut.text"))
    )
    for name in ("n_words", "n_removed", "removed"):
        row = row.withField(name, F.col("cut")[name])
    return deduplicated.select(row.alias("row")).select("row.*")


def find_repeated_spans(docs: DataFrame, k: int = PASSAGE_WORDS) -> DataFrame:
    """Find the digest-verified unitigs that each document shares with an earlier one.

    Returns ``(doc_id, text_hash, start, length, source_id)``, where ``start`` and ``length`` are in
    words and ``source_id`` is an earlier document containing the passage. Adjacent spans overlap by
    ``k - 1`` words.
    """
    with short_lived(docs.sparkSession) as materialize_temp:
        return materialize(_find_repeats(docs, k, materialize_temp))


def _find_repeats(docs: DataFrame, k: int, materialize_temp: Materializer) -> DataFrame:
    if k < 2:
        raise ValueError("A passage must have at least two words")
    texts = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).dropna()
    regions = _find_shared_regions(texts, k, materialize_temp)
    walks = regions.filter(F.col("source_id") == F.col("doc_id"))
    unitigs = _add_source_id(
        materialize_temp(_build_unitigs(walks, k, materialize_temp))
    )
    span_cols = *_ROW_KEY, "start", "length", "source_id"
    return (
        unitigs.select(*span_cols)
        .union(regions.select(*span_cols))
        .filter("source_id < doc_id")
    )


def _find_shared_regions(
    texts: DataFrame, k: int, materialize_temp: Materializer
) -> DataFrame:
    with short_lived(texts.sparkSession) as materialize_step:
        schema = "doc_id long, minimizer long, start int, length int"
        runs = materialize_step(
            map_slices(texts, partial(_find_minimizer_runs, k), schema)
        )
        shared = lookup(
            runs,
            find_conflicting_keys(runs, "minimizer", "doc_id"),
            "minimizer",
            "left_semi",
        )
        spans = materialize_temp(_collect_spans(shared, "doc_id"))
    with short_lived(texts.sparkSession) as materialize_step:
        candidates = texts.join(spans, "doc_id").withColumn(
            "text_hash", F.xxhash64("text")
        )
        regions = materialize_step(
            map_slices(
                candidates,
                partial(_extract_regions, k),
                f"{_SPAN_SCHEMA}, words string",
            )
        )
        words = F.when(F.col("source_id") == F.col("doc_id"), F.col("words"))
        region_cols = {"words": words, "region": F.monotonically_increasing_id()}
        return materialize_temp(_add_source_id(regions).withColumns(region_cols))


def _build_unitigs(
    regions: DataFrame, k: int, materialize_temp: Materializer
) -> DataFrame:
    schema = "region long, step int, node long, edges long"
    visits = map_slices(
        regions.select("region", "words"), partial(_emit_node_visits, k), schema
    )
    junctions = materialize_temp(find_conflicting_keys(visits, "node", "edges"))
    cuts = (
        visits.join(junctions, "node", "left_semi")
        .groupBy("region")
        .agg(F.collect_list("step").alias("cuts"))
    )
    walks = regions.join(cuts, "region", "left").select(
        *_ROW_KEY, "start", "words", "cuts"
    )
    return map_slices(walks, partial(_compact_paths, k), _SPAN_SCHEMA)


def _add_source_id(spans: DataFrame) -> DataFrame:
    sources = spans.groupBy("digest").agg(F.min("doc_id").alias("source_id"))
    return lookup(spans, sources, "digest", "inner")


def _collect_spans(spans: DataFrame, *keys: str) -> DataFrame:
    return spans.groupBy(*keys).agg(
        F.collect_set(F.struct("start", "length")).alias("spans")
    )


def _find_minimizer_runs(k: int, doc_ids: pa.Array, texts: pa.Array) -> tuple:
    """Return word spans of consecutive edges with the same minimizer (smallest n-gram hash)."""
    words, ngram_size = Words(texts), max(1, k // 4)
    hashes = words.hashes()
    ngrams = arrays.rolling_hashes(
        hashes, np.arange(len(hashes) - ngram_size + 1), ngram_size
    )
    edges, counts = words.windows(k)
    doc_idx = arrays.parent_indices(counts)
    minimizers = arrays.sliding_minimum(ngrams, k - ngram_size + 1)[edges]
    runs = arrays.run_offsets(doc_idx, minimizers)
    doc_idx = doc_idx[runs[:-1]]
    minimizers = minimizers[runs[:-1]]
    starts = edges[runs[:-1]]
    lengths = np.diff(runs) + k - 1
    return (
        doc_ids.take(doc_idx),
        minimizers.view(np.int64),
        starts - words.offsets[doc_idx],
        lengths,
    )


def _extract_regions(
    k: int, doc_ids: pa.Array, texts: pa.Array, spans: pa.Array, text_hashes: pa.Array
) -> tuple:
    words = Words(texts)
    doc_idx, begin, end = _merge_spans(words, spans, least_words=k)
    regions = [b" ".join(passage.split()) for passage in words.passages(begin, end)]
    return (
        doc_ids.take(doc_idx),
        text_hashes.take(doc_idx),
        begin - words.offsets[doc_idx],
        end - begin,
        _hash_passages(regions),
        pa.array(regions, pa.large_binary()).view(pa.large_string()),
    )


def _emit_node_visits(k: int, region_ids: pa.Array, texts: pa.Array) -> tuple:
    """Emit one row per node in each walk, with a hash of its incoming and outgoing edges."""
    words = Words(texts)
    hashes = words.hashes()
    (edge_starts, edge_counts), (node_starts, node_counts) = words.windows(
        k
    ), words.windows(k - 1)
    edges = arrays.rolling_hashes(hashes, edge_starts, k)
    walk_offsets = arrays.lengths_to_offsets(edge_counts)
    incoming = np.insert(edges, walk_offsets[:-1], 0)
    outgoing = np.insert(edges, walk_offsets[1:], 0)
    return (
        region_ids.take(arrays.parent_indices(node_counts)),
        arrays.concat_ranges(0, node_counts),
        arrays.rolling_hashes(hashes, node_starts, k - 1).view(np.int64),
        arrays.combine_hashes(incoming, outgoing).view(np.int64),
    )


def _compact_paths(
    k: int,
    doc_ids: pa.Array,
    text_hashes: pa.Array,
    starts: pa.Array,
    texts: pa.Array,
    cuts: pa.Array,
) -> tuple:
    """Split each walk at its junctions and return the paths, each with a digest of its words."""
    words = Words(texts)
    junctions = words.offsets[pc.list_parent_indices(cuts)] + cuts.flatten().to_numpy()
    nodes = np.sort(
        np.concatenate([words.offsets[:-1], junctions, words.offsets[1:] - k + 1])
    )
    walk_idx = np.searchsorted(words.offsets, nodes, "right") - 1
    paths = np.flatnonzero((walk_idx[1:] == walk_idx[:-1]) & (nodes[1:] > nodes[:-1]))
    walk_idx = walk_idx[paths]
    begin = nodes[paths]
    end = nodes[paths + 1] + k - 1
    digests = _hash_passages(words.passages(begin, end))
    span_starts = starts.to_numpy()[walk_idx] + begin - words.offsets[walk_idx]
    return (
        doc_ids.take(walk_idx),
        text_hashes.take(walk_idx),
        span_starts,
        end - begin,
        digests,
    )


def _hash_passages(passages: Iterable[bytes]) -> list[bytes]:
    return [sha256(passage).digest()[:_DIGEST_BYTES] for passage in passages]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> tuple:
    """Remove the words in each span, along with their trailing whitespace."""
    words = Words(texts)
    doc_idx, begin, end = _merge_spans(words, spans)
    text_ends = words.text_starts[1:] - 1
    byte_starts = words.starts[begin]
    sizes = (
        np.minimum(np.append(words.starts, text_ends[-1])[end], text_ends[doc_idx])
        - byte_starts
    )

    keep_mask = np.ones(words.text_starts[-1], bool)
    keep_mask[text_ends] = keep_mask[arrays.concat_ranges(byte_starts, sizes)] = False
    span_offsets = np.searchsorted(doc_idx, np.arange(len(texts) + 1))
    text_offsets = arrays.lengths_to_offsets(
        text_ends - words.text_starts[:-1] - arrays.segment_sums(sizes, span_offsets)
    )
    data = np.frombuffer(words.data, np.uint8, len(keep_mask))[keep_mask]
    starts = begin - words.offsets[doc_idx]
    lengths = end - begin
    removed = pa.StructArray.from_arrays([starts, lengths], ["start", "length"])
    return (
        arrays.to_binary_array(data, text_offsets).view(pa.large_string()),
        words.counts,
        arrays.segment_sums(lengths, span_offsets),
        arrays.to_list_array(removed, span_offsets),
    )


def _merge_spans(
    words: Words, spans: pa.Array, least_words: int = 1
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans into (text index, start word, exclusive end word)."""
    doc_idx = pc.list_parent_indices(spans).to_numpy()
    starts, lengths = (field.to_numpy() for field in spans.flatten().flatten())
    begin = words.offsets[doc_idx] + starts
    end = np.minimum(begin + lengths, words.offsets[doc_idx + 1])
    order = np.argsort(begin)
    order = order[(end - begin >= least_words)[order]]
    doc_idx = doc_idx[order]
    begin = begin[order]
    max_end = np.maximum.accumulate(end[order])
    group_ids = np.cumsum(begin > np.roll(max_end, 1))
    group_offsets = arrays.run_offsets(doc_idx, group_ids)
    return (
        doc_idx[group_offsets[:-1]],
        begin[group_offsets[:-1]],
        max_end[group_offsets[1:] - 1],
    )
