"""Benchmark decontamination: find exact and approximate copies of benchmark items in a corpus.

Item-sized windows of each document are embedded with CGK random walks and looked up in an LSH
index of the benchmark. Each candidate is then verified by exact edit distance. The index is
broadcast, so the corpus is scanned but never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.batches import SLICE_BYTES, broadcast, map_slices
from tillhouse.llm.edit_hashing import EditHasher, occurrences
from tillhouse.llm.tables import exclude_documents
from tillhouse.llm.words import Words
from tillhouse.sources.scratch import materialize

BLOCK_BYTES = 2 << 20

# Each item uses the largest window size that fits. Items over 80 words are split into parts first.
_WINDOW_SIZES = 1, 2, 3, 4, 5, 6, 8, 10, 12, 14, 17, 21, 26, 32, 40, 50, 64
_MAX_PART_WORDS = 80
_EMBEDDING_BATCH_SIZE = 1 << 20
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_UNSPACED_LETTER_OR_MARK = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7f\pL\pN\pM]"
)
_LEAKS_SCHEMA = "doc_id long, item_id long, start int, length int, edits int, passage string, whole boolean"


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and target recall for leak detection.

    A passage leaks an item if their word-level edit distance is at most ``edit_rate`` times the
    item's length. Case and punctuation are ignored, and in scripts without spaces each letter is a
    word. Items shorter than ``min_words`` are skipped as common phrases. Exact copies are always
    found; copies with the maximum number of edits are found with probability ``recall``.

    If ``excerpt_words`` is set, longer items are also split into excerpts of that length with 50%
    overlap, each matched like an item. Any quote 1.5 times that length contains a full excerpt.
    """

    edit_rate: float = 0.15
    min_words: int = 5
    recall: float = 0.99
    excerpt_words: int | None = None

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_rate <= 0.3 and 0 < self.recall < 1 and self.min_words > 0
        ):
            raise ValueError(
                "Needs an edit rate of 0 to 0.3, a recall in (0, 1) and some words"
            )
        if self.excerpt_words is not None and self.excerpt_words < self.min_words:
            raise ValueError("An excerpt needs as many words as an item")

    def edits(self, num_words: int) -> int:
        return int(self.edit_rate * num_words + 1e-9)

    def sought(self, num_words: int) -> list[tuple[int, int]]:
        """Return the ``(start, length)`` spans of an item to search for, the full item first."""
        spans = [(0, num_words)] if num_words >= self.min_words else []
        size = self.excerpt_words
        if size and size < num_words:
            spans += [
                (start, size)
                for start in _covering_starts(num_words, size, ceil(size / 2))
            ]
        return spans


# Also matches a question without its answers, or any 31 consecutive words of a reading passage.
ITEMS_AND_EXCERPTS = MatchConfig(excerpt_words=21)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the passages in ``(doc_id, text)`` that match a benchmark ``(item_id, text)``.

    Returns ``(doc_id, item_id, start, length, edits, passage, whole)``, in normalised words.
    Excerpt matches have ``whole`` set to false and are reported only if the full item is absent.

    The benchmark is hash-partitioned into blocks of about ``block_bytes`` of text, which bounds
    the data collected and broadcast. Each block's index is 40 to 70 times that size and requires
    one corpus scan. An excerpt shared by several items in a block is attributed to the lowest ID.

    Null and empty texts never match. Null IDs are passed through. Duplicate item rows count once,
    distinct items with identical text are all reported, and every document row is searched. Other
    columns are ignored, and either table may be empty.
    """
    texts_df = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
    items_df = benchmark.select(
        F.col("item_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    (total_bytes,) = items_df.agg(F.sum(F.octet_length("text"))).first()
    num_blocks = ceil((total_bytes or 1) / block_bytes)

    def search_block(block_id: int) -> DataFrame:
        in_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        block_items = (
            items_df.filter(in_block & (F.col("text") != "")).distinct().toArrow()
        )
        broadcast_index = broadcast(
            docs.sparkSession, _BenchmarkIndex(block_items, config)
        )

        def search_slice(doc_ids: pa.Array, texts: pa.Array) -> tuple:
            return broadcast_index.value.search(doc_ids, texts)

        leaks = materialize(
            map_slices(texts_df, search_slice, _LEAKS_SCHEMA, 4 * SLICE_BYTES)
        )
        broadcast_index.destroy()
        return leaks

    return reduce(DataFrame.union, map(search_block, range(num_blocks)))


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``(doc_id, contaminated, item_ids, least_edits)`` for each document row.

    Rows with the same ID, including null, get the same result.
    """
    leaks_by_doc = leaks.groupBy(F.col("doc_id").alias("leaking_id")).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.min("edits").alias("least_edits"),
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("leaking_id"))
    return (
        docs.select("doc_id")
        .join(leaks_by_doc, join_condition, "left")
        .select(
            "doc_id",
            F.col("least_edits").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            "least_edits",
        )
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop every row whose ``doc_id`` appears in ``leaks``, leaving the other rows unchanged."""
    return exclude_documents(docs, leaks)


def _normalise_words(texts: pa.Array) -> Words:
    casefolded = pc.replace_substring(
        pc.replace_substring(pc.utf8_lower(texts), "ß", "ss"), "ς", "σ"
    )
    return Words(
        pc.replace_substring_regex(casefolded, _UNSPACED_LETTER_OR_MARK, r" \1 "),
        _SEPARATORS,
    )


def _covering_starts(length: int, size: int, stride: int) -> list[int]:
    """Return the starts of ``size``-word windows covering ``length``; the last is end-aligned."""
    return [*range(0, length - size, stride), length - size]


def _iter_window_keys(
    hasher: EditHasher, word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the windows' LSH keys and the window index of each key, in size-bounded batches."""
    batch_size = _EMBEDDING_BATCH_SIZE // hasher.coins.size + 1
    for batch_start in range(0, len(starts), batch_size):
        indices = np.arange(batch_start, min(batch_start + batch_size, len(starts)))
        keys = hasher.keys(word_hashes, starts[indices], ends[indices])
        yield keys.ravel(), np.tile(indices, len(keys))


class _HashPrefilter:
    """Fast approximate membership filter for hashes. May return false positives."""

    def __init__(self, hashes: np.ndarray) -> None:
        bits = min(len(hashes).bit_length() + 5, 24)
        self._shift = np.uint64(64 - bits)
        self._present = np.zeros(1 << bits, bool)
        self._present[hashes >> self._shift] = True

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        return self._present[(hashes >> self._shift).view(np.int64)]


class _LshTables(NamedTuple):
    """LSH tables for one window size: the sorted ``keys`` and the window each key maps to."""

    hasher: EditHasher
    edits: int
    keys: np.ndarray
    screen: _HashPrefilter
    windows: np.ndarray


class _BenchmarkIndex:
    """Search index over one block of the benchmark.

    A *target* is an item or an excerpt, stored as ``(item, start, length)``. A *window* is a hashed
    span of a target, stored as ``(target, start)``.
    """

    def __init__(self, items: pa.Table, config: MatchConfig) -> None:
        items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
        words = _normalise_words(items["text"].combine_chunks())
        self._matching = config
        self._ids = items["item_id"].to_pylist()
        self._words = words.hashes()
        self._offsets = words.offsets
        self._pairs = _HashPrefilter(self._word_pairs(self._words))

        targets, windows, sizes, max_edits = (
            list(self._sought()),
            [],
            [],
            defaultdict(int),
        )
        for target, (_, target_start, length) in enumerate(targets):
            part_length = length // ceil(length / _MAX_PART_WORDS)
            size = max(size for size in _WINDOW_SIZES if size <= part_length)
            starts = _covering_starts(length, size, size)
            windows += [(target, target_start + start) for start in starts]
            sizes += [size] * len(starts)
            # By the pigeonhole principle, some window has at most the average number of edits.
            max_edits[size] = max(
                max_edits[size], config.edits(length) // (length // size)
            )
        self._targets = np.array(targets)
        self._windows = np.array(windows)
        self._tables = [
            self._hashed(size, max_edits[size], np.flatnonzero(np.equal(sizes, size)))
            for size in max_edits
        ]

    def search(self, doc_ids: pa.Array, texts: pa.Array) -> tuple:
        words = _normalise_words(texts)
        hashes = words.hashes()
        leaks = []
        full_matches = set()
        for doc, target, region_start, region_end in self._regions(words, hashes):
            item, target_start, length = self._targets[target].tolist()
            is_full_item = length == int(self._offsets[item + 1] - self._offsets[item])
            if not is_full_item and (doc, item) in full_matches:
                continue
            pattern = self._words[target_start : target_start + length]
            region = hashes[region_start:region_end]
            max_edits = self._matching.edits(length)
            if len(set(pattern.tolist()) - set(region.tolist())) > max_edits:
                continue
            for start, end, edits in occurrences(pattern, region, max_edits):
                passage = words.data[
                    words.starts[region_start + start] : words.ends[
                        region_start + end - 1
                    ]
                ]
                position = region_start + start - words.offsets[doc]
                ids = doc_ids[doc].as_py(), self._ids[item]
                leaks.append(
                    (*ids, position, end - start, edits, passage, is_full_item)
                )
                if is_full_item:
                    full_matches.add((doc, item))
        return tuple(zip(*leaks)) or ((),) * 7

    @staticmethod
    def _word_pairs(hashes: np.ndarray) -> np.ndarray:
        return hashes[:-1] * arrays.GOLDEN_RATIO_64 + hashes[1:]

    def _sought(self) -> Iterator[tuple[int, int, int]]:
        """Yield all targets, deduplicating excerpts so a prompt shared by all items stays cheap."""
        seen_excerpts = set()
        for item, (item_start, item_end) in enumerate(pairwise(self._offsets.tolist())):
            for start, length in self._matching.sought(item_end - item_start):
                if length < item_end - item_start:
                    excerpt = self._words[item_start + start :][:length].tobytes()
                    if excerpt in seen_excerpts:
                        continue
                    seen_excerpts.add(excerpt)
                yield item, item_start + start, length

    def _hashed(self, size: int, max_edits: int, windows: np.ndarray) -> _LshTables:
        hasher = EditHasher.calibrated(size, max_edits, self._matching.recall)
        starts = self._windows[windows, 1]
        keys, window_indices = map(
            np.concatenate,
            zip(*_iter_window_keys(hasher, self._words, starts, starts + size)),
        )
        order = np.argsort(keys)
        windows = windows.astype(np.int32)
        return _LshTables(
            hasher,
            max_edits,
            keys[order],
            _HashPrefilter(keys),
            windows[window_indices[order]],
        )

    def _collisions(self, words: Words, hashes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield ``(document window start, indexed window)`` candidate pairs that share an LSH key.

        Each edit changes at most two word bigrams. A window with too few bigrams that occur in the
        benchmark therefore cannot match any item, and is pruned before embedding.
        """
        cumulative_hits = arrays.lengths_to_offsets(
            self._pairs.may_hold(self._word_pairs(hashes)), np.int32
        )
        cumulative_hits = np.pad(cumulative_hits, (0, _WINDOW_SIZES[-1]), "edge")
        for tables in self._tables:
            size = tables.hasher.size
            min_hits = size - 1 - 2 * tables.edits
            window_hits = (
                cumulative_hits[size - 1 :][: len(hashes)]
                - cumulative_hits[: len(hashes)]
            )
            starts = np.flatnonzero(window_hits >= min_hits)
            text_ends = words.offsets[np.searchsorted(words.offsets, starts, "right")]
            ends = np.minimum(starts + size, text_ends)
            has_enough_hits = (
                cumulative_hits[ends - 1] - cumulative_hits[starts] >= min_hits
            )
            starts = starts[has_enough_hits]
            ends = ends[has_enough_hits]
            for keys, window_indices in _iter_window_keys(
                tables.hasher, hashes, starts, ends
            ):
                may_match = tables.screen.may_hold(keys)
                match_starts = np.searchsorted(tables.keys, keys[may_match])
                match_counts = (
                    np.searchsorted(tables.keys, keys[may_match], "right")
                    - match_starts
                )
                matched_windows = tables.windows[
                    arrays.concat_ranges(match_starts, match_counts)
                ]
                pairs = (
                    np.repeat(starts[window_indices[may_match]], match_counts)
                    * len(self._windows)
                    + matched_windows
                )
                yield np.divmod(np.unique(pairs), len(self._windows))

    def _regions(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield the merged regions around collisions as sorted ``(doc, target, start, end)``."""
        if not (collisions := list(self._collisions(words, hashes))):
            return
        position, window = np.concatenate(collisions, axis=1)
        doc = np.searchsorted(words.offsets, position, "right") - 1
        target, window_start = self._windows[window].T
        _, target_start, length = self._targets[target].T
        aligned_start = position - (window_start - target_start)
        region_start = np.maximum(aligned_start - length // 2, words.offsets[doc])
        region_end = np.minimum(
            aligned_start + length + length // 2, words.offsets[doc + 1]
        )

        order = np.lexsort((aligned_start, target, doc))
        doc = doc[order]
        target = target[order]
        region_start = region_start[order]
        region_end = region_end[order]
        region_ids = np.cumsum(region_start > np.roll(region_end, 1))
        for run_start, run_end in pairwise(arrays.run_offsets(doc, target, region_ids)):
            yield int(doc[run_start]), int(target[run_start]), int(
                region_start[run_start]
            ), int(region_end[run_end - 1])
