"""Vectorised word splitting and hashing for batches of texts.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    to_binary_array,
    combine_hashes,
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

WHITESPACE = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BLOCK = 8
_BLOCK_MASKS = np.array([(1 << 8 * size) - 1 for size in range(_BLOCK + 1)], np.uint64)


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


class Words:
    """The words in a batch of texts, as ``starts`` and ``ends`` byte offsets into UTF-8 ``data``.

    Text ``i`` has ``counts[i]`` words, starting at word index ``offsets[i]``; null texts have none.
    ``separators`` are the ASCII characters that delimit words, and must include the space.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE) -> None:
        space = pa.scalar(" ", texts.type)
        empty = pa.scalar("", texts.type)
        padded_texts = pc.binary_join_element_wise(texts.fill_null(""), empty, space)
        data, self.text_starts = from_binary_array(padded_texts)
        self.data = data.tobytes() + b" " * _BLOCK

        word_byte_table = bytes(byte not in separators for byte in range(256))
        word_mask = np.frombuffer(self.data.translate(word_byte_table), bool)
        self._edges = np.flatnonzero(np.diff(word_mask, prepend=False))
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each ``width``-word window within a text, and counts per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts

    def passages(
        self, start_indices: np.ndarray, end_indices: np.ndarray
    ) -> Iterator[bytes]:
        """Yield the text from each start word (inclusive) to its end word (exclusive)."""
        bounds = zip(
            self.starts[start_indices].tolist(), self.ends[end_indices - 1].tolist()
        )
        return (self.data[start:end] for start, end in bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = self._block_hashes(self.starts, lengths)

        long_words = np.flatnonzero(lengths > _BLOCK)
        tail_block_counts = (lengths[long_words] - 1) // _BLOCK
        word_indices = np.repeat(long_words, tail_block_counts)
        block_offsets = _BLOCK * concat_ranges(1, tail_block_counts)
        tail_hashes = self._block_hashes(
            self.starts[word_indices] + block_offsets,
            lengths[word_indices] - block_offsets,
        )
        hashes[long_words] += segment_sums(
            tail_hashes, lengths_to_offsets(tail_block_counts)
        )
        return hashes

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index."""
        words_and_gaps = to_binary_array(
            np.frombuffer(self.data, np.uint8), np.append(0, self._edges)
        )
        encoded = words_and_gaps.take(
            np.arange(1, len(self._edges), 2)
        ).dictionary_encode()
        return encoded.dictionary.view(pa.large_string()), encoded.indices.to_numpy()

    def _block_hashes(
        self, byte_offsets: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        blocks = np.ndarray(len(self.data) - _BLOCK + 1, "<u8", self.data, strides=(1,))
        masked_blocks = (
            blocks[byte_offsets] & _BLOCK_MASKS[np.minimum(remaining_bytes, _BLOCK)]
        )
        return combine_hashes(remaining_bytes.astype(np.uint64), masked_blocks)
