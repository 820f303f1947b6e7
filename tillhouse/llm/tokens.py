"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from functools import cached_property
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.arrays import from_binary_array
from tillhouse.llm.words import Words

DEFAULT_VOCABULARY = "word_bpe_49k.json"
ID_TYPE = "<u4"
# Larger batches repeat more words, so a smaller fraction of them needs a cache lookup.
ENCODED_AT_ONCE = 2 << 20

_MEMORY_BYTES = 80 << 20
_TEXTS_PER_CALL = 256
_SPACING_PROBE = " One  two's\tthree, 45\n\nsix.\r\n\v\f(seven) "


def vocabulary_path(name: str = DEFAULT_VOCABULARY, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


class Encoder:
    """A tokenizer that can be broadcast, so executors don't need the vocabulary file.

    No special tokens, padding or truncation are applied. If the tokenizer drops whitespace, a
    text's token ids are the concatenated ids of its words. In that case each word is encoded once
    and kept in a size-bounded cache, which is many times faster.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_bytes()
        self._memory = _WordTokenCache()
        self.version = f"{Path(path).stem}-{sha256(self._definition).hexdigest()[:8]}"

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts have no tokens."""
        if not self._drops_whitespace:
            return from_binary_array(self._encode_each(texts.fill_null("")), np.uint32)
        if self._memory.nbytes > _MEMORY_BYTES:
            self._memory = _WordTokenCache()
        words = Words(texts)
        distinct_words, word_indices = words.distinct()
        encoded = self._memory.ids_of(distinct_words, self._encode_each)
        token_ids, word_offsets = from_binary_array(
            encoded.take(word_indices), np.uint32
        )
        return token_ids, word_offsets[words.offsets]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer threads because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def _drops_whitespace(self) -> bool:
        probes = pa.array([_SPACING_PROBE, *_SPACING_PROBE.split()])
        text_token_ids, *word_token_ids = self._encode_each(probes).to_pylist()
        return text_token_ids == b"".join(word_token_ids)

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        encoded = []
        for start in range(0, len(strings), _TEXTS_PER_CALL):
            batch = strings[start : start + _TEXTS_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            encoded += [array("I", encoding.ids).tobytes() for encoding in encodings]
        return pa.array(encoded, pa.large_binary())


class _WordTokenCache:
    """Token ids by word in flat arrays. Lookups binary-search by hash, then compare the word."""

    def __init__(self) -> None:
        # A search past the last hash hits sentinel entry 0, the empty word, which never matches.
        self._words = _BinaryColumnBuffer()
        self._ids = _BinaryColumnBuffer()
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._entries = np.zeros(1, np.int32)

    @property
    def nbytes(self) -> int:
        return sum(
            part.nbytes
            for part in (self._words, self._ids, self._hashes, self._entries)
        )

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids for distinct ``words``, encoding only the cache misses."""
        hashes = Words(words).hashes()
        sort_order = np.argsort(hashes)
        hashes = hashes[sort_order]
        words = words.take(sort_order)
        positions = np.searchsorted(self._hashes, hashes)
        entries = self._entries[positions]

        misses = np.flatnonzero(pc.not_equal(self._words.take(entries), words))
        entries[misses] = len(self._entries) + np.arange(len(misses))
        self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
        self._entries = np.insert(self._entries, positions[misses], entries[misses])
        self._words.extend(words.take(misses))
        self._ids.extend(encode(words.take(misses)))
        return self._ids.take(entries[np.argsort(sort_order)])


class _BinaryColumnBuffer:
    """Append-only binary column that grows in place. Entry 0 is the empty value."""

    def __init__(self) -> None:
        self._data = bytearray()
        self._offsets = array("q", [0, 0])

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._offsets) * self._offsets.itemsize

    def extend(self, values: pa.Array) -> None:
        data, offsets = from_binary_array(values)
        self._offsets.frombytes((offsets[1:] + len(self._data)).tobytes())
        self._data += data.tobytes()

    def take(self, entries: np.ndarray) -> pa.Array:
        buffers = None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)
        values = pa.Array.from_buffers(
            pa.large_binary(), len(self._offsets) - 1, buffers
        )
        return values.take(entries)
