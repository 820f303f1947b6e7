"""Locality-sensitive hashing (LSH) and exact verification for word-level edit distance.

Uses the embedding of Chakraborty, Goldenberg and Koucký (CGK), "Streaming Algorithms for
Embedding and Computing Edit Distance in the Low Distance Regime" (2016). Zhang and Zhang,
"EmbedJoin" (2017), combine it with sampling. Words are represented as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_STEPS_PER_WORD = 2
_TABLES_PER_WALK = 8
_SAMPLES_PER_TABLE = 4
_CALIBRATION_PAIRS = 1000


@dataclass(frozen=True)
class EditHasher:
    """Hashes windows of ``size`` words so that those within a few edits likely share a key.

    At each step, a random walk emits the word at its pointer and advances on a coin flip. The flip
    depends only on the step and the word, so two walks misaligned by an edit drift until they
    realign, and then stay aligned. This maps a small edit distance to a small Hamming distance.
    Each hash table is keyed on a few sampled steps of one walk.
    """

    size: int
    coins: np.ndarray
    samples: np.ndarray
    weights: np.ndarray

    @classmethod
    def drawn(cls, size: int, seeds: range) -> EditHasher:
        """Create a hasher with one independent random walk and its hash tables per seed."""
        num_steps = _STEPS_PER_WORD * size
        shape = (_TABLES_PER_WALK, _SAMPLES_PER_TABLE)
        rngs = [np.random.default_rng([size, seed]) for seed in seeds]
        coins = [
            rng.integers(2**64, size=num_steps, dtype=np.uint64) | 1 for rng in rngs
        ]
        samples = [rng.integers(num_steps, size=shape) for rng in rngs]
        weights = [rng.integers(2**64, size=shape, dtype=np.uint64) | 1 for rng in rngs]
        return cls(size, np.stack(coins, axis=1), np.stack(samples), np.stack(weights))

    @classmethod
    def calibrated(cls, size: int, num_edits: int, recall: float) -> EditHasher:
        """Add walks until ``recall`` is reached on random window pairs with ``num_edits`` edits."""
        words = _generate_edited_pairs(size, num_edits)
        missed = np.arange(_CALIBRATION_PAIRS)
        num_walks = 0
        while len(missed) > (1 - recall) * _CALIBRATION_PAIRS:
            starts = size * np.concatenate([2 * missed, 2 * missed + 1])
            keys = cls.drawn(size, range(num_walks, num_walks + 1)).keys(
                words, starts, starts + size
            )
            missed = missed[np.not_equal(*np.hsplit(keys, 2)).all(axis=0)]
            num_walks = num_walks + 1
        return cls.drawn(size, range(num_walks))

    def embed(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return CGK embeddings of shape (steps, walks, windows), zero past a window's end."""
        pointers = np.tile(starts, (self.coins.shape[1], 1))
        embeddings = np.empty((len(self.coins), *pointers.shape), np.uint64)
        for step_output, coins in zip(embeddings, self.coins[:, :, None]):
            np.multiply(
                words.take(pointers, mode="clip"), pointers < ends, out=step_output
            )
            pointers += (step_output * coins).view(np.int64) < 0
        return embeddings

    def keys(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the LSH keys as an array of shape (tables, windows)."""
        walk_indices = np.arange(len(self.samples))[:, None, None]
        sampled = self.embed(words, starts, ends)[self.samples, walk_indices]
        return (sampled * self.weights[..., None]).sum(axis=2).reshape(-1, len(starts))


def occurrences(
    pattern: np.ndarray, text: np.ndarray, max_edits: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, end, edits)`` for matches of ``pattern`` in ``text`` within ``max_edits``.

    Uses Sellers' dynamic programming algorithm, with each cell also encoding the start of its match
    in its low-order digits. When matches overlap, the one with the fewest edits is returned.
    """
    edit_cost = len(text) + 1
    row = np.arange(edit_cost)
    insertion_costs = row * edit_cost
    for word in pattern:
        substitution_costs = row[:-1] + edit_cost * (text != word)
        row += edit_cost
        np.minimum(row[1:], substitution_costs, out=row[1:])
        row = np.minimum.accumulate(row - insertion_costs) + insertion_costs
    distances, starts = np.divmod(row, edit_cost)
    is_matched = np.zeros(len(text), bool)
    for end in sorted(
        np.flatnonzero(distances <= max_edits), key=distances.__getitem__
    ):
        if not is_matched[starts[end] : end].any():
            is_matched[starts[end] : end] = True
            yield int(starts[end]), int(end), int(distances[end])


def _generate_edited_pairs(size: int, num_edits: int) -> np.ndarray:
    """Generate random windows, each followed by the first ``size`` words of an edited copy."""
    rng = np.random.default_rng(size)
    originals = rng.integers(
        2**64, size=(_CALIBRATION_PAIRS, size + num_edits), dtype=np.uint64
    )
    copies = originals
    positions = np.arange(size + num_edits)
    for _ in range(num_edits):
        edit_pos = rng.integers(size, size=(_CALIBRATION_PAIRS, 1))
        # Insertions and deletions shift the following words by one; substitutions don't.
        shift = rng.integers(-1, 2, size=edit_pos.shape)
        source_pos = (positions + shift * (positions >= edit_pos)).clip(
            0, positions[-1]
        )
        new_words = rng.integers(2**64, size=edit_pos.shape, dtype=np.uint64)
        copies = np.where(
            (positions == edit_pos) & (shift < 1),
            new_words,
            np.take_along_axis(copies, source_pos, 1),
        )
    return np.hstack([originals[:, :size], copies[:, :size]]).ravel()
