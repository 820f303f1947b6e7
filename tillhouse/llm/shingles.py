"""Word shingle sets, their MinHash sketches, and exact Jaccard comparison within small groups."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm import arrays
from tillhouse.llm.words import Words

_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class Similarity:
    """Links texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and stored as a 64-bit hash.
    A shorter text yields a single shingle, and a text with no words yields none.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be in (0, 1]"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, for comparisons without rounding error."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as one flat array, with per-text offsets."""
        words = Words(pc.ascii_lower(texts))
        widths = words.counts.clip(1, self.shingle_words)
        counts = words.counts - widths + 1
        starts = arrays.concat_ranges(words.offsets[:-1], counts)
        shingles = arrays.rolling_hashes(
            words.hashes(), starts, np.repeat(widths, counts)
        )
        offsets = arrays.lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct = arrays.run_offsets(arrays.parent_indices(counts), shingles)[:-1]
        return shingles[distinct], np.searchsorted(distinct, offsets)

    def sketch(
        self, texts: pa.Array, num_perm: int
    ) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return each text's shingle count, 128-bit set digest and ``num_perm`` MinHash values."""
        shingles, offsets = self.sets(texts)
        digests = arrays.segment_sums(
            np.stack([shingles, arrays.mix64(shingles)]), offsets
        )

        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        odd_hashes = shingles.astype(np.uint32) | 1
        signatures = np.zeros((len(texts), num_perm), np.uint32)
        permutations = (
            arrays.mix64(np.arange(1, num_perm + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        for i, multiplier in enumerate(permutations):
            signatures[non_empty, i] = np.minimum.reduceat(
                odd_hashes * multiplier, starts
            )

        rows = np.arange(len(texts) + 1)
        return (
            np.diff(offsets),
            arrays.to_binary_array(digests.T.ravel(), 2 * rows),
            arrays.to_list_array(signatures.view(np.int32).ravel(), num_perm * rows),
        )

    def spanning_links(
        self,
        group_offsets: np.ndarray,
        doc_ids: np.ndarray,
        is_probe: np.ndarray,
        texts: pa.Array,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare each group's probes with all texts in the group, using their full shingle sets.

        Returns an edge from each non-root document to the smallest ID in its connected component.
        This preserves the connectivity of the full edge list in at most one row per document.
        """
        shingles, offsets = self.sets(texts)
        ids, node_idx = np.unique(doc_ids, return_inverse=True)
        numerator, denominator = self.ratio
        edges = []
        for start, end in pairwise(group_offsets):
            sizes = np.diff(offsets[start : end + 1])
            probes = np.flatnonzero(is_probe[start:end])
            overlap = _count_intersections(
                shingles[offsets[start] : offsets[end]], sizes, probes
            )
            probe_idx, match_idx = np.nonzero(
                denominator * overlap
                >= numerator * (sizes[probes, None] + sizes - overlap)
            )
            edges.append(
                [node_idx[start + probes[probe_idx]], node_idx[start + match_idx]]
            )
        roots = ids[
            _label_connected_components(len(ids), np.concatenate(edges, axis=1))
        ]
        return ids[roots != ids], roots[roots != ids]


def _count_intersections(
    shingles: np.ndarray, sizes: np.ndarray, probes: np.ndarray
) -> np.ndarray:
    """Count the shingles each probe shares with every other set, using binary matrix products."""
    order = np.argsort(shingles)
    doc_freqs = np.diff(arrays.run_offsets(shingles[order]))
    rows = arrays.parent_indices(sizes)[order[np.repeat(doc_freqs > 1, doc_freqs)]]
    chunks, columns = np.divmod(
        arrays.parent_indices(doc_freqs[doc_freqs > 1]), _MATRIX_COLUMNS
    )
    overlap = np.zeros((len(probes), len(sizes)))
    for start, end in pairwise(arrays.run_offsets(chunks)):
        matrix = np.zeros((len(sizes), columns[end - 1] + 1), np.float32)
        matrix[rows[start:end], columns[start:end]] = 1
        overlap += matrix[probes] @ matrix.T
    return overlap


def _label_connected_components(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    labels = np.arange(num_nodes)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(labels, edges.max(axis=0), edges.min(axis=0))
        while (labels != labels[labels]).any():
            labels = labels[labels]
        edges = labels[edges]
    return labels
