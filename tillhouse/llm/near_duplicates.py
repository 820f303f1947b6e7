"""Near-duplicate detection using a chosen-path set similarity join.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). In each of
several independent trees, a node selects some MinHash tokens and partitions its documents into
child nodes by their values. Small nodes are compared exhaustively; oversized ones are split again.

The cost of a skewed group is linear in its size. Identical shingle sets are deduplicated before
they enter the trees. The members of an oversized root are first compared with a single pivot, and
documents connected by that pass are never compared with each other. Texts that provably share only
a template are skipped too. All comparisons are partitioned into tiles of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import total
from tillhouse.llm.batches import map_groups, map_slices
from tillhouse.llm.shingles import Similarity
from tillhouse.llm.tables import exclude_documents
from tillhouse.llm.templates import comparison_groups
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import Materializer, materialize, short_lived

# A tile holds two blocks. Document weight is shingle count plus a fixed cost for its row of pairs.
_BLOCK_WEIGHT = 150_000
_DOCUMENT_WEIGHT = 1_000
# Target collision probability per step for a pair at the threshold; sets the tokens per step.
_STEP_CHANCE = 0.4
# Dissimilar texts are separated by this level, so a node that is still oversized holds a template.
_TEMPLATE_LEVEL = 1


@dataclass(frozen=True)
class SearchConfig:
    """Parameters that trade search cost against recall.

    Enough trees are built to find a pair exactly at the threshold with probability ``recall``, even
    if its nodes split ``depth`` more times below the root; recall is much higher for other pairs.
    A node is a leaf once at most ``leaf_size`` of its documents are outside its largest connected
    group. Nodes still oversized at the last level are also compared exhaustively, not dropped.
    """

    recall: float = 0.999
    leaf_size: int = 250
    depth: int = 4


class LshForest:
    """LSH trees sized for a similarity threshold. A node's id is the hash of its path."""

    def __init__(self, threshold: float, search: SearchConfig) -> None:
        threshold = min(threshold, 0.95)
        self.step = max(1, round(log(_STEP_CHANCE) / log(threshold)))
        collision_prob = threshold**self.step
        self.fanout = ceil(1 / collision_prob)
        leaf_prob = 1.0
        for _ in range(search.depth):
            leaf_prob = 1 - (1 - collision_prob * leaf_prob) ** self.fanout
        self.trees = ceil(log(1 - search.recall) / log(1 - collision_prob * leaf_prob))
        self.sketch_size = self.trees * self.step

    def roots(self, shingle_sets: DataFrame) -> DataFrame:
        """Assign each set to a root node in every tree, using disjoint tokens for each tree."""
        start_index = F.explode(F.lit(list(range(0, self.sketch_size, self.step))))
        token_indices = [F.col("path") + i for i in range(self.step)]
        return self._descend(
            shingle_sets.withColumn("path", start_index), token_indices
        )

    def children(self, members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Assign members to child nodes, using tokens selected independently for each node."""
        paths = F.array(
            *(F.xxhash64("node", F.lit(branch)) for branch in range(self.fanout))
        )
        token_indices = [
            F.pmod(F.hash("path", F.lit(i)), F.lit(self.sketch_size))
            for i in range(self.step)
        ]
        sketched = members.select("node", "doc_id", "group").join(
            shingle_sets, "doc_id"
        )
        return self._descend(
            sketched.withColumn("path", F.explode(paths)), token_indices, "group"
        )

    @staticmethod
    def _descend(
        paths: DataFrame, token_indices: list[Column], *extra_cols: str
    ) -> DataFrame:
        node = F.xxhash64("path", *(F.col("tokens")[index] for index in token_indices))
        weight = F.col("n_shingles") + _DOCUMENT_WEIGHT
        return paths.select(
            node.alias("node"), "doc_id", weight.alias("weight"), *extra_cols
        )


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Map each ``(doc_id, text)`` row to ``(doc_id, n_shingles, component_id, kept)``.

    ``component_id`` is the minimum id in the connected component, and that document is ``kept``.
    Every edge is verified on the full shingle sets; a pair exactly at the threshold is a match.

    A text that is null or has no words matches nothing. Neither does a row with a null id, which is
    kept and has a null component. Rows that share an id are treated as one document with the edges
    of all its texts. Other columns are ignored, and empty input returns an empty result.
    """
    forest = LshForest(similarity.threshold, search)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def compute_sketches(doc_ids: pa.Array, texts: pa.Array) -> tuple:
        return doc_ids, *similarity.sketch(texts, forest.sketch_size)

    with short_lived(docs.sparkSession) as materializer:
        schema = "doc_id long, n_shingles long, digest binary, tokens array<int>"
        sketches = materializer(map_slices(texts, compute_sketches, schema))
        valid_sketches = sketches.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        shingle_sets = materializer(
            valid_sketches.groupBy("digest", "n_shingles", "tokens").agg(
                F.min("doc_id").alias("doc_id")
            )
        )
        exact_matches = valid_sketches.join(
            shingle_sets.select("digest", F.col("doc_id").alias("root")), "digest"
        )
        edges = materializer(
            _find_duplicate_edges(
                shingle_sets, texts, forest, similarity, search, materializer
            )
        )
        components = connected_components(
            edges.union(exact_matches.select("doc_id", "root"))
        )
        return materialize(
            sketches.join(components.toDF("doc_id", "root"), "doc_id", "left").select(
                "doc_id",
                "n_shingles",
                F.coalesce("root", "doc_id").alias("component_id"),
                F.col("root").isNull().alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return the original rows of the documents that ``near_duplicate_groups`` marks as kept."""
    groups = near_duplicate_groups(docs, similarity, search)
    return exclude_documents(docs, groups.filter(~F.col("kept")))


def _find_duplicate_edges(
    shingle_sets: DataFrame,
    texts: DataFrame,
    forest: LshForest,
    similarity: Similarity,
    search: SearchConfig,
    materializer: Materializer,
) -> DataFrame:
    """Return enough verified edges to connect all distinct, similar sets that share a leaf."""
    roots = forest.roots(shingle_sets)
    members = materializer(
        lookup(
            roots, _aggregate_sizes(roots, "node").filter("size > 1"), "node", "inner"
        )
    )
    texts = materializer(
        texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    compare = partial(_compare_tiles, texts=texts, similarity=similarity)

    is_anchor = F.col("doc_id") == F.col("anchor")
    node_weight = F.col("total")
    unit_weight = F.lit(1)
    leaves = _assign_blocks(
        members.filter(F.col("size") <= search.leaf_size),
        ~is_anchor,
        node_weight,
        unit_weight,
    )
    oversized = members.filter(F.col("size") > search.leaf_size)
    if oversized.isEmpty():
        return compare(leaves)

    components = connected_components(
        compare(_assign_blocks(oversized, is_anchor, unit_weight, node_weight))
    )
    members = _assign_groups(oversized.select("node", "doc_id", "weight"), components)
    pending = [leaves]
    for level in range(search.depth + 1):
        leaves, oversized = _split_level(
            materializer(members), search, level, materializer
        )
        pending.append(leaves)
        if oversized is None:
            break
        if level == _TEMPLATE_LEVEL:
            components = connected_components(
                components.union(compare(reduce(DataFrame.union, pending)))
            )
            groups = _assign_groups(oversized.select("doc_id").distinct(), components)
            groups = comparison_groups(
                texts.join(materializer(groups), "doc_id"), similarity, materializer
            )
            oversized = oversized.drop("group").join(groups, "doc_id")
            pending = []
        members = forest.children(oversized, shingle_sets)
    return components.union(compare(reduce(DataFrame.union, pending)))


def _assign_groups(members: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``group``, the minimum id in each document's connected component."""
    group = F.coalesce("root", "doc_id")
    with_roots = members.join(components.toDF("doc_id", "root"), "doc_id", "left")
    return with_roots.withColumn("group", group).drop("root")


def _aggregate_sizes(members: DataFrame, *group_cols: str) -> DataFrame:
    return members.groupBy(*group_cols).agg(
        F.count("*").alias("size"),
        F.min("doc_id").alias("anchor"),
        F.sum("weight").alias("total"),
    )


def _split_level(
    members: DataFrame, search: SearchConfig, level: int, materializer: Materializer
) -> tuple[DataFrame, DataFrame | None]:
    """Return a level's leaf block assignments and the members of its oversized nodes, if any.

    A node's anchor is the minimum document id in its largest group. Documents outside that group
    are "open", meaning they still need comparing. Nodes without open documents are skipped because
    they cannot produce new edges.
    """
    nodes = materializer(
        _aggregate_sizes(members, "node", "group")
        .groupBy("node")
        .agg(
            F.min(F.struct(-F.col("size"), "anchor", "group", "total")).alias(
                "largest"
            ),
            (F.sum("size") - F.max("size")).alias("outside"),
            F.sum("total").alias("total"),
        )
        .filter("outside > 0")
        .withColumn("anchor", F.col("largest.anchor"))
    )
    is_leaf = (F.col("outside") <= search.leaf_size) | F.lit(level == search.depth)
    is_open = F.col("group") != F.col("largest.group")
    largest_weight = F.col("largest.total")
    leaves = nodes.filter(is_leaf)
    oversized = nodes.filter(~is_leaf)
    assignments = _assign_blocks(
        members.join(leaves, "node"),
        is_open,
        F.col("total") - largest_weight,
        largest_weight,
    )
    return assignments, (
        None if oversized.isEmpty() else members.join(oversized.select("node"), "node")
    )


def _assign_blocks(members: DataFrame, is_open: Column, *weights: Column) -> DataFrame:
    """Assign members to blocks so that a node's open documents are compared with all the others."""
    assignment = _block_assignment(F.col("node"), is_open, *weights)
    return members.select("anchor", "doc_id", "weight", assignment.alias("seat"))


def _block_assignment(
    node: Column, is_open: Column, open_weight: Column, other_weight: Column
) -> Column:
    """Build a struct with a document's ``block`` in a node and the number of ``tiles`` it is in.

    Open documents fill the first blocks and are paired with every block. The others are paired only
    with open blocks and start in the last of them, so that a small node fits in a single tile.
    """
    open_blocks, other_blocks = (
        F.ceil(weight / _BLOCK_WEIGHT) for weight in (open_weight, other_weight)
    )
    doc_hash = F.xxhash64("doc_id")
    block = F.when(is_open, F.pmod(doc_hash, open_blocks)).otherwise(
        open_blocks - 1 + F.pmod(doc_hash, other_blocks)
    )
    num_tiles = F.when(is_open, open_blocks - 1 + other_blocks).otherwise(open_blocks)
    fields = {
        "node": node,
        "open": is_open,
        "block": block,
        "tiles": num_tiles,
        "opens": open_blocks,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _merge_anchor_nodes(seats: DataFrame) -> DataFrame:
    """Collect block assignments per document, merging an anchor's nodes if it shuffles fewer texts.

    The nodes of a near-duplicate group hold mostly the same documents in every tree, so merging
    them shuffles a text once instead of once per tree. Nodes with little overlap are cheaper
    unmerged.
    """
    is_open = F.col("open")
    members = seats.groupBy("anchor", "doc_id").agg(
        F.min("seat.open").alias("open"),
        F.max("weight").alias("weight"),
        F.sum("seat.tiles").alias("tiles"),
        F.collect_set("seat").alias("seats"),
    )
    weights = {
        "open_weight": total("weight", is_open),
        "other_weight": total("weight", ~is_open),
    }
    open_blocks, other_blocks = (
        F.ceil(weight / _BLOCK_WEIGHT) for weight in weights.values()
    )
    merged_tiles = F.count("*") * open_blocks + F.count_if(is_open) * (other_blocks - 1)
    anchors = members.groupBy("anchor").agg(
        (merged_tiles <= F.sum("tiles")).alias("pays"),
        *(weight.alias(name) for name, weight in weights.items()),
    )
    merged_assignment = F.array(
        _block_assignment(F.col("anchor"), is_open, *map(F.col, weights))
    )
    return lookup(members, anchors.filter("open_weight > 0"), "anchor", "inner").select(
        "doc_id",
        F.when(F.col("pays"), merged_assignment)
        .otherwise(F.col("seats"))
        .alias("seats"),
    )


def _compare_tiles(
    seats: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Shuffle texts to their tiles and compare them, probing with the left block's open texts."""
    left = F.least("block", "partner")
    right = F.greatest("block", "partner")
    tiles = (
        _merge_anchor_nodes(seats)
        .join(texts, "doc_id")
        .select("doc_id", "text", F.inline("seats"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select(
            "doc_id",
            (F.col("open") & (F.col("block") <= F.col("partner"))).alias("probe"),
            "text",
            "node",
            (right * F.col("opens") + left).alias("tile"),
        )
    )

    def verify_candidates(
        groups: np.ndarray, ids: pa.Array, probes: pa.Array, texts: pa.Array, *_
    ) -> tuple:
        return similarity.spanning_links(
            groups, np.asarray(ids), np.asarray(probes), texts
        )

    partition_key = F.hash("node") + F.col("tile")
    return map_groups(
        tiles,
        ["node", "tile"],
        verify_candidates,
        "node long, root long",
        partition_key,
    )
