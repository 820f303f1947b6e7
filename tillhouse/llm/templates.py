"""Prune similarity candidates that only share a template, using counts instead of comparisons.

Pages from one template are similar enough to land in the same nodes at every depth of a similarity
search, but rarely match. A shingle is *exclusive* if it appears in no text from another group, and
*shared* otherwise. Exclusive shingles add to every union but to no intersection, so at a
threshold ``t``:

- a text whose fraction of shared shingles is below ``t`` cannot match any other group;
- a text is *loose* if ``2 t exclusive > (1 - t) shared``, and loose texts from different groups
  never match.

Both bounds are exact and cost one aggregation over the shingles, however many texts share them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import parent_indices
from tillhouse.llm.batches import map_slices
from tillhouse.llm.shingles import Similarity
from tillhouse.llm.tables import find_conflicting_keys
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import Materializer


def comparison_groups(
    docs: DataFrame, similarity: Similarity, materialize: Materializer
) -> DataFrame:
    """Return ``(doc_id, group)`` for the documents that may match a document in another group.

    ``docs`` has columns ``(doc_id, group, text)``. Documents in the same group need no comparison.
    Groups whose texts are all loose are merged under the smallest of their group ids. If several
    rows share a document id, the one most likely to match determines the result.
    """

    def explode_shingles(doc_ids: pa.Array, groups: pa.Array, texts: pa.Array) -> tuple:
        shingles, offsets = similarity.sets(texts)
        sizes = np.diff(offsets)
        row_indices = parent_indices(sizes)
        return (
            doc_ids.take(row_indices),
            groups.take(row_indices),
            sizes[row_indices],
            shingles.view(np.int64),
        )

    schema = "doc_id long, group long, size long, shingle long"
    doc_shingles = map_slices(
        docs.select("doc_id", "group", "text"), explode_shingles, schema
    )
    shared_count, size = F.col("count"), F.col("size")
    numerator, denominator = similarity.ratio
    is_loose = (
        2 * numerator * (size - shared_count) > (denominator - numerator) * shared_count
    )
    candidates = materialize(
        doc_shingles.join(
            materialize(find_conflicting_keys(doc_shingles, "shingle", "group")),
            "shingle",
            "left_semi",
        )
        .groupBy("doc_id", "group", "size")
        .count()
        .filter(denominator * shared_count >= numerator * size)
        .groupBy("doc_id", "group")
        .agg(F.every(is_loose).alias("loose"))
    )
    groups = candidates.groupBy("group").agg(F.every("loose").alias("loose"))
    min_loose_group = groups.filter("loose").agg(F.min("group")).scalar()
    return lookup(candidates.drop("loose"), groups, "group", "inner").select(
        "doc_id",
        F.when(F.col("loose"), min_loose_group)
        .otherwise(F.col("group"))
        .alias("group"),
    )
