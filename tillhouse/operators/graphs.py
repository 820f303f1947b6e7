"""Iterative graph algorithms implemented with joins and aggregations.

Each pass is checkpointed to shared scratch storage, which truncates lineage and means that losing
an executor only reruns its active tasks. Checkpoints are deleted once the result is materialized.
"""

from __future__ import annotations

from functools import reduce
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import total
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize, short_lived

_STEPS_PER_PASS = 6
# Vary the pass length so that every short cycle's period divides the length of some pass.
_PASS_LENGTHS = 2, 3, 4, 5, 6


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` pairs, where ``root`` is the smallest node in the component.

    ``edges_df`` holds undirected edges in two columns. Roots have no output row of their own.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014): the edge count never grows, long chains shrink geometrically, and
    the neighbours of a high-degree node are only ever aggregated to their minimum.
    """
    endpoint_cols = edges_df.columns
    with short_lived(edges_df.sparkSession) as checkpoint:
        edges_df = checkpoint(
            edges_df.select(
                F.greatest(*endpoint_cols).alias("node"),
                F.least(*endpoint_cols).alias("root"),
            )
            .filter(F.col("node") != F.col("root"))
            .distinct()
        )
        while not _is_star_forest(edges_df):
            edges_df = checkpoint(_small_star(checkpoint(_large_star(edges_df))))
        return materialize(edges_df)


def _get_min_neighbours(edges_df: DataFrame, key_alias: str) -> DataFrame:
    return edges_df.groupBy(F.col("node").alias(key_alias)).agg(
        F.min("root").alias("least")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    joined_df = lookup(edges_df, _get_min_neighbours(edges_df, "root"), "root")
    return joined_df.select(
        "node", F.coalesce("least", "root").alias("root")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    joined_df = lookup(edges_df, _get_min_neighbours(edges_df, "node"), "node", "inner")
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(node.alias("node"), F.col("least").alias("root")).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a root has exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees_df.filter((F.col("points") == 1) & (F.col("edges") > 1)).isEmpty()


def page_rank(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
) -> DataFrame:
    """Compute weighted PageRank as ``(node, rank)``, with ranks summing to 1.

    Takes ``(node)`` rows and ``(source, target, weight)`` edges. The random walk follows an edge
    with probability ``damping``. Otherwise, and always from a dangling node, it teleports to a
    random node. The L1 error of the ranks is below ``tolerance``.

    Any constant teleport mass converges to a scalar multiple of the ranks. It is therefore fixed
    for several iterations, which need no global sum and run as one job, and updated between passes.
    """
    if not 0 <= damping < 1:
        raise ValueError("The damping must be at least 0 and below 1")
    out_weights_df = edges_df.groupBy("source").agg(F.sum("weight").alias("outflow"))
    with short_lived(edges_df.sparkSession) as checkpoint:
        transitions_df = checkpoint(
            lookup(edges_df, out_weights_df, "source", "inner").select(
                F.col("source").alias("node"),
                "target",
                (damping * F.col("weight") / F.col("outflow")).alias("chance"),
            )
        )
        out_probabilities_df = transitions_df.groupBy("node").agg(
            F.sum("chance").alias("leaves")
        )
        ranks_df = checkpoint(
            nodes_df.join(out_probabilities_df, "node", "left").withColumn(
                "rank", F.lit(1.0)
            )
        )
        num_nodes = ranks_df.count()

        contraction = damping**_STEPS_PER_PASS
        teleport_mass, total_mass, error = 1 - damping, num_nodes, float("inf")
        while num_nodes and error >= tolerance:
            ranks_df = checkpoint(
                _run_power_iterations(ranks_df, transitions_df, teleport_mass)
            )
            total_mass, propagated_mass, l1_delta = ranks_df.agg(
                F.sum("rank"),
                total(F.col("rank") * F.col("leaves")),
                F.sum(F.abs(F.col("rank") - F.col("before"))),
            ).first()
            error = 2 * l1_delta / total_mass * contraction / (1 - contraction)
            teleport_mass = (total_mass - propagated_mass) / num_nodes
        return materialize(
            ranks_df.select("node", (F.col("rank") / total_mass).alias("rank"))
        )


def _run_power_iterations(
    ranks_df: DataFrame, transitions_df: DataFrame, teleport_mass: float
) -> DataFrame:
    teleport_df = ranks_df.select(
        "node",
        "leaves",
        F.col("rank").alias("before"),
        F.lit(teleport_mass).alias("rank"),
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("leaves", "before", "rank")]
    contribution_cols = F.col("target").alias("node"), (
        F.col("rank") * F.col("chance")
    ).alias("rank")
    for _ in range(_STEPS_PER_PASS):
        contributions_df = lookup(
            transitions_df, ranks_df.select("node", "rank"), "node", "inner"
        ).select(*contribution_cols)
        ranks_df = (
            teleport_df.unionByName(contributions_df, allowMissingColumns=True)
            .groupBy("node")
            .agg(*sum_exprs)
        )
    return ranks_df


def compute_hitting_probabilities(
    origins_df: DataFrame,
    transitions_df: DataFrame,
    tolerance: float,
    residual_weight: float = 0.5,
) -> DataFrame:
    """For each ``(origin, mass)``, compute the mass that hits the target before returning.

    The result is in the ``arrived`` column. ``transitions_df`` holds the
    ``(state, next_state, chance)`` rows of an absorbing Markov chain, where a null next state is
    the target.

    Each origin's mass is propagated along these sparse transitions until the unabsorbed residual
    is at most ``tolerance``, which bounds the error. The fraction ``residual_weight`` of the
    residual counts as arrived. Origins with little mass thus converge in a few steps and visit few
    states.
    """
    if tolerance <= 0:
        raise ValueError("The tolerance must be positive")
    walks_df = origins_df.select("origin", F.col("origin").alias("state"), "mass")
    converged_dfs = [walks_df.withColumn("mass", F.lit(0.0))]
    with short_lived(origins_df.sparkSession) as checkpoint:
        transitions_df = checkpoint(transitions_df)
        for num_steps in cycle(_PASS_LENGTHS):
            updated_df = checkpoint(
                _extrapolate_walks(
                    walks_df, _propagate_mass(walks_df, transitions_df, num_steps)
                )
            )
            is_converged = F.col("under_way") <= tolerance
            converged_dfs.append(updated_df.filter(is_converged).drop("under_way"))
            walks_df = updated_df.filter(~is_converged).drop("under_way")
            if walks_df.isEmpty():
                break
        arrived_mass = F.sum(
            F.col("mass") * F.when(F.isnull("state"), 1).otherwise(residual_weight)
        )
        final_states_df = reduce(DataFrame.union, converged_dfs)
        return materialize(
            final_states_df.groupBy("origin").agg(arrived_mass.alias("arrived"))
        )


def _propagate_mass(
    walks_df: DataFrame, transitions_df: DataFrame, num_steps: int
) -> DataFrame:
    probability = F.when(F.isnull("state"), 1).otherwise(F.col("chance"))
    for _ in range(num_steps):
        walks_df = (
            walks_df.join(transitions_df, "state", "left")
            .filter(
                probability.isNotNull()
                & ~F.col("next_state").eqNullSafe(F.col("origin"))
            )
            .groupBy("origin", F.col("next_state").alias("state"))
            .agg(F.sum(F.col("mass") * probability).alias("mass"))
        )
    return walks_df


def _extrapolate_walks(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Linearly extrapolate each origin's change over a pass to minimise its residual mass.

    Every affine combination of two iterates has the same hitting probability, so this is exact.
    It speeds up cycles with a low exit probability, which could take arbitrarily many steps.
    """

    def sum_unabsorbed(value: Column) -> Column:
        unabsorbed_sum = F.sum(F.when(F.isnotnull("state"), value))
        return F.zeroifnull(unabsorbed_sum.over(Window.partitionBy("origin")))

    old = F.col("old")
    new = F.col("mass")
    extrapolated = F.col("leap")
    step_size = F.try_divide(
        sum_unabsorbed(old * (old - new)), sum_unabsorbed((old - new) ** 2)
    )
    residual = sum_unabsorbed(F.abs(new))
    extrapolated_residual = sum_unabsorbed(F.abs(extrapolated))
    return (
        after_df.unionByName(
            before_df.withColumnRenamed("mass", "old"), allowMissingColumns=True
        )
        .repartition("origin")
        .groupBy("origin", "state")
        .agg(total(old).alias("old"), total(new).alias("mass"))
        .withColumn("leap", F.coalesce(old + step_size * (new - old), new))
        .select(
            "origin",
            "state",
            F.when(extrapolated_residual < residual, extrapolated)
            .otherwise(new)
            .alias("mass"),
            F.least(residual, extrapolated_residual).alias("under_way"),
        )
    )
