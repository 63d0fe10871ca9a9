"""Iterative graph algorithms as DataFrame jobs.

Vertices and edges are DataFrames; every round is a join of the current
vertex state with the edges followed by a grouped aggregation, so the work
is partitioned by vertex and never gathered in one place.  Vertex state is
materialised each round and its lineage is cut with ``checkpoint()`` (stored
under ``spark.checkpoint.dir``) every few rounds, so a lost executor only
recomputes from the last checkpoint.  Joins carry no broadcast hint: adaptive
execution measures the materialised vertex state and broadcasts it only when
it is below ``spark.sql.adaptive.autoBroadcastJoinThreshold``, falling back
to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECKPOINT_EVERY = 8


class _Rounds:
    """Materialises each round's state; every few rounds it is checkpointed instead."""

    def __init__(self, every: int = CHECKPOINT_EVERY):
        self.every = every
        self.count = 0

    def keep(self, state: DataFrame) -> DataFrame:
        self.count += 1
        if self.count % self.every == 0:
            return state.checkpoint(eager=True)
        kept = state.cache()
        kept.count()
        return kept


PAGERANK_ROUNDS_PER_BATCH = 8


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85,
             relative_error: float = 1e-6,
             rounds_per_batch: int = PAGERANK_ROUNDS_PER_BATCH) -> DataFrame:
    """PageRank over weighted directed edges, with uniform teleport and dangling mass.

    ``vertices`` has column ``id``; ``edges`` has ``src``, ``dst`` and
    ``weight``.  With uniform teleport, redistributing dangling mass
    uniformly only rescales the solution of ``x = (1-d)/N + d * P^T x``
    (P with zero rows for dangling vertices), so the rounds iterate that
    system and the result is normalised to sum to one at the end.

    Rounds run in batches of ``rounds_per_batch`` between materialisations.
    The map is a contraction with factor ``d`` in the 1-norm, so after a
    batch of B rounds the remaining error is at most
    ``d^B / (1 - d^B) * |x_new - x_old|_1``; every value is at least
    ``(1-d)/N``, which turns that into a bound on the relative error of each
    vertex.  Rounds stop once that bound is below ``relative_error``.
    """
    n = vertices.count()
    if n == 0:
        return vertices.select(F.col("id"), F.lit(None).cast("double").alias("pagerank"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    transitions = (edges.join(out_weight, "src")
                        .select("src", "dst", (F.col("weight") / F.col("_w")).alias("p"))
                        .checkpoint(eager=True))
    everyone = vertices.select(F.col("id").alias("dst"), F.lit(0.0).alias("s"))
    teleport = (1.0 - damping) / n
    shrink = damping ** rounds_per_batch / (1.0 - damping ** rounds_per_batch)
    floor = (1.0 - damping) / n
    rounds = _Rounds(every=4)
    ranks = rounds.keep(vertices.select("id", F.lit(1.0 / n).alias("r")))
    while True:
        state = ranks
        for _ in range(rounds_per_batch):
            contrib = (transitions.join(state.withColumnRenamed("id", "src"), "src")
                                  .select("dst", (F.col("p") * F.col("r")).alias("s")))
            state = (contrib.unionByName(everyone).groupBy("dst")
                            .agg((F.lit(teleport) + F.lit(damping) * F.sum("s")).alias("r"))
                            .withColumnRenamed("dst", "id"))
        updated = rounds.keep(state)
        change = (updated.join(ranks.withColumnRenamed("r", "_old"), "id")
                         .agg(F.sum(F.abs(F.col("r") - F.col("_old")))).first()[0])
        ranks.unpersist()
        ranks = updated
        if change is None or shrink * change <= relative_error * floor:
            break
    total = ranks.agg(F.sum("r")).first()[0]
    return ranks.select(F.col("id"), (F.col("r") / F.lit(total)).alias("pagerank"))


LABEL_ROUNDS_PER_BATCH = 4


def _changed(updated: DataFrame, previous: DataFrame, value: str) -> bool:
    """Did any vertex appear or change its ``value`` between two states?"""
    old = previous.withColumnRenamed(value, "_old")
    return (updated.join(old, "id", "left")
                   .where(F.col("_old").isNull() | (F.col(value) != F.col("_old")))
                   .limit(1).count() > 0)


def connected_components(vertices: DataFrame, edges: DataFrame,
                         rounds_per_batch: int = LABEL_ROUNDS_PER_BATCH) -> DataFrame:
    """Label every vertex with the smallest id of its undirected component.

    Minimum-label propagation: each round a vertex takes the smallest label
    among itself and its neighbours (a self-loop per vertex carries its own
    label, so every round is one join and one aggregation).  Labels only
    decrease, so extra rounds after convergence change nothing; rounds run in
    batches between materialisations and stop after a batch that changes no
    label.
    """
    links = (edges.select("src", "dst")
                  .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
                  .unionByName(vertices.select(F.col("id").alias("src"), F.col("id").alias("dst")))
                  .distinct().checkpoint(eager=True))
    rounds = _Rounds()
    labels = rounds.keep(vertices.select("id", F.col("id").alias("label")))
    while True:
        state = labels
        for _ in range(rounds_per_batch):
            state = (links.join(state.withColumnRenamed("id", "src"), "src")
                          .groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("label")))
        updated = rounds.keep(state)
        moved = _changed(updated, labels, "label")
        labels.unpersist()
        labels = updated
        if not moved:
            break
    return labels


HOP_ROUNDS_PER_BATCH = 4


def bfs_hops(vertices: DataFrame, edges: DataFrame, source: str,
             rounds_per_batch: int = HOP_ROUNDS_PER_BATCH) -> DataFrame:
    """Fewest directed edges from ``source`` to every reachable vertex.

    Each round relaxes every edge once: a vertex's distance becomes the
    smallest of its own (a zero-length self-loop) and its predecessors' plus
    one.  Distances only shrink and the reached set only grows, so rounds run
    in batches between materialisations and stop after a batch that changes
    nothing.
    """
    links = (edges.select("src", "dst", F.lit(1).alias("w")).distinct()
                  .unionByName(vertices.select(F.col("id").alias("src"), F.col("id").alias("dst"),
                                               F.lit(0).alias("w")))
                  .checkpoint(eager=True))
    rounds = _Rounds()
    visited = rounds.keep(vertices.sparkSession.createDataFrame([(source, 0)], "id string, hops int"))
    while True:
        state = visited
        for _ in range(rounds_per_batch):
            state = (links.join(state.withColumnRenamed("id", "src"), "src")
                          .groupBy(F.col("dst").alias("id"))
                          .agg(F.min(F.col("hops") + F.col("w")).cast("int").alias("hops")))
        grown = rounds.keep(state)
        moved = _changed(grown, visited, "hops")
        visited.unpersist()
        visited = grown
        if not moved:
            break
    return visited
