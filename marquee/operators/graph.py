"""Co-occurrence pairs and graph algorithms as DataFrame jobs.

``co_occurrence_pairs`` counts, for item pairs, the groups holding both.
A group's items are split into hash blocks of about ``block_size`` items and
block pairs are joined, so a group of any size is spread over many tasks,
each seeing at most two blocks. Items held by fewer than ``min_groups``
groups are dropped first, since no pair of theirs can qualify.

``connected_components``, ``steps_from`` and ``pagerank`` iterate joins over an edge table.
Each round, or every few, is checkpointed to the shared folder, which cuts the
lineage and lets a lost executor recompute only the rounds since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def co_occurrence_pairs(df: DataFrame, group: str, item: str, min_groups: int,
                        block_size: int = 512) -> DataFrame:
    """Rows ``(item_a, item_b, groups)`` with ``item_a < item_b`` held together by
    at least ``min_groups`` distinct groups."""
    gi = df.select(group, item).distinct()
    frequent = gi.groupBy(item).agg(F.count(F.lit(1)).alias("_g")).where(F.col("_g") >= min_groups)
    gi = gi.join(frequent.select(item), item, "left_semi")
    sizes = gi.groupBy(group).agg(F.count(F.lit(1)).alias("_d")).where(F.col("_d") >= 2)
    blocks = (gi.join(sizes, group, "inner")
                .select(group, item,
                        F.ceil(F.col("_d") / block_size).cast("int").alias("_nb"))
                .withColumn("_b", F.pmod(F.xxhash64(item), F.col("_nb")).cast("int")))
    low = blocks.select(group, F.col("_b").alias("_lo"),
                        F.explode(F.sequence(F.col("_b"), F.col("_nb") - 1)).alias("_hi"),
                        F.col(item).alias("_a"))
    high = blocks.select(group, F.explode(F.sequence(F.lit(0), F.col("_b"))).alias("_lo"),
                         F.col("_b").alias("_hi"), F.col(item).alias("_c"))
    # Block pairs multiply rows; spread the join over the configured shuffle
    # partitions so adaptive execution does not merge it into a few tasks.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = (low.repartition(parts, group, "_lo", "_hi").join(high, [group, "_lo", "_hi"], "inner")
                .where((F.col("_lo") < F.col("_hi")) | (F.col("_a") < F.col("_c")))
                .select(F.least("_a", "_c").alias("item_a"), F.greatest("_a", "_c").alias("item_b")))
    return (pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("groups"))
                 .where(F.col("groups") >= min_groups))


def _undirected(edges: DataFrame, src: str, dst: str, weight: str | None = None) -> DataFrame:
    """Each edge in both directions, from one pass over ``edges``."""
    cols = [F.col(weight)] if weight else []
    ways = [F.struct(F.col(a).alias("src"), F.col(b).alias("dst"), *cols) for a, b in ((src, dst), (dst, src))]
    return edges.select(F.explode(F.array(*ways)).alias("way")).select("way.*")


def connected_components(edges: DataFrame, src: str, dst: str,
                         max_rounds: int = 200) -> DataFrame:
    """``(node, component, size)``: component is the smallest node of its component.

    Min-label propagation with pointer jumping: each round a node takes the
    smallest label among itself and its neighbours, then the label of its
    label. Stops when no label changes.
    """
    both = _undirected(edges, src, dst).checkpoint(eager=True)
    labels = (both.select(F.col("src").alias("node")).distinct()
              .withColumn("label", F.col("node")).checkpoint(eager=True))
    for _ in range(max_rounds):
        via = (both.join(labels.withColumnRenamed("node", "dst").withColumnRenamed("label", "_l"),
                         "dst").groupBy(F.col("src").alias("node")).agg(F.min("_l").alias("_m")))
        step = (labels.join(via, "node", "left")
                .select("node", F.least("label", F.coalesce("_m", "label")).alias("label")))
        jumped = (step.alias("s").join(step.alias("t"), F.col("s.label") == F.col("t.node"), "left")
                  .select(F.col("s.node").alias("node"),
                          F.least(F.col("s.label"), F.coalesce(F.col("t.label"), F.col("s.label")))
                          .alias("label")))
        new = jumped.checkpoint(eager=True)
        changed = (new.alias("n").join(labels.alias("o"), "node")
                   .where(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = new
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("node", F.col("label").alias("component"), "size")


def steps_from(edges: DataFrame, src: str, dst: str, start: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """``(node, steps)``: the fewest undirected edges from any node of ``start`` (one column)
    to every node that can be reached. Start nodes without an edge are left out.

    Each round looks only at the neighbours of nodes found in the round before.
    """
    both = _undirected(edges, src, dst).distinct().checkpoint(eager=True)
    frontier = (start.toDF("node").distinct().join(both.select(F.col("src").alias("node")), "node", "left_semi")
                .withColumn("steps", F.lit(0)).checkpoint(eager=True))
    reached = frontier
    for step in range(1, max_rounds + 1):
        frontier = (both.join(frontier.select(F.col("node").alias("src")), "src", "left_semi")
                    .select(F.col("dst").alias("node")).distinct()
                    .join(reached, "node", "left_anti").withColumn("steps", F.lit(step)).checkpoint(eager=True))
        if frontier.isEmpty():
            return reached
        reached = reached.unionByName(frontier).checkpoint(eager=True)
    raise RuntimeError(f"nodes are still being reached after {max_rounds} rounds")


def pagerank(edges: DataFrame, src: str, dst: str, weight: str, damping: float = 0.85,
             tol: float = 1e-12, max_rounds: int = 500, rounds_per_job: int = 5) -> DataFrame:
    """Stationary weighted PageRank of an undirected graph: ``(node, score)``.

    ``score(v) = (1 - d) / V + d * sum_u score(u) * w(u, v) / W(u)``. Several
    rounds run as one job, until no score has moved by more than ``tol`` since
    the job before. Every node has an edge, so each round gives every node a
    score and the scores keep summing to 1.
    """
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The edges stay where their source is, so rounds send scores and not edges.
    both = _undirected(edges, src, dst, weight).repartition(parts, "src").checkpoint(eager=True)
    nodes = both.groupBy(F.col("src").alias("node")).agg(F.sum(weight).alias("_W")).checkpoint(eager=True)
    n = nodes.count()
    scores = nodes.select("node", F.lit(1.0 / n).alias("score"))

    for _ in range(0, max_rounds, rounds_per_job):
        moved = scores
        for _ in range(rounds_per_job):
            shares = moved.join(nodes, "node").select(F.col("node").alias("src"), (F.col("score") / F.col("_W")).alias("_s"))
            moved = (both.join(shares, "src").groupBy(F.col("dst").alias("node"))
                     .agg((F.lit((1 - damping) / n) + damping * F.sum(F.col("_s") * F.col(weight)))
                          .alias("score")))
        # The earlier score rides along, so the check only scans the checkpoint.
        moved = (moved.join(scores.select("node", F.col("score").alias("_old")), "node")
                 .select("node", "score", F.abs(F.col("score") - F.col("_old")).alias("_moved"))
                 .checkpoint(eager=True))
        scores = moved.select("node", "score")
        delta = moved.agg(F.max("_moved")).first()[0]
        if delta is None or delta <= tol:
            return scores
    raise RuntimeError(f"pagerank did not converge in {max_rounds} rounds")
