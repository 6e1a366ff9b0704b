"""Graph algorithms over edge DataFrames, as iterated joins and aggregations.

Both algorithms cut their lineage with reliable checkpoints to the shared checkpoint
folder every few rounds, so a lost executor recomputes at most a few rounds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.session import bucketed, checkpointed


def _normalise(edges: DataFrame, a: str, b: str) -> DataFrame:
    return edges.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).filter("a <> b").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return (row[0], row[1])


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 200) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which
    converge in a logarithmic number of rounds to stars around each component's
    smallest node. Every step is a grouped minimum and a join over the edge table, so
    a hub node is reduced map-side and its neighbours are never gathered in one task.
    Node ids are longs; returns (node, component).
    """
    nodes = edges.select(F.col(src).alias("node")).union(edges.select(F.col(dst).alias("node"))).distinct()
    e = checkpointed(_normalise(edges, src, dst))
    last = _fingerprint(e)
    for _ in range(max_rounds):
        # Large star: each node links its larger neighbours to its smallest neighbour.
        sym = e.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
            e.select(F.col("b").alias("u"), F.col("a").alias("v")))
        low = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = sym.filter(F.col("v") > F.col("u")).join(low, "u").select("v", "m")
        e = _normalise(large, "v", "m")
        # Small star: each node links itself and its smaller neighbours to the smallest.
        low = e.groupBy(F.col("b").alias("u")).agg(F.min("a").alias("m"))
        small = e.join(low, e["b"] == low["u"]).select(F.col("a").alias("x"), "m").union(
            low.select(F.col("u").alias("x"), "m"))
        e = checkpointed(_normalise(small, "x", "m"))
        now = _fingerprint(e)
        if now == last:
            break
        last = now
    else:
        raise RuntimeError(f"components still change after {max_rounds} rounds")
    root = e.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("component"))
    return nodes.join(root, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


#: A node with more edges than this has them spread over several buckets.
BUCKET_EDGES = 1_000_000


def random_walk_with_restart(edges: DataFrame, restart: DataFrame, alpha: float = 0.15, tol: float = 1e-9,
                             checkpoint_every: int = 10, bucket_edges: int = BUCKET_EDGES) -> DataFrame:
    """Personalised PageRank on an undirected weighted graph, by Chebyshev iteration.

    ``edges`` holds (src, dst, w), every edge in both directions with equal weight. A walk
    step from src moves to dst with probability w / (total w out of src). ``restart`` holds
    (node, p), one row per node, summing to 1 over nodes that have edges; without restart
    mass every score is 0. Returns (node, s) with s = alpha p + (1 - alpha) P^T s, where the
    errors of all nodes together stay below ``tol``.

    With c = 1 - alpha, the eigenvalues of c P^T lie between -c and c. Mixing each power
    step with the vector before it then shrinks the error by c / (1 + sqrt(1 - c^2)) per
    step instead of by c. That fixes the number of steps up front.

    The transition table is written once, bucketed by the node it joins on, so that a step
    moves only scores and partial sums. Each node also has a row that leads to itself and
    carries its earlier score, so a step is one join and one grouped sum. The edges of a
    node with more than ``bucket_edges`` of them are spread over buckets.
    """
    c = 1.0 - alpha
    nodes = edges.groupBy("src").agg(F.sum("w").alias("total"), F.ceil(F.count(F.lit(1)) / bucket_edges).alias("copies"))
    nodes = checkpointed(nodes.join(restart.withColumnRenamed("node", "src"), "src", "left")
                         .withColumn("p", F.coalesce("p", F.lit(0.0))))
    # Errors shrink in the norm that weighs a node by 1 / total; this turns it into their plain sum.
    size = nodes.agg(F.sqrt(F.sum("total") * F.sum(F.col("p") * F.col("p") / F.col("total")))).first()[0]
    if not size:
        return nodes.select(F.col("src").alias("node"), F.lit(0.0).alias("s"))
    steps = max(1, math.ceil(math.log(2.0 * size / tol) / math.log((1.0 + math.sqrt(1.0 - c * c)) / c)))

    moves = edges.join(nodes, "src").select(
        "src", F.pmod(F.xxhash64("dst"), "copies").alias("part"), "dst", (F.lit(c) * F.col("w") / F.col("total")).alias("q"),
        F.lit(None).cast("double").alias("p"), F.lit(None).cast("long").alias("copies"))
    stays = nodes.select("src", F.lit(0).cast("long").alias("part"), F.col("src").alias("dst"), F.lit(0.0).alias("q"),
                         (F.lit(alpha) * F.col("p")).alias("p"), "copies")
    state = nodes.select("src", (F.lit(alpha) * F.col("p")).alias("s"), F.lit(0.0).alias("earlier"), "copies")
    with bucketed(moves.unionByName(stays), "src", "part") as table:
        weight = 2.0
        for done in range(2, steps + 1):
            weight = 1.0 / (1.0 - c * c * weight / 4.0)
            sent = state.select("src", "s", "earlier", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("part"))
            own = F.col("p").isNotNull()
            state = (table.join(sent, ["src", "part"]).groupBy("dst").agg(
                F.sum(F.when(own, F.lit(weight) * F.col("p") + F.lit(1.0 - weight) * F.col("earlier"))
                      .otherwise(F.lit(weight) * F.col("q") * F.col("s"))).alias("next"),
                F.max(F.when(own, F.col("s"))).alias("earlier"), F.max("copies").alias("copies"))
                .select(F.col("dst").alias("src"), F.col("next").alias("s"), "earlier", "copies"))
            if done % checkpoint_every == 0:
                state = checkpointed(state)
        # Scores are not negative; an error below ``tol`` can make them so.
        return checkpointed(state.select(F.col("src").alias("node"), F.greatest("s", F.lit(0.0)).alias("s")))
