"""Graph queries against small brute-force references."""

from collections import defaultdict

import numpy as np


def _tx(spark, pairs, fraud=None):
    fraud = fraud or [0] * len(pairs)
    rows = [(c, t, f) for (c, t), f in zip(pairs, fraud)]
    return spark.createDataFrame(rows, "CUSTOMER_ID long, TERMINAL_ID long, TX_FRAUD long")


def _power_reference(pairs, fraud, alpha=0.15):
    w = defaultdict(float)
    for (c, t) in pairs:
        w[(("c", c), ("t", t))] += 1
    nodes = sorted({n for e in w for n in e})
    idx = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for (a, b), x in w.items():
        m[idx[a], idx[b]] += x
        m[idx[b], idx[a]] += x
    p_mat = m / m.sum(axis=1, keepdims=True)
    p = np.zeros(len(nodes))
    for (c, t), f in zip(pairs, fraud):
        p[idx[("t", t)]] += f
    p /= p.sum()
    s = np.linalg.solve(np.eye(len(nodes)) - (1 - alpha) * p_mat.T, alpha * p)
    return {("customer" if k == "c" else "terminal", v): s[i] for (k, v), i in idx.items()}


def test_walk_spreads_busy_nodes_and_leaves_no_table(spark):
    from pyspark.sql import functions as F

    from cardflow.operators.graph import random_walk_with_restart

    pairs = [(1, 1), (1, 2), (2, 2), (2, 2), (3, 3), (3, 1), (4, 4), (4, 3), (5, 4)]
    fraud = [0, 1, 0, 0, 0, 0, 1, 0, 1]
    w = _tx(spark, pairs, fraud).groupBy("CUSTOMER_ID", "TERMINAL_ID").agg(F.count(F.lit(1)).cast("double").alias("w"))
    c, t = F.col("CUSTOMER_ID") * 2, F.col("TERMINAL_ID") * 2 + 1
    edges = w.select(c.alias("src"), t.alias("dst"), "w").union(w.select(t.alias("src"), c.alias("dst"), "w"))
    # fraud rows: one at terminal 2 (node 5), two at terminal 4 (node 9)
    restart = spark.createDataFrame([(5, 1 / 3), (9, 2 / 3)], "node long, p double")
    got = {r.node: r.s for r in random_walk_with_restart(edges, restart, checkpoint_every=7, bucket_edges=1).collect()}
    ref = _power_reference(pairs, fraud)
    for (kind, ident), v in ref.items():
        node = ident * 2 + (0 if kind == "customer" else 1)
        assert abs(got[node] - v) < 1e-9, (kind, ident, got[node], v)
    assert not [x.name for x in spark.catalog.listTables() if "bucketed" in x.name]
