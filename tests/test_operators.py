"""Hand-worked edge cases for the operators."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardflow import schemas
from cardflow.functions.columns import ieee_greater, round_cents
from cardflow.operators.graph import connected_components
from cardflow.operators.projections import conform
from cardflow.operators.ranking import exact_share_pick, gap_free_ids, top_n_per_group
from cardflow.sources.tables import parquet_scan


def test_nan_and_null_amounts_are_not_above_the_limit(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (220.0,), (-5.0,), (220.5,)], "a double")
    assert [r.f for r in df.select(ieee_greater("a", 220.0).alias("f")).collect()] == [False, False, False, False, True]


def test_half_to_even_cents_follow_numpy(spark):
    values = [1.015, 0.125, 2.675, 250.0, 0.005, 0.015, 1e-9, 123456.785, 33.335, 10.0 * 5 * 5]
    df = spark.createDataFrame([(v,) for v in values], "a double")
    got = [r.c for r in df.select(round_cents("a").alias("c")).collect()]
    assert got == [float(np.round(v, 2)) for v in values]
    assert got[:2] == [1.01, 0.12]


def test_exact_share_pick_sizes(spark):
    rows = [(g, i) for g, n in ((1, 2), (2, 3), (3, 5), (4, 6)) for i in range(n)]
    pool = spark.createDataFrame(rows, "g long, TRANSACTION_ID long").withColumn(
        "TRANSACTION_ID", F.col("g") * 100 + F.col("TRANSACTION_ID"))
    u = F.lit(0.5) / (F.col("TRANSACTION_ID") % 7 + 1)
    picked = exact_share_pick(pool, ["g"], u, "TRANSACTION_ID", 3, buckets=4)
    counts = {r.g: r["count"] for r in picked.groupBy("g").count().collect()}
    assert counts == {2: 1, 3: 1, 4: 2}
    # the smallest draws win: in group 4 (ids 400 to 405), u is smallest for 405 and 404
    assert sorted(r.TRANSACTION_ID for r in picked.filter("g = 4").collect()) == [404, 405]


def test_second_of_day_bounds(spark):
    df = spark.createDataFrame([(0.9,), (1.0,), (86399.9,), (86400.0,)], "s double")
    kept = df.select(F.col("s").cast("long").alias("t")).filter((F.col("t") > 0) & (F.col("t") < 86400))
    assert [r.t for r in kept.collect()] == [1, 86399]


def test_mixed_batch_files_read_whole(spark, scratch):
    path = f"{scratch}/tx.parquet"
    numbered = spark.createDataFrame(
        [(0, "2022-01-01 00:00:01", 1, 2, 3.0, 1, 0, 0, 0)],
        "TRANSACTION_ID long, TX_DATETIME string, CUSTOMER_ID long, TERMINAL_ID long, TX_AMOUNT double, "
        "TX_TIME_SECONDS long, TX_TIME_DAYS long, TX_FRAUD long, TX_FRAUD_SCENARIO long").withColumn(
        "TX_DATETIME", F.col("TX_DATETIME").cast("timestamp_ntz"))
    numbered.write.mode("append").parquet(path)
    numbered.drop("TRANSACTION_ID").write.mode("append").parquet(path)
    back = parquet_scan(spark, path, schemas.TRANSACTIONS).collect()
    assert len(back) == 2 and sorted(r.TRANSACTION_ID is None for r in back) == [False, True]


def test_conform_rejects_missing_columns(spark):
    df = spark.createDataFrame([(1,)], "CUSTOMER_ID long")
    try:
        conform(df, schemas.CUSTOMERS)
        raise AssertionError("a missing column must be an error")
    except ValueError:
        pass


def test_top_n_per_group_and_gap_free_ids(spark):
    df = spark.createDataFrame([(g, v) for g in range(3) for v in range(10)], "g long, v long")
    top = top_n_per_group(df, ["g"], [F.col("v").desc()], 2).collect()
    assert sorted((r.g, r.v) for r in top) == [(0, 8), (0, 9), (1, 8), (1, 9), (2, 8), (2, 9)]
    ids = gap_free_ids(df.repartition(5), ["v", "g"], 100, "id")
    got = sorted((r.id, r.v, r.g) for r in ids.collect())
    assert [i for i, _, _ in got] == list(range(100, 130))
    assert [(v, g) for _, v, g in got] == sorted((v, g) for g in range(3) for v in range(10))


def test_sampling_operators(spark):
    from cardflow.operators.sampling import pick_element, poisson_expand, seeded_columns

    df = spark.range(2000).withColumnRenamed("id", "k")
    drawn = seeded_columns(df, ["k"], {"x": ("uniform", 0, 100), "z": ("normal", 10.0, 2.0)}, seed=3)
    s = drawn.agg(F.min("x"), F.max("x"), F.avg("z"), F.stddev("z")).first()
    assert 0 <= s[0] and s[1] <= 100 and abs(s[2] - 10) < 0.2 and abs(s[3] - 2) < 0.2
    assert drawn.exceptAll(seeded_columns(df.repartition(7), ["k"], {"x": ("uniform", 0, 100),
                                                                     "z": ("normal", 10.0, 2.0)}, 3)).count() == 0
    copies = poisson_expand(df, ["k"], 2.0, seed=1)
    per = copies.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.max("copy").alias("m"))
    assert per.filter("m + 1 <> n").count() == 0
    assert abs(copies.count() / 2000 - 2.0) < 5 * (2.0 / 2000) ** 0.5
    arrays = spark.createDataFrame([(1, [5, 6, 7]), (2, []), (3, None), (4, [9])], "k long, a array<bigint>")
    picked = {r.k: r.t for r in pick_element(arrays, ["k"], "a", 0, "t").collect()}
    assert set(picked) == {1, 4} and picked[1] in (5, 6, 7) and picked[4] == 9
    ts = spark.createDataFrame([("2022-01-02 00:00:00", 1), ("2022-01-01 00:00:00", 2), ("2022-01-01 00:00:00", 1)],
                               "t string, c long").withColumn("t", F.col("t").cast("timestamp_ntz"))
    ids = gap_free_ids(ts, ["t", "c"], 10, "TRANSACTION_ID").orderBy("TRANSACTION_ID").collect()
    assert [(r.TRANSACTION_ID, r.c) for r in ids] == [(10, 1), (11, 2), (12, 1)]


def test_rows_of_one_timestamp_are_numbered_in_many_tasks(spark):
    df = spark.range(20_000).selectExpr("IF(id < 19000, 5L, id) AS t", "id * 7919 % 20000 AS v")
    ids = gap_free_ids(df, ["t", "v"], 10, "id")
    rows = ids.select("id", "t", "v", F.spark_partition_id().alias("task")).toPandas().sort_values("id")
    assert rows["id"].tolist() == list(range(10, 20_010))
    assert rows[["t", "v"]].apply(tuple, axis=1).is_monotonic_increasing
    assert rows.groupby("task").size().max() < 10_000


def test_unfinished_components_are_an_error(spark):
    chain = spark.range(40).selectExpr("id AS src", "id + 1 AS dst")
    with pytest.raises(RuntimeError):
        connected_components(chain, max_rounds=1)
