"""Jobs that maintain, extend and question the stored history."""

import datetime as dt
import glob
import shutil
from collections import Counter

import pytest

from cardflow import schemas
from cardflow.functions.columns import batch_start, python_quoted
from cardflow.plans import incoming, investigation, recovery, reports
from cardflow.session import unsorted_writes
from cardflow.sources.tables import read_table


def transactions(spark, rows):
    """Made-up rows of (customer, terminal, time, amount, scenario) in one batch from 2022-01-01."""
    start = dt.datetime(2022, 1, 1)
    full = [(None, at, c, t, a, int((at - start).total_seconds()), (at - start).days, int(s > 0), s) for c, t, at, a, s in rows]
    return spark.createDataFrame(full, schemas.TRANSACTIONS)


def bag(df):
    return Counter(repr(tuple(r)) for r in df.collect())


# --- merging small files

SCHEMA = schemas.STORED_TRANSACTIONS


def data_names(path):
    return sorted(glob.glob(f"{path}/batch_start=*/*.parquet"))


def test_unsorted_writes(spark):
    spark.range(3).selectExpr("id", "id % 2 AS part").write.partitionBy("part").mode("overwrite").saveAsTable("written")
    plan = lambda: spark.sql("EXPLAIN INSERT INTO written SELECT id, id % 2 FROM range(9)").first()[0]
    try:
        assert "Sort [" in plan()
        with unsorted_writes(spark):
            assert "Sort [" not in plan()
            spark.sql("INSERT INTO written SELECT id, id % 5 FROM range(0, 50, 1, 1)")
        assert "Sort [" in plan() and spark.table("written").count() == 53
        assert spark.table("written").filter("part = 4").count() == 10
    finally:
        spark.sql("DROP TABLE written")


# --- late labels


# --- shifts between distributions

def test_shift_of_equal_disjoint_and_empty_tables(spark):
    at = dt.datetime(2022, 1, 1, 12)
    low = transactions(spark, [(1, 1, at, a, 0) for a in (1.0, 2.0, 2.0, float("nan"))])
    high = transactions(spark, [(1, 1, at, a, 0) for a in (3.0, 4.0)])
    shift = lambda a, b: {r.measure: r for r in incoming.distribution_shift(a, b).collect()}
    assert shift(low, low.union(low))["amount"].shift == 0
    found = shift(low, high)
    assert found["amount"].shift == 1 and found["second_of_day"].shift == 0
    assert (found["amount"].history_values, found["second_of_day"].history_values) == (3, 4)
    none = shift(low, high.limit(0))
    assert none["amount"].shift is None and none["amount"].batch_values == 0 and none["amount"].history_values == 3
    assert {m: r.shift for m, r in shift(low.limit(0), low.limit(0)).items()} == {"amount": None, "second_of_day": None}


# --- purchase points

def test_exposure_span_has_exact_edges(spark):
    fraud, second = dt.datetime(2022, 2, 10, 12), dt.timedelta(seconds=1)
    span = dt.timedelta(days=28)
    rows = [(1, 9, fraud, 5.0, 3), (1, 10, fraud - span, 5.0, 0), (1, 11, fraud - span - second, 5.0, 0),
            (1, 12, fraud - second, 5.0, 1), (1, 13, fraud + second, 5.0, 3), (2, 10, fraud, 5.0, 0)]
    expected = {10: (1, 2, 0.5), 12: (1, 1, 1.0)}
    for tx in (transactions(spark, rows), transactions(spark, rows * 3)):
        assert {r[0]: tuple(r)[1:] for r in investigation.purchase_points(tx).collect()} == expected


# --- copied cards, unreported fraud


def test_new_entries_cover_open_fraud_once(spark, data_dir, scratch):
    day = lambda n: dt.datetime(2022, 1, 1, 5) + dt.timedelta(days=n)
    tx = transactions(spark, [(1, 7, day(n), 5.0, 3) for n in (0, 0, 13, 14, 30)] + [(2, 8, day(n), 5.0, 2) for n in (0, 27, 28)] + [(3, 9, day(1), 5.0, 1)])
    known = spark.createDataFrame([(4, "terminal", None, 8, dt.date(2021, 12, 5), None)], schemas.WATCHLIST)
    known.write.parquet(f"{scratch}/watchlist.parquet")
    found = investigation.extend_stored_watchlist(spark, f"{scratch}/watchlist.parquet", tx)
    expected = {("customer", 1, 0): 3, ("customer", 1, 14): 1, ("customer", 1, 30): 1, ("terminal", 8, 27): 2}
    assert {(r.entity_type, r.entity_id, (r.start_date - day(0).date()).days): r.fraud_rows for r in found.collect()} == expected
    stored = spark.read.schema(schemas.WATCHLIST).parquet(f"{scratch}/watchlist.parquet")
    assert sorted(r.watch_id for r in stored.collect()) == [4, 5, 6, 7, 8]
    assert investigation.unreported_fraud(tx, stored).count() == 0


# --- rejected rows

def test_recovery_can_be_repeated(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    recovery.ingest_tx_batch(spark, root, scratch)
    read_table(spark, root, "customer_profiles").write.parquet(f"{scratch}/customer_profiles.parquet")
    tables = lambda: {t: bag(spark.read.parquet(f"{scratch}/{t}.parquet")) for t in ("tx_history", "tx_quarantine", "customer_profiles")}
    before = tables()
    recovered = recovery.recover_quarantine(spark, root, scratch)
    after = tables()
    assert after["tx_history"].total() == before["tx_history"].total() + recovered.count()
    assert after["tx_quarantine"] < before["tx_quarantine"]
    profiles_ = spark.read.parquet(f"{scratch}/customer_profiles.parquet")
    assert recovered.join(profiles_, "CUSTOMER_ID", "left_anti").count() == 0
    again = bag(recovery.recover_quarantine(spark, root, scratch))
    assert again == bag(recovered) and tables() == after


# --- profiles


def test_activity_is_per_day_of_the_given_history(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    short = read_table(spark, root, "tx_history").filter("TX_DATETIME < '2022-01-11'")
    short.write.parquet(f"{scratch}/tx_history.parquet")
    read_table(spark, root, "customer_profiles").write.parquet(f"{scratch}/customer_profiles.parquet")
    rows = reports.profile_drift(spark, scratch).collect()
    assert rows and all(r.rows_per_day == r.genuine_rows / 10 for r in rows)


# --- text

def test_tokens_are_written_as_python_does(spark):
    tokens = ["ka", "", "it's", 'a"b', "a'\"b", "c\\d", "a\tb", "é x", "\x7f", "​", "😀\r\n", "\U000e0001", "\\'"]
    rows = spark.createDataFrame([(t,) for t in tokens], "t string").select("t", python_quoted("t").alias("q")).collect()
    assert {r.t: r.q for r in rows} == {t: repr(t) for t in tokens}
