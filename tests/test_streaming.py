"""Streaming queries: final state against DuckDB, and restarts that neither lose nor
repeat output."""

import datetime as dt
import os

import pandas as pd
import pytest

from cardflow import schemas
from cardflow.streaming import queries as sq
from cardflow.streaming.runtime import transaction_stream


def _arrivals():
    # made-up arrivals for the test: a re-send, an exact repeat, a late row, a null
    # amount, a NaN amount, a null terminal and three transactions close in time
    t = dt.datetime(2022, 5, 2, 10, 0, 0)
    i = dt.datetime(2022, 5, 2, 10, 0, 30)
    m = dt.timedelta(minutes=1)
    row = lambda ts, c, term, a, ing: (ts, c, term, a, int((ts - dt.datetime(2022, 5, 1)).total_seconds()),
                                       (ts - dt.datetime(2022, 5, 1)).days, ing)
    return [
        [row(t, 1, 10, 300.0, i), row(t + 10 * m, 1, 10, 5.0, i + 10 * m), row(t, 2, 11, None, i)],
        [row(t, 1, 10, 300.0, i + 60 * m), row(t + 10 * m, 1, 10, 5.0, i + 10 * m),
         row(dt.datetime(2022, 4, 28, 9, 0), 3, 12, 50.0, i + 61 * m)],
        [row(t + 39 * m, 1, 11, 7.5, i + 120 * m), row(t, 2, None, float("nan"), i + 121 * m),
         row(t + 70 * m, 1, 10, 220.0, i + 122 * m)],
    ]


def _land(spark, folder, rows, n):
    spark.createDataFrame(rows, schemas.INCOMING).coalesce(1).write.parquet(f"{folder}/arrival-{n:03d}")


def test_watermark_drops_rows_older_than_the_watermark(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    day = dt.datetime(2022, 5, 2)

    def row(h, m, term, amount):
        ts = day.replace(hour=h, minute=m)
        secs = int((ts - dt.datetime(2022, 5, 1)).total_seconds())
        return (ts, 1, term, amount, secs, 1, ts + dt.timedelta(minutes=1))

    # made-up arrivals: the second file brings one row behind the watermark (12:30 - 1 h)
    # and one row still inside it
    _land(spark, landing, [row(10, 0, 7, 5.0), row(12, 30, 7, 2.5)], 0)
    out = f"{scratch}/out"
    sq.watermarked_counts_stream(transaction_stream(spark, f"{landing}/*", max_files=1), out)
    _land(spark, landing, [row(10, 15, 7, 1.0), row(11, 45, 7, float("nan"))], 1)
    got = sq.watermarked_counts_stream(transaction_stream(spark, f"{landing}/*", max_files=1), out)
    counts = {r.window_start.hour: (r.tx_count, r.amount_cents) for r in got.collect()}
    assert counts == {10: (1, 500), 11: (1, 0), 12: (1, 250)}


def test_sessions_merge_across_micro_batches(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    base = dt.datetime(2022, 5, 3, 8, 0, 0)

    def row(minutes, customer, ingest_minutes):
        ts = base + dt.timedelta(minutes=minutes)
        secs = int((ts - dt.datetime(2022, 5, 1)).total_seconds())
        return (ts, customer, 4, 10.0, secs, secs // 86400, base + dt.timedelta(minutes=ingest_minutes))

    # made-up arrivals: the third file fills a 50-minute gap (bridging two sessions),
    # adds a row exactly 30 minutes after a session's last row (a new session) and a
    # late row arriving long after it was made
    files = [
        [row(0, 1, 1), row(20, 1, 21), row(100, 1, 101), row(0, 2, 1)],
        [row(115, 1, 116), row(200, 1, 201), row(20, 2, 21)],
        [row(45, 1, 300), row(230, 1, 301), row(-30, 2, 302), row(20, 2, 303)],
    ]
    for n, rows in enumerate(files):
        _land(spark, landing, rows, n)
    got = sq.customer_sessions_stream(transaction_stream(spark, f"{landing}/*", max_files=1), f"{scratch}/out")
    gap, expected = dt.timedelta(minutes=30), []
    for customer, ts in sorted({(r[1], r[0]) for f in files for r in f}):
        if expected and expected[-1][0] == customer and ts < expected[-1][2]:
            expected[-1][2:] = [ts + gap, expected[-1][3] + 1]
        else:
            expected.append([customer, ts, ts + gap, 1])
    assert sorted(list(r) for r in got.collect()) == expected
    # customer 1: rows at 0, 20, 45 | 100, 115 | 200 | 230 minutes (a gap of exactly 30 splits)
    assert got.filter("CUSTOMER_ID = 1").count() == 4


def test_micro_batches_write_only_what_they_change(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    os.makedirs(landing)
    first, _, third = _arrivals()
    for n, rows in enumerate([first, first, third]):
        _land(spark, landing, rows, n)
        sq.customer_spend_stream(transaction_stream(spark, f"{landing}/*", max_files=1), out)
    written = lambda table: {r.batch_id: r["count"] for r in spark.read.parquet(f"{out}/{table}").groupBy("batch_id").count().collect()}
    # the second file repeats the first one whole
    assert written("deliveries") == {0: 3, 2: 3}
    assert sum(written("totals").values()) == 4


def test_replayed_arrivals_drop_late_rows(spark, data_dir):
    """Hours are counted whole unless rows came a day or more after the hour had closed."""
    root = f"{data_dir}/sf0.001"
    rows = spark.read.parquet(f"{root}/tx_batch.parquet").filter("TERMINAL_ID is not null").toPandas()
    latest, kept = None, {}
    for _, arrived in rows.groupby(rows.ingested_at.dt.date):
        hours = arrived.TX_DATETIME.dt.floor("h")
        if latest is not None:
            hours = hours[hours + pd.Timedelta("1h") > latest - pd.Timedelta("1h")]
        for key in zip(arrived.TERMINAL_ID[hours.index], hours):
            kept[key] = kept.get(key, 0) + 1
        top = arrived.TX_DATETIME.max()
        latest = top if latest is None else max(latest, top)
    got = {(r.TERMINAL_ID, r.window_start): r.tx_count for r in sq.stream_watermarked_terminal_counts(spark, root).collect()}
    assert got == kept and sum(kept.values()) < len(rows)
