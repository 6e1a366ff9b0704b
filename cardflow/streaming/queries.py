"""The streaming queries over the incoming batch.

Each ``*_stream`` function takes a stream of incoming transactions and an output
folder, runs to the end of the available input (restartable from its checkpoint under
the output folder) and returns the final result read back as a DataFrame. The
``stream_*`` functions apply them to the ``tx_batch`` file of a dataset folder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cardflow import schemas
from cardflow.functions.columns import amount_cents, ieee_greater
from cardflow.plans.watchlist import CUSTOMER_DAYS, TERMINAL_DAYS, watched_dates
from cardflow.session import fresh_dir
from cardflow.sources.tables import read_table
from cardflow.streaming.runtime import (
    batch_sink,
    event_time,
    file_sink,
    latest_per_key,
    read_batches,
    replay_arrivals,
    table_stream,
    write_batch,
)

RAW = schemas.RAW_TX_COLUMNS
INCOMING_COLS = [f.name for f in schemas.INCOMING.fields]
DELIVERY_SCHEMA = schemas.INCOMING.simpleString()[len("struct<"):-1].replace(":", " ")
STORED_SCHEMA = DELIVERY_SCHEMA + ", batch_id bigint, tx_date date"
BATCH_START = "2022-05-01"


def _source(spark: SparkSession, root: str) -> DataFrame:
    return table_stream(spark, root, "tx_batch")


def new_deliveries(stream: DataFrame) -> DataFrame:
    """Every delivery once, in the micro-batch that first brings it, with its earliest arrival there.

    Deliveries are equal in all columns but ``ingested_at``; nulls match nulls and NaN matches
    NaN. The state store remembers when each delivery was first and last seen, so no
    micro-batch reads what earlier ones have written. To be run in update mode. Nothing is
    dropped as late, so the state grows with the number of deliveries."""
    seen = stream.withColumn("_seen", F.current_timestamp()).groupBy(*RAW).agg(
        F.min("ingested_at").alias("ingested_at"), F.min("_seen").alias("_first"), F.max("_seen").alias("_last"))
    return seen.filter("_first = _last").select(*INCOMING_COLS, F.to_date("TX_DATETIME").alias("tx_date"))


def store_deliveries(stream: DataFrame, store: str, checkpoint: str) -> None:
    """Append the stream's new deliveries to the folder ``store``, by date."""
    batch_sink(new_deliveries(stream), checkpoint,
               lambda batch, batch_id: write_batch(batch, store, batch_id, ["tx_date"]), output_mode="update")


def delivery_stream(spark: SparkSession, store: str) -> DataFrame | None:
    """What ``store_deliveries`` has stored, as a stream for a further query; None before the first
    micro-batch. To be read only while nothing is being stored."""
    if read_batches(spark, store, STORED_SCHEMA) is None:
        return None
    return spark.readStream.schema(STORED_SCHEMA).parquet(store).select(*INCOMING_COLS)


def read_deliveries(spark: SparkSession, store: str) -> DataFrame:
    log = read_batches(spark, store, STORED_SCHEMA)
    if log is None:
        return spark.createDataFrame([], schemas.INCOMING)
    return log.select(*INCOMING_COLS)


def amount_alerts_stream(stream: DataFrame, out: str, limit: float = 220.0) -> DataFrame:
    """Every arriving row with an amount above ``limit`` (null and NaN never), once."""
    file_sink(stream.filter(ieee_greater("TX_AMOUNT", limit)), f"{out}/alerts", f"{out}/_checkpoint")
    return stream.sparkSession.read.schema(schemas.INCOMING).parquet(f"{out}/alerts")


def stream_amount_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return amount_alerts_stream(_source(spark, root), out or fresh_dir(spark, "alerts"))


def late_rows_stream(stream: DataFrame, out: str, start: str = BATCH_START) -> DataFrame:
    """Rows made before the batch period began, with their delay in whole seconds."""
    origin = F.lit(f"{start} 00:00:00").cast("timestamp_ntz")
    delay = F.floor(F.timestamp_diff("MICROSECOND", F.col("TX_DATETIME"), F.col("ingested_at")) / F.lit(1_000_000))
    late = stream.filter(F.col("TX_DATETIME") < origin).withColumn("delay_seconds", delay.cast("long"))
    file_sink(late, f"{out}/late", f"{out}/_checkpoint")
    return stream.sparkSession.read.schema(DELIVERY_SCHEMA + ", delay_seconds bigint").parquet(f"{out}/late")


def stream_late_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return late_rows_stream(_source(spark, root), out or fresh_dir(spark, "late"))


def watchlist_hits_stream(stream: DataFrame, watch: DataFrame, out: str) -> DataFrame:
    """Stream-static join: each arriving row with every entry watching its terminal or
    customer on the row's date. The watchlist is expanded to (entity, date) once."""
    dated = stream.withColumn("_watch_date", F.to_date("TX_DATETIME"))
    by_t = dated.join(watched_dates(watch, "TERMINAL_ID", TERMINAL_DAYS), ["TERMINAL_ID", "_watch_date"])
    by_c = dated.join(watched_dates(watch, "CUSTOMER_ID", CUSTOMER_DAYS), ["CUSTOMER_ID", "_watch_date"])
    hits = by_t.select("watch_id", *INCOMING_COLS).unionByName(by_c.select("watch_id", *INCOMING_COLS))
    file_sink(hits, f"{out}/hits", f"{out}/_checkpoint")
    return stream.sparkSession.read.schema("watch_id bigint, " + DELIVERY_SCHEMA).parquet(f"{out}/hits")


def stream_watchlist_hits(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return watchlist_hits_stream(_source(spark, root), read_table(spark, root, "watchlist"),
                                 out or fresh_dir(spark, "hits"))


def dedupe_stream(stream: DataFrame, out: str) -> DataFrame:
    """One row per delivery with its earliest arrival; nothing is dropped as late."""
    store_deliveries(stream, f"{out}/deliveries", f"{out}/_checkpoint")
    return read_deliveries(stream.sparkSession, f"{out}/deliveries")


def stream_dedupe(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return dedupe_stream(_source(spark, root), out or fresh_dir(spark, "dedupe"))


def _keep_totals(stream: DataFrame, out: str, totals: Callable[[DataFrame], DataFrame], schema: str,
                 keys: list[str]) -> DataFrame:
    """Store the stream's new deliveries, then bring the table of running ``totals`` over them up to date.

    The totals live in the state store of a second query, which reads the stored deliveries
    as its stream. A micro-batch writes only the rows that it changes; the latest row of each
    key counts."""
    spark = stream.sparkSession
    store_deliveries(stream, f"{out}/deliveries", f"{out}/_checkpoint")
    delivered = delivery_stream(spark, f"{out}/deliveries")
    if delivered is not None:
        batch_sink(totals(delivered), f"{out}/_totals_checkpoint",
                   lambda batch, batch_id: write_batch(batch, f"{out}/totals", batch_id), output_mode="update")
    log = read_batches(spark, f"{out}/totals", schema + ", batch_id bigint")
    return spark.createDataFrame([], schema) if log is None else latest_per_key(log, keys)


def valid_cents():
    a = F.col("TX_AMOUNT")
    return F.when(a.isNotNull() & ~F.isnan(a), amount_cents("TX_AMOUNT"))


def daily_terminal_counts_stream(stream: DataFrame, out: str) -> DataFrame:
    """Per terminal and calendar day: deliveries and their amount in cents. Late rows
    land in their own day's window; the windows never close, so nothing is dropped."""

    def totals(deliveries: DataFrame) -> DataFrame:
        day = F.to_date("TX_DATETIME").cast("timestamp_ntz")
        return deliveries.filter(F.col("TERMINAL_ID").isNotNull()).groupBy("TERMINAL_ID", day.alias("window_start")).agg(
            F.count(F.lit(1)).alias("tx_count"), F.coalesce(F.sum(valid_cents()), F.lit(0)).cast("long").alias("amount_cents"))

    return _keep_totals(stream, out, totals, "TERMINAL_ID bigint, window_start timestamp_ntz, tx_count bigint, amount_cents bigint",
                        ["TERMINAL_ID", "window_start"])


def stream_daily_terminal_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return daily_terminal_counts_stream(_source(spark, root), out or fresh_dir(spark, "daily-terminal"))


def customer_spend_stream(stream: DataFrame, out: str) -> DataFrame:
    """Running spend per customer: deliveries, cents of valid non-negative amounts and
    the latest transaction time."""

    def totals(deliveries: DataFrame) -> DataFrame:
        cents = F.when(F.col("TX_AMOUNT") >= 0, valid_cents())
        return deliveries.groupBy("CUSTOMER_ID").agg(
            F.count(F.lit(1)).alias("tx_count"), F.coalesce(F.sum(cents), F.lit(0)).cast("long").alias("amount_cents"),
            F.max("TX_DATETIME").alias("last_ts"))

    return _keep_totals(stream, out, totals, "CUSTOMER_ID bigint, tx_count bigint, amount_cents bigint, last_ts timestamp_ntz",
                        ["CUSTOMER_ID"])


def stream_customer_spend(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return customer_spend_stream(_source(spark, root), out or fresh_dir(spark, "spend"))


def _joined(sessions: np.ndarray, gap: int) -> np.ndarray:
    """Sessions as rows of first time, last time and count, with those less than ``gap`` apart made one."""
    first, last, count = sessions[np.argsort(sessions[:, 0], kind="stable")].T
    reached = np.maximum.accumulate(last)
    heads = np.flatnonzero(np.concatenate(([True], first[1:] - reached[:-1] >= gap)))
    return np.column_stack([first[heads], np.maximum.reduceat(last, heads), np.add.reduceat(count, heads)])


def _session_updates(gap: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """Adds new transaction times to a customer's sessions; returns the changed ones, with count 0 for
    those that are now part of an earlier one."""

    def run(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        before = np.array(state.get[0] if state.exists else [], np.int64).reshape(-1, 3)
        now = before
        for frame in frames:
            at = frame["at"].to_numpy(np.int64)
            now = _joined(np.concatenate([now, np.column_stack([at, at, np.ones_like(at)])]), gap)
        state.update((now.ravel().tolist(),))
        known = set(map(tuple, before.tolist()))
        changed = [s for s in map(tuple, now.tolist()) if s not in known]
        gone = set(before[:, 0].tolist()) - set(now[:, 0].tolist())
        out = pd.DataFrame(changed + [(first, first, 0) for first in gone], columns=["first", "last", "tx_count"])
        out.insert(0, "CUSTOMER_ID", key[0])
        yield out

    return run


def customer_sessions_stream(stream: DataFrame, out: str, gap_minutes: int = 30) -> DataFrame:
    """Session windows per customer over deliveries: rows less than ``gap_minutes`` apart share a
    session, a gap of exactly ``gap_minutes`` starts a new one.

    The state store keeps each customer's sessions. A late delivery may extend one or join two;
    built-in session windows cannot do that without dropping late rows."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    gap = gap_minutes * 60 * 1_000_000

    def totals(deliveries: DataFrame) -> DataFrame:
        times = deliveries.select("CUSTOMER_ID", F.timestamp_diff("MICROSECOND", epoch, "TX_DATETIME").alias("at"))
        sessions = times.filter("at is not null").groupBy("CUSTOMER_ID").applyInPandasWithState(
            _session_updates(gap), "CUSTOMER_ID bigint, first bigint, last bigint, tx_count bigint",
            "sessions array<bigint>", "update", GroupStateTimeout.NoTimeout)
        return sessions.select("CUSTOMER_ID", F.timestamp_add("MICROSECOND", F.col("first"), epoch).alias("session_start"),
                               F.timestamp_add("MICROSECOND", F.col("last") + gap, epoch).alias("session_end"), "tx_count")

    sessions = _keep_totals(
        stream, out, totals, "CUSTOMER_ID bigint, session_start timestamp_ntz, session_end timestamp_ntz, tx_count bigint",
        ["CUSTOMER_ID", "session_start"])
    return sessions.filter("tx_count > 0")


def stream_customer_sessions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return customer_sessions_stream(_source(spark, root), out or fresh_dir(spark, "sessions"))


def watermarked_counts_stream(stream: DataFrame, out: str, window: str = "1 hour",
                              lateness: str = "1 hour") -> DataFrame:
    """Hourly transactions and cents per terminal. Rows older than the watermark (the
    latest event time seen minus ``lateness``) are dropped and closed windows leave
    the state store; updates are logged per micro-batch and the latest value per
    window wins."""
    et = event_time("TX_DATETIME")
    counts = (
        stream.filter(F.col("TERMINAL_ID").isNotNull())
        .withColumn("_et", et)
        .withWatermark("_et", lateness)
        .groupBy("TERMINAL_ID", F.window("_et", window).alias("_w"))
        .agg(F.count(F.lit(1)).alias("tx_count"), F.coalesce(F.sum(valid_cents()), F.lit(0)).cast("long").alias("amount_cents"))
        .select("TERMINAL_ID", F.col("_w.start").cast("timestamp_ntz").alias("window_start"), "tx_count", "amount_cents")
    )
    path = f"{out}/hourly"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)

    batch_sink(counts, f"{out}/_checkpoint", handle, output_mode="update")
    schema = "TERMINAL_ID bigint, window_start timestamp_ntz, tx_count bigint, amount_cents bigint, batch_id bigint"
    log = read_batches(stream.sparkSession, path, schema)
    if log is None:
        return stream.sparkSession.createDataFrame([], schema).drop("batch_id")
    return latest_per_key(log, ["TERMINAL_ID", "window_start"])


def stream_watermarked_terminal_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The incoming batch replayed day by day as it arrived, so that the watermark moves on
    and rows that arrive too late are dropped."""
    out = out or fresh_dir(spark, "hourly")
    return replay_arrivals(read_table(spark, root, "tx_batch"), f"{out}/landing",
                           lambda stream: watermarked_counts_stream(stream, out))


STREAM_AMOUNT_ALERTS_SQL = "SELECT * FROM tx_batch WHERE TX_AMOUNT > 220 AND NOT isnan(TX_AMOUNT)"

STREAM_LATE_ROWS_SQL = """
SELECT *, floor(date_diff('microsecond', TX_DATETIME, ingested_at) / 1000000.0)::BIGINT AS delay_seconds
FROM tx_batch WHERE TX_DATETIME < TIMESTAMP '2022-05-01 00:00:00'
"""

STREAM_WATCHLIST_HITS_SQL = """
SELECT w.watch_id, b.* FROM tx_batch b JOIN watchlist w
  ON (w.TERMINAL_ID IS NOT NULL AND b.TERMINAL_ID = w.TERMINAL_ID
      AND CAST(b.TX_DATETIME AS DATE) >= w.start_date AND CAST(b.TX_DATETIME AS DATE) < w.start_date + 28)
  OR (w.CUSTOMER_ID IS NOT NULL AND b.CUSTOMER_ID = w.CUSTOMER_ID
      AND CAST(b.TX_DATETIME AS DATE) >= w.start_date AND CAST(b.TX_DATETIME AS DATE) < w.start_date + 14)
"""

DELIVERIES_CTE = """
WITH d AS (SELECT TX_DATETIME, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_TIME_SECONDS, TX_TIME_DAYS,
                  min(ingested_at) AS ingested_at
           FROM tx_batch GROUP BY TX_DATETIME, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_TIME_SECONDS, TX_TIME_DAYS)
"""

STREAM_DEDUPE_SQL = DELIVERIES_CTE + "SELECT * FROM d"

STREAM_INGEST_HISTORY_SQL = DELIVERIES_CTE + """
SELECT * FROM d WHERE TX_AMOUNT IS NOT NULL AND NOT isnan(TX_AMOUNT) AND TX_AMOUNT >= 0
  AND TERMINAL_ID IS NOT NULL AND CUSTOMER_ID IN (SELECT CUSTOMER_ID FROM customer_profiles)
  AND TX_DATETIME >= TIMESTAMP '2022-05-01' AND TX_DATETIME < TIMESTAMP '2022-05-16'
"""

STREAM_DAILY_TERMINAL_COUNTS_SQL = DELIVERIES_CTE + """
SELECT TERMINAL_ID, date_trunc('day', TX_DATETIME) AS window_start, count(*)::BIGINT AS tx_count,
       coalesce(sum(round(TX_AMOUNT * 100)) FILTER (WHERE TX_AMOUNT IS NOT NULL AND NOT isnan(TX_AMOUNT)), 0)::BIGINT
         AS amount_cents
FROM d WHERE TERMINAL_ID IS NOT NULL GROUP BY 1, 2
"""

STREAM_CUSTOMER_SPEND_SQL = DELIVERIES_CTE + """
SELECT CUSTOMER_ID, count(*)::BIGINT AS tx_count,
       coalesce(sum(round(TX_AMOUNT * 100)) FILTER (WHERE TX_AMOUNT IS NOT NULL AND NOT isnan(TX_AMOUNT)
                                                  AND TX_AMOUNT >= 0), 0)::BIGINT AS amount_cents,
       max(TX_DATETIME) AS last_ts
FROM d GROUP BY CUSTOMER_ID
"""

STREAM_CUSTOMER_SESSIONS_SQL = DELIVERIES_CTE + """,
g AS (SELECT CUSTOMER_ID, TX_DATETIME,
             CASE WHEN lag(TX_DATETIME) OVER (PARTITION BY CUSTOMER_ID ORDER BY TX_DATETIME) IS NULL
                    OR TX_DATETIME - lag(TX_DATETIME) OVER (PARTITION BY CUSTOMER_ID ORDER BY TX_DATETIME)
                       >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
      FROM d),
s AS (SELECT *, sum(starts) OVER (PARTITION BY CUSTOMER_ID ORDER BY TX_DATETIME
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT CUSTOMER_ID, min(TX_DATETIME) AS session_start, max(TX_DATETIME) + INTERVAL 30 MINUTE AS session_end,
       count(*)::BIGINT AS tx_count
FROM s GROUP BY CUSTOMER_ID, sid
"""
