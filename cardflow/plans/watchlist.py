"""Watchlist joins and watchlist-based labels.

An entry watches the customer or the terminal that is set on it, from its start date
for a fixed number of days (28 for terminals, 14 for customers). Instead of a range
join, each entry is expanded into the dates it covers; the transactions then meet
the entries in an equi-join on (entity, date). The expanded table grows with the
watchlist times the window length, not with the transactions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.columns import ieee_greater
from cardflow.operators.projections import first_rule, resolve_labels
from cardflow.sources.tables import read_table

TERMINAL_DAYS = 28
CUSTOMER_DAYS = 14


def watched_dates(watch: DataFrame, key: str, days: int, keep_id: bool = True) -> DataFrame:
    """(watch_id, key, watch_date) for every date an entry watching ``key`` covers."""
    entries = watch.filter(F.col(key).isNotNull())
    dates = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_o")
    out = entries.select("watch_id", key, "start_date", dates).select(
        "watch_id", key, F.date_add("start_date", F.col("_o")).alias("_watch_date"))
    return out if keep_id else out.select(key, "_watch_date").distinct()


def _tx_date(df: DataFrame) -> DataFrame:
    return df.withColumn("_watch_date", F.to_date("TX_DATETIME"))


def watch_pairs(rows: DataFrame, watch: DataFrame) -> DataFrame:
    """One row per (transaction, entry) whose entity and window contain it:
    watch_id then the transaction's columns."""
    cols = rows.columns
    dated = _tx_date(rows)
    by_terminal = dated.join(watched_dates(watch, "TERMINAL_ID", TERMINAL_DAYS), ["TERMINAL_ID", "_watch_date"])
    by_customer = dated.join(watched_dates(watch, "CUSTOMER_ID", CUSTOMER_DAYS), ["CUSTOMER_ID", "_watch_date"])
    return by_terminal.select("watch_id", *cols).unionByName(by_customer.select("watch_id", *cols))


def watchlist_join(spark: SparkSession, root: str) -> DataFrame:
    """Each history row paired with every watchlist entry whose window contains it."""
    return watch_pairs(read_table(spark, root, "tx_history"), read_table(spark, root, "watchlist"))


WATCHLIST_JOIN_SQL = """
SELECT w.watch_id, h.* FROM tx_history h JOIN watchlist w
  ON (w.TERMINAL_ID IS NOT NULL AND h.TERMINAL_ID = w.TERMINAL_ID
      AND CAST(h.TX_DATETIME AS DATE) >= w.start_date AND CAST(h.TX_DATETIME AS DATE) < w.start_date + 28)
  OR (w.CUSTOMER_ID IS NOT NULL AND h.CUSTOMER_ID = w.CUSTOMER_ID
      AND CAST(h.TX_DATETIME AS DATE) >= w.start_date AND CAST(h.TX_DATETIME AS DATE) < w.start_date + 14)
"""


def compromised_rows(rows: DataFrame, watch: DataFrame) -> DataFrame:
    """Rows made at a terminal while it is watched, each row at most once."""
    watched = watched_dates(watch, "TERMINAL_ID", TERMINAL_DAYS, keep_id=False)
    return _tx_date(rows).join(watched, ["TERMINAL_ID", "_watch_date"], "left_semi").select(*rows.columns)


def compromised_terminal_rows(spark: SparkSession, root: str) -> DataFrame:
    """Batch rows at a terminal inside one of its watch windows (semi join)."""
    return compromised_rows(read_table(spark, root, "tx_batch"), read_table(spark, root, "watchlist"))


COMPROMISED_TERMINAL_ROWS_SQL = """
SELECT * FROM tx_batch b WHERE EXISTS (
  SELECT 1 FROM watchlist w WHERE w.TERMINAL_ID IS NOT NULL AND w.TERMINAL_ID = b.TERMINAL_ID
    AND CAST(b.TX_DATETIME AS DATE) >= w.start_date AND CAST(b.TX_DATETIME AS DATE) < w.start_date + 28)
"""


def _flag_watched(rows: DataFrame, watch: DataFrame, key: str, days: int, flag: str) -> DataFrame:
    watched = watched_dates(watch, key, days, keep_id=False).withColumn(flag, F.lit(True))
    return rows.join(watched, [key, "_watch_date"], "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def watch_rule_hits(rows: DataFrame, watch: DataFrame, limit: float = 220.0) -> DataFrame:
    """Rows with the three rule hits as booleans ``_r1``, ``_r2``, ``_r3``. The watched
    (entity, date) tables are distinct, so the left joins keep the row count."""
    dated = _tx_date(rows)
    hit = _flag_watched(dated, watch, "TERMINAL_ID", TERMINAL_DAYS, "_r2")
    hit = _flag_watched(hit, watch, "CUSTOMER_ID", CUSTOMER_DAYS, "_r3")
    return hit.withColumn("_r1", ieee_greater("TX_AMOUNT", limit)).drop("_watch_date")


def _rules() -> list[tuple[int, Column]]:
    return [(1, F.col("_r1")), (2, F.col("_r2")), (3, F.col("_r3"))]


def watchlist_labels_of(rows: DataFrame, watch: DataFrame) -> DataFrame:
    """Label rows from a given watchlist; the last matching rule gives the code."""
    hits = watch_rule_hits(rows, watch)
    return resolve_labels(hits, _rules()).select(*rows.columns, "TX_FRAUD", "TX_FRAUD_SCENARIO")


def watchlist_labels(spark: SparkSession, root: str) -> DataFrame:
    """The incoming batch labelled from the watchlist: amount, terminal, customer rules."""
    return watchlist_labels_of(read_table(spark, root, "tx_batch"), read_table(spark, root, "watchlist"))


WATCH_HITS_CTE = """
WITH h AS (
  SELECT b.*, (b.TX_AMOUNT > 220 AND NOT isnan(b.TX_AMOUNT)) IS TRUE AS r1,
    EXISTS (SELECT 1 FROM watchlist w WHERE w.TERMINAL_ID IS NOT NULL AND w.TERMINAL_ID = b.TERMINAL_ID
            AND CAST(b.TX_DATETIME AS DATE) >= w.start_date AND CAST(b.TX_DATETIME AS DATE) < w.start_date + 28) AS r2,
    EXISTS (SELECT 1 FROM watchlist w WHERE w.CUSTOMER_ID IS NOT NULL AND w.CUSTOMER_ID = b.CUSTOMER_ID
            AND CAST(b.TX_DATETIME AS DATE) >= w.start_date AND CAST(b.TX_DATETIME AS DATE) < w.start_date + 14) AS r3
  FROM tx_batch b)
"""

WATCHLIST_LABELS_SQL = WATCH_HITS_CTE + """
SELECT TX_DATETIME, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_TIME_SECONDS, TX_TIME_DAYS, ingested_at,
       CASE WHEN r1 OR r2 OR r3 THEN 1 ELSE 0 END::BIGINT AS TX_FRAUD,
       CASE WHEN r3 THEN 3 WHEN r2 THEN 2 WHEN r1 THEN 1 ELSE 0 END::BIGINT AS TX_FRAUD_SCENARIO
FROM h
"""


def attribution_of(hits: DataFrame) -> DataFrame:
    """Per rule: rows it newly flags in rule order (first holding rule) beside rows whose
    stored code it gives (last holding rule). One aggregate pass."""
    with_codes = resolve_labels(hits, _rules(), flag="_f", code="_last").withColumn("_first", first_rule(_rules()))
    counts = with_codes.agg(*[
        F.struct(
            F.lit(r).cast("long").alias("rule"),
            F.count(F.when(F.col("_first") == r, 1)).alias("newly_flagged"),
            F.count(F.when(F.col("_last") == r, 1)).alias("code_rows"),
        ).alias(f"_r{r}") for r in (1, 2, 3)
    ])
    return counts.select(F.explode(F.array("_r1", "_r2", "_r3")).alias("_x")).select("_x.*")


def rule_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows newly flagged by each rule in rule order, beside the counts by stored code."""
    hits = watch_rule_hits(read_table(spark, root, "tx_batch"), read_table(spark, root, "watchlist"))
    return attribution_of(hits)


RULE_ATTRIBUTION_SQL = WATCH_HITS_CTE + """
SELECT r.rule::BIGINT AS rule,
  (SELECT count(*) FROM h WHERE CASE WHEN r1 THEN 1 WHEN r2 THEN 2 WHEN r3 THEN 3 ELSE 0 END = r.rule)::BIGINT AS newly_flagged,
  (SELECT count(*) FROM h WHERE CASE WHEN r3 THEN 3 WHEN r2 THEN 2 WHEN r1 THEN 1 ELSE 0 END = r.rule)::BIGINT AS code_rows
FROM (VALUES (1), (2), (3)) r(rule)
"""
