"""Searches of the labelled history for where and how cards were compromised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow import schemas
from cardflow.functions.columns import planar_distance
from cardflow.operators.ranking import gap_free_ids
from cardflow.operators.running import with_previous
from cardflow.plans.proximity import TERMINAL_XY, first_located
from cardflow.plans.watchlist import CUSTOMER_DAYS, TERMINAL_DAYS, watched_dates
from cardflow.session import checkpointed, fresh_dir
from cardflow.sources.sinks import parquet_append
from cardflow.sources.tables import parquet_scan, read_table

TERMINAL_SCENARIO, CUSTOMER_SCENARIO = 2, 3


def purchase_points(tx: DataFrame, days: int = TERMINAL_DAYS) -> DataFrame:
    """Terminals that compromised customers used in the ``days`` before their first fraud.

    Per such terminal: its exposed victims, all its customers and the victims' share. Rows are
    reduced to one per terminal and customer before they are counted, so a terminal
    with a tenth of all rows sends its customers, not its rows.
    """
    first_fraud = tx.filter(F.col("TX_FRAUD_SCENARIO") == CUSTOMER_SCENARIO).groupBy("CUSTOMER_ID").agg(
        F.min("TX_DATETIME").alias("first_fraud"))
    before = F.timestamp_add("DAY", F.lit(-days), "first_fraud")
    exposed = (F.col("TX_DATETIME") < F.col("first_fraud")) & (F.col("TX_DATETIME") >= before)
    visits = tx.join(first_fraud, "CUSTOMER_ID", "left").groupBy("TERMINAL_ID", "CUSTOMER_ID").agg(
        F.max(F.coalesce(exposed, F.lit(False)).cast("long")).alias("exposed"))
    return (visits.groupBy("TERMINAL_ID").agg(F.sum("exposed").alias("victims"), F.count(F.lit(1)).alias("customers"))
            .filter("victims > 0").withColumn("victim_share", F.col("victims") / F.col("customers")))


def common_purchase_points(spark: SparkSession, root: str) -> DataFrame:
    """Where card data was probably stolen, beside all customers of each terminal."""
    return purchase_points(read_table(spark, root, "tx_history"))


COMMON_PURCHASE_POINTS_SQL = """
WITH f AS (SELECT CUSTOMER_ID, min(TX_DATETIME) AS first_fraud FROM tx_history WHERE TX_FRAUD_SCENARIO = 3 GROUP BY CUSTOMER_ID),
e AS (SELECT h.TERMINAL_ID, count(DISTINCT h.CUSTOMER_ID) AS victims FROM tx_history h JOIN f USING (CUSTOMER_ID)
      WHERE h.TX_DATETIME < f.first_fraud AND h.TX_DATETIME >= f.first_fraud - INTERVAL 28 DAY GROUP BY h.TERMINAL_ID),
c AS (SELECT TERMINAL_ID, count(DISTINCT CUSTOMER_ID) AS customers FROM tx_history GROUP BY TERMINAL_ID)
SELECT TERMINAL_ID, victims::BIGINT AS victims, customers::BIGINT AS customers, victims / customers AS victim_share
FROM e JOIN c USING (TERMINAL_ID)
"""


def suspicious_moves(tx: DataFrame, terminals: DataFrame, far: float = 20.0) -> DataFrame:
    """Per customer, how it moved between terminals: moves, those in no time at all, those of
    ``far`` or more, and the top speed per hour.

    Visits at terminals without a location are left out, and repeated rows are one visit.
    """
    places = first_located(terminals, "TERMINAL_ID", TERMINAL_XY)
    visits = tx.select("CUSTOMER_ID", "TX_DATETIME", "TERMINAL_ID").distinct().join(places, "TERMINAL_ID")
    moves = with_previous(visits, "CUSTOMER_ID", ["TX_DATETIME", "TERMINAL_ID"], ["TX_DATETIME", *TERMINAL_XY]).filter("previous is not null")
    distance = planar_distance(*TERMINAL_XY, *[F.col(f"previous.{c}") for c in TERMINAL_XY])
    seconds = F.timestamp_diff("MICROSECOND", F.col("previous.TX_DATETIME"), F.col("TX_DATETIME")) / 1e6
    moves = moves.select("CUSTOMER_ID", distance.alias("distance"), seconds.alias("seconds"))
    return moves.groupBy("CUSTOMER_ID").agg(
        F.count(F.lit(1)).alias("moves"), F.count_if((F.col("seconds") == 0) & (F.col("distance") > 0)).alias("simultaneous_moves"),
        F.count_if(F.col("distance") >= far).alias("far_moves"),
        F.max(F.when(F.col("seconds") > 0, F.col("distance") / (F.col("seconds") / 3600))).alias("top_speed"))


def cloned_cards(spark: SparkSession, root: str) -> DataFrame:
    """Signs that a customer's card was copied: two places at once, or too far apart for the time."""
    return suspicious_moves(read_table(spark, root, "tx_history"), read_table(spark, root, "terminal_profiles"))


CLONED_CARDS_SQL = """
WITH t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY TERMINAL_ID ORDER BY x_terminal_id, y_terminal_id) AS rn
             FROM terminal_profiles WHERE x_terminal_id IS NOT NULL AND y_terminal_id IS NOT NULL) WHERE rn = 1),
v AS (SELECT DISTINCT CUSTOMER_ID, TX_DATETIME, TERMINAL_ID, x_terminal_id AS x, y_terminal_id AS y FROM tx_history JOIN t USING (TERMINAL_ID)),
p AS (SELECT CUSTOMER_ID, x, y, lag(x) OVER w AS px, lag(y) OVER w AS py, epoch(TX_DATETIME) - epoch(lag(TX_DATETIME) OVER w) AS s
      FROM v WINDOW w AS (PARTITION BY CUSTOMER_ID ORDER BY TX_DATETIME, TERMINAL_ID)),
m AS (SELECT CUSTOMER_ID, s, sqrt((x - px) * (x - px) + (y - py) * (y - py)) AS d FROM p WHERE s IS NOT NULL)
SELECT CUSTOMER_ID, count(*)::BIGINT AS moves, count(*) FILTER (s = 0 AND d > 0)::BIGINT AS simultaneous_moves,
       count(*) FILTER (d >= 20)::BIGINT AS far_moves, max(d / (s / 3600)) FILTER (s > 0) AS top_speed
FROM m GROUP BY CUSTOMER_ID
"""


def _unreported(tx: DataFrame, watch: DataFrame, kind: str, key: str, scenario: int, days: int) -> DataFrame:
    """Entries of ``days`` days that cover all fraud of an entity outside its known watch windows.

    Fraud rows are counted per entity and date first, so an entity brings no more than its
    dates to the search for the entries, however many rows it has.
    """
    fraud = tx.filter((F.col("TX_FRAUD_SCENARIO") == scenario) & F.col(key).isNotNull()).select(key, F.to_date("TX_DATETIME").alias("_watch_date"))
    unseen = fraud.join(watched_dates(watch, key, days, keep_id=False), [key, "_watch_date"], "left_anti")
    dates = unseen.groupBy(key, "_watch_date").agg(F.count(F.lit(1)).alias("n"))
    entity = dates.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(F.col("_watch_date").alias("start_date"), "n"))).alias("dates"))
    none = F.array().cast("array<struct<start_date:date,n:bigint>>")

    def add(entries, date):
        last = F.element_at(entries, -1)
        longer = F.concat(F.slice(entries, 1, F.size(entries) - 1),
                          F.array(F.struct(last["start_date"].alias("start_date"), (last["n"] + date["n"]).alias("n"))))
        # An empty list has no last entry, so the comparison is null and a new one begins.
        inside = date["start_date"] < F.date_add(F.try_element_at(entries, F.lit(-1))["start_date"], days)
        return F.when(inside, longer).otherwise(F.concat(entries, F.array(date)))

    return entity.select(F.lit(kind).alias("entity_type"), F.col(key).alias("entity_id"), F.inline(F.aggregate("dates", none, add))).withColumnRenamed(
        "n", "fraud_rows")


def unreported_fraud(tx: DataFrame, watch: DataFrame) -> DataFrame:
    """New watchlist entries for labelled fraud of terminals and customers that no entry covers."""
    return _unreported(tx, watch, "terminal", "TERMINAL_ID", TERMINAL_SCENARIO, TERMINAL_DAYS).unionByName(
        _unreported(tx, watch, "customer", "CUSTOMER_ID", CUSTOMER_SCENARIO, CUSTOMER_DAYS))


def extend_stored_watchlist(spark: SparkSession, path: str, tx: DataFrame) -> DataFrame:
    """Add the missing entries to the stored watchlist, with ids after the largest one, and return them."""
    watch = parquet_scan(spark, path, schemas.WATCHLIST)
    found = checkpointed(unreported_fraud(tx, watch))
    last = watch.agg(F.max("watch_id")).first()[0] or 0
    numbered = gap_free_ids(found, ["entity_type", "entity_id", "start_date"], last + 1, "watch_id")
    of = lambda kind: F.when(F.col("entity_type") == kind, F.col("entity_id"))
    parquet_append(numbered.select("watch_id", "entity_type", of("customer").alias("CUSTOMER_ID"), of("terminal").alias("TERMINAL_ID"),
                                   "start_date", F.lit(None).cast("timestamp_ntz").alias("reported_at")), path)
    return found.select("entity_type", "entity_id", "start_date", "fraud_rows")


def extend_watchlist(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Entries for fraud that nobody has reported yet, added to a stored copy of the watchlist."""
    if path is None:
        path = f"{fresh_dir(spark, 'watchlist')}/watchlist.parquet"
        read_table(spark, root, "watchlist").write.parquet(path)
    return extend_stored_watchlist(spark, path, read_table(spark, root, "tx_history"))


EXTEND_WATCHLIST_SQL = """
WITH RECURSIVE o AS (
  SELECT 'terminal' AS entity_type, TERMINAL_ID AS entity_id, 28 AS days, CAST(TX_DATETIME AS DATE) AS d, count(*) AS n FROM tx_history h
  WHERE TX_FRAUD_SCENARIO = 2 AND NOT EXISTS (SELECT 1 FROM watchlist w WHERE w.TERMINAL_ID = h.TERMINAL_ID
    AND CAST(h.TX_DATETIME AS DATE) >= w.start_date AND CAST(h.TX_DATETIME AS DATE) < w.start_date + 28) GROUP BY ALL
  UNION ALL
  SELECT 'customer', CUSTOMER_ID, 14, CAST(TX_DATETIME AS DATE), count(*) FROM tx_history h
  WHERE TX_FRAUD_SCENARIO = 3 AND NOT EXISTS (SELECT 1 FROM watchlist w WHERE w.CUSTOMER_ID = h.CUSTOMER_ID
    AND CAST(h.TX_DATETIME AS DATE) >= w.start_date AND CAST(h.TX_DATETIME AS DATE) < w.start_date + 14) GROUP BY ALL),
e AS (
  SELECT entity_type, entity_id, days, min(d) AS s FROM o GROUP BY ALL
  UNION ALL
  SELECT e.entity_type, e.entity_id, e.days, (SELECT min(d) FROM o WHERE o.entity_type = e.entity_type AND o.entity_id = e.entity_id AND o.d >= e.s + e.days) AS s
  FROM e WHERE EXISTS (SELECT 1 FROM o WHERE o.entity_type = e.entity_type AND o.entity_id = e.entity_id AND o.d >= e.s + e.days))
SELECT e.entity_type, e.entity_id, e.s AS start_date, sum(o.n)::BIGINT AS fraud_rows
FROM e JOIN o ON o.entity_type = e.entity_type AND o.entity_id = e.entity_id AND o.d >= e.s AND o.d < e.s + e.days GROUP BY ALL
"""
