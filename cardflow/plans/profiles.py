"""Profiles for customers that are known only by their transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow import schemas
from cardflow.operators.aggregates import first_per_key
from cardflow.operators.sampling import seeded_columns
from cardflow.plans.proximity import TERMINAL_XY, first_located
from cardflow.plans.reports import PROFILE_ORDER, batch_days
from cardflow.session import fresh_dir
from cardflow.sources.tables import parquet_scan, read_table

COLUMNS = schemas.CUSTOMERS.fieldNames()


def fit_profiles(tx: DataFrame, terminals: DataFrame) -> DataFrame:
    """Profiles estimated from genuine transactions, exact repeats counted once.

    A customer lives at the median place of the terminals it used, spends with the mean and
    deviation of its amounts, and is as active as its rows per day of the history. The medians
    come from counts per distinct coordinate, which are merged between tasks, so a busy
    customer's rows are never gathered.
    """
    places = first_located(terminals, "TERMINAL_ID", TERMINAL_XY)
    genuine = tx.filter(F.col("TX_FRAUD") == 0).distinct().join(places, "TERMINAL_ID", "left")
    amount = F.when(~F.isnan("TX_AMOUNT"), F.col("TX_AMOUNT"))
    fitted = genuine.groupBy("CUSTOMER_ID").agg(
        F.percentile(TERMINAL_XY[0], 0.5).alias("x_customer_id"), F.percentile(TERMINAL_XY[1], 0.5).alias("y_customer_id"),
        F.avg(amount).alias("mean_amount"), F.stddev_samp(amount).alias("std_amount"),
        F.count(amount).alias("amounts"), F.count(F.lit(1)).alias("rows"))
    return fitted.crossJoin(F.broadcast(batch_days(tx))).select(
        "CUSTOMER_ID", "x_customer_id", "y_customer_id", "mean_amount",
        F.when(F.col("amounts") == 1, F.col("mean_amount") / 2).otherwise(F.col("std_amount")).alias("std_amount"),
        (F.col("rows") / F.col("batch_days")).alias("mean_nb_tx_per_day"))


def fit_customer_profiles(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Estimated profiles, written as a table in the stored schema, which the expansion can read."""
    path = path or f"{fresh_dir(spark, 'profiles')}/customer_profiles.parquet"
    fit_profiles(read_table(spark, root, "tx_history"), read_table(spark, root, "terminal_profiles")).write.parquet(path)
    return parquet_scan(spark, path, schemas.CUSTOMERS)


FIT_CUSTOMER_PROFILES_SQL = """
WITH t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY TERMINAL_ID ORDER BY x_terminal_id, y_terminal_id) AS rn
             FROM terminal_profiles WHERE x_terminal_id IS NOT NULL AND y_terminal_id IS NOT NULL) WHERE rn = 1),
g AS (SELECT DISTINCT * FROM tx_history WHERE TX_FRAUD = 0),
d AS (SELECT count(*) AS days FROM (SELECT DISTINCT
        CAST(TX_DATETIME - TX_TIME_SECONDS * INTERVAL 1 SECOND AS DATE), TX_TIME_DAYS FROM tx_history)),
a AS (SELECT CUSTOMER_ID, quantile_cont(x_terminal_id, 0.5) AS x, quantile_cont(y_terminal_id, 0.5) AS y,
             avg(TX_AMOUNT) FILTER (NOT isnan(TX_AMOUNT)) AS m, stddev_samp(TX_AMOUNT) FILTER (NOT isnan(TX_AMOUNT)) AS s,
             count(TX_AMOUNT) FILTER (NOT isnan(TX_AMOUNT)) AS n, count(*) AS rows
      FROM g LEFT JOIN t USING (TERMINAL_ID) GROUP BY CUSTOMER_ID)
SELECT CUSTOMER_ID, x AS x_customer_id, y AS y_customer_id, m AS mean_amount,
       CASE WHEN n = 1 THEN m / 2 ELSE s END AS std_amount, rows / days AS mean_nb_tx_per_day
FROM a, d
"""


def drawn_profiles(ids: DataFrame, seed: int = 0) -> DataFrame:
    """A profile for each CUSTOMER_ID of ``ids``: a uniform place on the plane, a mean amount of
    5 to 100 with half of it as deviation, and up to 4 transactions a day. The draws are hashes
    of the id, so they never change."""
    draws = {"x": ("uniform", 0, 100), "y": ("uniform", 0, 100), "amount": ("uniform", 5, 100), "rate": ("uniform", 0, 4)}
    return seeded_columns(ids, ["CUSTOMER_ID"], draws, seed).select(
        "CUSTOMER_ID", F.col("x").alias("x_customer_id"), F.col("y").alias("y_customer_id"),
        F.col("amount").alias("mean_amount"), (F.col("amount") / 2).alias("std_amount"), F.col("rate").alias("mean_nb_tx_per_day"))


def complete_profiles(profiles: DataFrame, *transactions: DataFrame) -> DataFrame:
    """One profile per customer of any table: the first stored one, else a drawn one (``drawn``)."""
    stored = first_per_key(profiles.select(*COLUMNS), "CUSTOMER_ID", PROFILE_ORDER)
    seen = transactions[0].select("CUSTOMER_ID")
    for tx in transactions[1:]:
        seen = seen.unionByName(tx.select("CUSTOMER_ID"))
    missing = seen.filter("CUSTOMER_ID is not null").distinct().join(stored, "CUSTOMER_ID", "left_anti")
    return stored.withColumn("drawn", F.lit(False)).unionByName(drawn_profiles(missing).withColumn("drawn", F.lit(True)))


def complete_customer_profiles(spark: SparkSession, root: str) -> DataFrame:
    """A profile for every customer of the profile table, the history and the incoming batch."""
    return complete_profiles(*[read_table(spark, root, t) for t in ("customer_profiles", "tx_history", "tx_batch")])


def _draw_sql(tag: str) -> str:
    return f"((('0x' || substr(md5('0|{tag}|' || CUSTOMER_ID), 1, 13))::BIGINT + 0.5::DOUBLE) / 4503599627370496)"


COMPLETE_CUSTOMER_PROFILES_SQL = f"""
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY CUSTOMER_ID ORDER BY
             x_customer_id, y_customer_id, mean_amount, std_amount, mean_nb_tx_per_day) AS rn FROM customer_profiles) WHERE rn = 1),
m AS (SELECT CUSTOMER_ID FROM tx_history UNION SELECT CUSTOMER_ID FROM tx_batch EXCEPT SELECT CUSTOMER_ID FROM customer_profiles)
SELECT CUSTOMER_ID, x_customer_id, y_customer_id, mean_amount, std_amount, mean_nb_tx_per_day, false AS drawn FROM p
UNION ALL
SELECT CUSTOMER_ID, 100 * {_draw_sql('x')}, 100 * {_draw_sql('y')}, 5 + 95 * {_draw_sql('amount')},
       (5 + 95 * {_draw_sql('amount')}) / 2, 4 * {_draw_sql('rate')}, true FROM m
"""
