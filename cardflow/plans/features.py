"""Behavioural features over the stored history, the inputs a fraud model needs.

Both are built on daily aggregates first: rows are reduced to one row per entity and
calendar day (partial aggregation), and the trailing windows then run over days, not
over raw transactions. A terminal or customer with a huge share of rows therefore adds
at most one row per day to its window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.sources.tables import read_table

EPOCH = "1970-01-01"


def _day_number(col: str = "TX_DATETIME"):
    return F.datediff(F.to_date(col), F.lit(EPOCH).cast("date")).cast("long")


def terminal_risk_of(tx: DataFrame, spans=(7, 28)) -> DataFrame:
    """Per terminal and calendar day with rows: the day's rows and fraud rows, and the
    same over trailing windows of ``spans`` days ending with that day, with the fraud
    share of each window."""
    daily = tx.groupBy("TERMINAL_ID", F.to_date("TX_DATETIME").alias("tx_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("TX_FRAUD") == 1, 1)).alias("fraud_rows"),
    ).withColumn("_d", F.datediff("tx_date", F.lit(EPOCH).cast("date")))
    out = daily
    for span in spans:
        w = Window.partitionBy("TERMINAL_ID").orderBy("_d").rangeBetween(-(span - 1), 0)
        out = out.withColumn(f"rows_{span}d", F.sum("rows").over(w)).withColumn(
            f"fraud_{span}d", F.sum("fraud_rows").over(w)).withColumn(
            f"fraud_share_{span}d", F.col(f"fraud_{span}d") / F.col(f"rows_{span}d"))
    cols = ["TERMINAL_ID", "tx_date", "rows", "fraud_rows"]
    for span in spans:
        cols += [F.col(f"rows_{span}d").cast("long").alias(f"rows_{span}d"),
                 F.col(f"fraud_{span}d").cast("long").alias(f"fraud_{span}d"), f"fraud_share_{span}d"]
    return out.select(*cols)


def terminal_risk_windows(spark: SparkSession, root: str) -> DataFrame:
    """Rolling 7- and 28-day fraud counts and shares per terminal and day."""
    return terminal_risk_of(read_table(spark, root, "tx_history"))


TERMINAL_RISK_WINDOWS_SQL = """
WITH d AS (SELECT TERMINAL_ID, CAST(TX_DATETIME AS DATE) AS tx_date, count(*)::BIGINT AS rows,
                  count(*) FILTER (WHERE TX_FRAUD = 1)::BIGINT AS fraud_rows
           FROM tx_history GROUP BY 1, 2),
w AS (SELECT *,
        sum(rows) OVER (PARTITION BY TERMINAL_ID ORDER BY tx_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS r7,
        sum(fraud_rows) OVER (PARTITION BY TERMINAL_ID ORDER BY tx_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS f7,
        sum(rows) OVER (PARTITION BY TERMINAL_ID ORDER BY tx_date RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW) AS r28,
        sum(fraud_rows) OVER (PARTITION BY TERMINAL_ID ORDER BY tx_date RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW) AS f28
      FROM d)
SELECT TERMINAL_ID, tx_date, rows, fraud_rows, r7::BIGINT AS rows_7d, f7::BIGINT AS fraud_7d, f7 / r7 AS fraud_share_7d,
       r28::BIGINT AS rows_28d, f28::BIGINT AS fraud_28d, f28 / r28 AS fraud_share_28d
FROM w
"""


def customer_baseline_of(tx: DataFrame, spans=(1, 7, 30)) -> DataFrame:
    """Every transaction with its customer's activity over the ``spans`` days before
    the transaction's calendar day (that day excluded): rows, mean amount, and the
    ratio of the transaction's amount to that mean (null without earlier rows)."""
    daily = tx.groupBy("CUSTOMER_ID", _day_number().alias("_d")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("TX_AMOUNT").alias("_sum"))
    for span in spans:
        w = Window.partitionBy("CUSTOMER_ID").orderBy("_d").rangeBetween(-span, -1)
        daily = daily.withColumn(f"_n{span}", F.sum("_n").over(w)).withColumn(f"_s{span}", F.sum("_sum").over(w))
    rows = tx.withColumn("_d", _day_number())
    joined = rows.join(daily.drop("_n", "_sum"), ["CUSTOMER_ID", "_d"])
    out = [F.col(c) for c in tx.columns]
    for span in spans:
        n = F.coalesce(F.col(f"_n{span}"), F.lit(0)).cast("long")
        mean = F.col(f"_s{span}") / F.col(f"_n{span}")
        out += [n.alias(f"rows_{span}d"), mean.alias(f"mean_amount_{span}d"),
                F.try_divide(F.col("TX_AMOUNT"), mean).alias(f"amount_ratio_{span}d")]
    return joined.select(*out)


def customer_spend_baseline(spark: SparkSession, root: str) -> DataFrame:
    """History rows with their customer's spending over the previous 1, 7 and 30 days."""
    return customer_baseline_of(read_table(spark, root, "tx_history"))


CUSTOMER_SPEND_BASELINE_SQL = """
WITH d AS (SELECT CUSTOMER_ID, CAST(TX_DATETIME AS DATE) AS dd, count(*) AS n, sum(TX_AMOUNT) AS s
           FROM tx_history GROUP BY 1, 2),
w AS (SELECT CUSTOMER_ID, dd,
        sum(n) OVER (PARTITION BY CUSTOMER_ID ORDER BY dd RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS n1,
        sum(s) OVER (PARTITION BY CUSTOMER_ID ORDER BY dd RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS s1,
        sum(n) OVER (PARTITION BY CUSTOMER_ID ORDER BY dd RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS n7,
        sum(s) OVER (PARTITION BY CUSTOMER_ID ORDER BY dd RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS s7,
        sum(n) OVER (PARTITION BY CUSTOMER_ID ORDER BY dd RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS n30,
        sum(s) OVER (PARTITION BY CUSTOMER_ID ORDER BY dd RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS s30
      FROM d)
SELECT h.*, coalesce(n1, 0)::BIGINT AS rows_1d, s1 / n1 AS mean_amount_1d, h.TX_AMOUNT / (s1 / n1) AS amount_ratio_1d,
       coalesce(n7, 0)::BIGINT AS rows_7d, s7 / n7 AS mean_amount_7d, h.TX_AMOUNT / (s7 / n7) AS amount_ratio_7d,
       coalesce(n30, 0)::BIGINT AS rows_30d, s30 / n30 AS mean_amount_30d, h.TX_AMOUNT / (s30 / n30) AS amount_ratio_30d
FROM tx_history h JOIN w ON h.CUSTOMER_ID = w.CUSTOMER_ID AND CAST(h.TX_DATETIME AS DATE) = w.dd
"""


def customer_spend_anomalies(spark: SparkSession, root: str, factor: float = 3.0, span: int = 30) -> DataFrame:
    """History rows whose amount exceeds ``factor`` times the customer's mean over the
    previous ``span`` days: an unlabelled screen for the customer rule, whose picks are
    five times their original amount."""
    base = customer_baseline_of(read_table(spark, root, "tx_history"), spans=(span,))
    return base.filter(F.col(f"amount_ratio_{span}d") > F.lit(factor))


CUSTOMER_SPEND_ANOMALIES_SQL = """
WITH d AS (SELECT CUSTOMER_ID, CAST(TX_DATETIME AS DATE) AS dd, count(*) AS n, sum(TX_AMOUNT) AS s
           FROM tx_history GROUP BY 1, 2),
w AS (SELECT CUSTOMER_ID, dd,
        sum(n) OVER (PARTITION BY CUSTOMER_ID ORDER BY dd RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS n30,
        sum(s) OVER (PARTITION BY CUSTOMER_ID ORDER BY dd RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS s30
      FROM d),
b AS (SELECT h.*, coalesce(n30, 0)::BIGINT AS rows_30d, s30 / n30 AS mean_amount_30d, h.TX_AMOUNT / (s30 / n30) AS amount_ratio_30d
      FROM tx_history h JOIN w ON h.CUSTOMER_ID = w.CUSTOMER_ID AND CAST(h.TX_DATETIME AS DATE) = w.dd)
SELECT * FROM b WHERE amount_ratio_30d > 3
"""


def terminal_delayed_risk(tx: DataFrame, spans=(1, 7, 30), delay: int = 7) -> DataFrame:
    """Per terminal and day with rows: rows and fraud share over ``spans`` days that end
    ``delay`` days before that day, since fraud labels become known only after a delay."""
    daily = tx.groupBy("TERMINAL_ID", _day_number().alias("_d")).agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("TX_FRAUD") == 1, 1)).alias("_f"))
    out = daily
    for span in spans:
        w = Window.partitionBy("TERMINAL_ID").orderBy("_d").rangeBetween(-(delay + span), -(delay + 1))
        n = F.coalesce(F.sum("_n").over(w), F.lit(0)).cast("long")
        out = out.withColumn(f"terminal_rows_{span}d", n).withColumn(
            f"terminal_risk_{span}d",
            F.when(n > 0, F.sum("_f").over(w) / n).otherwise(F.lit(0.0)))
    return out.drop("_n", "_f")


def fraud_features_of(tx: DataFrame, spans=(1, 7, 30), delay: int = 7) -> DataFrame:
    """One feature row per transaction: its own columns, weekend and night flags, the
    customer's activity over the previous days and the terminal's delayed risk."""
    customer = customer_baseline_of(tx, spans)
    terminal = terminal_delayed_risk(tx, spans, delay)
    dated = customer.withColumn("_d", _day_number())
    feats = dated.join(terminal, ["TERMINAL_ID", "_d"]).drop("_d")
    hour = F.hour("TX_DATETIME")
    weekday = F.dayofweek("TX_DATETIME")
    ordered = [c for c in customer.columns] + [c for c in terminal.columns if c.startswith("terminal_")]
    return feats.select(
        *ordered,
        ((weekday == 1) | (weekday == 7)).cast("long").alias("is_weekend"),
        (hour < 6).cast("long").alias("is_night"),
    )


def fraud_features(spark: SparkSession, root: str) -> DataFrame:
    """Training features for every history row (customer spending windows, terminal
    risk windows delayed by a week, weekend and night flags)."""
    return fraud_features_of(read_table(spark, root, "tx_history"))


FRAUD_FEATURES_SQL = """
WITH c AS (SELECT CUSTOMER_ID, CAST(TX_DATETIME AS DATE) AS dd, count(*) AS n, sum(TX_AMOUNT) AS s
           FROM tx_history GROUP BY 1, 2),
cw AS (SELECT CUSTOMER_ID, dd,
        sum(n) OVER (PARTITION BY CUSTOMER_ID ORDER BY dd RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS n1,
        sum(s) OVER (PARTITION BY CUSTOMER_ID ORDER BY dd RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS s1,
        sum(n) OVER (PARTITION BY CUSTOMER_ID ORDER BY dd RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS n7,
        sum(s) OVER (PARTITION BY CUSTOMER_ID ORDER BY dd RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS s7,
        sum(n) OVER (PARTITION BY CUSTOMER_ID ORDER BY dd RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS n30,
        sum(s) OVER (PARTITION BY CUSTOMER_ID ORDER BY dd RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS s30
      FROM c),
t AS (SELECT TERMINAL_ID, CAST(TX_DATETIME AS DATE) AS dd, count(*) AS n, count(*) FILTER (WHERE TX_FRAUD = 1) AS f
      FROM tx_history GROUP BY 1, 2),
tw AS (SELECT TERMINAL_ID, dd,
        coalesce(sum(n) OVER (PARTITION BY TERMINAL_ID ORDER BY dd RANGE BETWEEN INTERVAL 8 DAY PRECEDING AND INTERVAL 8 DAY PRECEDING), 0) AS tn1,
        sum(f) OVER (PARTITION BY TERMINAL_ID ORDER BY dd RANGE BETWEEN INTERVAL 8 DAY PRECEDING AND INTERVAL 8 DAY PRECEDING) AS tf1,
        coalesce(sum(n) OVER (PARTITION BY TERMINAL_ID ORDER BY dd RANGE BETWEEN INTERVAL 14 DAY PRECEDING AND INTERVAL 8 DAY PRECEDING), 0) AS tn7,
        sum(f) OVER (PARTITION BY TERMINAL_ID ORDER BY dd RANGE BETWEEN INTERVAL 14 DAY PRECEDING AND INTERVAL 8 DAY PRECEDING) AS tf7,
        coalesce(sum(n) OVER (PARTITION BY TERMINAL_ID ORDER BY dd RANGE BETWEEN INTERVAL 37 DAY PRECEDING AND INTERVAL 8 DAY PRECEDING), 0) AS tn30,
        sum(f) OVER (PARTITION BY TERMINAL_ID ORDER BY dd RANGE BETWEEN INTERVAL 37 DAY PRECEDING AND INTERVAL 8 DAY PRECEDING) AS tf30
      FROM t)
SELECT h.*,
       coalesce(n1, 0)::BIGINT AS rows_1d, s1 / n1 AS mean_amount_1d, h.TX_AMOUNT / (s1 / n1) AS amount_ratio_1d,
       coalesce(n7, 0)::BIGINT AS rows_7d, s7 / n7 AS mean_amount_7d, h.TX_AMOUNT / (s7 / n7) AS amount_ratio_7d,
       coalesce(n30, 0)::BIGINT AS rows_30d, s30 / n30 AS mean_amount_30d, h.TX_AMOUNT / (s30 / n30) AS amount_ratio_30d,
       tn1::BIGINT AS terminal_rows_1d, CASE WHEN tn1 > 0 THEN tf1 / tn1 ELSE 0.0 END AS terminal_risk_1d,
       tn7::BIGINT AS terminal_rows_7d, CASE WHEN tn7 > 0 THEN tf7 / tn7 ELSE 0.0 END AS terminal_risk_7d,
       tn30::BIGINT AS terminal_rows_30d, CASE WHEN tn30 > 0 THEN tf30 / tn30 ELSE 0.0 END AS terminal_risk_30d,
       (dayofweek(h.TX_DATETIME) IN (0, 6))::BIGINT AS is_weekend, (hour(h.TX_DATETIME) < 6)::BIGINT AS is_night
FROM tx_history h
JOIN cw ON h.CUSTOMER_ID = cw.CUSTOMER_ID AND CAST(h.TX_DATETIME AS DATE) = cw.dd
JOIN tw ON h.TERMINAL_ID = tw.TERMINAL_ID AND CAST(h.TX_DATETIME AS DATE) = tw.dd
"""
