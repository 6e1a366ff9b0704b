"""Reports over the stored, labelled transaction history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.functions.columns import amount_cents, batch_start
from cardflow.operators.aggregates import first_per_key
from cardflow.sources.tables import read_table

PROFILE_ORDER = ["x_customer_id", "y_customer_id", "mean_amount", "std_amount", "mean_nb_tx_per_day"]


def history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tx_history")


def scenario_summary_of(tx: DataFrame) -> DataFrame:
    """Transactions and money (in exact cents) per fraud scenario."""
    return tx.groupBy("TX_FRAUD_SCENARIO").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(amount_cents("TX_AMOUNT")).cast("long").alias("amount_cents"),
    )


def scenario_summary(spark: SparkSession, root: str) -> DataFrame:
    """How many stored transactions, and how much money, fall under each scenario."""
    return scenario_summary_of(history(spark, root))


SCENARIO_SUMMARY_SQL = """
SELECT TX_FRAUD_SCENARIO, count(*)::BIGINT AS row_count,
       sum(round(TX_AMOUNT * 100))::BIGINT AS amount_cents
FROM tx_history GROUP BY TX_FRAUD_SCENARIO
"""


def batch_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per stored batch: rows, summed fraud flags and the largest day offset."""
    return (
        history(spark, root)
        .groupBy(batch_start().alias("batch_start"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sum("TX_FRAUD").cast("long").alias("fraud_rows"),
            F.max("TX_TIME_DAYS").alias("max_day"),
        )
    )


BATCH_TOTALS_SQL = """
SELECT CAST(TX_DATETIME - TX_TIME_SECONDS * INTERVAL 1 SECOND AS DATE) AS batch_start,
       count(*)::BIGINT AS row_count, sum(TX_FRAUD)::BIGINT AS fraud_rows,
       max(TX_TIME_DAYS)::BIGINT AS max_day
FROM tx_history GROUP BY 1
"""


def batch_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per stored batch: size, numbered rows, time span and distinct entities.

    The two distinct counts are exact; Spark plans them as one expand-and-aggregate
    with partial aggregation, so no group is gathered whole.
    """
    return (
        history(spark, root)
        .groupBy(batch_start().alias("batch_start"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count("TRANSACTION_ID").alias("numbered_rows"),
            F.min("TX_DATETIME").alias("first_ts"),
            F.max("TX_DATETIME").alias("last_ts"),
            F.countDistinct("CUSTOMER_ID").alias("customers"),
            F.countDistinct("TERMINAL_ID").alias("terminals"),
        )
    )


BATCH_INVENTORY_SQL = """
SELECT CAST(TX_DATETIME - TX_TIME_SECONDS * INTERVAL 1 SECOND AS DATE) AS batch_start,
       count(*)::BIGINT AS row_count, count(TRANSACTION_ID)::BIGINT AS numbered_rows,
       min(TX_DATETIME) AS first_ts, max(TX_DATETIME) AS last_ts,
       count(DISTINCT CUSTOMER_ID)::BIGINT AS customers,
       count(DISTINCT TERMINAL_ID)::BIGINT AS terminals
FROM tx_history GROUP BY 1
"""


def daily_fraud_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar day with rows: transactions, fraudulent ones and their share."""
    return (
        history(spark, root)
        .groupBy(F.to_date("TX_DATETIME").alias("tx_date"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count(F.when(F.col("TX_FRAUD") == 1, 1)).alias("fraud_rows"),
        )
        .withColumn("fraud_share", F.col("fraud_rows") / F.col("row_count"))
    )


DAILY_FRAUD_RATE_SQL = """
SELECT CAST(TX_DATETIME AS DATE) AS tx_date, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE TX_FRAUD = 1)::BIGINT AS fraud_rows,
       (count(*) FILTER (WHERE TX_FRAUD = 1))::DOUBLE / count(*) AS fraud_share
FROM tx_history GROUP BY 1
"""


def terminal_fraud_top(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` terminals with most fraudulent rows (ties by smaller id).

    Counts are aggregated per terminal first; the final top-n is a limit over the
    per-terminal table with a literal n, which Spark plans as a per-partition top-n
    followed by a merge of at most n rows per partition.
    """
    per_terminal = (
        history(spark, root)
        .groupBy("TERMINAL_ID")
        .agg(
            F.count(F.when(F.col("TX_FRAUD") == 1, 1)).alias("fraud_rows"),
            F.count(F.lit(1)).alias("row_count"),
        )
        .filter(F.col("fraud_rows") > 0)
    )
    top = per_terminal.orderBy(F.col("fraud_rows").desc(), F.col("TERMINAL_ID").asc()).limit(n)
    w = Window.orderBy(F.col("fraud_rows").desc(), F.col("TERMINAL_ID").asc())
    return top.select(
        F.row_number().over(w).cast("long").alias("rank"), "TERMINAL_ID", "fraud_rows", "row_count"
    )


TERMINAL_FRAUD_TOP_SQL = """
SELECT row_number() OVER (ORDER BY fraud_rows DESC, TERMINAL_ID)::BIGINT AS rank,
       TERMINAL_ID, fraud_rows, row_count
FROM (SELECT TERMINAL_ID, count(*) FILTER (WHERE TX_FRAUD = 1)::BIGINT AS fraud_rows,
             count(*)::BIGINT AS row_count
      FROM tx_history GROUP BY TERMINAL_ID) t
WHERE fraud_rows > 0
ORDER BY fraud_rows DESC, TERMINAL_ID LIMIT 20
"""


def customer_amount_means(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: rows, total cents and the mean amount rounded half to even to a
    whole cent. The mean is computed exactly in decimal arithmetic before rounding."""
    agg = history(spark, root).groupBy("CUSTOMER_ID").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(amount_cents("TX_AMOUNT")).cast("long").alias("amount_cents"),
    )
    # Whole cents below the mean, and one more if the rest is over half, or half after an odd cent.
    rest = F.expr("pmod(amount_cents, row_count)")
    below = F.expr("(amount_cents - pmod(amount_cents, row_count)) div row_count")
    up = (2 * rest > F.col("row_count")) | ((2 * rest == F.col("row_count")) & (below % 2 != 0))
    return agg.withColumn("mean_amount", (below + up.cast("long")) / F.lit(100.0))


CUSTOMER_AMOUNT_MEANS_SQL = """
WITH a AS (SELECT CUSTOMER_ID, count(*)::BIGINT AS row_count,
                  sum(round(TX_AMOUNT * 100))::BIGINT AS amount_cents
           FROM tx_history GROUP BY CUSTOMER_ID)
SELECT CUSTOMER_ID, row_count, amount_cents,
       (CASE WHEN 2 * (amount_cents - row_count * floor(amount_cents / row_count)) = row_count
             THEN CASE WHEN floor(amount_cents / row_count)::BIGINT % 2 = 0
                       THEN floor(amount_cents / row_count) ELSE floor(amount_cents / row_count) + 1 END
             WHEN 2 * (amount_cents - row_count * floor(amount_cents / row_count)) > row_count
             THEN floor(amount_cents / row_count) + 1
             ELSE floor(amount_cents / row_count) END) / 100.0 AS mean_amount
FROM a
"""


def batch_days(tx: DataFrame) -> DataFrame:
    """One row: the number of days covered by the batches of ``tx``, of any customer and label."""
    return tx.select(batch_start().alias("batch_start"), "TX_TIME_DAYS").distinct().agg(F.count(F.lit(1)).alias("batch_days"))


def profile_drift(spark: SparkSession, root: str) -> DataFrame:
    """Observed genuine spending and activity per customer beside its stored profile."""
    profiles = first_per_key(read_table(spark, root, "customer_profiles"), "CUSTOMER_ID", PROFILE_ORDER)
    genuine = (
        history(spark, root)
        .filter(F.col("TX_FRAUD") == 0)
        .groupBy("CUSTOMER_ID")
        .agg(F.count(F.lit(1)).alias("genuine_rows"), F.avg("TX_AMOUNT").alias("observed_mean"))
    )
    return genuine.join(profiles, "CUSTOMER_ID").crossJoin(F.broadcast(batch_days(history(spark, root)))).select(
        "CUSTOMER_ID",
        "genuine_rows",
        "observed_mean",
        F.col("mean_amount").alias("profile_mean"),
        F.try_divide("observed_mean", "mean_amount").alias("amount_ratio"),
        (F.col("genuine_rows") / F.col("batch_days")).alias("rows_per_day"),
        F.col("mean_nb_tx_per_day").alias("profile_rate"),
    )


PROFILE_DRIFT_SQL = """
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY CUSTOMER_ID ORDER BY
             x_customer_id, y_customer_id, mean_amount, std_amount, mean_nb_tx_per_day) AS rn
           FROM customer_profiles) WHERE rn = 1),
g AS (SELECT CUSTOMER_ID, count(*)::BIGINT AS genuine_rows, avg(TX_AMOUNT) AS observed_mean
      FROM tx_history WHERE TX_FRAUD = 0 GROUP BY CUSTOMER_ID),
d AS (SELECT count(*) AS batch_days FROM (SELECT DISTINCT
        CAST(TX_DATETIME - TX_TIME_SECONDS * INTERVAL 1 SECOND AS DATE), TX_TIME_DAYS FROM tx_history))
SELECT g.CUSTOMER_ID, genuine_rows, observed_mean, p.mean_amount AS profile_mean,
       observed_mean / nullif(p.mean_amount, 0) AS amount_ratio, genuine_rows / batch_days AS rows_per_day,
       p.mean_nb_tx_per_day AS profile_rate
FROM g JOIN p USING (CUSTOMER_ID), d
"""


def amount_quantiles(spark: SparkSession, root: str, probs=(0.5, 0.9, 0.99),
                     accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of amounts per fraud scenario.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the work is
    partial aggregation; its rank error is at most n / ``accuracy``, and small groups
    come out exact.
    """
    qs = F.percentile_approx("TX_AMOUNT", list(probs), accuracy)
    per = history(spark, root).groupBy("TX_FRAUD_SCENARIO").agg(qs.alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("q"), F.col("_v").alias("amount"))
    return per.select("TX_FRAUD_SCENARIO", F.explode(pairs).alias("_p")).select(
        "TX_FRAUD_SCENARIO", F.col("_p.q").alias("q"), F.col("_p.amount").alias("amount")
    )


def terminal_reach_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per terminal, by HyperLogLog++ sketches merged
    across partitions (relative standard deviation ``rsd``)."""
    return history(spark, root).groupBy("TERMINAL_ID").agg(
        F.greatest(F.lit(1), F.approx_count_distinct("CUSTOMER_ID", rsd)).cast("long").alias("customers")
    )


def frequent_terminals_approx(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Terminals carrying more than ``share`` of all stored rows, with their counts.

    Per-terminal counts are combined map-side, so the shuffle carries one partial
    count per terminal and task; the counts reported are exact, which is within any
    allowed error. The total row count is a single scalar taken first.
    """
    tx = history(spark, root).select("TERMINAL_ID")
    total = tx.count()
    counts = tx.groupBy("TERMINAL_ID").agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(F.col("rows") > F.lit(share * total))


FREQUENT_TERMINALS_SQL = """
SELECT TERMINAL_ID, count(*)::BIGINT AS rows FROM tx_history GROUP BY TERMINAL_ID
HAVING count(*) > 0.01 * (SELECT count(*) FROM tx_history)
"""


def sampled_fraud_rate(spark: SparkSession, root: str, fraction: float = 0.01,
                       seed: int = 7) -> DataFrame:
    """Each stored batch's fraud share estimated from a Bernoulli sample of rows.

    The sample is taken at the scan, before any shuffle, so only about ``fraction`` of
    the rows move.
    """
    tx = history(spark, root).withColumn("batch_start", batch_start())
    batches = tx.select("batch_start").distinct()
    sampled = (
        tx.sample(withReplacement=False, fraction=fraction, seed=seed)
        .groupBy("batch_start")
        .agg(
            F.count(F.lit(1)).alias("sampled_rows"),
            F.avg(F.col("TX_FRAUD").cast("double")).alias("fraud_share"),
        )
    )
    return batches.join(sampled, "batch_start", "left").select(
        "batch_start",
        F.coalesce(F.col("sampled_rows"), F.lit(0)).cast("long").alias("sampled_rows"),
        "fraud_share",
    )
