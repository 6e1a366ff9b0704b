"""Checks of an incoming batch against the stored history, before it is scored or appended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.operators.running import running_totals
from cardflow.sources.tables import read_table

MEASURES = ("amount", "second_of_day")


def _measured(tx: DataFrame, side: str) -> DataFrame:
    """Each measured value as (measure, value) with a 1 in the column ``side``."""
    at = F.col("TX_DATETIME")
    second = F.hour(at) * 3600 + F.minute(at) * 60 + F.floor(F.second(at))
    pairs = F.array(F.struct(F.lit("amount").alias("measure"), F.col("TX_AMOUNT").alias("value")),
                    F.struct(F.lit("second_of_day").alias("measure"), second.cast("double").alias("value")))
    sides = [F.lit(int(side == s)).cast("long").alias(s) for s in ("history_values", "batch_values")]
    return tx.select(F.inline(pairs)).filter("value is not null and not isnan(value)").select("measure", "value", *sides)


def distribution_shift(history: DataFrame, batch: DataFrame) -> DataFrame:
    """The largest gap between the cumulative distributions of both tables, for amounts and
    times of day (the Kolmogorov-Smirnov distance): 0 for equal, 1 for disjoint distributions.

    Rows are first counted per distinct value. The counts up to each value then come from
    running totals over ranges of values. Null if either table has no value.
    """
    both = ["history_values", "batch_values"]
    counts = _measured(history, both[0]).unionByName(_measured(batch, both[1])).groupBy("measure", "value").agg(
        *[F.sum(c).alias(c) for c in both])
    up_to = running_totals(counts, ["measure"], "value", both)
    # The last running total is the number of all values.
    totals = up_to.groupBy("measure").agg(*[F.max(c).alias(f"all_{c}") for c in both])
    gap = F.abs(F.try_divide("history_values", "all_history_values") - F.try_divide("batch_values", "all_batch_values"))
    shifts = up_to.join(F.broadcast(totals), "measure").groupBy("measure").agg(
        *[F.first(f"all_{c}").alias(c) for c in both], F.max(gap).alias("shift"))
    measures = history.sparkSession.createDataFrame([(m,) for m in MEASURES], "measure string")
    return measures.join(shifts, "measure", "left").fillna(0, both)


def batch_shift(spark: SparkSession, root: str) -> DataFrame:
    """How far amounts and times of day of the incoming batch have moved from the history."""
    return distribution_shift(read_table(spark, root, "tx_history"), read_table(spark, root, "tx_batch"))


BATCH_SHIFT_SQL = """
WITH v AS (
  SELECT 'amount' AS measure, TX_AMOUNT AS v, 1 AS h, 0 AS b FROM tx_history
  UNION ALL SELECT 'amount', TX_AMOUNT, 0, 1 FROM tx_batch
  UNION ALL SELECT 'second_of_day', date_part('epoch', date_trunc('second', TX_DATETIME) - date_trunc('day', TX_DATETIME)), 1, 0 FROM tx_history
  UNION ALL SELECT 'second_of_day', date_part('epoch', date_trunc('second', TX_DATETIME) - date_trunc('day', TX_DATETIME)), 0, 1 FROM tx_batch),
c AS (SELECT measure, v, sum(h) AS h, sum(b) AS b FROM v WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY measure, v),
r AS (SELECT measure, sum(h) OVER w AS hr, sum(b) OVER w AS br, sum(h) OVER (PARTITION BY measure) AS ha,
             sum(b) OVER (PARTITION BY measure) AS ba FROM c WINDOW w AS (PARTITION BY measure ORDER BY v))
SELECT measure, max(ha)::BIGINT AS history_values, max(ba)::BIGINT AS batch_values,
       max(abs(hr / nullif(ha, 0) - br / nullif(ba, 0)))::DOUBLE AS shift
FROM r GROUP BY measure
"""
