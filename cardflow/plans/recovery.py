"""Second pass over the rows that ingest set aside.

Late transactions, and those of customers without a profile, are real payments. They join
the stored batch of their own month, and their customers get a profile.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow import schemas
from cardflow.operators.projections import conform
from cardflow.operators.ranking import gap_free_ids
from cardflow.plans.labelling import BATCH_DAYS, BATCH_START, INGEST_TX_BATCH_SQL, ingest_tx_batch
from cardflow.plans.profiles import COLUMNS, complete_profiles
from cardflow.session import checkpointed, fresh_dir, hadoop_path
from cardflow.sources.sinks import overwrite_partition, parquet_append
from cardflow.sources.tables import parquet_scan, read_table, table_path

ORDER = ["TX_DATETIME", "CUSTOMER_ID", "TERMINAL_ID", "TX_AMOUNT"]


def recoverable(start: str = BATCH_START, nb_days: int = BATCH_DAYS):
    """Whether a rejected row has no fault but an unknown customer or a date before its batch."""
    end = dt.date.fromisoformat(start) + dt.timedelta(days=nb_days)
    amount = F.col("TX_AMOUNT")
    return (F.coalesce((amount >= 0) & ~F.isnan(amount), F.lit(False)) & F.col("TERMINAL_ID").isNotNull()
            & (F.col("TX_DATETIME") < F.lit(f"{end} 00:00:00").cast("timestamp_ntz")))


def _in_own_month(rows: DataFrame) -> DataFrame:
    """Rows with the first day of their month as batch start, and offsets from it."""
    first = F.date_trunc("month", "TX_DATETIME").cast("timestamp_ntz")
    seconds = F.timestamp_diff("SECOND", first, F.col("TX_DATETIME"))
    return (rows.withColumn("TX_TIME_SECONDS", seconds).withColumn("TX_TIME_DAYS", F.floor(seconds / 86400))
            .withColumn("batch_start", F.to_date(first)))


def recover_rejected(spark: SparkSession, folder: str, start: str = BATCH_START, nb_days: int = BATCH_DAYS) -> DataFrame:
    """Move the recoverable rows of one batch from the quarantine to the history of ``folder``.

    What is recovered, and under which ids, is stored first. Every later step compares its
    table with that, so a run that was stopped can be run again and a second run changes nothing.
    Returns the recovered rows as the history holds them.
    """
    history, quarantine, recovered = (table_path(folder, t) for t in ("tx_history", "tx_quarantine", "tx_recovered"))
    decided = f"{recovered}/of_batch={start}"
    rejected = spark.read.parquet(f"{quarantine}/batch_start={start}")
    stored = parquet_scan(spark, history, schemas.STORED_TRANSACTIONS)

    fs, done = hadoop_path(spark, f"{decided}/_SUCCESS")
    if not fs.exists(done):
        last = stored.agg(F.max("TRANSACTION_ID")).first()[0]
        deliveries = rejected.filter(recoverable(start, nb_days)).select(*schemas.RAW_TX_COLUMNS).distinct()
        numbered = gap_free_ids(_in_own_month(deliveries), ORDER, 0 if last is None else last + 1, "TRANSACTION_ID")
        conform(numbered, schemas.STORED_TRANSACTIONS, fill_null=["TX_FRAUD", "TX_FRAUD_SCENARIO"]).write.mode("overwrite").parquet(decided)
    rows = parquet_scan(spark, decided, schemas.STORED_TRANSACTIONS)

    # The profiles come first, so that no stored transaction lacks one.
    profiles = parquet_scan(spark, table_path(folder, "customer_profiles"), schemas.CUSTOMERS)
    parquet_append(checkpointed(complete_profiles(profiles, rows).filter("drawn").select(*COLUMNS)), table_path(folder, "customer_profiles"))
    parquet_append(checkpointed(rows.join(stored.select("TRANSACTION_ID"), "TRANSACTION_ID", "left_anti")), history, ["batch_start"])
    overwrite_partition(checkpointed(rejected.filter(~recoverable(start, nb_days))), quarantine, "batch_start", start)
    return parquet_scan(spark, history, schemas.STORED_TRANSACTIONS).join(rows.select("TRANSACTION_ID"), "TRANSACTION_ID", "left_semi").select(
        "TRANSACTION_ID", *schemas.RAW_TX_COLUMNS)


def recover_quarantine(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Ingest the incoming batch into a new folder, then recover what it rejected without need."""
    if folder is None:
        folder = fresh_dir(spark, "recovery")
        ingest_tx_batch(spark, root, folder)
        read_table(spark, root, "customer_profiles").write.parquet(table_path(folder, "customer_profiles"))
    return recover_rejected(spark, folder)


RECOVER_QUARANTINE_SQL = f"""
WITH i AS ({INGEST_TX_BATCH_SQL}),
last AS (SELECT coalesce(greatest((SELECT max(TRANSACTION_ID) FROM tx_history), (SELECT max(TRANSACTION_ID) FROM i)), -1) AS id),
r AS (SELECT DISTINCT TX_DATETIME, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_TIME_SECONDS AS s, TX_TIME_DAYS AS d FROM tx_batch
      WHERE TX_AMOUNT >= 0 AND NOT isnan(TX_AMOUNT) AND TERMINAL_ID IS NOT NULL AND TX_DATETIME < TIMESTAMP '2022-05-16'
        AND (TX_DATETIME < TIMESTAMP '2022-05-01' OR CUSTOMER_ID NOT IN (SELECT CUSTOMER_ID FROM customer_profiles)))
SELECT (last.id + row_number() OVER (ORDER BY TX_DATETIME, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT))::BIGINT AS TRANSACTION_ID,
       TX_DATETIME, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT,
       date_diff('second', date_trunc('month', TX_DATETIME), TX_DATETIME)::BIGINT AS TX_TIME_SECONDS,
       (day(TX_DATETIME) - 1)::BIGINT AS TX_TIME_DAYS
FROM r, last
"""
