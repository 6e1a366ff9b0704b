"""Data-quality checks and cleaning steps over the stored and incoming tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow import schemas
from cardflow.functions.columns import offset_timestamp, round_cents
from cardflow.functions.keyed_random import keyed_uniform
from cardflow.operators.aggregates import column_profile, first_per_key, row_counts
from cardflow.operators.projections import conform, range_filter, replace_invalid, threshold_flag
from cardflow.operators.sets import union_batches as union_by_name
from cardflow.sources.tables import parquet_scan, read_table, table_path

BATCH_START = "2022-05-01"


def dataset_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each stored table and of the incoming batch."""
    names = ["customer_profiles", "terminal_profiles", "tx_history", "tx_batch"]
    return row_counts({n: read_table(spark, root, n) for n in names})


DATASET_ROW_COUNTS_SQL = """
SELECT 'customer_profiles' AS table_name, count(*)::BIGINT AS row_count FROM customer_profiles
UNION ALL SELECT 'terminal_profiles', count(*)::BIGINT FROM terminal_profiles
UNION ALL SELECT 'tx_history', count(*)::BIGINT FROM tx_history
UNION ALL SELECT 'tx_batch', count(*)::BIGINT FROM tx_batch
"""


def dataset_schema_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per column of the three stored tables: name, type as read, non-null count.

    Types are those of the files, so the tables are read without a declared schema.
    """
    names = ["customer_profiles", "terminal_profiles", "tx_history"]
    parts = [column_profile(spark.read.parquet(f"{root}/{n}.parquet"), n) for n in names]
    return reduce(DataFrame.unionByName, parts)


# Types are those the stored files declare, in Spark's names.
DATASET_SCHEMA_PROFILE_SQL = """
SELECT 'customer_profiles' AS table_name, 'CUSTOMER_ID' AS column_name, 'bigint' AS data_type, count(CUSTOMER_ID)::BIGINT AS non_null_count, count(*)::BIGINT AS row_count FROM customer_profiles
UNION ALL SELECT 'customer_profiles' AS table_name, 'x_customer_id' AS column_name, 'double' AS data_type, count(x_customer_id)::BIGINT AS non_null_count, count(*)::BIGINT AS row_count FROM customer_profiles
UNION ALL SELECT 'customer_profiles' AS table_name, 'y_customer_id' AS column_name, 'double' AS data_type, count(y_customer_id)::BIGINT AS non_null_count, count(*)::BIGINT AS row_count FROM customer_profiles
UNION ALL SELECT 'customer_profiles' AS table_name, 'mean_amount' AS column_name, 'double' AS data_type, count(mean_amount)::BIGINT AS non_null_count, count(*)::BIGINT AS row_count FROM customer_profiles
UNION ALL SELECT 'customer_profiles' AS table_name, 'std_amount' AS column_name, 'double' AS data_type, count(std_amount)::BIGINT AS non_null_count, count(*)::BIGINT AS row_count FROM customer_profiles
UNION ALL SELECT 'customer_profiles' AS table_name, 'mean_nb_tx_per_day' AS column_name, 'double' AS data_type, count(mean_nb_tx_per_day)::BIGINT AS non_null_count, count(*)::BIGINT AS row_count FROM customer_profiles
UNION ALL SELECT 'terminal_profiles' AS table_name, 'TERMINAL_ID' AS column_name, 'bigint' AS data_type, count(TERMINAL_ID)::BIGINT AS non_null_count, count(*)::BIGINT AS row_count FROM terminal_profiles
UNION ALL SELECT 'terminal_profiles' AS table_name, 'x_terminal_id' AS column_name, 'double' AS data_type, count(x_terminal_id)::BIGINT AS non_null_count, count(*)::BIGINT AS row_count FROM terminal_profiles
UNION ALL SELECT 'terminal_profiles' AS table_name, 'y_terminal_id' AS column_name, 'double' AS data_type, count(y_terminal_id)::BIGINT AS non_null_count, count(*)::BIGINT AS row_count FROM terminal_profiles
UNION ALL SELECT 'tx_history' AS table_name, 'TRANSACTION_ID' AS column_name, 'bigint' AS data_type, count(TRANSACTION_ID)::BIGINT AS non_null_count, count(*)::BIGINT AS row_count FROM tx_history
UNION ALL SELECT 'tx_history' AS table_name, 'TX_DATETIME' AS column_name, 'timestamp_ntz' AS data_type, count(TX_DATETIME)::BIGINT AS non_null_count, count(*)::BIGINT AS row_count FROM tx_history
UNION ALL SELECT 'tx_history' AS table_name, 'CUSTOMER_ID' AS column_name, 'bigint' AS data_type, count(CUSTOMER_ID)::BIGINT AS non_null_count, count(*)::BIGINT AS row_count FROM tx_history
UNION ALL SELECT 'tx_history' AS table_name, 'TERMINAL_ID' AS column_name, 'bigint' AS data_type, count(TERMINAL_ID)::BIGINT AS non_null_count, count(*)::BIGINT AS row_count FROM tx_history
UNION ALL SELECT 'tx_history' AS table_name, 'TX_AMOUNT' AS column_name, 'double' AS data_type, count(TX_AMOUNT)::BIGINT AS non_null_count, count(*)::BIGINT AS row_count FROM tx_history
UNION ALL SELECT 'tx_history' AS table_name, 'TX_TIME_SECONDS' AS column_name, 'bigint' AS data_type, count(TX_TIME_SECONDS)::BIGINT AS non_null_count, count(*)::BIGINT AS row_count FROM tx_history
UNION ALL SELECT 'tx_history' AS table_name, 'TX_TIME_DAYS' AS column_name, 'bigint' AS data_type, count(TX_TIME_DAYS)::BIGINT AS non_null_count, count(*)::BIGINT AS row_count FROM tx_history
UNION ALL SELECT 'tx_history' AS table_name, 'TX_FRAUD' AS column_name, 'bigint' AS data_type, count(TX_FRAUD)::BIGINT AS non_null_count, count(*)::BIGINT AS row_count FROM tx_history
UNION ALL SELECT 'tx_history' AS table_name, 'TX_FRAUD_SCENARIO' AS column_name, 'bigint' AS data_type, count(TX_FRAUD_SCENARIO)::BIGINT AS non_null_count, count(*)::BIGINT AS row_count FROM tx_history
"""


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose customer or terminal key has no profile, and rows with a null key.

    Each fact table is first reduced to one row per key with its row count (partial
    aggregation), so the anti-join moves distinct keys, never the fact rows, and a hot
    key costs nothing extra.
    """
    profiles = {
        "CUSTOMER_ID": read_table(spark, root, "customer_profiles").select("CUSTOMER_ID").distinct(),
        "TERMINAL_ID": read_table(spark, root, "terminal_profiles").select("TERMINAL_ID").distinct(),
    }
    parts = []
    for table in ("tx_history", "tx_batch"):
        tx = read_table(spark, root, table)
        for key, known in profiles.items():
            per_key = tx.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            flagged = per_key.join(known.withColumn("_known", F.lit(True)), key, "left")
            parts.append(
                flagged.agg(
                    F.coalesce(F.sum(F.when(F.col(key).isNotNull() & F.col("_known").isNull(), F.col("_n"))), F.lit(0))
                    .cast("long").alias("orphan_rows"),
                    F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0))
                    .cast("long").alias("null_rows"),
                ).select(F.lit(table).alias("table_name"), F.lit(key).alias("key_name"), "orphan_rows", "null_rows")
            )
    return reduce(DataFrame.unionByName, parts)


ORPHAN_REFERENCES_SQL = """
SELECT 'tx_history' AS table_name, 'CUSTOMER_ID' AS key_name,
       count(*) FILTER (WHERE CUSTOMER_ID IS NOT NULL AND CUSTOMER_ID NOT IN (SELECT CUSTOMER_ID FROM customer_profiles))::BIGINT AS orphan_rows,
       count(*) FILTER (WHERE CUSTOMER_ID IS NULL)::BIGINT AS null_rows FROM tx_history
UNION ALL
SELECT 'tx_history', 'TERMINAL_ID',
       count(*) FILTER (WHERE TERMINAL_ID IS NOT NULL AND TERMINAL_ID NOT IN (SELECT TERMINAL_ID FROM terminal_profiles))::BIGINT,
       count(*) FILTER (WHERE TERMINAL_ID IS NULL)::BIGINT FROM tx_history
UNION ALL
SELECT 'tx_batch', 'CUSTOMER_ID',
       count(*) FILTER (WHERE CUSTOMER_ID IS NOT NULL AND CUSTOMER_ID NOT IN (SELECT CUSTOMER_ID FROM customer_profiles))::BIGINT,
       count(*) FILTER (WHERE CUSTOMER_ID IS NULL)::BIGINT FROM tx_batch
UNION ALL
SELECT 'tx_batch', 'TERMINAL_ID',
       count(*) FILTER (WHERE TERMINAL_ID IS NOT NULL AND TERMINAL_ID NOT IN (SELECT TERMINAL_ID FROM terminal_profiles))::BIGINT,
       count(*) FILTER (WHERE TERMINAL_ID IS NULL)::BIGINT FROM tx_batch
"""


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated rows in the history (all columns) and the batch (all but ingested_at,
    and also all columns, to tell re-sent deliveries from exact double appends).

    Rows are grouped on all compared columns; Spark groups nulls together and NaN with
    NaN. The batch is grouped twice in a row (all columns, then all but ingested_at),
    so both measures come from one pass and no group is gathered in one task.
    """
    hist = read_table(spark, root, "tx_history")
    batch = read_table(spark, root, "tx_batch")
    h = (
        hist.groupBy(*hist.columns).agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.sum("_n").cast("long").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .select(
            F.lit("tx_history").alias("table_name"),
            "row_count",
            "distinct_rows",
            (F.col("row_count") - F.col("distinct_rows")).alias("extra_copies"),
            F.lit(None).cast("long").alias("exact_extra_copies"),
        )
    )
    b = (
        batch.groupBy(*batch.columns).agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*schemas.RAW_TX_COLUMNS).agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_exact"))
        .agg(
            F.sum("_n").cast("long").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.sum("_exact").cast("long").alias("_exact_rows"),
        )
        .select(
            F.lit("tx_batch").alias("table_name"),
            "row_count",
            "distinct_rows",
            (F.col("row_count") - F.col("distinct_rows")).alias("extra_copies"),
            (F.col("row_count") - F.col("_exact_rows")).alias("exact_extra_copies"),
        )
    )
    return h.unionByName(b)


DUPLICATE_ROWS_REPORT_SQL = """
SELECT 'tx_history' AS table_name, (SELECT count(*) FROM tx_history)::BIGINT AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM tx_history))::BIGINT AS distinct_rows,
       ((SELECT count(*) FROM tx_history) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tx_history)))::BIGINT AS extra_copies,
       NULL::BIGINT AS exact_extra_copies
UNION ALL
SELECT 'tx_batch', (SELECT count(*) FROM tx_batch)::BIGINT,
       (SELECT count(*) FROM (SELECT DISTINCT TX_DATETIME, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_TIME_SECONDS, TX_TIME_DAYS FROM tx_batch))::BIGINT,
       ((SELECT count(*) FROM tx_batch) - (SELECT count(*) FROM (SELECT DISTINCT TX_DATETIME, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_TIME_SECONDS, TX_TIME_DAYS FROM tx_batch)))::BIGINT,
       ((SELECT count(*) FROM tx_batch) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tx_batch)))::BIGINT
"""


def id_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Null, distinct and repeated transaction ids, their range and the gaps inside it."""
    tx = read_table(spark, root, "tx_history").select("TRANSACTION_ID")
    per_id = tx.groupBy("TRANSACTION_ID").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_id.agg(
        F.coalesce(F.sum(F.when(F.col("TRANSACTION_ID").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_ids"),
        F.count("TRANSACTION_ID").alias("distinct_ids"),
        F.count(F.when(F.col("TRANSACTION_ID").isNotNull() & (F.col("_n") > 1), 1)).alias("repeated_ids"),
        F.min("TRANSACTION_ID").alias("min_id"),
        F.max("TRANSACTION_ID").alias("max_id"),
    )
    return agg.withColumn(
        "gaps",
        F.coalesce(F.col("max_id") - F.col("min_id") + 1 - F.col("distinct_ids"), F.lit(0)).cast("long"),
    )


ID_INTEGRITY_SQL = """
WITH p AS (SELECT TRANSACTION_ID, count(*) AS n FROM tx_history GROUP BY TRANSACTION_ID)
SELECT coalesce(sum(n) FILTER (WHERE TRANSACTION_ID IS NULL), 0)::BIGINT AS null_ids,
       count(TRANSACTION_ID)::BIGINT AS distinct_ids,
       count(*) FILTER (WHERE TRANSACTION_ID IS NOT NULL AND n > 1)::BIGINT AS repeated_ids,
       min(TRANSACTION_ID) AS min_id, max(TRANSACTION_ID) AS max_id,
       coalesce(max(TRANSACTION_ID) - min(TRANSACTION_ID) + 1 - count(TRANSACTION_ID), 0)::BIGINT AS gaps
FROM p
"""


def pending_loads(spark: SparkSession, root: str) -> DataFrame:
    """Per (job, logical date) of the load log: attempts, the last state, successes,
    and whether the date still needs a run or may have been appended twice."""
    runs = read_table(spark, root, "load_runs")
    return (
        runs.groupBy("job", "logical_date")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.max_by("state", F.struct("attempt", "run_id")).alias("last_state"),
            F.count(F.when(F.col("state") == "success", 1)).alias("successes"),
        )
        .withColumn("needs_run", F.col("successes") == 0)
        .withColumn("repeated_success", F.col("successes") > 1)
    )


PENDING_LOADS_SQL = """
SELECT job, logical_date, count(*)::BIGINT AS attempts,
       arg_max(state, attempt * 1000000000 + run_id) AS last_state,
       count(*) FILTER (WHERE state = 'success')::BIGINT AS successes,
       count(*) FILTER (WHERE state = 'success') = 0 AS needs_run,
       count(*) FILTER (WHERE state = 'success') > 1 AS repeated_success
FROM load_runs GROUP BY job, logical_date
"""

CUSTOMER_ORDER = ["x_customer_id", "y_customer_id", "mean_amount", "std_amount", "mean_nb_tx_per_day"]


def dedupe_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One whole profile row per customer: the first in coordinate-then-value order."""
    return first_per_key(read_table(spark, root, "customer_profiles"), "CUSTOMER_ID", CUSTOMER_ORDER)


DEDUPE_PROFILES_SQL = """
SELECT CUSTOMER_ID, x_customer_id, y_customer_id, mean_amount, std_amount, mean_nb_tx_per_day
FROM (SELECT *, row_number() OVER (PARTITION BY CUSTOMER_ID ORDER BY x_customer_id, y_customer_id,
        mean_amount, std_amount, mean_nb_tx_per_day) AS rn FROM customer_profiles) WHERE rn = 1
"""


def clean_watchlist(watch: DataFrame) -> DataFrame:
    """One entry per (entity type, entity, start date); the type comes from which key
    is set, whatever the stored text says."""
    typed = watch.select(
        "watch_id",
        F.when(F.col("CUSTOMER_ID").isNotNull(), F.lit("customer")).otherwise(F.lit("terminal")).alias("entity_type"),
        F.coalesce("CUSTOMER_ID", "TERMINAL_ID").alias("entity_id"),
        "start_date",
        "reported_at",
    )
    return typed.groupBy("entity_type", "entity_id", "start_date").agg(
        F.min("watch_id").alias("watch_id"),
        F.min("reported_at").alias("first_reported"),
        F.count(F.lit(1)).alias("reports"),
    ).select("watch_id", "entity_type", "entity_id", "start_date", "first_reported", "reports")


def watchlist_clean(spark: SparkSession, root: str) -> DataFrame:
    """Normalised watchlist: clean type, earliest report and number of reports."""
    return clean_watchlist(read_table(spark, root, "watchlist"))


WATCHLIST_CLEAN_SQL = """
SELECT min(watch_id) AS watch_id,
       CASE WHEN CUSTOMER_ID IS NOT NULL THEN 'customer' ELSE 'terminal' END AS entity_type,
       coalesce(CUSTOMER_ID, TERMINAL_ID) AS entity_id, start_date,
       min(reported_at) AS first_reported, count(*)::BIGINT AS reports
FROM watchlist GROUP BY 2, 3, 4
"""


def rebuild_timestamps(spark: SparkSession, root: str, start: str = BATCH_START) -> DataFrame:
    """Recompute each batch row's timestamp and day from the batch start and its second
    offset, and flag rows whose stored values disagree."""
    batch = read_table(spark, root, "tx_batch")
    origin = F.lit(f"{start} 00:00:00").cast("timestamp_ntz")
    out = batch.withColumn("expected_datetime", offset_timestamp(origin, "TX_TIME_SECONDS")).withColumn(
        "expected_days", F.floor(F.col("TX_TIME_SECONDS") / F.lit(86400)).cast("long")
    )
    consistent = (F.col("TX_DATETIME") == F.col("expected_datetime")) & (
        F.col("TX_TIME_DAYS") == F.col("expected_days")
    )
    return out.withColumn("consistent", F.coalesce(consistent, F.lit(False)))


REBUILD_TIMESTAMPS_SQL = """
SELECT *, TIMESTAMP '2022-05-01 00:00:00' + TX_TIME_SECONDS * INTERVAL 1 SECOND AS expected_datetime,
       floor(TX_TIME_SECONDS / 86400)::BIGINT AS expected_days,
       coalesce(TX_DATETIME = TIMESTAMP '2022-05-01 00:00:00' + TX_TIME_SECONDS * INTERVAL 1 SECOND
                AND TX_TIME_DAYS = floor(TX_TIME_SECONDS / 86400), false) AS consistent
FROM tx_batch
"""

UNLABELLED = ["TRANSACTION_ID", "TX_FRAUD", "TX_FRAUD_SCENARIO"]


def conform_to_stored(batch: DataFrame) -> DataFrame:
    """Raw rows in the nine stored columns; id and labels null, ingest time dropped."""
    return conform(batch, schemas.TRANSACTIONS, fill_null=UNLABELLED)


def conform_batch(spark: SparkSession, root: str) -> DataFrame:
    """The incoming batch shaped to the stored transaction schema.

    Read with the columns that the files have, so that a missing one is an error."""
    return conform_to_stored(parquet_scan(spark, table_path(root, "tx_batch")))


CONFORM_BATCH_SQL = """
SELECT NULL::BIGINT AS TRANSACTION_ID, TX_DATETIME, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT,
       TX_TIME_SECONDS, TX_TIME_DAYS, NULL::BIGINT AS TX_FRAUD, NULL::BIGINT AS TX_FRAUD_SCENARIO
FROM tx_batch
"""


def amount_threshold_flag(spark: SparkSession, root: str) -> DataFrame:
    """Rule 1 as a flag on the raw batch: amount strictly above 220."""
    return threshold_flag(read_table(spark, root, "tx_batch"), "TX_AMOUNT", 220.0, "amount_flag")


AMOUNT_THRESHOLD_FLAG_SQL = """
SELECT *, CASE WHEN TX_AMOUNT > 220 AND NOT isnan(TX_AMOUNT) THEN 1 ELSE 0 END::BIGINT AS amount_flag
FROM tx_batch
"""


def day_window_filter(spark: SparkSession, root: str, lo: int = 7, hi: int = 21) -> DataFrame:
    """History rows with ``lo <= TX_TIME_DAYS < hi``; the filter reaches the Parquet scan."""
    return range_filter(read_table(spark, root, "tx_history"), "TX_TIME_DAYS", lo, hi, "left")


DAY_WINDOW_FILTER_SQL = "SELECT * FROM tx_history WHERE TX_TIME_DAYS >= 7 AND TX_TIME_DAYS < 21"


def union_batches(spark: SparkSession, root: str) -> DataFrame:
    """History and incoming batch as one table by column name; missing columns null."""
    return union_by_name(read_table(spark, root, "tx_history"), read_table(spark, root, "tx_batch"))


UNION_BATCHES_SQL = """
SELECT TRANSACTION_ID, TX_DATETIME, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_TIME_SECONDS, TX_TIME_DAYS,
       TX_FRAUD, TX_FRAUD_SCENARIO, NULL::TIMESTAMP AS ingested_at FROM tx_history
UNION ALL
SELECT NULL, TX_DATETIME, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_TIME_SECONDS, TX_TIME_DAYS,
       NULL, NULL, ingested_at FROM tx_batch
"""


def invalid_amount(col: str = "TX_AMOUNT"):
    c = F.col(col)
    return c.isNull() | F.isnan(c) | (c < 0)


def repair_amounts_of(batch: DataFrame, customers: DataFrame, seed: int = 0) -> DataFrame:
    """Replace null, NaN and negative amounts by U(0, 2 x the customer's mean amount),
    drawn from the row's customer and second offset and rounded to cents."""
    means = customers.groupBy("CUSTOMER_ID").agg(F.min("mean_amount").alias("_m"))
    u = keyed_uniform(seed, "repair", "CUSTOMER_ID", "TX_TIME_SECONDS")
    fallback = round_cents(F.lit(2.0) * F.col("_m") * u)
    joined = batch.join(means, "CUSTOMER_ID", "left")
    out = replace_invalid(joined, "TX_AMOUNT", invalid_amount(), fallback, flag="repaired")
    return out.select(*batch.columns, "repaired")


def repair_amounts(spark: SparkSession, root: str) -> DataFrame:
    """The incoming batch with invalid amounts repaired reproducibly."""
    return repair_amounts_of(read_table(spark, root, "tx_batch"), read_table(spark, root, "customer_profiles"))


REPAIR_AMOUNTS_SQL = """
WITH m AS (SELECT CUSTOMER_ID, min(mean_amount) AS m FROM customer_profiles GROUP BY CUSTOMER_ID)
SELECT b.TX_DATETIME, b.CUSTOMER_ID, b.TERMINAL_ID,
       CASE WHEN (b.TX_AMOUNT IS NULL OR isnan(b.TX_AMOUNT) OR b.TX_AMOUNT < 0) AND m.m IS NOT NULL
            THEN round_even(2 * m.m * ((('0x' || substr(md5('0|repair|' || b.CUSTOMER_ID || '|' || b.TX_TIME_SECONDS), 1, 13))::BIGINT::DOUBLE + 0.5) / 4503599627370496.0) * 100, 0) / 100
            ELSE b.TX_AMOUNT END AS TX_AMOUNT,
       b.TX_TIME_SECONDS, b.TX_TIME_DAYS, b.ingested_at,
       coalesce((b.TX_AMOUNT IS NULL OR isnan(b.TX_AMOUNT) OR b.TX_AMOUNT < 0) AND m.m IS NOT NULL, false) AS repaired
FROM tx_batch b LEFT JOIN m USING (CUSTOMER_ID)
"""


def impute_locations(terminals: DataFrame, seed: int = 1) -> DataFrame:
    """Every distinct terminal with a location: its first located row in coordinate
    order, else reproducible uniform draws on the 100 x 100 plane."""
    located = first_per_key(
        terminals.filter(F.col("x_terminal_id").isNotNull() & F.col("y_terminal_id").isNotNull()),
        "TERMINAL_ID",
        ["x_terminal_id", "y_terminal_id"],
    )
    ids = terminals.select("TERMINAL_ID").distinct()
    joined = ids.join(located, "TERMINAL_ID", "left")
    missing = F.col("x_terminal_id").isNull()
    return joined.select(
        "TERMINAL_ID",
        F.when(missing, F.lit(100.0) * keyed_uniform(seed, "x", "TERMINAL_ID")).otherwise(F.col("x_terminal_id")).alias("x_terminal_id"),
        F.when(missing, F.lit(100.0) * keyed_uniform(seed, "y", "TERMINAL_ID")).otherwise(F.col("y_terminal_id")).alias("y_terminal_id"),
        missing.alias("imputed"),
    )


def impute_terminal_locations(spark: SparkSession, root: str) -> DataFrame:
    """Terminal locations with unknown coordinates filled reproducibly."""
    return impute_locations(read_table(spark, root, "terminal_profiles"))


IMPUTE_TERMINAL_LOCATIONS_SQL = """
WITH loc AS (SELECT TERMINAL_ID, x_terminal_id, y_terminal_id FROM (
               SELECT *, row_number() OVER (PARTITION BY TERMINAL_ID ORDER BY x_terminal_id, y_terminal_id) AS rn
               FROM terminal_profiles WHERE x_terminal_id IS NOT NULL AND y_terminal_id IS NOT NULL) WHERE rn = 1),
ids AS (SELECT DISTINCT TERMINAL_ID FROM terminal_profiles)
SELECT ids.TERMINAL_ID,
       coalesce(loc.x_terminal_id, 100 * ((('0x' || substr(md5('1|x|' || ids.TERMINAL_ID), 1, 13))::BIGINT::DOUBLE + 0.5) / 4503599627370496.0)) AS x_terminal_id,
       coalesce(loc.y_terminal_id, 100 * ((('0x' || substr(md5('1|y|' || ids.TERMINAL_ID), 1, 13))::BIGINT::DOUBLE + 0.5) / 4503599627370496.0)) AS y_terminal_id,
       loc.x_terminal_id IS NULL AS imputed
FROM ids LEFT JOIN loc USING (TERMINAL_ID)
"""


def batch_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per batch date, the load log set against the stored rows.

    One row per date that has load attempts or stored rows: attempts and successes from
    the log, stored rows, distinct rows and the extra copies among them, and a status:
    ``pending`` (no successful load), ``double_load`` (more than one success or exact
    repeats in the batch), ``unlogged`` (rows without any logged load), ``empty`` (a
    logged success without rows) or ``ok``. Both sides are reduced to one row per date
    before the full outer join.
    """
    runs = read_table(spark, root, "load_runs").groupBy(F.col("logical_date").alias("batch_start")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("state") == "success", 1)).alias("successes"),
    )
    hist = read_table(spark, root, "tx_history")
    per_row = hist.groupBy(*hist.columns).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "batch_start", F.to_date(F.timestamp_add("SECOND", -F.col("TX_TIME_SECONDS"), F.col("TX_DATETIME"))))
    stored = per_row.groupBy("batch_start").agg(
        F.sum("_n").cast("long").alias("stored_rows"), F.count(F.lit(1)).alias("distinct_rows"))
    joined = runs.join(stored, "batch_start", "full_outer").select(
        "batch_start",
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        F.coalesce("successes", F.lit(0)).cast("long").alias("successes"),
        F.coalesce("stored_rows", F.lit(0)).cast("long").alias("stored_rows"),
        F.coalesce("distinct_rows", F.lit(0)).cast("long").alias("distinct_rows"),
    ).withColumn("extra_copies", F.col("stored_rows") - F.col("distinct_rows"))
    status = (
        F.when((F.col("attempts") == 0) & (F.col("stored_rows") > 0), "unlogged")
        .when(F.col("successes") == 0, "pending")
        .when((F.col("successes") > 1) | (F.col("extra_copies") > 0), "double_load")
        .when(F.col("stored_rows") == 0, "empty")
        .otherwise("ok")
    )
    return joined.withColumn("status", status)


BATCH_RECONCILIATION_SQL = """
WITH r AS (SELECT logical_date AS batch_start, count(*) AS attempts,
                  count(*) FILTER (WHERE state = 'success') AS successes FROM load_runs GROUP BY 1),
p AS (SELECT CAST(TX_DATETIME - TX_TIME_SECONDS * INTERVAL 1 SECOND AS DATE) AS batch_start, count(*) AS n
      FROM tx_history GROUP BY TRANSACTION_ID, TX_DATETIME, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_TIME_SECONDS,
                               TX_TIME_DAYS, TX_FRAUD, TX_FRAUD_SCENARIO),
s AS (SELECT batch_start, sum(n) AS stored_rows, count(*) AS distinct_rows FROM p GROUP BY batch_start),
j AS (SELECT coalesce(r.batch_start, s.batch_start) AS batch_start, coalesce(attempts, 0)::BIGINT AS attempts,
             coalesce(successes, 0)::BIGINT AS successes, coalesce(stored_rows, 0)::BIGINT AS stored_rows,
             coalesce(distinct_rows, 0)::BIGINT AS distinct_rows
      FROM r FULL OUTER JOIN s ON r.batch_start = s.batch_start)
SELECT *, stored_rows - distinct_rows AS extra_copies,
       CASE WHEN attempts = 0 AND stored_rows > 0 THEN 'unlogged'
            WHEN successes = 0 THEN 'pending'
            WHEN successes > 1 OR stored_rows - distinct_rows > 0 THEN 'double_load'
            WHEN stored_rows = 0 THEN 'empty' ELSE 'ok' END AS status
FROM j
"""
