"""Inputs stored as folders, missing columns, exact means and later batches."""

import pytest

from cardflow.plans import quality, reports
from cardflow.streaming import queries as streaming


@pytest.mark.parametrize("query", [streaming.stream_dedupe, streaming.stream_amount_alerts, streaming.stream_late_rows])
def test_stream_reads_folder_table(spark, sf0001, scratch, query):
    for name in ("tx_batch", "tx_history", "watchlist", "customer_profiles", "terminal_profiles"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    rows = query(spark, sf0001).count()
    assert rows == query(spark, scratch).count() and rows > 0


def test_missing_required_column_is_an_error(spark, sf0001, scratch):
    spark.read.parquet(f"{sf0001}/tx_batch.parquet").drop("TX_AMOUNT").write.parquet(f"{scratch}/tx_batch.parquet")
    with pytest.raises(ValueError, match="TX_AMOUNT"):
        quality.conform_batch(spark, scratch)


def test_mean_just_above_half_a_cent_rounds_up(spark, scratch):
    rows = spark.range(2_000_001).selectExpr(
        "CAST(0 AS BIGINT) AS TRANSACTION_ID", "TIMESTAMP_NTZ'2022-01-01 00:00:00' AS TX_DATETIME", "1L AS CUSTOMER_ID",
        "1L AS TERMINAL_ID", "CASE WHEN id <= 1000000 THEN 1.01D ELSE 1.00D END AS TX_AMOUNT", "0L AS TX_TIME_SECONDS",
        "0L AS TX_TIME_DAYS", "0L AS TX_FRAUD", "0L AS TX_FRAUD_SCENARIO")
    rows.write.parquet(f"{scratch}/tx_history.parquet")
    assert reports.customer_amount_means(spark, scratch).first().mean_amount == 1.01
