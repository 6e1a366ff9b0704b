"""Models and extension points: quality targets, round trips and native equivalents."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from cardflow.plans import extensions, proximity
from cardflow.sources.tables import read_table


def test_lookup_equals_native_lists(spark, sf001):
    customers = read_table(spark, sf001, "customer_profiles")
    terminals = read_table(spark, sf001, "terminal_profiles")
    via_udf = extensions.terminals_within(customers, terminals, 10.0)
    native = proximity.linked_lists(
        proximity.first_located(customers, "CUSTOMER_ID", proximity.CUSTOMER_XY),
        proximity.first_located(terminals, "TERMINAL_ID", proximity.TERMINAL_XY), 10.0)
    diff = via_udf.join(native, "CUSTOMER_ID").filter(F.col("terminals_within") != F.col("nb_terminals"))
    assert diff.count() == 0
    assert via_udf.count() == native.count()


def test_map_groups_gaps(spark, sf001):
    hist = read_table(spark, sf001, "tx_history").withColumn(
        "batch_start", F.to_date(F.expr("timestampadd(SECOND, -TX_TIME_SECONDS, TX_DATETIME)")))
    day = Window.partitionBy("CUSTOMER_ID", "batch_start", "TX_TIME_DAYS").orderBy("TX_TIME_SECONDS", "TX_DATETIME")
    gap = F.col("TX_TIME_SECONDS") - F.lag("TX_TIME_SECONDS").over(day)
    want = hist.withColumn("gap_seconds", gap).filter("gap_seconds IS NOT NULL")
    got = extensions.map_groups_query(spark, sf001)
    assert got.count() > 0
    assert got.exceptAll(want.select(got.columns)).isEmpty() and want.select(got.columns).exceptAll(got).isEmpty()


def _card_tables(spark):
    """Made-up transactions with the profiles of their customers and terminals."""
    rows = spark.range(400).selectExpr("id % 20 AS CUSTOMER_ID", "id % 7 AS TERMINAL_ID", "id % 50 * 10D AS TX_AMOUNT",
                                       "CAST(id % 50 > 40 AS long) AS TX_FRAUD", "id * 60 AS TX_TIME_SECONDS")
    customers = spark.range(20).selectExpr("id AS CUSTOMER_ID", "1D AS x_customer_id", "2D AS y_customer_id", "50D AS mean_amount",
                                           "25D AS std_amount", "1D AS mean_nb_tx_per_day")
    return rows, customers, spark.range(7).selectExpr("id AS TERMINAL_ID", "3D AS x_terminal_id", "4D AS y_terminal_id")
