"""Physical-plan checks: the shapes that keep queries scalable."""

import os
import re

import pytest

from pyspark.sql import functions as F
from cardflow.operators.ranking import gap_free_ids
from cardflow.plans import  proximity, quality, reports, text, watchlist
from cardflow.session import bucketed, work_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


NO_PYTHON = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"]


@pytest.mark.parametrize("query", [proximity.radius_pairs, proximity.link_terminals, proximity.transaction_distance])
def test_proximity_joins_are_equi_joins(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("query", [ watchlist.watchlist_labels,
                                   text.document_word_count, reports.batch_inventory])
def test_no_python_in_the_hot_path(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    assert not [k for k in NO_PYTHON if k in plan]


def test_numbering_deals_rows_by_range(spark):
    """Rows that share a timestamp are numbered in several tasks."""
    tx = spark.range(4000).selectExpr("TIMESTAMP_NTZ'2022-01-01 00:00:00' AS at", "id AS c")
    numbered = gap_free_ids(tx, ["at", "c"], 5, "n").withColumn("task", F.spark_partition_id())
    assert numbered.filter("n = c + 5").count() == 4000
    assert numbered.select("task").distinct().count() > 1


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(quality.day_window_filter(spark, sf0001))
    assert "GreaterThanOrEqual(TX_TIME_DAYS,7)" in plan and "LessThan(TX_TIME_DAYS,21)" in plan
    plan = _plan(reports.scenario_summary(spark, sf0001))
    assert re.search(r"ReadSchema: struct<TX_AMOUNT:double,TX_FRAUD_SCENARIO:bigint>", plan), plan


def test_pairs_of_settled_ids_are_not_shuffled(spark, sf0001):
    """Only pairs of ids with several locations are grouped, in a later part of the union."""
    first, *later = _plan(proximity.radius_pairs(spark, sf0001)).split("Union")
    assert later and not re.search(r"keys=\[CUSTOMER_ID#\w+, TERMINAL_ID", first)


@pytest.mark.parametrize("query", [proximity.pick_terminal])
def test_terminal_lists_are_neither_gathered_from_pairs_nor_stored(spark, sf0001, query):
    assert not re.search("collect_set|ExistingRDD", _plan(query(spark, sf0001)))


def test_bucketed_table_lies_in_the_shared_folder_and_goes(spark):
    with bucketed(spark.range(50), "id") as table:
        files = table.inputFiles()
        assert table.count() == 50 and all(work_root(spark).removeprefix("file:") in f for f in files)
    assert not any(os.path.exists(f.removeprefix("file:").replace("///", "/")) for f in files)
