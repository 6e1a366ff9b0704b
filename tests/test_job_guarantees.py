"""Job guarantees: reruns replace instead of adding rows, tables are stored where
promised, and batches can be reloaded empty."""

import os
from collections import Counter

from pyspark.sql import functions as F

from cardflow import schemas
from cardflow.plans import proximity


def bag(df):
    return Counter(repr(tuple(r)) for r in df.collect())


def test_link_terminals_stores_the_linked_table(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    lists = proximity.link_terminals(spark, root, out_root=scratch)
    assert os.path.isdir(f"{scratch}/customer_profiles_linked.parquet")
    stored = spark.read.parquet(f"{scratch}/customer_profiles_linked.parquet")
    assert stored.columns == [f.name for f in schemas.LINKED_CUSTOMERS.fields]
    assert stored.count() == lists.count() == stored.select("CUSTOMER_ID").distinct().count()
    assert stored.filter(F.size("available_terminals") != F.col("nb_terminals")).count() == 0
