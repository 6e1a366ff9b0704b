"""Global chronological ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HISTORY_ORDER = ["TX_DATETIME", "CUSTOMER_ID", "TERMINAL_ID", "TX_AMOUNT", "TX_TIME_SECONDS"]


def chronological_order(extra: Sequence[str] = ("TRANSACTION_ID",)) -> list[Column]:
    """Ascending time, then customer, terminal, amount and second offset, then ``extra``
    with nulls last: a total order up to rows equal in every column."""
    return [F.col(c).asc() for c in HISTORY_ORDER] + [F.col(c).asc_nulls_last() for c in extra]


def chronological_sort(df: DataFrame, order: Sequence[Column] | None = None) -> DataFrame:
    """A global sort. Spark range-partitions on sampled boundaries and sorts each range,
    so no single task sees all rows."""
    return df.orderBy(*(order or chronological_order()))


def write_sorted(df: DataFrame, path: str, order: Sequence[Column] | None = None,
                 partitions: int | None = None) -> None:
    """Store rows in order: file part-00000 holds the first range, each file sorted."""
    order = list(order or chronological_order())
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df.repartitionByRange(n, *order).sortWithinPartitions(*order).write.mode("errorifexists").parquet(path)
