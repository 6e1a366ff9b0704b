"""Set operations over transaction batches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_batches(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name; a column missing from one input is null in its rows."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
