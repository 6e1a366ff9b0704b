"""Aggregations: counts, per-key first rows, column profiles and word counts. All of
them use partial (map-side) aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions.columns import split_tokens


def row_counts(tables: Mapping[str, DataFrame], name: str = "table_name",
               count: str = "row_count") -> DataFrame:
    """One row per table: its name and its number of rows (repeats and nulls included)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias(count)).select(F.lit(t).alias(name), F.col(count))
        for t, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def first_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one whole row per key: the first in ascending ``order`` (then the remaining
    columns, so the choice is total).

    Expressed as ``min`` over a struct, so duplicates are reduced map-side before the
    shuffle and a key with many copies never gathers them in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.min(F.struct(*[F.col(c) for c in list(order) + rest])).alias("_first")
    return df.groupBy(*keys).agg(packed).select(
        *keys, *[F.col(f"_first.{c}").alias(c) for c in df.columns if c not in keys]
    ).select(*df.columns)


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Name, Spark type name and non-null count of each column, plus the row count.

    One aggregate pass computes every count; NaN counts as a value, not as null.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"_nn_{i}") for i, c in enumerate(df.columns)],
    )
    stacked = F.explode(F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_nn_{i}").alias("non_null_count"),
        )
        for i, f in enumerate(df.schema.fields)
    ])).alias("_c")
    return counts.select(F.col("_rows").alias("row_count"), stacked).select(
        F.lit(table_name).alias("table_name"),
        "_c.column_name",
        "_c.data_type",
        "_c.non_null_count",
        "row_count",
    )


def tokens(lines: DataFrame, col: str = "value", token: str = "word") -> DataFrame:
    """One row per token: every line split at each single space, empty tokens kept."""
    return lines.select(F.explode(split_tokens(col)).alias(token))


def word_count(lines: DataFrame, col: str = "value", word: str = "word",
               count: str = "count") -> DataFrame:
    """Case-sensitive token frequencies: split at single spaces (empty tokens kept),
    then a grouped count with partial aggregation on the map side."""
    return tokens(lines, col, word).groupBy(word).agg(F.count(F.lit(1)).alias(count))
