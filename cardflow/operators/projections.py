"""Projections, filters and rule flags."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardflow.functions.columns import ieee_greater


def conform(df: DataFrame, schema: StructType, renames: dict[str, str] | None = None,
            defaults: dict[str, object] | None = None,
            fill_null: Iterable[str] = ()) -> DataFrame:
    """Select, order, rename and cast columns to ``schema``.

    ``renames`` maps an input name to a schema name. A schema column missing from the
    input takes a constant from ``defaults`` or a typed null when listed in
    ``fill_null``; any other missing column is an error rather than a silent null.
    Extra input columns are dropped.
    """
    renames = renames or {}
    defaults = defaults or {}
    fill_null = set(fill_null)
    source = {renames.get(c, c): c for c in df.columns}
    exprs = []
    missing = []
    for field in schema.fields:
        if field.name in source:
            exprs.append(F.col(f"`{source[field.name]}`").cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            exprs.append(F.lit(defaults[field.name]).cast(field.dataType).alias(field.name))
        elif field.name in fill_null:
            exprs.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            missing.append(field.name)
    if missing:
        raise ValueError(f"input lacks required columns: {missing}")
    return df.select(*exprs)


def range_filter(df: DataFrame, col: str, lo, hi, closed: str = "left") -> DataFrame:
    """Keep rows with ``col`` in a range; rows outside are dropped, never clamped.

    ``closed`` is ``"left"`` for [lo, hi), ``"neither"`` for (lo, hi), ``"both"`` for
    [lo, hi] and ``"right"`` for (lo, hi].
    """
    c = F.col(col)
    low = c >= lo if closed in ("left", "both") else c > lo
    high = c <= hi if closed in ("right", "both") else c < hi
    return df.filter(low & high)


def threshold_flag(df: DataFrame, col: str = "TX_AMOUNT", limit: float = 220.0,
                   name: str = "amount_flag") -> DataFrame:
    """Flag values strictly above ``limit`` as 1, others (null and NaN too) as 0."""
    return df.withColumn(name, F.when(ieee_greater(col, limit), 1).otherwise(0).cast("long"))


def replace_invalid(df: DataFrame, col: str, invalid: Column, fallback: Column,
                    flag: str | None = None) -> DataFrame:
    """Replace ``col`` by ``fallback`` where ``invalid`` holds; optionally flag those rows.

    Rows where ``fallback`` is null keep their value and are not flagged.
    """
    hit = F.coalesce(invalid, F.lit(False)) & fallback.isNotNull()
    marker = flag or "_replaced"
    out = df.withColumn(marker, hit)
    out = out.withColumn(col, F.when(F.col(marker), fallback).otherwise(F.col(col)))
    return out if flag else out.drop(marker)


def resolve_labels(df: DataFrame, rules: Sequence[tuple[int, Column]],
                   flag: str = "TX_FRAUD", code: str = "TX_FRAUD_SCENARIO") -> DataFrame:
    """Turn ordered rule hits into a code and a 0/1 flag.

    ``rules`` lists (code, condition) in rule order; the **last** rule that holds gives
    the code, 0 when none does. The flag is 1 when the code is nonzero.
    """
    expr = F.lit(0)
    for value, cond in rules:
        expr = F.when(F.coalesce(cond, F.lit(False)), F.lit(value)).otherwise(expr)
    return df.withColumn(code, expr.cast("long")).withColumn(
        flag, (F.col(code) != 0).cast("long")
    )


def first_rule(rules: Sequence[tuple[int, Column]]) -> Column:
    """The code of the **first** rule that holds, 0 when none does."""
    expr = F.lit(0)
    for value, cond in reversed(list(rules)):
        expr = F.when(F.coalesce(cond, F.lit(False)), F.lit(value)).otherwise(expr)
    return expr.cast("long")
