"""Reproducible sampling and resampling operators built on keyed draws.

Every draw is a hash of (seed, name, keys), so results do not depend on how rows are
partitioned and a recomputed task after a lost executor yields the same rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.functions.keyed_random import keyed_normal, keyed_uniform, poisson_count


def _value(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(float(x))


def seeded_columns(df: DataFrame, keys: Sequence[str], specs: Mapping[str, tuple], seed: int) -> DataFrame:
    """Add reproducible random columns to any keyed table.

    ``specs`` maps a new column name to ``("uniform", lo, hi)`` or
    ``("normal", mean, std)``; parameters may be numbers, column names or Columns.
    The column name is the draw's name, so two columns never share a draw.
    """
    out = df
    for name, spec in specs.items():
        kind = spec[0]
        if kind == "uniform":
            lo, hi = _value(spec[1]), _value(spec[2])
            out = out.withColumn(name, lo + (hi - lo) * keyed_uniform(seed, name, *keys))
        elif kind == "normal":
            out = out.withColumn(name, keyed_normal(seed, name, _value(spec[1]), _value(spec[2]), *keys))
        else:
            raise ValueError(f"unknown draw kind {kind!r}")
    return out


def poisson_expand(df: DataFrame, keys: Sequence[str], rate, seed: int, tag: str = "poisson",
                   copy: str = "copy") -> DataFrame:
    """Repeat each row Poisson(``rate``) times, numbering the copies 0 .. k-1; a row
    drawing 0 copies is dropped. ``rate`` is a number, column name or Column."""
    k = poisson_count(_value(rate), keyed_uniform(seed, tag, *keys))
    return (
        df.withColumn("_k", k)
        .select("*", F.posexplode(F.array_repeat(F.lit(0), F.col("_k"))).alias("_pos", "_zero"))
        .withColumn(copy, F.col("_pos").cast("long"))
        .drop("_k", "_pos", "_zero")
    )


def pick_element(df: DataFrame, keys: Sequence[str], array: str, seed: int, out: str,
                 tag: str = "pick") -> DataFrame:
    """One element of ``array`` per row, uniform by a keyed draw; rows whose array is
    empty or null are dropped."""
    size = F.size(array)
    idx = (F.floor(keyed_uniform(seed, tag, *keys) * size) + F.lit(1)).cast("int")
    return df.filter(size > 0).withColumn(out, F.try_element_at(F.col(array), idx))
