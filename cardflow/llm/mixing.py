"""Mixing document sources to target weights by systematic sampling, in SQL functions only.

Every document expects some number of copies. A running sum of those expectations within a
source, shifted by one random offset, crosses some whole numbers; a document is taken once for
each number crossed at its place. Most documents of a source expect the same. The few that are
large next to the source's target expect a whole number, which no offset can change, and the
rate of the others makes up for the difference.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
WORD = r"[^\x20\x09-\x0D]+"
#: Documents of one source and size are numbered in this many groups, so that many equal ones spread out.
TIE_GROUPS = 4096
#: A document is large if it has more than 1 / LARGE of its source's target, and of the source's words / MOST_LARGE.
LARGE, MOST_LARGE = 200, 1000


def _targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source: by weight, but at most ``most`` times its size.

    A source stops at its limit and the others share the excess by weight. So there is one
    level such that each source gets min(limit, weight * level). Going through the sources by
    limit per weight, those before the first that the level does not fill are at their limit.
    The tables here hold one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    fill = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
        .withColumn("limit", most * F.col("source_size")).withColumn("fills_at", F.col("limit") / F.col("weight"))
        .withColumn("wanted", share * F.sum("source_size").over(everything))
        .withColumn("level", (F.col("wanted") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                    / F.sum("weight").over(rest)))
    first = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", (-F.col("level")).alias("minus_level"))))
    level = -first.over(everything)["minus_level"]
    return levels.select("source", "source_size", F.least(
        "limit", F.coalesce(F.col("weight") * level, F.col("limit"))).alias("target"))


def _with_rates(plan: DataFrame, sizes: DataFrame, most: float, seed: int) -> DataFrame:
    """The plan with each source's copies of its large documents, largest first, and the rate and offset of the others.

    Going through the large documents, each is taken as often as brings the words taken so far
    nearest to their share. A source has fewer than ``MOST_LARGE`` of them.
    """
    large = F.col("s.size") > F.greatest(F.col("p.target") / LARGE, F.col("p.source_size") / MOST_LARGE)
    found = (plan.alias("p").join(sizes.alias("s"), F.col("p.source").eqNullSafe(F.col("s.source")) & large)
             .groupBy("p.source").agg(F.flatten(F.reverse(F.array_sort(F.collect_list(F.array_repeat(F.col("s.size"), F.col("s.n").cast("int")))))).alias("large")))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    start = F.struct(F.lit(0.0).alias("due"), F.array().cast("array<long>").alias("copies"))

    def take(state, size):
        due = state["due"] + F.col("rate") * size
        copies = F.least(F.greatest(F.round(due / size), F.lit(0.0)), F.lit(math.floor(most))).cast("long")
        return F.struct((due - copies * size).alias("due"), F.concat(state["copies"], F.array(copies)).alias("copies"))

    taken = F.aggregate("large", start, take)
    rest = F.col("source_size") - F.aggregate("large", F.lit(0).cast("long"), lambda a, x: a + x)
    drawn = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    return (plan.alias("p").join(found.alias("f"), F.col("p.source").eqNullSafe(F.col("f.source")), "left")
            .select("p.*", rate.alias("rate"), F.coalesce("large", F.array().cast("array<long>")).alias("large"))
            .withColumn("taken", taken).withColumn("rest", rest)
            .withColumn("rate", F.least(F.greatest(F.col("rate") + F.coalesce(F.try_divide("taken.due", "rest"), F.lit(0.0)), F.lit(0.0)), F.lit(most)))
            .select("source", "source_size", "target", "rate", drawn.alias("offset"), F.col("taken.copies").alias("fixed")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often a mix of the sources takes each document.

    Sources in code point order, a null source last, get ``weights`` in turn. Together they
    give ``share`` times the words of all documents, none more than ``most`` times its own.
    Returns one row per input row: doc_id, source, size (words), source_size, target (words
    wanted from the source), copies and taken (size * copies). ``copies`` never exceeds
    ``most`` rounded up. Null and empty texts have size 0. Equal input gives equal output;
    among repeated rows it does not matter which is taken. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                       F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    rows = rows.withColumn("tie", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(TIE_GROUPS)))
    # Places are running counts in three steps: over a source's sizes, over the groups of
    # one size, and inside a group. No step gathers a source's documents.
    ties = rows.groupBy("source", "size", "tie").agg(F.count(F.lit(1)).alias("n"))
    sizes = ties.groupBy("source", "size").agg(F.sum("n").alias("n"))
    earlier = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    size_start = sizes.select("source", "size", "n", earlier(Window.partitionBy("source").orderBy(F.desc("size"))).alias("size_start"))
    tie_start = ties.select("source", "size", "tie", earlier(Window.partitionBy("source", "size").orderBy("tie")).alias("tie_start"))
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    plan = _with_rates(_targets(totals, weights, share, most), sizes, most, seed)

    same = lambda a, b, *keys: [F.col(f"{a}.{k}").eqNullSafe(F.col(f"{b}.{k}")) for k in keys]
    starts = (tie_start.alias("t").join(size_start.alias("s"), same("t", "s", "source", "size"))
              .join(plan.alias("p"), same("t", "p", "source"))
              .select("t.source", "t.size", "t.tie", "source_size", "target", "rate", "offset", "fixed",
                      (F.col("size_start") + F.col("tie_start")).alias("start")))
    before = F.col("start") - 1 + F.row_number().over(Window.partitionBy("r.source", "r.size", "r.tie").orderBy("doc_id"))
    # Large documents come first, and expect whole numbers.
    place = F.col("before") - F.size("fixed")
    copies = F.when(place < 0, F.get("fixed", F.col("before").cast("int"))).otherwise(
        F.floor((place + 1) * F.col("rate") + F.col("offset")) - F.floor(place * F.col("rate") + F.col("offset")))
    return (rows.alias("r").join(starts.alias("b"), same("r", "b", "source", "size", "tie"))
            .select("doc_id", "r.source", "r.size", "source_size", "target", "rate", "offset", "fixed", before.alias("before"))
            .withColumn("copies", copies.cast("long"))
            .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")))
