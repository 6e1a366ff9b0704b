"""Ranking windows that stay distributed.

A window without ``partitionBy`` runs in a single task, and
``monotonically_increasing_id`` leaves gaps. Gap-free numbering and exact per-group
picks are therefore built in two levels: rows are split into buckets that are
monotone in the sort order, each bucket is ranked by its own window task, and a small
table of bucket sizes turns the local ranks into global ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.session import checkpointed


def _bucket_offsets(bucketed: DataFrame, groups: list[str], bucket: str) -> DataFrame:
    """Per (group, bucket): the number of rows in earlier buckets of the same group,
    and the group's total. One row per non-empty bucket, so this table is small."""
    sizes = bucketed.groupBy(*groups, bucket).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*groups) if groups else Window.partitionBy()
    return sizes.select(
        *groups,
        bucket,
        F.coalesce(
            F.sum("_n").over(w.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
        F.sum("_n").over(w).alias("_group_rows"),
    )


def ranked_in_buckets(df: DataFrame, order: Sequence[Column | str], bucket: Column,
                      groups: Sequence[str] = (), rank: str = "_rank",
                      group_rows: str | None = None) -> DataFrame:
    """Add a 1-based ``rank`` in ``order`` within each group (over the whole table when
    no group is given), without a single-task window.

    ``bucket`` must be monotone in ``order``: a row in a lower bucket always sorts first.
    Ranks are gap-free and depend only on ``order``, never on the partitioning.
    """
    groups = list(groups)
    b = df.withColumn("_bucket", bucket)
    offsets = _bucket_offsets(b, groups, "_bucket")
    w = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    ranked = b.withColumn("_local", F.row_number().over(w))
    out = ranked.join(offsets, [*groups, "_bucket"]).withColumn(
        rank, (F.col("_offset") + F.col("_local")).cast("long")
    )
    if group_rows:
        out = out.withColumnRenamed("_group_rows", group_rows)
    return out.drop("_bucket", "_local", "_offset", "_group_rows")


def gap_free_ids(df: DataFrame, order: Sequence[str], start: Column | int, id_col: str) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ascending ``order`` with no gaps.

    Rows are dealt into ranges of the full order and sorted there, so even rows that share
    one timestamp spread over several tasks. The sorted rows are checkpointed with their
    places, and the sizes of the earlier ranges turn places into ids. The result can
    be read many times without sorting again.
    """
    start_c = start if isinstance(start, Column) else F.lit(int(start))
    ranks = [F.col(c).asc_nulls_first() for c in order]
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The id that Spark gives here holds the range in its upper bits and the place in the lower 33.
    placed = checkpointed(df.repartitionByRange(parts, *ranks).sortWithinPartitions(*ranks)
                          .withColumn("_at", F.monotonically_increasing_id()))
    placed = placed.withColumn("_range", F.shiftright("_at", 33))
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = sizes.select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_earlier"))
    # One row per range, so the broadcast is as small as the number of partitions.
    return placed.join(F.broadcast(earlier), "_range").withColumn(
        id_col, (start_c + F.col("_earlier") + F.col("_at").bitwiseAND((1 << 33) - 1)).cast("long")
    ).drop("_range", "_at", "_earlier")


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column | str],
                    n: int, rank: str = "rank", dense: bool = False) -> DataFrame:
    """The first ``n`` rows of each group in ``order``.

    With a literal ``n`` Spark plans a partial group limit before the shuffle, so each
    map task forwards at most ``n`` rows per group and a huge group never lands whole
    in one task. With ``dense``, rows equal in ``order`` share a rank, so repeated rows
    can be dropped after the limit instead of before it.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    fn = F.dense_rank() if dense else F.row_number()
    return df.withColumn(rank, fn.over(w).cast("long")).filter(F.col(rank) <= n)


def exact_share_pick(pool: DataFrame, group: Sequence[str], u: Column, tiebreak: str,
                     divisor: int = 3, buckets: int = 1024) -> DataFrame:
    """Per group, keep exactly ``floor(group size / divisor)`` rows: those with the
    smallest ``u``, ties by ``tiebreak``. ``u`` must lie in (0, 1) and be spread evenly
    (a keyed hash is), which makes ``floor(u * buckets)`` a balanced monotone bucket.
    """
    with_u = pool.withColumn("_u", u)
    ranked = ranked_in_buckets(
        with_u,
        [F.col("_u"), F.col(tiebreak)],
        F.floor(F.col("_u") * F.lit(buckets)).cast("int"),
        groups=group,
        rank="_pick_rank",
        group_rows="_pool_rows",
    )
    return ranked.filter(F.col("_pick_rank") <= F.floor(F.col("_pool_rows") / F.lit(divisor))).drop(
        "_u", "_pick_rank", "_pool_rows"
    )
