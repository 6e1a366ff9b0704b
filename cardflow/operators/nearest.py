"""Exact nearest neighbour on the plane without comparing every pair.

Right-side points are put in grid cells of a few points each, 8 x 8 cells in one larger cell,
and so on up to a single one. Every cell knows the box around its points. Each left point
goes down this tree: of the occupied cells below those it still considers, it keeps the ones
that are no farther than the farthest corner of the best box. Empty space costs
nothing, so a point far from all others considers as few cells as one among them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions.columns import planar_distance

#: A cell has 2**FAN_BITS cells below it in each direction.
FAN_BITS = 3
#: Levels with at most this many cells are broadcast (48 bytes each).
BROADCAST_CELLS = 4096


def _farther(point: str, low: str, high: str):
    """The edge of a box that lies farther from the point."""
    return F.when(F.abs(F.col(point) - F.col(low)) > F.abs(F.col(point) - F.col(high)), F.col(low)).otherwise(F.col(high))


def nearest_neighbour(left: DataFrame, right: DataFrame, left_key: str, left_xy: tuple[str, str],
                      right_key: str, right_xy: tuple[str, str], per_cell: float = 4.0,
                      distance: str = "distance") -> DataFrame:
    """For each left row, the right key at least distance (ties by smaller key).

    Rows with a null coordinate take no part. Left rows get no result only when the
    right side has no located row at all.
    """
    lx, ly = left_xy
    rx, ry = right_xy
    points = right.filter(F.col(rx).isNotNull() & F.col(ry).isNotNull()).select(
        F.col(right_key).alias("_rk"), F.col(rx).alias("_rx"), F.col(ry).alias("_ry"))
    stats = points.agg(F.count(F.lit(1)).alias("n"), F.min("_rx").alias("x0"), F.max("_rx").alias("x1"),
                       F.min("_ry").alias("y0"), F.max("_ry").alias("y1")).first()
    if not stats["n"]:
        return left.sparkSession.createDataFrame([], f"{left_key} bigint, {right_key} bigint, {distance} double")
    width, height = stats["x1"] - stats["x0"], stats["y1"] - stats["y0"]
    # Points on a line are cut by its length.
    cell = max(math.sqrt(width * height * per_cell / stats["n"]), max(width, height) * per_cell / stats["n"], 1e-9)
    levels = math.ceil(math.log2(max(width, height) / cell + 2) / FAN_BITS)

    place = lambda c, low: F.floor((F.col(c) - F.lit(low)) / F.lit(cell)).cast("long")
    points = points.withColumn("_gx", place("_rx", stats["x0"])).withColumn("_gy", place("_ry", stats["y0"]))
    leaves = points.groupBy("_gx", "_gy").agg(F.min("_rx").alias("_x0"), F.max("_rx").alias("_x1"),
                                              F.min("_ry").alias("_y0"), F.max("_ry").alias("_y1"))

    own = ["_lk", "_lx", "_ly"]
    state = left.filter(F.col(lx).isNotNull() & F.col(ly).isNotNull()).select(
        F.col(left_key).alias("_lk"), F.col(lx).alias("_lx"), F.col(ly).alias("_ly"), F.lit(0).cast("long").alias("_px"), F.lit(0).cast("long").alias("_py"))
    nearest = planar_distance("_lx", "_ly", F.least(F.greatest("_lx", "_x0"), "_x1"), F.least(F.greatest("_ly", "_y0"), "_y1"))
    farthest = planar_distance("_lx", "_ly", _farther("_lx", "_x0", "_x1"), _farther("_ly", "_y0", "_y1"))
    for level in range(levels - 1, -1, -1):
        up = lambda c, by: F.shiftright(c, FAN_BITS * by)
        cells = leaves.groupBy(up("_gx", level).alias("_gx"), up("_gy", level).alias("_gy")).agg(
            F.min("_x0").alias("_x0"), F.max("_x1").alias("_x1"), F.min("_y0").alias("_y0"), F.max("_y1").alias("_y1"))
        cells = cells.select("*", up("_gx", 1).alias("_px"), up("_gy", 1).alias("_py"))
        if 4 ** (FAN_BITS * (levels - level)) <= BROADCAST_CELLS:
            cells = F.broadcast(cells)
        reach = F.min(farthest).over(Window.partitionBy(*own))
        state = (state.join(cells, ["_px", "_py"]).select(*own, "_gx", "_gy", nearest.alias("_near"), reach.alias("_reach"))
                 .filter("_near <= _reach").select(*own, F.col("_gx").alias("_px"), F.col("_gy").alias("_py")))

    found = state.join(points, (F.col("_px") == F.col("_gx")) & (F.col("_py") == F.col("_gy"))).groupBy(*own).agg(
        F.min(F.struct(planar_distance("_lx", "_ly", "_rx", "_ry").alias("d"), F.col("_rk").alias("k"))).alias("_best"))
    return found.select(F.col("_lk").alias(left_key), F.col("_best.k").alias(right_key), F.col("_best.d").alias(distance))
