"""The extension points applied to the stored tables.

``map_with_lookup`` counts, for each customer, the terminals within a radius with a
NumPy function over the terminals of nearby grid cells; it equals the list length of
the native grid join (:func:`cardflow.plans.proximity.linked_lists`). ``map_groups`` turns each customer's batch
of the history into the gaps between consecutive transactions of the same day.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.columns import batch_start
from cardflow.operators.extension import map_groups, map_with_lookup
from cardflow.plans.proximity import CUSTOMER_XY, TERMINAL_XY, first_located
from cardflow.sources.tables import read_table


def count_within(radius: float):
    """A lookup function: for each customer point, the number of side-table terminals
    strictly closer than ``radius``. Terminals are sorted by x once per call, and only
    those inside the x band around each customer are tested exactly."""

    def fn(batch: pd.DataFrame, side: pd.DataFrame) -> pd.DataFrame:
        order = np.argsort(side["x_terminal_id"].to_numpy(), kind="stable")
        tx = side["x_terminal_id"].to_numpy()[order]
        ty = side["y_terminal_id"].to_numpy()[order]
        cx = batch["x_customer_id"].to_numpy()
        cy = batch["y_customer_id"].to_numpy()
        lo = np.searchsorted(tx, cx - radius, side="left")
        hi = np.searchsorted(tx, cx + radius, side="right")
        out = np.zeros(len(batch), dtype=np.int64)
        for i in range(len(batch)):
            dx = cx[i] - tx[lo[i]:hi[i]]
            dy = cy[i] - ty[lo[i]:hi[i]]
            out[i] = int(np.count_nonzero(np.sqrt(dx * dx + dy * dy) < radius))
        return pd.DataFrame({"CUSTOMER_ID": batch["CUSTOMER_ID"], "terminals_within": out})

    return fn


def terminals_within(customers: DataFrame, terminals: DataFrame, radius: float) -> DataFrame:
    """Per located customer, the number of terminals strictly closer than ``radius``. Customers
    meet the terminals of their own grid cell and of the eight around it."""
    cell = lambda c: F.floor(F.col(c) / F.lit(radius))
    around = lambda c: F.explode(F.sequence(cell(c) - 1, cell(c) + 1))
    points = first_located(customers, "CUSTOMER_ID", CUSTOMER_XY).withColumns(
        {"cx": cell(CUSTOMER_XY[0]), "cy": cell(CUSTOMER_XY[1])})
    side = first_located(terminals, "TERMINAL_ID", TERMINAL_XY).withColumn("cx", around(TERMINAL_XY[0])).withColumn(
        "cy", around(TERMINAL_XY[1]))
    return map_with_lookup(points, side, ["cx", "cy"], count_within(radius), "CUSTOMER_ID long, terminals_within long")


def map_with_lookup_query(spark: SparkSession, root: str, radius: float = 10.0) -> DataFrame:
    """Per customer: terminals within ``radius``, computed by a user function that
    reads the terminal table as a shared side table."""
    return terminals_within(read_table(spark, root, "customer_profiles"),
                            read_table(spark, root, "terminal_profiles"), radius)


GAP_SCHEMA = "CUSTOMER_ID long, batch_start date, TX_TIME_DAYS long, TX_DATETIME timestamp_ntz, gap_seconds long"


def gaps_in_days(pdf: pd.DataFrame) -> pd.DataFrame:
    """One group's transactions in time order, each day's after its first with the
    seconds since the one before; a day with one transaction gives no row."""
    day, second, at = (pdf[c].to_numpy() for c in ("TX_TIME_DAYS", "TX_TIME_SECONDS", "TX_DATETIME"))
    order = np.lexsort((at, second, day))
    gaps = np.diff(second[order])
    later = np.flatnonzero((np.diff(day[order]) == 0) & ~np.isnan(gaps))
    found = {c: pdf[c].to_numpy()[order[later + 1]] for c in ("CUSTOMER_ID", "batch_start", "TX_TIME_DAYS", "TX_DATETIME")}
    return pd.DataFrame({**found, "gap_seconds": gaps[later].astype("int64")})


def map_groups_query(spark: SparkSession, root: str) -> DataFrame:
    """Per customer and batch of the history: gaps between consecutive transactions of
    each day, from a user function applied to each (customer, batch) group."""
    tx = read_table(spark, root, "tx_history").withColumn("batch_start", batch_start()).select(
        "CUSTOMER_ID", "batch_start", "TX_TIME_DAYS", "TX_DATETIME", "TX_TIME_SECONDS")
    return map_groups(tx, ["CUSTOMER_ID", "batch_start"], gaps_in_days, GAP_SCHEMA, together=True)
