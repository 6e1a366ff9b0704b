"""Customers and terminals on the plane: proximity pairs, linked lists, nearest
terminals, distances of transactions and the grid that exposes dense areas."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow import schemas
from cardflow.functions.columns import planar_distance
from cardflow.operators.aggregates import first_per_key
from cardflow.operators.extension import map_with_lookup_arrow
from cardflow.operators.joins import calendar_expand, radius_join
from cardflow.operators.nearest import nearest_neighbour
from cardflow.operators.sampling import pick_element
from cardflow.session import fresh_dir
from cardflow.sources.tables import read_table, table_path

CUSTOMER_XY = ("x_customer_id", "y_customer_id")
TERMINAL_XY = ("x_terminal_id", "y_terminal_id")
CUSTOMER_ORDER = ["x_customer_id", "y_customer_id", "mean_amount", "std_amount", "mean_nb_tx_per_day"]


def customer_points(customers: DataFrame) -> DataFrame:
    return customers.select("CUSTOMER_ID", *CUSTOMER_XY)


def terminal_points(terminals: DataFrame) -> DataFrame:
    return terminals.select("TERMINAL_ID", *TERMINAL_XY)


def _places(profiles: DataFrame, key: str, xy: tuple[str, str]) -> DataFrame:
    """Distinct locations per id, with ``_moved`` where the id has several."""
    return profiles.select(key, *xy).distinct().withColumn(
        "_moved", F.count(F.lit(1)).over(Window.partitionBy(key)) > 1)


def pairs_within(customers: DataFrame, terminals: DataFrame, radius: float) -> DataFrame:
    """Distinct (customer, terminal) pairs strictly closer than ``radius`` for some pair
    of their rows, with the smallest such distance. Repeated profile rows are reduced
    to distinct locations first, so copies do not multiply the join.

    Two ids with one location each meet once, so their pairs leave the join as they are. Only
    the pairs of ids with several locations are shuffled to find the smallest distance."""
    c = _places(customers, "CUSTOMER_ID", CUSTOMER_XY)
    t = _places(terminals, "TERMINAL_ID", TERMINAL_XY)

    def pairs(of_customers: DataFrame, of_terminals: DataFrame) -> DataFrame:
        return radius_join(of_customers.drop("_moved"), of_terminals.drop("_moved"), CUSTOMER_XY, TERMINAL_XY, radius).select(
            "CUSTOMER_ID", "TERMINAL_ID", "distance")

    repeated = pairs(c.filter("_moved"), t).unionByName(pairs(c.filter("NOT _moved"), t.filter("_moved")))
    return pairs(c.filter("NOT _moved"), t.filter("NOT _moved")).unionByName(
        repeated.groupBy("CUSTOMER_ID", "TERMINAL_ID").agg(F.min("distance").alias("distance")))


def radius_pairs(spark: SparkSession, root: str, radius: float = 5.0) -> DataFrame:
    """Every customer-terminal pair strictly closer than ``radius``, with the distance."""
    return pairs_within(read_table(spark, root, "customer_profiles"),
                        read_table(spark, root, "terminal_profiles"), radius)


RADIUS_PAIRS_SQL = """
SELECT c.CUSTOMER_ID, t.TERMINAL_ID,
       min(sqrt((c.x_customer_id - t.x_terminal_id) * (c.x_customer_id - t.x_terminal_id)
              + (c.y_customer_id - t.y_terminal_id) * (c.y_customer_id - t.y_terminal_id))) AS distance
FROM customer_profiles c, terminal_profiles t
WHERE sqrt((c.x_customer_id - t.x_terminal_id) * (c.x_customer_id - t.x_terminal_id)
         + (c.y_customer_id - t.y_terminal_id) * (c.y_customer_id - t.y_terminal_id)) < 5
GROUP BY c.CUSTOMER_ID, t.TERMINAL_ID
"""


#: Customers whose lists one task makes. Each such block gets the terminals around its grid cell.
LIST_BLOCK = 20_000
#: List entries that are handed on at once, about.
LIST_ENTRIES = 500_000
#: Neighbouring customers for whom the terminals that none of them can reach are left out at once, about.
NEIGHBOURS = 20


def _neighbourhoods(x: np.ndarray, y: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """An order of the points of one grid cell in which those of a small square follow each other, and
    where each square begins. The more points there are, the smaller are the squares."""
    side = radius * min(1.0, (NEIGHBOURS / len(x)) ** 0.5)
    squares = np.floor(np.column_stack([x, y]) / side)
    order = np.lexsort(squares.T)
    return order, np.flatnonzero(np.concatenate(([True], (np.diff(squares[order], axis=0) != 0).any(axis=1))))


def _list_within(radius: float):
    """A lookup function: customer rows with the ascending ids of the terminals strictly closer than ``radius``."""

    def fn(rows: pa.Table, side: pa.Table) -> Iterator[pa.RecordBatch]:
        side = side.sort_by("TERMINAL_ID")
        all_ids, all_x, all_y = (side[c].to_numpy() for c in ("TERMINAL_ID", *TERMINAL_XY))
        moved = (all_ids[1:] == all_ids[:-1]).any()
        order, begins = _neighbourhoods(*(rows[c].to_numpy() for c in CUSTOMER_XY), radius)
        rows = rows.take(order).combine_chunks()
        xs, ys = (rows[c].to_numpy() for c in CUSTOMER_XY)
        found, entries = [], 0
        for begin, end in zip(begins, [*begins[1:], len(rows)]):
            dx, dy = (np.maximum(np.maximum(v[begin:end].min() - t, t - v[begin:end].max()), 0) for v, t in ((xs, all_x), (ys, all_y)))
            reached = np.sqrt(dx * dx + dy * dy) < radius
            ids, tx, ty = all_ids[reached], all_x[reached], all_y[reached]
            for n, (x, y) in enumerate(zip(xs[begin:end], ys[begin:end]), begin + 1):
                dx, dy = x - tx, y - ty
                near = ids[np.sqrt(dx * dx + dy * dy) < radius]
                # A terminal with several locations may be near with more than one.
                found.append(near[np.diff(near, prepend=near[:1] - 1) != 0] if moved else near)
                entries += len(found[-1])
                if entries >= LIST_ENTRIES or n == len(rows):
                    sizes = np.array([len(f) for f in found], np.int64)
                    lists = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), np.concatenate(found))
                    part = rows.slice(n - len(found), len(found)).append_column("available_terminals", lists)
                    yield from part.append_column("nb_terminals", pa.array(sizes)).to_batches()
                    found, entries = [], 0

    return fn


def _with_lists(customers: DataFrame, terminals: DataFrame, radius: float) -> DataFrame:
    """Every row of ``customers`` with the list of terminals within ``radius`` of it, and its length.

    Customers meet the terminals of their own grid cell and of the eight around it, and each list
    is made whole in one place: of the pairs, which may far outnumber both tables, none is shuffled."""
    cell = lambda c: F.floor(F.col(c) / F.lit(float(radius)))
    around = lambda c: F.explode(F.sequence(cell(c) - 1, cell(c) + 1))
    points = customers.withColumns({"cx": cell(CUSTOMER_XY[0]), "cy": cell(CUSTOMER_XY[1])})
    side = terminal_points(terminals).dropna().distinct().withColumn("cx", around(TERMINAL_XY[0])).withColumn(
        "cy", around(TERMINAL_XY[1]))
    schema = T.StructType([*customers.schema.fields, *schemas.LINKED_CUSTOMERS.fields[-2:]])
    return map_with_lookup_arrow(points, side, ["cx", "cy"], _list_within(radius), schema, LIST_BLOCK)


def link_customers(customers: DataFrame, terminals: DataFrame, radius: float) -> DataFrame:
    """The linked customer table as the create job stores it: one profile row per
    customer with its terminal list and list length. A customer with several locations
    gets the terminals near any of them."""
    if radius <= 0:
        raise ValueError("radius must be positive")
    customers = customers.filter(F.col("CUSTOMER_ID").isNotNull())
    order = [c for c in CUSTOMER_ORDER if c in customers.columns]
    moved = _places(customers, "CUSTOMER_ID", CUSTOMER_XY).filter("_moved").drop("_moved")
    ids = moved.select("CUSTOMER_ID").distinct()
    profiles = first_per_key(customers, "CUSTOMER_ID", order)
    merged = _with_lists(moved, terminals, radius).groupBy("CUSTOMER_ID").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("available_terminals")))).alias("available_terminals"))
    return _with_lists(profiles.join(ids, "CUSTOMER_ID", "left_anti"), terminals, radius).unionByName(
        profiles.join(merged, "CUSTOMER_ID").withColumn("nb_terminals", F.size("available_terminals").cast("long")))


def linked_lists(customers: DataFrame, terminals: DataFrame, radius: float) -> DataFrame:
    """Per distinct customer: ascending terminals within ``radius`` and their number."""
    return link_customers(customer_points(customers), terminals, radius).select(
        "CUSTOMER_ID", "available_terminals", "nb_terminals")


def store_linked(linked: DataFrame, path: str) -> None:
    """Write a new linked customer table. Ascending ids are stored as their small differences,
    which takes a fraction of their eight bytes."""
    linked.select(*[f.name for f in schemas.LINKED_CUSTOMERS.fields]).write.mode("errorifexists").option(
        "parquet.writer.version", "PARQUET_2_0").option("parquet.enable.dictionary", "false").parquet(path)


def link_terminals(spark: SparkSession, root: str, radius: float = 10.0,
                   out_root: str | None = None) -> DataFrame:
    """Link each customer to the terminals strictly within ``radius`` and store the
    linked customer table in ``out_root`` (a new folder under the work root by
    default; an existing table there is refused); returns the stored lists."""
    out_root = out_root or fresh_dir(spark, "linked")
    linked = link_customers(read_table(spark, root, "customer_profiles"),
                            read_table(spark, root, "terminal_profiles"), radius)
    path = table_path(out_root, "customer_profiles_linked")
    store_linked(linked, path)
    return spark.read.schema(schemas.LINKED_CUSTOMERS).parquet(path).select(
        "CUSTOMER_ID", "available_terminals", "nb_terminals")


LINK_TERMINALS_SQL = """
WITH p AS (SELECT DISTINCT c.CUSTOMER_ID, t.TERMINAL_ID
           FROM customer_profiles c, terminal_profiles t
           WHERE sqrt((c.x_customer_id - t.x_terminal_id) * (c.x_customer_id - t.x_terminal_id)
                    + (c.y_customer_id - t.y_terminal_id) * (c.y_customer_id - t.y_terminal_id)) < 10),
l AS (SELECT CUSTOMER_ID, list(TERMINAL_ID ORDER BY TERMINAL_ID) AS available_terminals FROM p GROUP BY CUSTOMER_ID),
ids AS (SELECT DISTINCT CUSTOMER_ID FROM customer_profiles)
SELECT ids.CUSTOMER_ID, coalesce(l.available_terminals, []::BIGINT[]) AS available_terminals,
       len(coalesce(l.available_terminals, []::BIGINT[]))::BIGINT AS nb_terminals
FROM ids LEFT JOIN l USING (CUSTOMER_ID)
"""


def pick_from_lists(lists: DataFrame, seed: int = 0, tag: str = "terminal_pick") -> DataFrame:
    """One terminal per customer, uniform over its list by a keyed draw; customers with
    an empty list give no row."""
    return pick_element(lists, ["CUSTOMER_ID"], "available_terminals", seed, "TERMINAL_ID", tag).select(
        "CUSTOMER_ID", "TERMINAL_ID")


def pick_terminal(spark: SparkSession, root: str, radius: float = 10.0) -> DataFrame:
    """A reproducible uniform pick from each customer's in-range terminal list."""
    lists = linked_lists(read_table(spark, root, "customer_profiles"),
                         read_table(spark, root, "terminal_profiles"), radius)
    return pick_from_lists(lists)


PICK_TERMINAL_SQL = """
WITH p AS (SELECT DISTINCT c.CUSTOMER_ID, t.TERMINAL_ID
           FROM customer_profiles c, terminal_profiles t
           WHERE sqrt((c.x_customer_id - t.x_terminal_id) * (c.x_customer_id - t.x_terminal_id)
                    + (c.y_customer_id - t.y_terminal_id) * (c.y_customer_id - t.y_terminal_id)) < 10),
l AS (SELECT CUSTOMER_ID, list(TERMINAL_ID ORDER BY TERMINAL_ID) AS lst FROM p GROUP BY CUSTOMER_ID)
SELECT CUSTOMER_ID,
       lst[1 + floor(((('0x' || substr(md5('0|terminal_pick|' || CUSTOMER_ID), 1, 13))::BIGINT::DOUBLE + 0.5)
                       / 4503599627370496.0) * len(lst))::BIGINT] AS TERMINAL_ID
FROM l
"""


def first_located(df: DataFrame, key: str, xy: tuple[str, str]) -> DataFrame:
    """Each key's first row with both coordinates, in coordinate order."""
    located = df.filter(F.col(xy[0]).isNotNull() & F.col(xy[1]).isNotNull()).select(key, *xy)
    return first_per_key(located, key, list(xy))


def nearest_terminal(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's closest terminal and its distance, with no radius limit."""
    customers = first_located(read_table(spark, root, "customer_profiles"), "CUSTOMER_ID", CUSTOMER_XY)
    terminals = first_located(read_table(spark, root, "terminal_profiles"), "TERMINAL_ID", TERMINAL_XY)
    return nearest_neighbour(customers, terminals, "CUSTOMER_ID", CUSTOMER_XY, "TERMINAL_ID", TERMINAL_XY)


NEAREST_TERMINAL_SQL = """
WITH c AS (SELECT CUSTOMER_ID, x_customer_id, y_customer_id FROM (SELECT *, row_number() OVER
             (PARTITION BY CUSTOMER_ID ORDER BY x_customer_id, y_customer_id) AS rn FROM customer_profiles) WHERE rn = 1),
t AS (SELECT TERMINAL_ID, x_terminal_id, y_terminal_id FROM (SELECT *, row_number() OVER
        (PARTITION BY TERMINAL_ID ORDER BY x_terminal_id, y_terminal_id) AS rn FROM terminal_profiles
        WHERE x_terminal_id IS NOT NULL AND y_terminal_id IS NOT NULL) WHERE rn = 1),
d AS (SELECT CUSTOMER_ID, TERMINAL_ID,
             sqrt((x_customer_id - x_terminal_id) * (x_customer_id - x_terminal_id)
                + (y_customer_id - y_terminal_id) * (y_customer_id - y_terminal_id)) AS distance FROM c, t)
SELECT CUSTOMER_ID, TERMINAL_ID, distance FROM (SELECT *, row_number() OVER
  (PARTITION BY CUSTOMER_ID ORDER BY distance, TERMINAL_ID) AS rn FROM d) WHERE rn = 1
"""


def transaction_distance(spark: SparkSession, root: str, radius: float = 10.0) -> DataFrame:
    """Customer-terminal distance of every batch row, flagging rows beyond ``radius``.

    The two location tables are one row per id, so the joins keep the row count; a
    hot terminal makes a skewed join key, which adaptive execution splits.
    """
    batch = read_table(spark, root, "tx_batch")
    customers = first_located(read_table(spark, root, "customer_profiles"), "CUSTOMER_ID", CUSTOMER_XY)
    terminals = first_located(read_table(spark, root, "terminal_profiles"), "TERMINAL_ID", TERMINAL_XY)
    joined = batch.join(customers, "CUSTOMER_ID", "left").join(terminals, "TERMINAL_ID", "left")
    dist = planar_distance(*CUSTOMER_XY, *TERMINAL_XY)
    return joined.select(
        *batch.columns,
        dist.alias("distance"),
        F.when(dist.isNull(), F.lit(None)).otherwise(dist >= F.lit(radius)).alias("far"),
    )


TRANSACTION_DISTANCE_SQL = """
WITH c AS (SELECT CUSTOMER_ID, x_customer_id, y_customer_id FROM (SELECT *, row_number() OVER
             (PARTITION BY CUSTOMER_ID ORDER BY x_customer_id, y_customer_id) AS rn FROM customer_profiles) WHERE rn = 1),
t AS (SELECT TERMINAL_ID, x_terminal_id, y_terminal_id FROM (SELECT *, row_number() OVER
        (PARTITION BY TERMINAL_ID ORDER BY x_terminal_id, y_terminal_id) AS rn FROM terminal_profiles
        WHERE x_terminal_id IS NOT NULL AND y_terminal_id IS NOT NULL) WHERE rn = 1),
j AS (SELECT b.*, sqrt((x_customer_id - x_terminal_id) * (x_customer_id - x_terminal_id)
                    + (y_customer_id - y_terminal_id) * (y_customer_id - y_terminal_id)) AS distance
      FROM tx_batch b LEFT JOIN c USING (CUSTOMER_ID) LEFT JOIN t USING (TERMINAL_ID))
SELECT TX_DATETIME, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_TIME_SECONDS, TX_TIME_DAYS, ingested_at,
       distance, distance >= 10 AS far FROM j
"""


def terminal_density_grid(spark: SparkSession, root: str, cells: int = 10, extent: float = 100.0) -> DataFrame:
    """Located terminals per cell of a ``cells`` x ``cells`` grid over the plane; the
    last row and column also take points on the far edge."""
    t = first_located(read_table(spark, root, "terminal_profiles"), "TERMINAL_ID", TERMINAL_XY)
    size = extent / cells

    def cell(c):
        return F.least(F.floor(F.col(c) / F.lit(size)), F.lit(cells - 1)).cast("long")

    return t.groupBy(cell("x_terminal_id").alias("cx"), cell("y_terminal_id").alias("cy")).agg(
        F.count(F.lit(1)).alias("terminals"))


TERMINAL_DENSITY_GRID_SQL = """
WITH t AS (SELECT TERMINAL_ID, x_terminal_id, y_terminal_id FROM (SELECT *, row_number() OVER
        (PARTITION BY TERMINAL_ID ORDER BY x_terminal_id, y_terminal_id) AS rn FROM terminal_profiles
        WHERE x_terminal_id IS NOT NULL AND y_terminal_id IS NOT NULL) WHERE rn = 1)
SELECT least(floor(x_terminal_id / 10), 9)::BIGINT AS cx, least(floor(y_terminal_id / 10), 9)::BIGINT AS cy,
       count(*)::BIGINT AS terminals FROM t GROUP BY 1, 2
"""


def customer_day_grid(spark: SparkSession, root: str, first_date: str = "2022-05-01",
                      n_days: int = 15) -> DataFrame:
    """Every distinct customer paired with each day of a batch."""
    ids = read_table(spark, root, "customer_profiles").select("CUSTOMER_ID").distinct()
    return calendar_expand(ids, n_days, "day", first_date, "day_date")


CUSTOMER_DAY_GRID_SQL = """
SELECT CUSTOMER_ID, d::BIGINT AS day, (DATE '2022-05-01' + d::INTEGER) AS day_date
FROM (SELECT DISTINCT CUSTOMER_ID FROM customer_profiles), range(15) r(d)
"""
