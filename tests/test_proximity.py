"""Proximity queries against brute-force DuckDB SQL, and hand-made edge cases."""

import math
import os

import numpy as np
import pyarrow as pa
import pytest

from cardflow import schemas
from cardflow.operators.nearest import nearest_neighbour
from cardflow.plans import proximity
from tests.oracle import assert_same, duck

CASES = [
    (proximity.radius_pairs, proximity.RADIUS_PAIRS_SQL),
    (proximity.link_terminals, proximity.LINK_TERMINALS_SQL),
    (proximity.pick_terminal, proximity.PICK_TERMINAL_SQL),
    (proximity.nearest_terminal, proximity.NEAREST_TERMINAL_SQL),
    (proximity.transaction_distance, proximity.TRANSACTION_DISTANCE_SQL),
    (proximity.terminal_density_grid, proximity.TERMINAL_DENSITY_GRID_SQL),
    (proximity.customer_day_grid, proximity.CUSTOMER_DAY_GRID_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, query, sql):
    root = f"{data_dir}/{folder}"
    assert_same(query(spark, root), duck(root, sql), rel=1e-12, abs_=1e-12)


def test_ids_with_several_locations(spark):
    customers = spark.createDataFrame(
        [(1, 0.0, 0.0), (1, 50.0, 50.0), (1, 0.0, 0.0), (2, 1.0, 0.0)],
        "CUSTOMER_ID long, x_customer_id double, y_customer_id double")
    terminals = spark.createDataFrame(
        [(10, 2.0, 0.0), (10, 50.0, 51.0), (10, 0.0, 3.0), (11, 49.0, 46.0)],
        "TERMINAL_ID long, x_terminal_id double, y_terminal_id double")
    pairs = proximity.pairs_within(customers, terminals, 5.0).collect()
    assert sorted(map(tuple, pairs)) == [(1, 10, 1.0), (1, 11, math.sqrt(17.0)), (2, 10, 1.0)]
    lists = proximity.linked_lists(customers, terminals, 5.0).collect()
    assert sorted((r.CUSTOMER_ID, r.available_terminals, r.nb_terminals) for r in lists) == [(1, [10, 11], 2), (2, [10], 1)]


def test_long_lists_are_stored_small(spark, scratch):
    customers = spark.createDataFrame([(1, 0.0, 0.0, 1.0, 1.0, 1.0)], schemas.CUSTOMERS)
    terminals = spark.range(50_000).selectExpr("id * 7 AS TERMINAL_ID", "1D AS x_terminal_id", "1D AS y_terminal_id")
    proximity.store_linked(proximity.link_customers(customers, terminals, 5.0), f"{scratch}/linked")
    stored = spark.read.parquet(f"{scratch}/linked")
    assert stored.first().available_terminals == list(range(0, 350_000, 7))
    assert sum(os.path.getsize(f.removeprefix("file://")) for f in stored.inputFiles()) < 50_000


def test_far_terminals_are_left_out_for_neighbours_at_once(monkeypatch):
    """Lists are exact, also for customers without a place, and most terminals out of reach are not compared with each customer."""
    draws = np.random.default_rng(0)
    xy = np.concatenate([draws.uniform(10, 20, (1000, 2)), [[np.nan, 12.0], [12.0, np.nan]]])
    places = draws.uniform(0, 30, (2000, 2))
    customers = pa.table({"CUSTOMER_ID": np.arange(len(xy)), "x_customer_id": xy[:, 0], "y_customer_id": xy[:, 1]})
    terminals = pa.table({"TERMINAL_ID": np.arange(2000), "x_terminal_id": places[:, 0], "y_terminal_id": places[:, 1]})
    dx, dy = (xy[:, [i]] - places[:, i] for i in (0, 1))
    wanted = [np.flatnonzero(near).tolist() for near in np.sqrt(dx * dx + dy * dy) < 10]
    root, compared = np.sqrt, []
    monkeypatch.setattr(np, "sqrt", lambda v: compared.append(v.size) or root(v))
    parts = list(proximity._list_within(10.0)(customers, terminals))
    got = {c: near for part in parts for c, near in zip(part["CUSTOMER_ID"].to_pylist(), part["available_terminals"].to_pylist())}
    assert [got[c] for c in range(len(xy))] == wanted
    assert sum(compared) < 0.6 * len(xy) * 2000


def test_nearest_ties_and_far_points(spark):
    terminals = spark.createDataFrame(
        [(5, 1.0, 0.0), (4, -1.0, 0.0), (9, 90.0, 90.0), (8, None, 3.0)],
        "TERMINAL_ID long, x_terminal_id double, y_terminal_id double")
    customers = spark.createDataFrame(
        [(1, 0.0, 0.0), (2, 99.0, 99.0), (3, 40.0, 40.0)],
        "CUSTOMER_ID long, x_customer_id double, y_customer_id double")
    got = nearest_neighbour(customers, terminals, "CUSTOMER_ID", proximity.CUSTOMER_XY,
                            "TERMINAL_ID", proximity.TERMINAL_XY).orderBy("CUSTOMER_ID").collect()
    assert [(r.CUSTOMER_ID, r.TERMINAL_ID) for r in got] == [(1, 4), (2, 9), (3, 5)]


def test_nearest_equals_brute_force_on_clustered_points(spark):
    import numpy as np

    rng = np.random.default_rng(5)
    # terminals crowd one corner; customers spread over the plane, some far away,
    # with repeated locations so that exact ties occur
    t = np.round(rng.uniform(0, 10, size=(60, 2)), 1)
    t[10] = t[11]
    c = np.round(rng.uniform(0, 100, size=(40, 2)), 1)
    terms = spark.createDataFrame([(int(i), float(x), float(y)) for i, (x, y) in enumerate(t)],
                                  "TERMINAL_ID long, x_terminal_id double, y_terminal_id double")
    custs = spark.createDataFrame([(int(i), float(x), float(y)) for i, (x, y) in enumerate(c)],
                                  "CUSTOMER_ID long, x_customer_id double, y_customer_id double")
    got = {r.CUSTOMER_ID: (r.TERMINAL_ID, r.distance) for r in nearest_neighbour(
        custs, terms, "CUSTOMER_ID", proximity.CUSTOMER_XY, "TERMINAL_ID", proximity.TERMINAL_XY).collect()}
    for i, (x, y) in enumerate(c):
        d = np.sqrt((x - t[:, 0]) ** 2 + (y - t[:, 1]) ** 2)
        best = min(range(len(t)), key=lambda j: (d[j], j))
        assert got[i][0] == best and abs(got[i][1] - d[best]) < 1e-12


def test_nearest_on_a_line_and_to_a_single_point(spark):
    customers = spark.createDataFrame([(i, float(i * 37 % 101), 50.0) for i in range(40)], "CUSTOMER_ID long, x_customer_id double, y_customer_id double")
    on_line = [(100 + i, i * i / 10.0, 3.0) for i in range(60)]
    for places in (on_line, on_line[7:8]):
        terminals = spark.createDataFrame(places, "TERMINAL_ID long, x_terminal_id double, y_terminal_id double")
        found = nearest_neighbour(customers, terminals, "CUSTOMER_ID", proximity.CUSTOMER_XY, "TERMINAL_ID", proximity.TERMINAL_XY)
        expected = {c.CUSTOMER_ID: min((math.hypot(c.x_customer_id - x, 47.0), t) for t, x, _ in places)[1] for c in customers.collect()}
        assert {r.CUSTOMER_ID: r.TERMINAL_ID for r in found.collect()} == expected
