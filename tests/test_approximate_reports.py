"""Approximate reports against exact answers, within the errors they allow."""

import math

import pandas as pd
import pytest

from cardflow.plans import reports


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def history(root):
    return pd.read_parquet(f"{root}/tx_history.parquet")


def test_quantiles_are_amounts_of_nearly_the_right_rank(spark, root, history):
    rows = reports.amount_quantiles(spark, root).collect()
    assert len(rows) == 3 * history.TX_FRAUD_SCENARIO.nunique()
    for row in rows:
        amounts = history.TX_AMOUNT[history.TX_FRAUD_SCENARIO == row.TX_FRAUD_SCENARIO]
        wanted, error = math.ceil(row.q * len(amounts)), 0.01 * len(amounts)
        assert (amounts == row.amount).any()
        assert (amounts < row.amount).sum() + 1 <= wanted + error
        assert (amounts <= row.amount).sum() >= wanted - error


def test_distinct_customers_are_close(spark, root, history):
    exact = history.groupby("TERMINAL_ID").CUSTOMER_ID.nunique()
    found = reports.terminal_reach_approx(spark, root).toPandas().set_index("TERMINAL_ID").customers
    assert len(found) == len(exact) and found.min() >= 1
    close = (found - exact).abs() <= (0.05 * exact).clip(lower=1)
    assert close.mean() >= 0.99


def test_sampled_share_is_close(spark, root, history):
    start = (history.TX_DATETIME - pd.to_timedelta(history.TX_TIME_SECONDS, unit="s")).dt.date
    exact = history.groupby(start).TX_FRAUD.agg(["size", "mean"])
    rows = {r.batch_start: r for r in reports.sampled_fraud_rate(spark, root).collect()}
    assert set(rows) == set(exact.index)
    for day, n, p in exact.itertuples():
        assert abs(rows[day].sampled_rows - 0.01 * n) <= 5 * math.sqrt(0.0099 * n)
        if rows[day].sampled_rows:
            assert abs(rows[day].fraud_share - p) <= 5 * math.sqrt(p * (1 - p) / (0.01 * n)) + 0.001
        else:
            assert rows[day].fraud_share is None
