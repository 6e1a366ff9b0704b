"""Behavioural features against DuckDB reference SQL."""

import pytest

from cardflow.plans import features
from tests.oracle import assert_same, duck

CASES = [
    (features.terminal_risk_windows, features.TERMINAL_RISK_WINDOWS_SQL),
    (features.customer_spend_baseline, features.CUSTOMER_SPEND_BASELINE_SQL),
    (features.customer_spend_anomalies, features.CUSTOMER_SPEND_ANOMALIES_SQL),
    (features.fraud_features, features.FRAUD_FEATURES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, folder, query, sql):
    root = f"{data_dir}/{folder}"
    assert_same(query(spark, root), duck(root, sql), rel=1e-9, abs_=1e-9)
