"""Profiles against NumPy on small tables with missing values."""

import numpy as np
import pytest

from courierflow.operators.profile import correlation_matrix


def test_correlations_of_incomplete_columns(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 3)) + 1e6
    x[:, 1] += x[:, 0]
    x[rng.random(x.shape) < 0.3] = np.nan
    table = np.column_stack([x, np.where(rng.random(400) < 0.5, 0.1, np.nan), np.full(400, np.nan)])
    rows = [tuple(None if np.isnan(v) else float(v) for v in row) for row in table]
    df = spark.createDataFrame(rows, "a double, b double, c double, constant double, missing double").repartition(5)
    got = {(r.column_a, r.column_b): r.r for r in correlation_matrix(df, df.columns).collect()}
    assert len(got) == 25
    for (a, b), r in got.items():
        if {a, b} & {"constant", "missing"}:
            assert r is None
        else:
            pair = x[:, ["abc".index(a), "abc".index(b)]]
            assert r == pytest.approx(np.corrcoef(pair[~np.isnan(pair).any(axis=1)].T)[0, 1], rel=1e-6)
    assert all(r.r is None for r in correlation_matrix(df.limit(0), df.columns).collect())
