"""Blends and error analysis against brute-force NumPy answers and small worked examples."""

import numpy as np
import pytest

from courierflow.operators import stacking
from courierflow.plans import blending
from tests.helpers import duck, tables_dir

META_SQL = """
WITH dd AS (SELECT DISTINCT * FROM deliveries),
y AS (SELECT delivery_id, date_diff('microsecond', created_at, actual_delivery_time) / 1e6 AS y FROM dd),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY scored_at DESC, score_id DESC) AS rn
      FROM model_scores) WHERE rn = 1)
SELECT y.delivery_id, y.y, s.split, s.pred_baseline, s.pred_short, s.pred_medium, s.pred_long
FROM y JOIN s USING (delivery_id)
WHERE y.y >= 0 AND s.pred_baseline IS NOT NULL AND s.pred_short IS NOT NULL AND s.pred_medium IS NOT NULL
  AND s.pred_long IS NOT NULL ORDER BY delivery_id
"""


@pytest.fixture(scope="module")
def meta():
    rows = duck(tables_dir("sf0.01")).sql(META_SQL).fetchall()
    split = np.array([r[2] for r in rows])
    x = np.array([r[3:7] for r in rows], dtype=float)
    y = np.array([r[1] for r in rows], dtype=float)
    ids = np.array([r[0] for r in rows])
    return ids, x, y, split


def _ridge(x, y, alpha):
    mx, my = x.mean(0), y.mean()
    z = x - mx
    w = np.linalg.solve(z.T @ z + alpha * np.eye(x.shape[1]), z.T @ (y - my))
    return w, my - mx @ w


def _terms(df):
    return {r["term"]: r["value"] for r in df.collect()}


def test_ridge_cv_matches_brute_force_loo(spark, meta):
    _, x, y, split = meta
    xv, yv = x[split == "valid"], y[split == "valid"]
    errs = {}
    for alpha in blending.RIDGE_ALPHAS:
        sq = []
        for i in range(len(yv)):
            keep = np.arange(len(yv)) != i
            w, b = _ridge(xv[keep], yv[keep], alpha)
            sq.append((yv[i] - b - xv[i] @ w) ** 2)
        errs[alpha] = np.mean(sq)
    best = min(sorted(errs), key=lambda a: errs[a])
    w, b = _ridge(xv, yv, best)
    got = _terms(blending.ridge_cv_stack_job(spark, tables_dir("sf0.01")))
    assert got["alpha"] == best
    assert got["intercept"] == pytest.approx(b, rel=1e-6)
    assert [got[f"w_{m}"] for m in blending.BASE_MODELS] == pytest.approx(list(w), rel=1e-6)
    xt, yt = x[split == "test"], y[split == "test"]
    assert got["test_rmse"] == pytest.approx(np.sqrt(np.mean((yt - b - xt @ w) ** 2)), rel=1e-9)
    assert got["fit_mae"] == pytest.approx(np.mean(np.abs(yv - b - xv @ w)), rel=1e-9)


def test_nonnegative_fits_satisfy_optimality(spark, meta):
    _, x, y, split = meta
    xv, yv = x[split == "valid"], y[split == "valid"]
    nn = _terms(blending.nnls_stack_job(spark, tables_dir("sf0.01")))
    w = np.array([nn[f"w_{m}"] for m in blending.BASE_MODELS])
    grad = -2 * xv.T @ (yv - xv @ w)  # gradient of the residual sum of squares
    scale = np.abs(2 * xv.T @ yv).max()
    assert np.all(w >= 0)
    assert np.all(grad >= -1e-7 * scale)
    assert np.all(np.abs(grad[w > 0]) <= 1e-7 * scale)
    las = _terms(blending.positive_lasso_stack_job(spark, tables_dir("sf0.01")))
    w = np.array([las[f"w_{m}"] for m in blending.BASE_MODELS])
    b = las["intercept"]
    n = len(yv)
    g = -(xv.T @ (yv - b - xv @ w)) / n + 0.1
    assert np.all(w >= 0)
    assert np.all(g >= -1e-6 * max(1.0, np.abs(g).max()))
    assert abs(np.mean(yv - b - xv @ w)) < 1e-6 * np.abs(yv).mean()


def test_small_nonnegative_problems_match_projected_gradient(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 4)) + 5
    y = x @ np.array([1.5, -0.7, 0.0, 0.4]) + rng.normal(size=200)
    df = spark.createDataFrame([(float(a), float(b), float(c), float(d), float(t)) for (a, b, c, d), t in zip(x, y)],
                               "a double, b double, c double, d double, y double")
    m = stacking.moments(df, ["a", "b", "c", "d"], "y")
    w = stacking.nnls(m, list("abcd")).weights
    v = np.zeros(4)
    step = 1.0 / np.linalg.eigvalsh(x.T @ x).max()
    for _ in range(20000):
        v = np.maximum(v - step * (x.T @ (x @ v - y)), 0)
    assert w == pytest.approx(v, abs=1e-4)


def test_cumulative_gap_equals_sorted_cumsum(spark, meta):
    ids, x, y, split = meta
    out = blending.cumulative_error_gap_job(spark, tables_dir("sf0.01")).orderBy("position").collect()
    got = _terms(blending.ridge_cv_stack_job(spark, tables_dir("sf0.01")))
    w = np.array([got[f"w_{m}"] for m in blending.BASE_MODELS])
    t = split == "test"
    order = np.lexsort((ids[t], y[t]))
    yt, xt, it = y[t][order], x[t][order], ids[t][order]
    blend = got["intercept"] + xt @ w
    gap = np.abs(yt - xt[:, 0]) - np.abs(yt - blend)
    assert [r["delivery_id"] for r in out] == list(it)
    assert [r["position"] for r in out] == list(range(1, len(it) + 1))
    assert np.allclose([r["cum_gap_baseline"] for r in out], np.cumsum(gap), rtol=1e-9, atol=1e-6)
