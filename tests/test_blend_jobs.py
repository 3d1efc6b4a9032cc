"""Blend and error-slice jobs against NumPy and pandas over the same rows."""

import numpy as np
import pytest

from courierflow.plans import blending
from tests.helpers import duck, tables_dir

MODELS = ["baseline", "short", "medium", "long"]
PREDS = [f"pred_{m}" for m in MODELS]
ROWS = """
WITH s AS (SELECT * FROM model_scores QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY scored_at DESC, score_id DESC) = 1)
SELECT delivery_id, split, created_at, (epoch_us(actual_delivery_time) - epoch_us(created_at)) / 1e6 AS y,
       pred_baseline, pred_short, pred_medium, pred_long
FROM (SELECT DISTINCT * FROM deliveries) JOIN s USING (delivery_id)
WHERE actual_delivery_time >= created_at AND pred_baseline + pred_short + pred_medium + pred_long IS NOT NULL
"""


def ridge(rows, alpha):
    x, y = rows[PREDS].to_numpy(), rows["y"].to_numpy()
    centred = x - x.mean(0)
    weights = np.linalg.solve(centred.T @ centred + alpha * np.eye(4), centred.T @ (y - y.mean()))
    return y.mean() - x.mean(0) @ weights, weights


@pytest.fixture(scope="module")
def tables():
    return tables_dir("sf0.01")


@pytest.fixture(scope="module")
def rows(tables):
    return duck(tables).sql(ROWS).df()


@pytest.fixture(scope="module")
def scored_rows(spark, tables, rows):
    """The test split with the blend's predictions, its penalty being the one the job chose."""
    alpha = {r.term: r.value for r in blending.ridge_cv_stack_job(spark, tables).collect()}["alpha"]
    start, weights = ridge(rows[rows.split == "valid"], alpha)
    later = rows[rows.split == "test"].copy()
    later["pred_stack"] = start + later[PREDS].to_numpy() @ weights
    return later


def test_penalties_and_learners(spark, tables, rows):
    valid, later = rows[rows.split == "valid"], rows[rows.split == "test"]

    def check(row, alpha):
        start, weights = ridge(valid, alpha)
        error = later.y - start - later[PREDS].to_numpy() @ weights
        assert [row[f"w_{m}"] for m in MODELS] == pytest.approx(list(weights), rel=1e-5, abs=1e-7)
        assert row["intercept"] == pytest.approx(start, rel=1e-5, abs=1e-4)
        assert row["test_rmse"] == pytest.approx(np.sqrt((error**2).mean()))

    for row in blending.ridge_alpha_sweep_job(spark, tables).collect():
        check(row, row.alpha)
    learners = {r.learner: r for r in blending.meta_learner_comparison_job(spark, tables).collect()}
    check(learners["ols"], 0)
    check(learners["ridge"], 50)
    ols = {r.term: r.value for r in blending.ols_stack_job(spark, tables).collect()}
    assert ols["w_long"] == pytest.approx(learners["ols"].w_long)


def test_leaderboard(spark, tables, scored_rows):
    rmse = {m: np.sqrt(((scored_rows.y - scored_rows[f"pred_{m}"]) ** 2).mean()) for m in ("stack", "baseline", "medium")}
    found = blending.model_leaderboard_job(spark, tables).orderBy("rank").collect()
    assert [r.model for r in found] == sorted(rmse, key=rmse.get)
    assert [r.rmse_gain for r in found] == pytest.approx([rmse["baseline"] - rmse[r.model] for r in found], abs=1e-6)


def test_error_slices(spark, tables, scored_rows):
    edges = np.unique(np.quantile(scored_rows.y, np.arange(11) / 10))
    slices = {"decile": np.searchsorted(edges[1:-1], scored_rows.y, side="left"),
              "hour": scored_rows.created_at.dt.tz_localize("UTC").dt.tz_convert("US/Pacific").dt.hour.to_numpy()}
    seen = 0
    for r in blending.error_analysis_report_job(spark, tables).collect():
        part = scored_rows[slices[r["slice"]] == r.bucket]
        gap = part.y - part["pred_stack" if r.model == "blend" else f"pred_{r.model}"]
        assert r.n == len(part)
        assert [r.mean_actual, r.mae, r.mean_lateness] == pytest.approx([part.y.mean(), gap.abs().mean(), gap.clip(lower=0).mean()])
        seen += r.n
    assert seen == 2 * 5 * len(scored_rows)
    for job, measure in ((blending.mae_by_decile_job, "mae"), (blending.lateness_by_decile_job, "mean_late_sec")):
        for r in job(spark, tables).where("model = 'long'").collect():
            part = scored_rows[slices["decile"] == r.decile]
            gap = part.y - part.pred_long
            assert r[measure] == pytest.approx((gap.abs() if measure == "mae" else gap.clip(lower=0)).mean())
