"""Blending and error-analysis jobs over logged base-model scores.

The meta table joins each delivery's duration to the *current* score row of the four base
models (latest ``scored_at``, ties to the larger ``score_id``). Blends are fitted on the
``valid`` split and judged on ``test``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierflow.operators import stacking
from courierflow.operators.group_quantiles import group_quantiles
from courierflow.operators.lineage import cut_lineage
from courierflow.operators.quantiles import exact_quantile
from courierflow.operators.evaluate import residual_frame, running_sums, slice_errors
from courierflow.plans.common import durations, local_hour, table
from courierflow.session import new_run_dir
from courierflow.sources.sinks import write_csv, write_parquet

BASE_MODELS = ["baseline", "short", "medium", "long"]
PRED_COLS = [f"pred_{m}" for m in BASE_MODELS]
RIDGE_ALPHAS = [0.01, 0.1, 1.0, 10.0, 50.0]
SWEEP_ALPHAS = [0.0, 1.0, 10.0, 50.0, 100.0, 500.0, 1000.0, 10000.0]
MODEL_ORDER = sorted(BASE_MODELS)


def current_scores(scores: DataFrame) -> DataFrame:
    """The current score row per delivery: latest ``scored_at``, ties to the larger ``score_id``.

    A ``max_by`` aggregate keeps one candidate per delivery in each task's partial aggregate.
    """
    cols = ["score_id", "split", "scored_at", *PRED_COLS]
    picked = scores.groupBy("delivery_id").agg(
        F.max_by(F.struct(*cols), F.struct("scored_at", "score_id")).alias("_c"))
    return picked.select("delivery_id", *[F.col(f"_c.{c}").alias(c) for c in cols])


def all_present(cols: list[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def meta_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries with a non-negative duration ``y`` and all four current predictions."""
    y = durations(spark, tables_dir, out="y", columns=[]).select("delivery_id", "created_at", "y")
    scores = current_scores(table(spark, tables_dir, "model_scores")).where(all_present(PRED_COLS))
    return y.join(scores.select("delivery_id", "split", *PRED_COLS), on="delivery_id")


@dataclass
class StackFit:
    blend: stacking.Blend
    loo: dict
    meta: DataFrame


def fit_ridge_stack(spark: SparkSession, tables_dir: str) -> StackFit:
    meta = cut_lineage(meta_rows(spark, tables_dir))
    blend, loo = stacking.ridge_cv(meta.where(F.col("split") == "valid"), PRED_COLS, "y", RIDGE_ALPHAS, BASE_MODELS)
    return StackFit(blend, loo, meta)


def _metrics(df: DataFrame, pred) -> tuple[float, float]:
    row = df.agg(F.avg(F.abs(F.col("y") - pred)).alias("mae"),
                 F.sqrt(F.avg(F.pow(F.col("y") - pred, 2))).alias("rmse")).collect()[0]
    return row["mae"], row["rmse"]


def _terms(spark: SparkSession, rows: list[tuple[str, float]]) -> DataFrame:
    return spark.createDataFrame([(t, None if v is None else float(v)) for t, v in rows], "term string, value double")


def _weight_terms(blend: stacking.Blend, intercept: bool = True) -> list[tuple[str, float]]:
    rows = [("intercept", blend.intercept)] if intercept else []
    return rows + [(f"w_{n}", float(w)) for n, w in zip(blend.names, blend.weights)]


def ridge_cv_stack_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ridge blend of the four base models, penalty chosen by leave-one-out error on valid rows."""
    fit = fit_ridge_stack(spark, tables_dir)
    pred = fit.blend.predict(PRED_COLS)
    fit_mae, fit_rmse = _metrics(fit.meta.where(F.col("split") == "valid"), pred)
    test_mae, test_rmse = _metrics(fit.meta.where(F.col("split") == "test"), pred)
    rows = [("alpha", fit.blend.alpha), *_weight_terms(fit.blend), ("fit_mae", fit_mae), ("fit_rmse", fit_rmse),
            ("test_mae", test_mae), ("test_rmse", test_rmse)]
    return _terms(spark, rows)


def stack_predict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blended prediction of every current test score row with all four predictions."""
    fit = fit_ridge_stack(spark, tables_dir)
    scores = current_scores(table(spark, tables_dir, "model_scores"))
    test = scores.where((F.col("split") == "test") & all_present(PRED_COLS))
    return test.select("delivery_id", fit.blend.predict(PRED_COLS).alias("pred_stack"))


def _fit_and_score(spark: SparkSession, tables_dir: str, fitter, intercept: bool = True) -> DataFrame:
    meta = cut_lineage(meta_rows(spark, tables_dir))
    m = stacking.moments(meta.where(F.col("split") == "valid"), PRED_COLS, "y")
    blend = fitter(m)
    test_mae, test_rmse = _metrics(meta.where(F.col("split") == "test"), blend.predict(PRED_COLS))
    return _terms(spark, _weight_terms(blend, intercept) + [("test_mae", test_mae), ("test_rmse", test_rmse)])


def ols_stack_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpenalised least-squares blend with intercept, fitted on valid, judged on test."""
    return _fit_and_score(spark, tables_dir, lambda m: stacking.ols(m, BASE_MODELS))


def positive_lasso_stack_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-negative lasso blend (penalty 0.1) with intercept."""
    return _fit_and_score(spark, tables_dir, lambda m: stacking.positive_lasso(m, 0.1, BASE_MODELS))


def nnls_stack_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-negative least-squares blend without intercept."""
    return _fit_and_score(spark, tables_dir, lambda m: stacking.nnls(m, BASE_MODELS), intercept=False)


def ridge_alpha_sweep_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ridge blends at eight fixed penalties: intercept, weights and test RMSE of each."""
    meta = cut_lineage(meta_rows(spark, tables_dir))
    m = stacking.moments(meta.where(F.col("split") == "valid"), PRED_COLS, "y")
    fits = [stacking.ridge(m, a, BASE_MODELS) for a in SWEEP_ALPHAS]
    test = meta.where(F.col("split") == "test")
    row = test.agg(*[F.sqrt(F.avg(F.pow(F.col("y") - b.predict(PRED_COLS), 2))).alias(f"r{i}")
                     for i, b in enumerate(fits)]).collect()[0]
    data = [(a, float(b.intercept), *[float(w) for w in b.weights], row[f"r{i}"])
            for i, (a, b) in enumerate(zip(SWEEP_ALPHAS, fits))]
    return spark.createDataFrame(data, "alpha double, intercept double, w_baseline double, w_short double, "
                                       "w_medium double, w_long double, test_rmse double")


def meta_learner_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares, ridge (alpha 50), non-negative lasso and NNLS on shared moments, judged on test."""
    meta = cut_lineage(meta_rows(spark, tables_dir))
    m = stacking.moments(meta.where(F.col("split") == "valid"), PRED_COLS, "y")
    fits = {"ols": stacking.ols(m, BASE_MODELS), "ridge": stacking.ridge(m, 50.0, BASE_MODELS),
            "positive_lasso": stacking.positive_lasso(m, 0.1, BASE_MODELS), "nnls": stacking.nnls(m, BASE_MODELS)}
    test = meta.where(F.col("split") == "test")
    aggs = []
    for name, b in fits.items():
        e = F.col("y") - b.predict(PRED_COLS)
        aggs += [F.sqrt(F.avg(e * e)).alias(f"rmse_{name}"), F.avg(F.abs(e)).alias(f"mae_{name}")]
    row = test.agg(*aggs).collect()[0]
    data = [(name, row[f"rmse_{name}"], row[f"mae_{name}"], float(b.intercept), *[float(w) for w in b.weights])
            for name, b in fits.items()]
    return spark.createDataFrame(data, "learner string, test_rmse double, test_mae double, intercept double, "
                                       "w_baseline double, w_short double, w_medium double, w_long double")


def _with_stack(fit: StackFit, name: str = "pred_stack") -> DataFrame:
    return fit.meta.withColumn(name, fit.blend.predict(PRED_COLS))


def regression_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE and RMSE of each base model and the ridge stack on each split (valid figures of the stack are in-sample)."""
    fit = fit_ridge_stack(spark, tables_dir)
    df = _with_stack(fit).where(F.col("split").isin("valid", "test"))
    preds = {m: f"pred_{m}" for m in BASE_MODELS} | {"stack": "pred_stack"}
    return stacking.error_metrics(df, "y", preds, by=["split"]).select("model", "split", "n", "mae", "rmse")


def model_leaderboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stack, baseline and medium model ranked by test RMSE, with RMSE gain over the baseline."""
    fit = fit_ridge_stack(spark, tables_dir)
    df = _with_stack(fit).where(F.col("split") == "test")
    m = stacking.error_metrics(df, "y", {"stack": "pred_stack", "baseline": "pred_baseline", "medium": "pred_medium"})
    rows = sorted(((r["model"], r["mae"], r["rmse"]) for r in m.collect()), key=lambda t: (t[2], t[0]))
    base = next(r[2] for r in rows if r[0] == "baseline")
    data = [(name, mae, rmse, base - rmse, i + 1) for i, (name, mae, rmse) in enumerate(rows)]
    return spark.createDataFrame(data, "model string, mae double, rmse double, rmse_gain double, rank int")


def test_residuals(spark: SparkSession, tables_dir: str, stack_name: str = "stack") -> DataFrame:
    """Per (test delivery, model) residuals, with local hour, duration decile and seconds saved by the stack."""
    fit = fit_ridge_stack(spark, tables_dir)
    df = _with_stack(fit).where(F.col("split") == "test").withColumn("hour", local_hour("created_at"))
    preds = {m: f"pred_{m}" for m in BASE_MODELS} | {stack_name: "pred_stack"}
    return residual_frame(df, "y", preds, keep=["hour"], reference="baseline", challenger=stack_name)


def residual_frame_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return test_residuals(spark, tables_dir).select(
        "delivery_id", "model", "actual", "hour", "decile", "pred", "resid", "abs_err", "late_sec", "stack_seconds_saved")


def mae_by_decile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute error per actual-duration decile and model on the test split."""
    r = test_residuals(spark, tables_dir)
    return r.groupBy("decile", "model").agg(F.count(F.lit(1)).alias("n"), F.avg("abs_err").alias("mae"))


def mae_by_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean actual duration and mean absolute error per local hour and model on the test split."""
    r = test_residuals(spark, tables_dir)
    return r.groupBy("hour", "model").agg(F.count(F.lit(1)).alias("n"), F.avg("actual").alias("mean_actual"),
                                          F.avg("abs_err").alias("mae"))


def lateness_by_decile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean lateness (early counted as 0) per actual-duration decile and model on the test split."""
    r = test_residuals(spark, tables_dir)
    return r.groupBy("decile", "model").agg(F.count(F.lit(1)).alias("n"), F.avg("late_sec").alias("mean_late_sec"))


def error_analysis_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test errors of the base models and the blend sliced by duration decile and local hour.

    Writes the per-row residual table and the slice table, and returns the slice table.
    """
    r = test_residuals(spark, tables_dir, stack_name="blend")
    run = new_run_dir(spark, "error_analysis_report")
    write_parquet(r, f"{run}/residuals")
    r = spark.read.parquet(f"{run}/residuals")
    by_decile = slice_errors(r, "decile").select(F.lit("decile").alias("slice"), F.col("decile").alias("bucket"),
                                                 "model", "n", "mean_actual", "mae", "mean_lateness")
    by_hour = slice_errors(r, "hour").select(F.lit("hour").alias("slice"), F.col("hour").alias("bucket"),
                                             "model", "n", "mean_actual", "mae", "mean_lateness")
    write_parquet(by_decile.unionByName(by_hour), f"{run}/slices")
    return spark.read.parquet(f"{run}/slices")


def cumulative_error_gap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running sum, in actual-duration order, of each base model's absolute error minus the blend's."""
    fit = fit_ridge_stack(spark, tables_dir)
    df = _with_stack(fit).where(F.col("split") == "test")
    gaps = {f"cum_gap_{m}": F.abs(F.col("y") - F.col(f"pred_{m}")) - F.abs(F.col("y") - F.col("pred_stack"))
            for m in BASE_MODELS}
    out = running_sums(df.select("delivery_id", "y", *PRED_COLS, "pred_stack"), ["y", "delivery_id"], gaps)
    return out.select("delivery_id", "position", F.col("y").alias("actual_seconds"), *gaps)


def weights_table_sink_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ridge blend weights and intercept written as a headed CSV, read back and checked."""
    fit = fit_ridge_stack(spark, tables_dir)
    rows = fit.blend.as_rows()
    weights = spark.createDataFrame(rows, "model string, weight double")
    path = new_run_dir(spark, "weights_table_sink")
    write_csv(weights, path)
    back = spark.read.schema("model string, weight double").option("header", True).csv(path)
    got = {r["model"]: r["weight"] for r in back.collect()}
    if got != dict(rows):
        raise RuntimeError(f"weights read back differ: {got} != {dict(rows)}")
    return back


def align_predictions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current scores of the four base models per delivery, columns in sorted model-name order.

    Fails when the valid and test splits do not carry the same set of model columns.
    """
    cur = cut_lineage(current_scores(table(spark, tables_dir, "model_scores")))
    present = cur.groupBy("split").agg(*[F.count(c).alias(c) for c in PRED_COLS]).collect()
    sets = {r["split"]: {c for c in PRED_COLS if r[c] > 0} for r in present}
    if "valid" in sets and "test" in sets and sets["valid"] != sets["test"]:
        raise ValueError(f"valid and test splits carry different model sets: {sets['valid']} vs {sets['test']}")
    return cur.select("delivery_id", "split", *[f"pred_{m}" for m in MODEL_ORDER])


def promised_times(predicted: DataFrame, share: float = 0.9) -> DataFrame:
    """A duration to promise for every ``test`` row, which about ``share`` of orders should keep.

    ``predicted`` has ``delivery_id``, ``split``, ``hour``, the duration ``y`` and its prediction ``pred_stack``. The
    promise adds an allowance to the prediction: the ``share`` quantile of what the hour's ``valid`` rows took
    beyond theirs, or that of all ``valid`` rows in an hour without any. Test durations have no part in it.
    """
    valid, beyond = predicted.where("split = 'valid'"), F.col("y") - F.col("pred_stack")
    overall = exact_quantile(valid, beyond, [share])[0]
    by_hour = group_quantiles(valid, ["hour"], beyond, [share]).select("hour", F.col("quantiles")[0].alias("allowance"))
    promised = F.col("pred_stack") + F.coalesce("allowance", F.lit(overall).cast("double"))
    return (predicted.where("split = 'test'").join(by_hour, "hour", "left").withColumn("promised_seconds", promised)
            .select("delivery_id", "promised_seconds", F.col("y").alias("actual_seconds"), (F.col("y") <= F.col("promised_seconds")).cast("int").alias("kept")))


def promise_delivery_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery times that about nine in ten orders should meet, checked on the test deliveries."""
    return promised_times(_with_stack(fit_ridge_stack(spark, tables_dir)).withColumn("hour", local_hour()))
