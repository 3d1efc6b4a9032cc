"""Linear blends of base-model predictions: ridge (with leave-one-out penalty choice), least squares,
non-negative lasso and non-negative least squares.

Every fit reduces the rows to a moment summary in Spark: counts, means and centred cross
products (two passes, so large, correlated predictions keep their precision). Only that
``k x k`` summary reaches the driver, where the small systems are solved. Scoring is a column
expression, and the leave-one-out errors of all penalties come from one more pass.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    n: int
    mean_x: np.ndarray
    mean_y: float
    zz: np.ndarray  # centred X'X
    zy: np.ndarray  # centred X'y
    yy: float  # centred y'y
    xx_raw: np.ndarray = field(default=None)  # uncentred X'X
    xy_raw: np.ndarray = field(default=None)  # uncentred X'y
    yy_raw: float = 0.0


def moments(df: DataFrame, xs: list[str], y: str) -> Moments:
    """Count, means and centred (and uncentred) cross products of ``xs`` and ``y``."""
    k = len(xs)
    first = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(xs)],
                   F.avg(y).alias("my")).collect()[0]
    n = first["n"]
    if not n:
        raise ValueError("no rows to fit the blend on")
    mx = np.array([first[f"m{i}"] for i in range(k)], dtype=float)
    my = float(first["my"])
    z = [F.col(c) - F.lit(float(mx[i])) for i, c in enumerate(xs)]
    zy = F.col(y) - F.lit(my)
    aggs = []
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(z[i] * z[j]).alias(f"zz{i}_{j}"))
        aggs.append(F.sum(z[i] * zy).alias(f"zy{i}"))
    aggs.append(F.sum(zy * zy).alias("yy"))
    second = df.agg(*aggs).collect()[0]
    zz = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            zz[i, j] = zz[j, i] = second[f"zz{i}_{j}"]
    zyv = np.array([second[f"zy{i}"] for i in range(k)], dtype=float)
    yy = float(second["yy"])
    xx_raw = zz + n * np.outer(mx, mx)
    xy_raw = zyv + n * mx * my
    yy_raw = yy + n * my * my
    return Moments(n, mx, my, zz, zyv, yy, xx_raw, xy_raw, yy_raw)


@dataclass
class Blend:
    names: list[str]
    weights: np.ndarray
    intercept: float
    alpha: float | None = None

    def predict(self, cols: list[str] | None = None) -> Column:
        cols = cols or self.names
        expr = F.lit(float(self.intercept))
        for w, c in zip(self.weights, cols):
            expr = expr + F.lit(float(w)) * F.col(c)
        return expr

    def as_rows(self) -> list[tuple[str, float]]:
        return [(n, float(w)) for n, w in zip(self.names, self.weights)] + [("intercept", float(self.intercept))]


def ridge(m: Moments, alpha: float, names: list[str]) -> Blend:
    """Minimise ``|y - b - Xw|^2 + alpha |w|^2`` with the intercept unpenalised."""
    a = m.zz + alpha * np.eye(len(names))
    w = np.linalg.lstsq(a, m.zy, rcond=None)[0] if alpha == 0 else np.linalg.solve(a, m.zy)
    return Blend(names, w, float(m.mean_y - w @ m.mean_x), alpha)


def ols(m: Moments, names: list[str]) -> Blend:
    return ridge(m, 0.0, names)


def loo_mse(df: DataFrame, xs: list[str], y: str, m: Moments, alphas: list[float]) -> dict[float, float]:
    """Mean leave-one-out squared error of ridge for each alpha, from one pass over the rows.

    The fit is linear in y, so the held-out residual is ``e_i / (1 - h_ii)`` with
    ``h_ii = 1/n + z_i' (Z'Z + alpha I)^-1 z_i`` and ``z_i`` the centred predictors.
    """
    k = len(xs)
    z = [F.col(c) - F.lit(float(m.mean_x[i])) for i, c in enumerate(xs)]
    aggs = []
    for a_i, alpha in enumerate(alphas):
        fit = ridge(m, alpha, xs)
        inv = np.linalg.inv(m.zz + alpha * np.eye(k))
        h = F.lit(1.0 / m.n)
        for i in range(k):
            for j in range(k):
                h = h + F.lit(float(inv[i, j])) * z[i] * z[j]
        e = F.col(y) - fit.predict(xs)
        aggs.append(F.avg(F.pow(e / (F.lit(1.0) - h), 2)).alias(f"a{a_i}"))
    row = df.agg(*aggs).collect()[0]
    return {alpha: float(row[f"a{i}"]) for i, alpha in enumerate(alphas)}


def ridge_cv(df: DataFrame, xs: list[str], y: str, alphas: list[float], names: list[str] | None = None) -> tuple[Blend, dict]:
    """Ridge with the alpha of smallest mean leave-one-out squared error (ties to the smaller alpha)."""
    names = names or xs
    m = moments(df, xs, y)
    errs = loo_mse(df, xs, y, m, alphas)
    best = min(sorted(alphas), key=lambda a: errs[a])
    return ridge(m, best, names), errs


def _nonneg_support_solve(q: np.ndarray, c: np.ndarray, lin: np.ndarray) -> np.ndarray:
    """Minimise ``w'Qw/2 - c'w + lin'w`` subject to ``w >= 0`` exactly, by trying every support.

    Used for k of a handful of base models: 2^k small solves on the driver.
    """
    k = len(c)
    best_w, best_obj = np.zeros(k), 0.0
    for size in range(1, k + 1):
        for support in itertools.combinations(range(k), size):
            s = list(support)
            try:
                ws = np.linalg.solve(q[np.ix_(s, s)], c[s] - lin[s])
            except np.linalg.LinAlgError:
                ws = np.linalg.lstsq(q[np.ix_(s, s)], c[s] - lin[s], rcond=None)[0]
            if np.any(ws < 0):
                continue
            w = np.zeros(k)
            w[s] = ws
            obj = 0.5 * w @ q @ w - c @ w + lin @ w
            if obj < best_obj - 1e-12 * max(1.0, abs(best_obj)):
                best_w, best_obj = w, obj
    return best_w


def nnls(m: Moments, names: list[str]) -> Blend:
    """Non-negative least squares without intercept: minimise ``|y - Xw|^2``, ``w >= 0``."""
    k = len(names)
    w = _nonneg_support_solve(m.xx_raw, m.xy_raw, np.zeros(k))
    return Blend(names, w, 0.0)


def positive_lasso(m: Moments, alpha: float, names: list[str]) -> Blend:
    """Minimise ``|y - b - Xw|^2 / (2n) + alpha * sum(w)`` with ``w >= 0`` and a free intercept."""
    k = len(names)
    w = _nonneg_support_solve(m.zz / m.n, m.zy / m.n, np.full(k, alpha))
    return Blend(names, w, float(m.mean_y - w @ m.mean_x), alpha)


def error_metrics(df: DataFrame, y: str, preds: dict[str, Column | str], by: list[str] | None = None) -> DataFrame:
    """``(model, [by...], n, mae, rmse)`` for every prediction, all computed in one aggregation pass."""
    by = by or []
    aggs = [F.count(F.lit(1)).alias("n")]
    for name, p in preds.items():
        pc = F.col(p) if isinstance(p, str) else p
        e = F.col(y) - pc
        aggs += [F.avg(F.abs(e)).alias(f"mae__{name}"), F.sqrt(F.avg(e * e)).alias(f"rmse__{name}")]
    wide = df.groupBy(*by).agg(*aggs)
    parts = F.array(*[F.struct(F.lit(name).alias("model"), F.col(f"mae__{name}").alias("mae"),
                               F.col(f"rmse__{name}").alias("rmse")) for name in preds])
    return wide.select(*by, "n", F.explode(parts).alias("_m")).select("_m.model", *by, "n", "_m.mae", "_m.rmse")
