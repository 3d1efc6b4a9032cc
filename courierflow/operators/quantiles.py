"""Exact quantiles of whole columns, computed without gathering the values anywhere.

Spark's ``percentile`` keeps a value-to-count map per group and merges all of them in one task
for a global quantile, which is fine for a column with few distinct values but not for order
times at scale. ``exact_quantiles`` instead finds each needed order statistic by repeated
histogram refinement: every pass is one aggregation into at most ``buckets`` groups per target,
narrowing the value range around the wanted rank until a single value is left. Each pass only
sends bucket counts to the driver, so nothing grows with the data except the scans.

Results equal linear interpolation between order statistics (``percentile`` / ``quantile_cont``):
position ``p * (n - 1)`` between the sorted values at its floor and ceiling.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _interpolate(p: float, n: int, values: dict[int, float]) -> float:
    pos = p * (n - 1)
    lo = int(math.floor(pos))
    hi = min(lo + 1, n - 1) if pos > lo else lo
    if hi == lo:
        return float(values[lo])
    # Same weighting as Spark's percentile.
    return float((hi - pos) * values[lo] + (pos - lo) * values[hi])


def _ranks_for(p: float, n: int) -> set[int]:
    pos = p * (n - 1)
    lo = int(math.floor(pos))
    out = {lo}
    if pos > lo:
        out.add(min(lo + 1, n - 1))
    return out


def exact_quantiles(df: DataFrame, columns: dict[str, Column | str] | list[str], probs: list[float],
                    buckets: int = 4096, persist: bool = True) -> dict[str, list[float | None]]:
    """Exact, linearly interpolated quantiles ``probs`` of each column; NULLs are ignored.

    ``columns`` maps an output name to a column (or is a list of column names). Returns, per
    name, one value per probability (None when the column has no non-NULL value).
    """
    if isinstance(columns, list):
        columns = {c: F.col(c) for c in columns}
    names = list(columns)
    exprs = [(F.col(c) if isinstance(c, str) else c).cast("double").alias(f"_q{i}")
             for i, c in enumerate(columns.values())]
    data = df.select(*exprs)
    if persist:
        data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats_exprs = []
        for i in range(len(names)):
            stats_exprs += [F.count(f"_q{i}"), F.min(f"_q{i}"), F.max(f"_q{i}")]
        row = data.agg(*stats_exprs).collect()[0]
        counts = {i: row[3 * i] for i in range(len(names))}
        # targets: (column index, rank) -> [lo, hi, rank within range, resolved value]
        targets: dict[tuple[int, int], list] = {}
        for i in range(len(names)):
            n = counts[i]
            if n == 0:
                continue
            for p in probs:
                for r in _ranks_for(p, n):
                    targets[(i, r)] = [row[3 * i + 1], row[3 * i + 2], r, None]
        for t in targets.values():
            if t[0] == t[1]:
                t[3] = t[0]
        while True:
            active = {k: t for k, t in targets.items() if t[3] is None}
            if not active:
                break
            ranges: dict[tuple[int, float, float], int] = {}
            for (i, _r), t in active.items():
                ranges.setdefault((i, t[0], t[1]), len(ranges))
            cells = []
            for (i, lo, hi), rid in ranges.items():
                x = F.col(f"_q{i}")
                width = (hi - lo) / buckets
                # Values so close that the width vanishes fall into two buckets, the lowest value and the rest.
                b = (F.least(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(buckets - 1)) if width
                     else (x > F.lit(lo))).cast("int")
                cells.append(F.when(x.between(lo, hi),
                                    F.struct(F.lit(rid).alias("rid"), b.alias("b"), x.alias("x"))))
            hist = (data.select(F.explode(F.filter(F.array(*cells), lambda c: c.isNotNull())).alias("c"))
                    .groupBy("c.rid", "c.b")
                    .agg(F.count(F.lit(1)).alias("n"), F.min("c.x").alias("lo"), F.max("c.x").alias("hi"))
                    .collect())
            by_range: dict[int, list] = {}
            for h in hist:
                by_range.setdefault(h["rid"], []).append(h)
            for (i, _r), t in active.items():
                rid = ranges[(i, t[0], t[1])]
                cum = 0
                for h in sorted(by_range.get(rid, []), key=lambda h: h["b"]):
                    if cum + h["n"] > t[2]:
                        t[0], t[1], t[2] = h["lo"], h["hi"], t[2] - cum
                        if t[0] == t[1]:
                            t[3] = t[0]
                        break
                    cum += h["n"]
                else:
                    raise RuntimeError("rank outside the histogram; the input changed between passes")
        out: dict[str, list[float | None]] = {}
        for i, name in enumerate(names):
            n = counts[i]
            if n == 0:
                out[name] = [None for _ in probs]
                continue
            values = {r: targets[(i, r)][3] for (j, r) in targets if j == i}
            out[name] = [_interpolate(p, n, values) for p in probs]
        return out
    finally:
        if persist:
            data.unpersist()


def exact_quantile(df: DataFrame, column: Column | str, probs: list[float], **kw) -> list[float | None]:
    return exact_quantiles(df, {"x": column}, probs, **kw)["x"]
