"""Exact quantiles equal NumPy's linear interpolation on awkward inputs."""

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from courierflow.operators.quantiles import exact_quantiles

values = st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float), st.floats(-1e9, 1e9, allow_nan=False)),
                  min_size=0, max_size=60)


@settings(max_examples=12, deadline=None)
@given(values)
@example([0.0, 5e-324])
def test_matches_numpy(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.7, 0.85, 1.0]
    got = exact_quantiles(df, ["x"], probs, buckets=4)["x"]
    present = [x for x in xs if x is not None]
    if not present:
        assert got == [None] * len(probs)
        return
    want = np.quantile(np.array(present), probs)
    assert got == pytest.approx(list(want), rel=1e-9, abs=1e-6)


def test_iqr_example(spark):
    from courierflow.operators.clean import iqr_filter
    df = spark.createDataFrame([(float(x) if x is not None else None,) for x in [1, 2, 3, 4, 100, None]], "x double")
    kept, b = iqr_filter(df, "x", 3.0)
    assert (b.lower, b.upper) == (0.0, 10.0)
    assert sorted(r[0] for r in kept.collect()) == [1, 2, 3, 4]


def test_split_example(spark):
    import datetime as dt
    from pyspark.sql import functions as F
    from courierflow.operators.clean import chronological_split
    t0 = dt.datetime(2025, 1, 6)
    df = spark.createDataFrame([(i, t0 + dt.timedelta(seconds=i)) for i in range(11)], "id long, created_at timestamp_ntz")
    out = chronological_split(df).groupBy("split").agg(F.count("*").alias("n"))
    assert {r["split"]: r["n"] for r in out.collect()} == {"train": 7, "valid": 2, "test": 2}
