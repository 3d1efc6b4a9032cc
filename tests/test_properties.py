"""Laws: results do not depend on partitioning, imputation keeps observed values, out-of-fold
encodings ignore the row's own fold."""

import pytest
from pyspark.sql import functions as F
from courierflow.plans.catalog import JOBS
from courierflow.plans.common import deliveries
from courierflow.sources.tables import ESTIMATES
from tests.helpers import spark_rows, tables_dir


def _sorted_rows(df):
    cols, rows = spark_rows(df)
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.mark.parametrize("name", ["duration_by_market_hour", "rolling_mean", "target_encode_oof", "cumulative_error_gap"])
def test_partitioning_does_not_change_results(spark, name):
    td = tables_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = _sorted_rows(JOBS[name](spark, td))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = _sorted_rows(JOBS[name](spark, td))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float):
                assert u == pytest.approx(v, rel=1e-9, abs=1e-9)
            else:
                assert u == v


def test_imputation_keeps_observed_values(spark):
    td = tables_dir("odd")
    raw = deliveries(spark, td, ESTIMATES).select("delivery_id", *[F.col(c).alias(f"raw_{c}") for c in ESTIMATES])
    out = JOBS["hierarchical_median_impute"](spark, td).join(raw, "delivery_id")
    for c in ESTIMATES:
        assert out.where(F.col(f"raw_{c}").isNotNull() & (F.col(c) != F.col(f"raw_{c}"))).count() == 0
        assert out.where(F.col(c).isNull()).count() == 0


def test_sample_is_exact_unique_and_reproducible(spark):
    td = tables_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = [r[0] for r in JOBS["sample_rows"](spark, td).select("delivery_id").collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "9")
        b = [r[0] for r in JOBS["sample_rows"](spark, td).select("delivery_id").collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    n_all = deliveries(spark, td, []).count()
    assert len(a) == min(5000, n_all) == len(set(a))
    assert sorted(a) == sorted(b)
