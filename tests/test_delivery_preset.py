"""The full preprocessing and its feature tables, checked on the rows they return."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from courierflow.operators import lineage
from courierflow.plans.pipelines import cached_order_time_features
from courierflow.sources.tables import DELIVERIES_SCHEMA
from tests.helpers import tables_dir


@pytest.mark.parametrize("build", [cached_order_time_features])
def test_market_features_are_written_with_the_result_only(spark, monkeypatch, tmp_path, build):
    def value(name, kind):
        if kind == TimestampNTZType():
            return F.timestamp_add("MINUTE", (7 * F.col("id") + F.when(F.lit(name == "created_at"), 0).otherwise(30 + F.col("id") % 9)).cast("int"),
                                   F.lit("2025-01-01 00:00:00").cast("timestamp_ntz"))
        return (F.col("id") if name == "delivery_id" else F.col("id") % 5).cast(kind)

    spark.range(300).select(*(value(f.name, f.dataType).alias(f.name) for f in DELIVERIES_SCHEMA)).write.parquet(f"{tmp_path}/deliveries.parquet")
    written, write = [], lineage.write_cut
    monkeypatch.setattr(lineage, "write_cut", lambda df, **options: written.append(df.columns) or write(df, **options))
    result = build(spark, str(tmp_path))
    assert "market_velocity_busy" in result.columns and result.count() == 300
    assert written and not any("market_velocity_busy" in columns for columns in written)
