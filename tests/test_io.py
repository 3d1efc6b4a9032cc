"""Merges are order-independent and idempotent; ingest accounts for every line."""

import tempfile

import pytest
from pyspark.sql import functions as F

from courierflow.operators import upsert
from courierflow.operators.lineage import cut_lineage
from courierflow.operators.upsert import merge_updates, stage_table
from courierflow.plans.common import deliveries, table
from courierflow.sources.tables import DELIVERY_COLUMNS
from tests.helpers import tables_dir

COLS = ["delivery_id", "actual_delivery_time", "store_primary_category", "n_updates"]


def _merged(spark, batches):
    run = tempfile.mkdtemp(prefix="merge-")
    stage_table(deliveries(spark, tables_dir("odd")).select(*DELIVERY_COLUMNS), f"{run}/t")
    for b in batches:
        merge_updates(spark, f"{run}/t", f"{run}/log", f"{run}/orphans", b)
    return {r["delivery_id"]: tuple(r) for r in spark.read.parquet(f"{run}/t").select(*COLS).collect()}


def test_merge_in_batches_and_twice_equals_single_merge(spark):
    ups = table(spark, tables_dir("odd"), "delivery_updates")
    once = _merged(spark, [ups])
    split = _merged(spark, [ups.where(F.col("update_id") % 2 == 1), ups.where(F.col("update_id") % 2 == 0), ups])
    assert once == split
    assert sum(v[3] for v in once.values()) > 0


def test_merge_goes_on_after_a_stop(spark, monkeypatch):
    ups = table(spark, tables_dir("odd"), "delivery_updates")
    run = tempfile.mkdtemp(prefix="merge-")
    stage_table(deliveries(spark, tables_dir("odd")).select(*DELIVERY_COLUMNS), f"{run}/t")
    paths = f"{run}/t", f"{run}/log", f"{run}/orphans"
    with monkeypatch.context() as patch:
        written = []

        def stop(df):  # the updates are logged by then; the rewritten table is the last cut
            written.append(df)
            if len(written) == 4:
                raise KeyboardInterrupt
            return cut_lineage(df)

        patch.setattr(upsert, "cut_lineage", stop)
        with pytest.raises(KeyboardInterrupt):
            merge_updates(spark, *paths, ups)
    orphans = spark.read.parquet(paths[2]).count()
    assert merge_updates(spark, *paths, ups)["deliveries_rewritten"] > 0
    assert spark.read.parquet(paths[2]).count() == orphans
    assert {r["delivery_id"]: tuple(r) for r in spark.read.parquet(paths[0]).select(*COLS).collect()} == _merged(spark, [ups])
