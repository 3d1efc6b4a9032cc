"""Target-encoding jobs: smoothed encodings fitted on the training period, applied later, and out of fold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierflow.operators.clean import split_by_cuts, time_cuts
from courierflow.operators.encoding import ENCODED_FEATURES, target_encode_fit, target_encode_oof
from courierflow.functions.columns import fold_of
from courierflow.operators.lineage import cut_lineage
from courierflow.plans.common import durations

SMOOTHING = 10.0


def labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries with a non-negative duration ``y``, labelled ``train`` before the 0.70 time quantile."""
    df = durations(spark, tables_dir, out="y", columns=ENCODED_FEATURES).select("delivery_id", "created_at", "y", *ENCODED_FEATURES)
    df = cut_lineage(df)
    cuts = time_cuts(df, "created_at", (0.70,))
    return df.withColumn("period", split_by_cuts("created_at", cuts, ("train", "later")))


def target_encode_fit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed encodings of cuisine, store, market and protocol fitted on the training period."""
    df = labelled(spark, tables_dir)
    enc = target_encode_fit(df.where(F.col("period") == "train"), ENCODED_FEATURES, "y", SMOOTHING)
    return enc.table().select("feature", "value", "n", "encoded", "global_mean")


def target_encode_apply_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodings of the later (validation and test) deliveries from the training-period fit."""
    df = labelled(spark, tables_dir)
    enc = target_encode_fit(df.where(F.col("period") == "train"), ENCODED_FEATURES, "y", SMOOTHING)
    out = enc.transform(df.where(F.col("period") == "later"))
    return out.select("delivery_id", *[f"{f}_encoded" for f in ENCODED_FEATURES])


def target_encode_oof_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-fold (five folds) unsmoothed encodings of the training deliveries."""
    df = labelled(spark, tables_dir)
    train = df.where(F.col("period") == "train").withColumn("fold", fold_of("delivery_id"))
    out = target_encode_oof(train, ENCODED_FEATURES, "y", "fold")
    return out.select("delivery_id", *[f"{f}_encoded" for f in ENCODED_FEATURES])
