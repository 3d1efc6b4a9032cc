"""Segments against k-means in NumPy with many starts, and CSV files shared by tasks."""

import os

import numpy as np
import pytest

from courierflow.operators.segments import kmeans_segments
from courierflow.sources.tables import read_headed_csv


def best_cost(points: np.ndarray, k: int, starts: int = 60) -> float:
    rng, costs = np.random.default_rng(1), []
    for _ in range(starts):
        centres = points[rng.choice(len(points), k, replace=False)]
        for _ in range(50):
            near = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[near == j].mean(axis=0) if (near == j).any() else centres[j] for j in range(k)])
        costs.append(((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1).sum())
    return min(costs)


def test_segments(spark):
    rng = np.random.default_rng(2)
    values = np.repeat(np.column_stack([rng.normal(size=60) * 1000, rng.exponential(size=60), np.full(60, 7.0)]), 2, axis=0)
    df = spark.createDataFrame([(k, *map(float, v)) for k, v in enumerate(values)], "id long, a double, b double, same double")
    found = {r.id: r.cluster_id for r in kmeans_segments(df, ["a", "b", "same"], "b").collect()}
    segment = np.array([found[k] for k in range(120)])
    points = (values[:, :2] - values[:, :2].mean(axis=0)) / values[:, :2].std(axis=0)
    means = np.array([points[segment == j].mean(axis=0) for j in range(5)])
    distances = ((points[:, None] - means) ** 2).sum(axis=2)
    own = distances[np.arange(120), segment]
    assert (own <= distances.min(axis=1) + 1e-9).all() and own.sum() <= 1.1 * best_cost(points, 5)
    assert (segment[::2] == segment[1::2]).all()
    assert (np.diff([values[segment == j, 1].mean() for j in range(5)]) > 0).all()


def test_segments_of_few_rows(spark):
    df = spark.createDataFrame([(1.0, None), (1.0, None), (5.0, None)], "a double, none double")
    assert sorted((r.a, r.cluster_id) for r in kmeans_segments(df, ["a", "none"], "a").collect()) == [(1.0, 0), (1.0, 0), (5.0, 1)]
    assert kmeans_segments(df.limit(0), ["a"], "a").count() == 0


@pytest.mark.parametrize("line_breaks", [True, False])
def test_tasks_share_a_large_csv(spark, tmp_path, line_breaks):
    path = os.path.join(tmp_path, "orders.csv")
    with open(path, "w") as file:
        file.write("id,name\n" + "".join(f'{k},"n{k}"\n' for k in range(5000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        df = read_headed_csv(spark, path, spark.createDataFrame([], "id int, name string").schema, line_breaks)
        assert (df.rdd.getNumPartitions() == 1) == line_breaks
        assert (df.count(), df.where("name = concat('n', id)").count()) == (5000, 5000)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
