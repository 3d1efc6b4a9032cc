"""Exact search for the vectors with the largest inner products, by KD-trees over shards.

A tree halves its shard at the median of the widest component and keeps a tight box around each
node's vectors. A query visits nodes in order of the best product that their box allows, and stops
when no box can reach its k-th best product so far. Each query first searches one shard. The k-th
product found there is its bar in all others.

A shard is one partition: its vectors come first and are planted once, then its queries stream past.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courierflow.operators.lineage import cut_lineage

LEAF = 256
#: Most vectors of a shard on average, and fewest that make another shard worth its queries.
SHARD, SMALL_SHARD = 100_000, 4_000
LEAST, MOST = -2**63, 2**63 - 1


def whole(values: np.ndarray) -> np.ndarray:
    """The same numbers as Python integers, whose products never overflow."""
    return values if values.dtype == object else values.astype(np.int64).astype(object)


def products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products; those beyond 64 bits become the nearest number that fits."""
    found = vectors @ query
    return np.clip(found, LEAST, MOST) if found.dtype == object else found


class Tree:
    """A KD-tree over the rows of ``vectors``."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.order = np.arange(len(ids))
        self.parts, self.children, low, high = [], [], [], []
        waiting = [(0, len(ids), None)]
        while waiting:
            a, b, above = waiting.pop()
            node, inside = len(self.parts), vectors[self.order[a:b]]
            self.parts.append((a, b))
            self.children.append([])
            if above is not None:
                self.children[above].append(node)
            low.append(inside.min(axis=0))
            high.append(inside.max(axis=0))
            if b - a > LEAF:
                component = inside[:, np.argmax(high[-1] - low[-1])].astype(np.float64)
                middle = (b - a) // 2
                self.order[a:b] = self.order[a:b][np.argpartition(component, middle)]
                waiting += [(a, a + middle, node), (a + middle, b, node)]
        self.vectors, self.ids = vectors[self.order], ids[self.order]
        self.low, self.high = np.array(low), np.array(high)

    def best(self, queries: np.ndarray, own: np.ndarray, bars: list, k: int) -> list[list[tuple[int, int]]]:
        """For each query its ``k`` best (product, id) by falling product and rising id, none below its bar."""
        if object in (queries.dtype, self.vectors.dtype):
            queries, self.vectors, self.low, self.high = map(whole, (queries, self.vectors, self.low, self.high))
        limits = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        if limits.dtype == object:
            limits = np.clip(limits, LEAST, MOST)
        out = []
        for query, id_, bar, limit in zip(queries, own, bars, limits):
            found: list[tuple[int, int]] = []
            nodes = [(-limit[0], 0)]
            while nodes:
                best, node = heappop(nodes)
                if bar is not None and -best < bar:
                    break
                if self.children[node]:
                    for child in self.children[node]:
                        heappush(nodes, (-limit[child], child))
                    continue
                a, b = self.parts[node]
                scores, ids = products(self.vectors[a:b], query), self.ids[a:b]
                good = ids != id_
                if bar is not None:
                    good &= scores >= bar
                found += zip(scores[good].tolist(), ids[good].tolist())
                found = sorted(found, key=lambda x: (-x[0], x[1]))[:k]
                if len(found) == k:
                    bar = found[-1][0] if bar is None else max(bar, found[-1][0])
            out.append(found)
        return out


def by_length(rows: pa.Table) -> Iterator[tuple[int, pa.Table, np.ndarray]]:
    """The rows of each vector length with their matrix: doubles, or Python integers where doubles couldn't hold every product exactly."""
    lengths = rows["vector"].combine_chunks().value_lengths().to_numpy()
    for length in np.unique(lengths[lengths > 0]).tolist():
        part = rows.filter(pa.array(lengths == length))
        values = part["vector"].combine_chunks().flatten().to_numpy().reshape(len(part), length)
        exact = float(np.abs(values.astype(np.float64)).max()) ** 2 * length < 2**52
        yield length, part, values.astype(np.float64) if exact else whole(values)


def distinct(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Indexes of one row for each id: of several vectors, the largest in the order of their components."""
    chosen: dict[int, int] = {}
    if len(np.unique(ids)) == len(ids):
        return np.arange(len(ids))
    for k, id_ in enumerate(ids.tolist()):
        if id_ not in chosen or vectors[k].tolist() > vectors[chosen[id_]].tolist():
            chosen[id_] = k
    return np.array(list(chosen.values()))


def search(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Searches one shard, whose vectors come before its queries."""

    def plant(parts: list[pa.RecordBatch]) -> dict[int, Tree]:
        trees = {}
        for length, rows, vectors in by_length(pa.Table.from_batches(parts)):
            ids = rows["id"].to_numpy()
            one = distinct(ids, vectors)
            trees[length] = Tree(vectors[one], ids[one])
        return trees

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        trees: dict[int, Tree] | None = None
        for batch in batches:
            asks = batch["asks"].to_numpy(zero_copy_only=False)
            if not asks.all():
                waiting.append(batch.filter(pa.array(~asks)))
            if not asks.any() or not (waiting or trees):
                continue
            if trees is None:
                trees, waiting = plant(waiting), []
            out: list[tuple[int, int, int]] = []
            for length, rows, queries in by_length(pa.Table.from_batches([batch.filter(pa.array(asks))])):
                if length in trees:
                    own = rows["id"].to_numpy()
                    for query, found in zip(own.tolist(), trees[length].best(queries, own, rows["bar"].to_pylist(), k)):
                        out += ((query, id_, int(score)) for score, id_ in found)
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], pa.int64()) for i in range(3)], names=["query_id", "vec_id", "score"])

    return run


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner products for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``vector``, an array of longs; ``queries`` are some of its rows. A
    query never finds its own ``vec_id``. Ties go to the smaller one. Rows without an id, null or empty
    vectors and those with null components take no part; vectors only meet those of their length.
    Repeated rows count once, and of different vectors with one ``vec_id`` the largest in array order counts.
    Fewer than ``k`` others: all of them. Products beyond 64 bits count as the nearest number that fits.
    """
    usable = F.col("vec_id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull())
    vectors, queries = (x.where(usable).select(F.col("vec_id").alias("id"), "vector") for x in (vectors, queries))
    queries = queries.groupBy("id").agg(F.max("vector").alias("vector"))
    n = vectors.count()
    shards = max(1, -(-n // SHARD), min(vectors.sparkSession.sparkContext.defaultParallelism, n // SMALL_SHARD))
    home = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    stored = vectors.select(home.alias("shard"), F.lit(False).alias("asks"), "id", "vector", F.lit(None).cast("long").alias("bar"))

    def found(shard: Column, asking: DataFrame) -> DataFrame:
        rows = stored.union(asking.select(shard.alias("shard"), F.lit(True), "id", "vector", "bar"))
        return (rows.repartitionById(shards, F.col("shard")).sortWithinPartitions("asks")
                .mapInArrow(search(k), "query_id long, vec_id long, score long"))

    best = found(home, queries.withColumn("bar", F.lit(None).cast("long")))
    if shards > 1:
        best = cut_lineage(best)
        bars = best.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") == k, F.min("score")).alias("bar"))
        others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda shard: shard != home)
        best = best.union(found(F.explode(others), queries.join(bars, "id", "left")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled(vectors: DataFrame, column: str, factor: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``, the components times ``factor`` rounded down; null if one is null or not finite.

    Components beyond 64 bits become the nearest number that fits.
    """
    x = F.transform(column, lambda x: x.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.select("vec_id", F.when(finite, F.transform(x, lambda v: F.floor(v * factor))).alias("vector"))
