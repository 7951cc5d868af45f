"""Exact search for the largest inner products, with one KD-tree per shard.

A tree splits its vectors at the median of the widest component and keeps a tight box around
each part. No vector of a box can score more than the box's own bound, so a search visits the
boxes by falling bound and ends once the bound is below the kth score found so far. Each query
first searches its own shard; the kth score found there goes with it to all others.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickettide.llm.tables import stored
from tickettide.session import ship_package

SHARD_VECTORS = 16_384
LEAF_VECTORS = 256
#: Queries that search one shard in one task.
QUERY_BLOCK = 4096


class Tree:
    """Node i has the children 2i + 1 and 2i + 2; the nodes of the last level hold the vectors."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray):
        levels = max(0, int(np.ceil(np.log2(max(1, len(ids)) / LEAF_VECTORS))))
        parts, self.low, self.high = [np.arange(len(ids))], [], []
        for level in range(levels + 1):
            below = []
            for part in parts:
                box = vectors[part]
                self.low.append(box.min(axis=0))
                self.high.append(box.max(axis=0))
                if level < levels:
                    widest = np.argmax(self.high[-1] - self.low[-1])
                    half = len(part) // 2
                    order = np.argpartition(box[:, widest], half)
                    below += [part[order[:half]], part[order[half:]]]
            parts = below or parts
        self.low, self.high = np.array(self.low), np.array(self.high)
        self.first_leaf = (1 << levels) - 1
        self.leaves = [(rows[part], ids[part], vectors[part]) for part in parts]

    def search(self, rows: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int) -> Iterator[tuple]:
        """For each query row its best ``k`` other rows as (ids, scores), none below its floor; ties to smaller ids."""
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        for own, query, floor, bound in zip(rows, queries, floors, bounds, strict=True):
            best, scores = np.zeros(0, np.int64), np.zeros(0)
            heap = [(-bound[0], 0)]
            while heap and -heap[0][0] >= floor:
                node = heapq.heappop(heap)[1]
                if node < self.first_leaf:
                    for child in (2 * node + 1, 2 * node + 2):
                        heapq.heappush(heap, (-bound[child], child))
                    continue
                row, near, vectors = self.leaves[node - self.first_leaf]
                found = vectors @ query
                good = np.flatnonzero((found >= floor) & (row != own))
                if len(good):
                    best, scores = np.concatenate([best, near[good]]), np.concatenate([scores, found[good]])
                    order = np.lexsort((best, -scores))[:k]
                    best, scores = best[order], scores[order]
                    floor = max(floor, scores[-1]) if len(best) == k else floor
            yield best, scores


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``: every component times ``scale``, rounded down.

    Vectors that are null or empty or hold a null or a non-finite component are left out, as are
    rows without id.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return (vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector")))


def top_products(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` largest inner products of each query row with all other rows of its length.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers); queries are the rows whose id is
    divisible by ``every``. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``;
    equal scores rank by id. Scores are exact up to 2^53. Copies of a row and rows that share an id
    are rows of their own: each query row gets its own results, and others may be among them.
    """
    ship_package(vectors.sparkSession)
    sized = stored(vectors.withColumns({"size": F.size("vector"), "row": F.monotonically_increasing_id()}), "vectors")
    count = sized.count()
    shards = max(1, -(-count // SHARD_VECTORS))
    sharded = sized.withColumn("shard", F.pmod(F.xxhash64("row", F.lit(1)), F.lit(shards)).cast("int"))
    none = F.lit(None).cast("double")
    queries = sharded.where(F.col("vec_id") % every == 0)
    at_home = sharded.select("size", "shard", F.lit(0).alias("block"), "row", "vec_id", "vector", none.alias("floor")).union(
        queries.select("size", "shard", F.lit(0), "row", "vec_id", "vector", F.lit(float("-inf"))))
    home = stored(_search(at_home, k), "home-neighbours")
    found = home
    if shards > 1:
        blocks = max(1, -(-count // every // QUERY_BLOCK))
        kth = home.groupBy("row").agg(
            F.when(F.count("*") >= k, F.min("score")).otherwise(float("-inf")).cast("double").alias("floor"))
        block = F.pmod(F.xxhash64("row", F.lit(2)), F.lit(blocks)).cast("int")
        others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != F.col("shard"))
        going = (queries.join(kth, "row", "left")
                 .select("size", F.explode(others).alias("shard"), block.alias("block"), "row", "vec_id", "vector",
                         F.coalesce("floor", F.lit(float("-inf"))).alias("floor")))
        waiting = sharded.select("size", "shard", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                                 "row", "vec_id", "vector", none.alias("floor"))
        found = home.union(_search(waiting.union(going), k))
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _search(vectors: DataFrame, k: int) -> DataFrame:
    """Per group of size, shard and block: search the rows without floor for those with one."""
    def task(table: pa.Table) -> pa.Table:
        size = table.column("size")[0].as_py()
        ids, rows = (table.column(c).to_numpy() for c in ("vec_id", "row"))
        vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, size)
        floors = table.column("floor").to_numpy()
        asks = ~np.isnan(floors)
        out: list[tuple] = []
        if not asks.all() and asks.any():
            tree = Tree(rows[~asks], ids[~asks], vectors[~asks])
            out = list(tree.search(rows[asks], vectors[asks], floors[asks], k))
        counts = [len(x[0]) for x in out]
        best, scores = (np.concatenate([x[i] for x in out]) if out else np.zeros(0) for i in (0, 1))
        return pa.table({"row": np.repeat(rows[asks][:len(out)], counts), "query_id": np.repeat(ids[asks][:len(out)], counts),
                         "vec_id": best.astype(np.int64), "score": scores.astype(np.int64)})

    return vectors.groupBy("size", "shard", "block").applyInArrow(
        task, "row bigint, query_id bigint, vec_id bigint, score bigint")
