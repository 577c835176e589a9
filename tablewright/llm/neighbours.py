"""Approximate nearest neighbours by inner product, through low-dimensional projections.

Vectors get one more component so that the largest inner product is the nearest
point, and are projected to a few dimensions with Gaussian weights.  Squared
projected distances then follow a chi-square law around the real ones.  A
kd-tree yields points by growing projected distance; each is verified exactly,
and the search stops once a closer point further out has become improbable.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = 8            # of the projection; even, so that the chi-square sum is finite
LEAF_ROWS = 256
SHARD_ROWS = 16_384       # vectors indexed together
BLOCK_QUERIES = 1024      # queries that visit a shard together
CONFIDENCE = 0.95         # that a nearer point would have been met


def chi_square_below(value: float, freedom: int = DIMENSIONS) -> float:
    """Probability that a chi-square variable with an even ``freedom`` stays below ``value``."""
    half, term, total = value / 2, 1.0, 1.0
    for i in range(1, freedom // 2):
        term *= half / i
        total += term
    return 1 - math.exp(-half) * total


@dataclass
class Tree:
    """A kd-tree over projected points; node i has children 2i+1 and 2i+2."""

    low: np.ndarray
    high: np.ndarray
    rows: dict[int, np.ndarray]      # of leaves

    @classmethod
    def over(cls, points: np.ndarray) -> Tree:
        depth = max(0, math.ceil(math.log2(max(1, len(points)) / LEAF_ROWS)))
        nodes = 2 ** (depth + 1) - 1
        low, high = np.full((2, nodes, points.shape[1]), np.inf)
        leaves, open_nodes = {}, [(0, np.arange(len(points)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            if not len(rows):
                continue
            low[node], high[node] = points[rows].min(0), points[rows].max(0)
            if 2 * node + 2 >= nodes:
                leaves[node] = rows
                continue
            widest = int(np.argmax(high[node] - low[node]))
            by = rows[np.argpartition(points[rows, widest], len(rows) // 2)]
            open_nodes += [(2 * node + 1, by[:len(by) // 2]), (2 * node + 2, by[len(by) // 2:])]
        return cls(low, high, leaves)

    def by_distance(self, point: np.ndarray):
        """Leaves as (squared distance of their box, rows), nearest first."""
        gaps = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        distance = np.einsum("ij,ij->i", gaps, gaps).tolist()
        heap = [(distance[0], 0)]
        while heap:
            near, node = heapq.heappop(heap)
            if node in self.rows:
                yield near, self.rows[node]
            else:
                for child in (2 * node + 1, 2 * node + 2):
                    if child < len(distance) and distance[child] < math.inf:
                        heapq.heappush(heap, (distance[child], child))


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
           count: int) -> list[tuple[int, int, float]]:
    """Each query's ``count`` nearest vectors other than itself: (query, vector, inner product).

    Equal vectors are indexed once, with the ids that could be among the first.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    _, first, which = np.unique(vectors.view(np.dtype((np.void, vectors.itemsize * vectors.shape[1])))[:, 0],
                                return_index=True, return_inverse=True)
    members = np.split(np.argsort(which, kind="stable"), np.cumsum(np.bincount(which))[:-1])
    members = [ids[m[:count + 1]] for m in members]
    distinct = vectors[first]
    lengths = np.linalg.norm(distinct, axis=1)
    longest = lengths.max()
    spare = np.sqrt(np.maximum(0, 1 - (lengths / longest) ** 2))
    weights = np.random.default_rng(7).standard_normal((vectors.shape[1] + 1, DIMENSIONS))
    tree = Tree.over(np.c_[distinct / longest, spare] @ weights)
    norms = np.linalg.norm(queries, axis=1)
    starts = (queries / norms[:, None]) @ weights[:-1]
    found = []
    for query_id, query, norm, start in zip(query_ids.tolist(), queries, norms.tolist(), starts):
        best: list[tuple[float, int]] = []           # (score, -id), the worst first
        for near, rows in tree.by_distance(start):
            if len(best) == count:
                worst = max(2 - 2 * best[0][0] / (norm * longest), 1e-12)     # squared, as in the tree
                if chi_square_below(near / worst) >= CONFIDENCE:
                    break
            scores = distinct[rows] @ query
            floor = best[0][0] if len(best) == count else -math.inf
            for at in np.flatnonzero(scores >= floor).tolist():
                for vec_id in members[rows[at]].tolist():
                    if vec_id != query_id:
                        entry = (float(scores[at]), -vec_id)
                        if len(best) < count:
                            heapq.heappush(best, entry)
                        elif entry > best[0]:
                            heapq.heapreplace(best, entry)
        found += [(query_id, -negative, score) for score, negative in best]
    return found


def _usable(vector: Column) -> Column:
    """Whether a vector can take part: no null or non-finite component, and not all zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 20, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The ``count`` vectors with the largest inner product for each query.

    Both inputs hold integer ids and vectors of one length; a query never finds
    its own id.  Returns (query_id, rank from 1, id, score), ties to the smaller
    id; all candidates if there are fewer.  Vectors that are null, zero or hold
    a null or non-finite component, and rows without an id, take no part; a
    repeated row counts once.  Every block of queries visits every shard of the
    index, and the shards' answers are merged.
    """
    def clean(rows: DataFrame) -> DataFrame:
        return rows.select(rows[key].cast("long").alias("id"), rows[vector].cast("array<double>").alias("vector")
                           ).where(F.col("id").isNotNull() & _usable(F.col("vector"))).dropDuplicates(["id"])

    base, asked = clean(vectors), clean(queries)
    shards = max(1, math.ceil(base.count() / SHARD_ROWS))
    blocks = max(1, math.ceil(asked.count() / BLOCK_QUERIES))
    spread = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard")
    grouped = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")
    indexed = base.select("id", "vector", spread, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    visiting = asked.select("id", "vector", grouped, F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))

    def matrix(rows: pa.Table) -> np.ndarray:
        flat = rows.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return np.ascontiguousarray(flat.reshape(rows.num_rows, -1))

    def answered(left: pa.Table, right: pa.Table) -> pa.Table:
        found = search(left.column("id").to_numpy(), matrix(left), right.column("id").to_numpy(), matrix(right),
                       count) if left.num_rows and right.num_rows else []
        query_ids, ids, scores = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query_ids, pa.int64()), "id": pa.array(ids, pa.int64()),
                         "score": pa.array(scores, pa.float64())})

    found = (indexed.groupBy("shard", "block").cogroup(visiting.groupBy("shard", "block"))
             .applyInArrow(answered, "query_id long, id long, score double"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (found.withColumn("rank", place).where(F.col("rank") <= count)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
