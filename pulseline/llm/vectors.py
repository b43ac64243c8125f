"""Exact top-k search by inner product, with a ball tree for each shard.

Each task arranges the vectors that it reads in balls. For a query, no vector of
a ball can score more than the ball's centre does plus the query's length times
the radius. Balls are opened by that bound, highest first, until it falls below
the query's k-th best score so far, which a task carries from shard to shard."""

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseline.sources import read_table

LEAF = 128
QUERY_BLOCK = 4096


class BallTree:
    def __init__(self, points: np.ndarray):
        self.points, self.order = points, np.arange(len(points))
        self.centres, self.radii, self.spans, self.children = [], [], [], []
        self.build(0, len(points))

    def build(self, start: int, end: int) -> int:
        rows = self.points[self.order[start:end]]
        node, centre = len(self.radii), rows.mean(0)
        self.centres.append(centre)
        self.radii.append(np.sqrt(((rows - centre) ** 2).sum(1).max()))
        self.spans.append((start, end))
        self.children.append(())
        if end - start > LEAF and self.radii[node] > 0:
            widest = np.argmax(rows.max(0) - rows.min(0)) if rows.shape[1] else 0
            half = (end - start) // 2
            self.order[start:end] = self.order[start:end][np.argpartition(rows[:, widest], half)]
            self.children[node] = (self.build(start, start + half), self.build(start + half, end))
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The most that any vector of each ball can score, a little rounded up."""
        reach = np.sqrt((queries**2).sum(1))[:, None] * np.array(self.radii)
        middle = queries @ np.array(self.centres).T
        return middle + reach + 1e-9 * (abs(middle) + reach) + 1e-6


class Best:
    """The k best vectors of one query; ties go to the smaller id."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores, self.least = k, np.zeros(0, np.int64), np.zeros(0, np.int64), -np.inf

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.least
        ids, scores = np.concatenate([self.ids, ids[good]]), np.concatenate([self.scores, scores[good]])
        first = np.lexsort((ids, -scores))
        again = (ids[first[1:]] == ids[first[:-1]]) & (scores[first[1:]] == scores[first[:-1]])
        first = first[np.concatenate([[True], ~again])[: len(first)]][: self.k]  # a repeated row counts once
        self.ids, self.scores = ids[first], scores[first]
        if len(first) == self.k:
            self.least = self.scores[-1]


def products(points: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Integer inner products. Floating point is exact up to 2**53."""
    if len(query) and abs(points).max() * abs(query).max() * len(query) >= 2**53:
        return points.astype(np.int64) @ query.astype(np.int64)
    return (points @ query).astype(np.int64)


def search(tree: BallTree, ids: np.ndarray, query_id: int, query: np.ndarray, bounds: np.ndarray, best: Best) -> None:
    heap = [(-bounds[0], 0)]
    while heap and -heap[0][0] >= best.least:
        node = heappop(heap)[1]
        for child in tree.children[node]:
            heappush(heap, (-bounds[child], child))
        if not tree.children[node]:
            rows = tree.order[slice(*tree.spans[node])]
            rows = rows[ids[rows] != query_id]
            best.add(ids[rows], products(tree.points[rows], query))


def by_length(batch) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of each length."""
    ids, lengths = batch["vec_id"].to_numpy(), batch["v"].value_lengths().to_numpy()
    return {n: (ids[lengths == n], batch["v"].filter(pa.array(lengths == n)).flatten().to_numpy().reshape(-1, n) if n else np.zeros((sum(lengths == n), 0))) for n in set(lengths.tolist())}


def top_products(vectors: DataFrame, queries, k: int = 10, scale: int = 1024) -> DataFrame:
    """For each row of ``vectors`` that meets the condition ``queries``, the ``k``
    other rows with the highest inner product: ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller ``vec_id``.

    Components count as floor(scale * x). Vectors that are null or hold a null or
    non-finite component, and rows without ``vec_id``, take no part; vectors of
    different lengths don't meet. Products must fit a long. Repeated rows are one.
    Queries go to the tasks in blocks of about ``QUERY_BLOCK``, each with a pass
    over all vectors."""
    whole = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = vectors.where(F.col("vec_id").isNotNull() & whole)
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = usable.select(F.col("vec_id").cast("long").alias("vec_id"), parts.alias("v"))
    asked = rows.where(queries)
    blocks = asked.count() // QUERY_BLOCK + 1
    found = []
    for block in range(blocks):
        table = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).distinct().toArrow().combine_chunks()
        held = by_length({"vec_id": table["vec_id"].combine_chunks(), "v": table["v"].combine_chunks()}) if table.num_rows else {}
        found.append(rows.mapInArrow(searcher(held, k), "query_id long, vec_id long, score long"))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = out.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def searcher(held: dict, k: int):
    def run(batches):
        best = {n: [Best(k) for _ in ids] for n, (ids, _) in held.items()}
        for batch in batches:
            for n, (ids, points) in by_length(batch).items():
                if n in held and len(ids):
                    tree = BallTree(points)
                    bounds = tree.bounds(held[n][1])
                    for i, (query_id, query) in enumerate(zip(*held[n])):
                        search(tree, ids, query_id, query, bounds[i], best[n][i])
        for n, (ids, _) in held.items():
            count = [len(b.ids) for b in best[n]]
            arrays = [np.repeat(ids, count), *(np.concatenate([getattr(b, x) for b in best[n]]) for x in ("ids", "scores"))]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, arrays)), ["query_id", "vec_id", "score"])

    return run


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return top_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
