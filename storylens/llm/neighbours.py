"""Approximate nearest neighbours over balanced posting lists.

A bounded sample is halved again and again into leaves of equal size; their means
are the centroids of the posting lists.  Every vector goes to its nearest list, and
to further ones that are almost as near, so that vectors at a border are found from
both sides.  A query finds its nearest centroids by walking their neighbour graph,
and reads the lists whose distance is within a ratio of the nearest one's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storylens.llm.exact_search import matrix, merged, usable
from storylens.llm.storage import stored

#: Vectors and queries of one list that meet in one matrix product.
BLOCK_VECTORS, BLOCK_QUERIES = 4_096, 1_024


@dataclass(frozen=True)
class Settings:
    """What trades recall against work."""

    sample_rows: int = 50_000
    list_rows: int = 512
    replicas: int = 4
    replica_ratio: float = 1.1
    probes: int = 32
    probe_ratio: float = 1.25


def balanced_centroids(sample: np.ndarray, lists: int, seed: int = 3) -> np.ndarray:
    """Means of ``lists`` leaves of nearly equal size."""
    rng = np.random.default_rng(seed)

    def split(rows: np.ndarray, parts: int) -> list[np.ndarray]:
        if parts == 1 or len(rows) < 2:
            return [rows.mean(0)]
        a, b = rows[rng.choice(len(rows), 2, replace=False)]
        cut = len(rows) * (parts // 2) // parts
        for _ in range(6):
            side = rows @ (b - a)
            order = np.argpartition(side, cut)
            a, b = rows[order[:cut]].mean(0), rows[order[cut:]].mean(0)
        return [*split(rows[order[:cut]], parts // 2), *split(rows[order[cut:]], parts - parts // 2)]

    return np.stack(split(sample, max(1, min(lists, len(sample)))))


class CentroidGraph:
    """Centroids with links to their nearest ones, searched by walking."""

    def __init__(self, centroids: np.ndarray, degree: int = 16):
        self.centroids = centroids.astype(np.float32)
        self.squares = (self.centroids**2).sum(1)
        n = len(centroids)
        degree = min(degree, n)
        self.links = np.empty((n, degree), np.int64)
        for at in range(0, n, 1024):
            near = self.squares - 2 * self.centroids[at : at + 1024] @ self.centroids.T
            self.links[at : at + 1024] = np.argpartition(near, degree - 1, axis=1)[:, :degree]
        self.doors = np.unique(np.linspace(0, n - 1, min(n, 64)).astype(np.int64))

    def _distances(self, x: np.ndarray, lists: np.ndarray) -> np.ndarray:
        return self.squares[lists] - 2 * np.einsum("bd,bld->bl", x, self.centroids[lists])

    def nearest(self, x: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The lists found nearest to each row, with their distances, in order.

        The walk keeps the best ``width`` lists seen and moves to their links as
        long as any distance gets less.  Distances only ever fall, so it ends, also
        where many lists are equally near.
        """
        x = x.astype(np.float32)
        width = min(width, len(self.centroids))
        beam = np.broadcast_to(self.doors, (len(x), len(self.doors)))
        reached = np.full((len(x), width), np.inf, np.float32)
        while True:
            seen = np.sort(np.concatenate([beam, self.links[beam].reshape(len(x), -1)], axis=1), axis=1)
            near = self._distances(x, seen)
            near[:, 1:][seen[:, 1:] == seen[:, :-1]] = np.inf
            best = np.argpartition(near, width - 1, axis=1)[:, :width]
            beam = np.take_along_axis(seen, best, 1)
            closest = np.sort(np.take_along_axis(near, best, 1), axis=1)
            if not (closest < reached).any():
                break
            reached = np.minimum(closest, reached)
        near = self._distances(x, beam)
        order = np.argsort(near, axis=1)
        near = np.take_along_axis(near, order, 1) + (x**2).sum(1, keepdims=True)
        return np.take_along_axis(beam, order, 1), np.sqrt(np.maximum(near, 0))


def _top_pairs(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Each query's k best rows; scores add up component by component, alike for equal vectors."""
    rough = queries @ rows.T
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    least = np.partition(rough, -k, axis=1)[:, -k] if rough.shape[1] > k else np.full(len(rough), -np.inf)
    slack = 1e-12 * (1 + np.abs(queries).sum(1) * np.abs(rows).max(initial=0))
    q, r = np.nonzero((rough >= (least - slack)[:, None]) & (rough > -np.inf))
    score = np.zeros(len(q))
    for d in range(queries.shape[1]):
        score += queries[q, d] * rows[r, d]
    order = np.lexsort((ids[r], -score, q))
    q, r, score = q[order], r[order], score[order]
    first = np.searchsorted(q, np.arange(len(queries)))
    keep = np.arange(len(q)) - first[q] < k
    return query_ids[q[keep]], ids[r[keep]], score[keep]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int, settings: Settings = Settings()) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k largest inner products found.

    ``vectors`` has ``id`` (bigint) and ``vector``.  Null or zero vectors, and
    those with null or non-finite components, take no part; components missing
    from a shorter vector count as 0.  Scores are exact, in double precision;
    equal ones go to the smaller id.

    Large lists are cut into blocks, and so are the queries that read them, so no
    task gets a whole list however common a vector is.
    """
    clean = vectors.where(F.col("id").isNotNull() & usable(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    clean = clean.select("id", is_query.alias("is_query"), F.col("vector").cast("array<double>").alias("vector"))
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    total, width, longest = clean.agg(F.count("*"), F.max(F.size("vector")), F.max(norm)).first()
    width = width or 1
    full = clean.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))))
    sample = matrix(full.orderBy(F.xxhash64("id"), "id").limit(settings.sample_rows).select("vector").toArrow().column(0), width) if total else np.ones((1, width))

    def lifted(rows: np.ndarray) -> np.ndarray:
        """One more component makes all rows equally long, so the nearest has the largest product."""
        return np.hstack([rows, np.sqrt(np.maximum((longest or 1.0) - (rows**2).sum(1, keepdims=True), 0))])

    lists = min(max(1, total // settings.list_rows), max(1, len(sample) // 8))
    graph = full.sparkSession.sparkContext.broadcast(CentroidGraph(balanced_centroids(lifted(sample), lists)))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows with the lists that hold them, and queries with the lists they read."""
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = matrix(part.column("vector"), width)
                asks = np.flatnonzero(part.column("is_query").to_numpy(zero_copy_only=False).astype(bool))
                length = np.linalg.norm(rows[asks], axis=1, keepdims=True)
                queries = np.hstack([rows[asks] * np.sqrt(longest) / length, np.zeros((len(asks), 1))])
                for asked, points, places, most, ratio in (
                    (False, lifted(rows), np.arange(len(rows)), settings.replicas, settings.replica_ratio),
                    (True, queries, asks, settings.probes, settings.probe_ratio),
                ):
                    if len(points):
                        found, distance = graph.value.nearest(points, max(most, 16))
                        row, place = np.nonzero(distance[:, :most] <= ratio * distance[:, :1] + 1e-6)
                        yield pa.RecordBatch.from_arrays(
                            [part.column("id").take(pa.array(places[row])), part.column("vector").take(pa.array(places[row])), pa.array(found[row, place]), pa.array(np.full(len(row), asked))],
                            ["id", "vector", "list", "asks"],
                        )

    postings = stored(full.mapInArrow(listed, "id bigint, vector array<double>, list bigint, asks boolean"), "postings")
    held = F.ceil(F.count_if(~F.col("asks")) / BLOCK_VECTORS).alias("blocks")
    asked = F.ceil(F.count_if("asks") / BLOCK_QUERIES).alias("ask_blocks")
    sizes = F.broadcast(postings.groupBy("list").agg(held, asked).where("blocks > 0 and ask_blocks > 0"))  # at most one row a centroid
    dealt = postings.join(sizes, "list")
    own, other = F.pmod(F.xxhash64("id"), F.when(F.col("asks"), F.col("ask_blocks")).otherwise(F.col("blocks"))), F.when(F.col("asks"), F.col("blocks")).otherwise(F.col("ask_blocks"))
    dealt = dealt.select("id", "vector", "list", "asks", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("bigint"), other - 1)).alias("other"))
    same = [F.col(c).alias(c) for c in ("id", "vector", "list")]  # new columns, for a join of one table with itself
    rows = dealt.where("not asks").select(*same, F.col("own").alias("block"), F.col("other").alias("ask_block"))
    asks = dealt.where("asks").select(*same, F.col("other").alias("block"), F.col("own").alias("ask_block"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        if left.num_rows and right.num_rows:
            found = _top_pairs(left.column("id").to_numpy(), matrix(left.column("vector"), width), right.column("id").to_numpy(), matrix(right.column("vector"), width), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    keys = ["list", "block", "ask_block"]
    partial = asks.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    return merged(partial.dropDuplicates(["query_id", "vec_id"]), k, "query_id").select("query_id", "rank", "vec_id", "score")
