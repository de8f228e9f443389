"""Exact inner-product search of a query set against all rows, tile by tile."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storylens.llm.storage import stored

#: Vectors in a tile; a pair of tiles makes a product of this size squared.
TILE = 4_096
#: Tasks that share the work of one query tile, and partial lists that one merge takes in.
SPREAD, FAN_IN = 32, 64


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))), F.lit(False))


def quantised(vector: Column, steps: int) -> Column:
    """Each component as floor(steps * component)."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps))


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Array rows of one width as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def _tiles(vectors: DataFrame, width: int) -> DataFrame:
    """``vectors(id, vector)`` packed: one row for up to ``TILE`` of them."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, TILE):
                part = batch.slice(at, TILE)
                ids = part.column("id").to_numpy().astype(np.int64)
                order = np.argsort(ids, kind="stable")
                rows = matrix(part.column("vector"), width)[order]
                yield pa.RecordBatch.from_pydict({"tile": [number], "ids": [ids[order].tobytes()], "rows": [rows.tobytes()]})
                number += 1

    return vectors.mapInArrow(pack, "tile bigint, ids binary, rows binary")


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Integer inner products; floating-point products are used where they are exact."""
    bound = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * queries.shape[1]
    if bound < 2**53:
        return (queries @ rows.T).astype(np.int64)
    return queries.astype(np.int64) @ rows.astype(np.int64).T


def _best(scores: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's k highest scores, the leftmost of equal ones; ``own`` are left out."""
    n, width = scores.shape
    places = np.arange(width)
    if np.abs(scores).max(initial=0) < 2**62 // (width + 1):
        keys = scores * width + places[::-1]
        keys[own] = -(2**62)
        top = np.argpartition(-keys, min(k, width) - 1, axis=1)[:, :k] if width else np.zeros((n, 0), int)
    else:
        top = np.stack([np.lexsort((places, -s.astype(object), o))[:k] for s, o in zip(scores, own)])
    rows = np.repeat(np.arange(n), top.shape[1])
    keep = ~own[rows, top.ravel()]
    return rows[keep], top.ravel()[keep]


def merged(partial: DataFrame, k: int, *keys: str) -> DataFrame:
    """The k best rows of each group of partial lists, with their ``rank`` from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def exact_top(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's k largest inner products.

    ``vectors`` has ``id`` (bigint, not null) and ``vector`` (integers, no
    nulls); components missing from a shorter vector count as 0.  Candidates are
    all rows with another id; equal scores go to the smaller id.  Scores must fit
    a bigint.

    Rows and queries are packed into tiles.  Each pair of tiles gives one matrix
    product, of which only each query's k best leave the task; their lists are
    merged in a tree.
    """
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("vector")))
    full = vectors.select("id", is_query.alias("is_query"), padded.alias("vector"))
    rows = stored(_tiles(full.select("id", "vector"), width), "rows")
    queries = stored(_tiles(full.where("is_query").select("id", "vector").repartition(1 + full.where("is_query").count() // TILE), width), "queries")
    names = [r.tile for r in queries.select("tile").collect()]  # one number for thousands of queries

    salted = rows.withColumn("salt", F.pmod(F.xxhash64("tile"), F.lit(SPREAD)))
    left = salted.withColumn("query_tile", F.explode(F.array(*map(F.lit, names)).cast("array<bigint>")))
    right = queries.select(F.col("tile").alias("query_tile"), F.col("ids").alias("query_ids"), F.col("rows").alias("query_rows"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SPREAD - 1).cast("bigint"))).alias("salt"))
    pairs = left.join(right, ["query_tile", "salt"]).select("tile", "ids", "rows", "query_ids", "query_rows")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                tile, ids, own, query_ids, query = (batch.column(c)[i].as_py() for c in range(5))
                ids, query_ids = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64)
                own, query = np.frombuffer(own).reshape(len(ids), width), np.frombuffer(query).reshape(len(query_ids), width)
                for at in range(0, len(query_ids), 1024):
                    names = query_ids[at : at + 1024]
                    scores = _products(query[at : at + 1024], own)
                    r, c = _best(scores, names[:, None] == ids[None, :], k)
                    yield pa.RecordBatch.from_pydict({"query_id": names[r], "vec_id": ids[c], "score": scores[r, c], "tile": np.full(len(r), tile)})

    partial = pairs.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint, tile bigint")
    tiles = rows.count()
    while tiles > FAN_IN:
        tiles = -(-tiles // FAN_IN)
        partial = merged(partial.withColumn("tile", F.pmod(F.xxhash64("tile"), F.lit(tiles))), k, "query_id", "tile").drop("rank")
    return merged(partial, k, "query_id").select("query_id", "rank", "vec_id", "score")
