"""Exact top-k search by multi-resolution segment statistics.

A vector is cut into segments, each described by its mean and deviation. From
these follows a lower bound of the distance between two vectors, and with it an
upper bound of their inner product. Few long segments give a cheap, coarse
bound, many short ones a close one. A pair goes on to the next resolution only
while its bound reaches the query's k-th best score so far; what is left is
computed exactly. No pair that could be among the best is ever dropped.

Queries go out in blocks of at most ``BLOCK_BYTES``, which bounds what the driver
holds and broadcasts; every task compares its rows with the block and returns k
rows per query. The first k-th best score of each query comes from a comparison
with a few rows, made in tasks too. However many queries a block has, a task
looks at ``CELLS`` pairs at a time.

Vectors are scaled to whole numbers, ``floor(256 * x)``, so scores are exact.
Vectors that are null, lack an id, or hold null or non-finite components, take no part;
shorter vectors count as padded with zeros. Rows that repeat an id are all
candidates, but none for a query of its own id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kalam.llm.tables import read, saved

BEST = 5
SCALE = 256
EVERY = 50
BLOCK_BYTES = 16 << 20
CELLS = 4 << 20
FIRST_ROWS = 1024
SEGMENTS = (1, 4, 16)
FOUND = "query_id long, vec_id long, score long"


def vectors(ids: pa.Array, column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and whole-number vectors of the rows that take part, padded to ``width``."""
    keep, rows = [], []
    for i, vector in enumerate(column):
        values = None if not vector.is_valid else vector.values
        if values is None or values.null_count:
            continue
        x = values.to_numpy(zero_copy_only=False).astype(np.float64)
        if np.isfinite(x).all():
            rows.append(np.pad(np.floor(SCALE * x), (0, width - len(x))))
            keep.append(i)
    return ids.to_numpy(zero_copy_only=False)[keep], np.array(rows).reshape(len(rows), width)


def resolution(x: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of the segments, scaled so that their inner product bounds that of the vectors."""
    parts = [part for part in np.array_split(x, segments, axis=1) if part.shape[1]]
    return np.concatenate([np.stack([f(part, axis=1) * part.shape[1] ** 0.5 for part in parts], axis=1)
                           for f in (np.mean, np.std)], axis=1)


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties by smaller id."""
    return np.lexsort((ids, -scores))[:k]


def search(queries: tuple[np.ndarray, np.ndarray], rows: tuple[np.ndarray, np.ndarray], floor: np.ndarray,
           k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query numbers, ids and scores of up to k best rows per query.

    ``floor`` is a score that k rows are known to reach; it is raised where these do.
    """
    names, x = rows
    own, q = queries
    bounds = [(resolution(q, n), resolution(x, n)) for n in SEGMENTS if n < q.shape[1]]
    coarse = bounds[0][0] @ bounds[0][1].T if bounds else np.full((len(q), len(x)), np.inf)
    near = (coarse * (1 + 1e-9) + 1e-3 >= floor[:, None]) & (names != own[:, None])
    found = [(np.zeros(0, np.int64),) * 3]
    for i in np.flatnonzero(near.any(axis=1)):
        left = np.flatnonzero(near[i])
        for mine, theirs in bounds[1:]:
            left = left[theirs[left] @ mine[i] * (1 + 1e-9) + 1e-3 >= floor[i]]
        scores = x[left] @ q[i]
        left, scores = left[scores >= floor[i]], scores[scores >= floor[i]]
        best = best_of(scores, names[left], k)
        found.append((np.full(len(best), i), names[left][best], scores[best].astype(np.int64)))
        if len(best) == k:
            floor[i] = scores[best[-1]]
    return tuple(np.concatenate(part) for part in zip(*found))


def with_floor(queries: DataFrame, table: DataFrame, width: int, k: int) -> DataFrame:
    """Add ``floor``, a score that k rows reach for the query; the few rows looked at here spare later work, no row is left out for them."""
    few = table.select("vec_id", "embedding").limit(FIRST_ROWS).toArrow().combine_chunks()
    ids, x = vectors(few["vec_id"].combine_chunks(), few["embedding"].combine_chunks(), width)

    @F.arrow_udf("double")
    def kth_score(names: pa.Array, embeddings: pa.Array) -> pa.Array:
        out = np.full(len(names), -np.inf)
        for low in range(0, len(names) if len(ids) >= k else 0, CELLS // FIRST_ROWS):
            at, q = vectors(pa.array(np.arange(low, len(names))[:CELLS // FIRST_ROWS]), embeddings[low:low + CELLS // FIRST_ROWS], width)
            own = names.to_numpy(zero_copy_only=False)[at]
            out[at] = np.partition(np.where(ids == own[:, None], -np.inf, q @ x.T), -k, axis=1)[:, -k]
        return pa.array(out)
    return queries.withColumn("floor", kth_score("vec_id", "embedding"))


def nearest(table: DataFrame, queries: DataFrame, k: int = BEST, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The k best rows of ``table`` for each row of ``queries``: ``query_id, rank, vec_id, score``.

    Both have ``vec_id`` and ``embedding``.
    """
    spark = table.sparkSession
    table, queries = table.filter("vec_id is not null"), queries.filter("vec_id is not null")
    width = table.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(width, queries.agg(F.max(F.size("embedding"))).first()[0] or 0, 1)
    blocks = queries.count() * width * 8 // block_bytes + 1
    dealt = saved(with_floor(queries.select("vec_id", "embedding"), table, width, k)
                  .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))), "nearest-queries")
    found = None
    for block in range(blocks):
        own = dealt.filter(F.col("block") == block).toArrow().combine_chunks()
        at, x = vectors(pa.array(np.arange(len(own))), own["embedding"].combine_chunks(), width)
        shared = spark.sparkContext.broadcast((own["vec_id"].to_numpy()[at], x, own["floor"].to_numpy()[at]))

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, x, floor = shared.value
            floor = floor.copy()
            step = max(CELLS // max(len(ids), 1), 1)
            for batch in batches:
                for low in range(0, batch.num_rows, step):
                    part = batch.slice(low, step)
                    query, near, scores = search((ids, x), vectors(part["vec_id"], part["embedding"], width), floor, k)
                    yield pa.record_batch({"query_id": pa.array(ids[query], pa.int64()), "vec_id": pa.array(near, pa.int64()), "score": pa.array(scores)})

        part = saved(table.select("vec_id", "embedding").mapInArrow(compare, FOUND), "nearest-found")
        shared.destroy()
        found = part if found is None else found.unionByName(part)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", place).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all stored vectors for every fiftieth one."""
    table = read(spark, data_dir, "embeddings")
    return nearest(table, table.filter(F.col("vec_id") % EVERY == 0))
