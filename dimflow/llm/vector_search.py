"""Exact search for the vectors with the largest inner products.

Queries and stored vectors meet in cells: a block of queries and a part of the
vectors. Within a cell the vectors are sorted by length and cut into buckets of
similar length. A query needs a cosine of at least (its k-th best score so far)
/ (its length x the bucket's greatest length) there:

* above 1, the whole bucket is skipped;
* if it is high, vectors whose value in the query's largest coordinate rules out
  that cosine are skipped (coordinate pruning);
* otherwise vectors too short for it are skipped (length pruning).

What is left is multiplied out, so results are exact. Cells return their best k
and a window merges them. Ties go to the smaller id.

Components are scaled and rounded down to integers first. Vectors that are null,
or hold a null or non-finite component, take no part; shorter vectors count as
padded with zeros. Rows with the query's own id are never its results, and equal
rows of a query are one query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window as W, functions as F

from dimflow.llm.textblocks import stored
from dimflow.sources.tables import table

QUERY_ROWS = 4096
PART_ROWS = 16_384
BUCKET_ROWS = 1024
SIMILAR_LENGTH = 0.9
COORDINATE_COSINE = 0.8


def scaled_vectors(vectors: DataFrame, scale: float, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id`` and ``packed`` (64-bit floats holding whole numbers) of the vectors that take part."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            whole = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
            packed = [whole[a:b].tobytes() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["id", "packed"])

    rows = vectors.where(F.col(vec_id).isNotNull() & F.col(vector).isNotNull() & usable)
    return rows.select(F.col(vec_id).cast("long"), vector).mapInArrow(run, "id bigint, packed binary")


def unpack(column: pa.ChunkedArray, width: int) -> np.ndarray:
    out = np.zeros((len(column), width))
    for row, raw in zip(out, column.to_pylist()):
        row[:len(raw) // 8] = np.frombuffer(raw)
    return out


def buckets(lengths: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of descending ``lengths`` that differ by a tenth at most; the first are short,
    so that a k-th best score is known early."""
    first, rows = 0, 64
    while first < len(lengths):
        similar = int(np.searchsorted(-lengths, -SIMILAR_LENGTH * lengths[first], "right"))
        last = max(first + 1, min(first + rows, similar))
        yield first, last
        first, rows = last, min(2 * rows, BUCKET_ROWS)


def best_products(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query numbers, ids and scores of the ``k`` best vectors of every query."""
    if len(queries) and len(vectors) and np.abs(queries).max() * np.abs(vectors).max() * queries.shape[1] >= 2 ** 53:
        queries, vectors = queries.astype(np.int64), vectors.astype(np.int64)
    long_q, lengths = (np.sqrt((x.astype(np.float64) ** 2).sum(axis=1)) for x in (queries, vectors))
    order = np.argsort(-lengths, kind="stable")
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    focus = np.abs(queries).argmax(axis=1) if queries.shape[1] else np.zeros(len(queries), int)
    unit = np.maximum(long_q, 1e-300)
    along = queries[np.arange(len(queries)), focus] / unit if queries.shape[1] else np.zeros(len(queries))

    need = np.full(len(queries), -np.inf)
    best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, queries.dtype))
    for first, last in buckets(lengths):
        longest = lengths[first] * (1 + 1e-9)
        open_ = np.flatnonzero(need <= long_q * longest + 1e-6)
        cosine = need[open_] / np.maximum(unit[open_] * longest, 1e-300)
        by_coordinate = (cosine > COORDINATE_COSINE) & (long_q[open_] > 0)
        found = []
        short = open_[~by_coordinate]
        if len(short):
            least = np.where(long_q[short] > 0, (need[short] - 1e-6) / unit[short], -np.inf).min()
            stop = first + int(np.searchsorted(-lengths[first:last], -least, "right"))
            scores = queries[short] @ vectors[first:stop].T
            q, v = np.nonzero(scores >= need[short][:, None])
            found.append((short[q], first + v, scores[q, v]))
        for i, c in zip(open_[by_coordinate].tolist(), np.minimum(cosine[by_coordinate], 1.0).tolist()):
            reach = np.sqrt(max(0.0, 1 - along[i] ** 2) * (1 - c * c)) + 1e-9
            share = vectors[first:last, focus[i]] / np.maximum(lengths[first:last], 1e-300)
            v = first + np.flatnonzero(np.abs(share - along[i] * c) <= reach if along[i] * along[i] <= c * c
                                       else share * np.sign(along[i]) >= abs(along[i]) * c - reach)
            scores = vectors[v] @ queries[i]
            enough = scores >= need[i]
            found.append((np.full(int(enough.sum()), i), v[enough], scores[enough]))
        if not found:
            continue
        q, v, score = (np.concatenate(x) for x in zip(*found))
        other = ids[v] != query_ids[q]
        q, v, score = (np.concatenate([old, new[other]]) for old, new in zip(best, (q, ids[v], score)))
        order = np.lexsort((v, -score, q))
        q, v, score = q[order], v[order], score[order]
        starts = np.searchsorted(q, q, "left")
        rank = np.arange(len(q)) - starts
        keep = rank < k
        need[q[rank == k - 1]] = score[rank == k - 1]
        best = (q[keep], v[keep], score[keep])
    return best


def largest_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0, vec_id: str = "vec_id",
                     vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best of all ``vectors`` for each row where ``is_query`` holds."""
    candidates = stored(scaled_vectors(vectors, scale, vec_id, vector), "search-vectors")
    queries = stored(scaled_vectors(vectors.where(is_query), scale, vec_id, vector).distinct(), "search-queries")
    blocks = -(-queries.count() // QUERY_ROWS) or 1
    parts = -(-candidates.count() // PART_ROWS) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = queries.withColumn("block", place(blocks)).withColumn("part", every(parts))
    right = candidates.withColumn("part", place(parts)).withColumn("block", every(blocks))

    def cell(asked: pa.Table, stored_: pa.Table) -> pa.Table:
        width = max((len(raw) // 8 for t in (asked, stored_) for raw in t["packed"].to_pylist()), default=0)
        query_ids = asked["id"].to_numpy()
        q, v, score = best_products(query_ids, unpack(asked["packed"], width), stored_["id"].to_numpy(),
                                    unpack(stored_["packed"], width), k)
        return pa.table({"query_id": pa.array(query_ids[q], pa.int64()), "vec_id": pa.array(v, pa.int64()),
                         "score": pa.array(score.astype(np.int64), pa.int64())})

    found = (left.groupBy("block", "part").cogroup(right.groupBy("block", "part"))
             .applyInArrow(cell, "query_id bigint, vec_id bigint, score bigint"))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest integer inner products for every vector whose id is divisible by 20."""
    return largest_products(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
