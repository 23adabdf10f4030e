"""Exact top-k search by inner product with the threshold algorithm.

Vectors and queries are dealt into blocks.  In a block, each dimension has its
vectors in sorted order.  The search goes down all lists at once and scores a
vector in full when it first appears in one.  The values at the current depth
bound the score of every vector not seen yet, and a query stops when that bound
is below its k-th best score.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripdemand.session import materialize
from tripdemand.workers import ship_by_value

ship_by_value(__name__)

BLOCK_VECTORS = 8192
BLOCK_QUERIES = 1024
FIRST_DEPTH = 64


def top_of_block(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best (query row, vector id, score) of each query; ties go to the smaller id.

    ``ids`` are ascending.  Scores are exact as long as they fit 64 bits.
    """
    n, width = vectors.shape
    bound = width * float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0))
    if bound < 1 << 52:  # sums of this size are exact in floating point, which is faster
        vectors, queries = vectors.astype(float), queries.astype(float)
    lists = np.sort(vectors, axis=0)
    rank = np.argsort(np.argsort(vectors, axis=0, kind="stable"), axis=0, kind="stable")
    depth = np.minimum(rank, n - 1 - rank).min(axis=1, initial=n)
    order = np.argsort(depth, kind="stable")
    found, active = [], np.arange(len(queries))
    best_rows = np.zeros((len(queries), 0), np.int64)
    best = np.zeros((len(queries), 0), queries.dtype)
    begin, level = 0, FIRST_DEPTH
    while len(active):
        end = int(np.searchsorted(depth[order], level))
        rows = order[begin:end]
        scores = queries[active] @ vectors[rows].T
        scores = np.hstack([best, scores])
        places = np.hstack([best_rows, np.broadcast_to(rows, (len(active), len(rows)))])
        lowest = np.iinfo(np.int64).min + 1 if scores.dtype == np.int64 else -np.inf
        own = (ids[places] == query_ids[active][:, None]) | (scores == lowest)
        scores[own] = lowest
        if bound * n < 1 << 52:  # one number holds the score and, below it, the order of ids
            joint = np.where(own, lowest, scores * n + (n - 1 - places))
            keep = np.argpartition(-joint, min(k, joint.shape[1]) - 1, axis=1)[:, :k]
        else:
            keep = np.lexsort((places, -scores), axis=1)[:, :k]
        best, best_rows = np.take_along_axis(scores, keep, 1), np.take_along_axis(places, keep, 1)
        if end == n:
            done = np.ones(len(active), bool)
        else:
            # An unseen vector lies between these values in every dimension.
            high, low = lists[n - 1 - level], lists[level]
            unseen = np.maximum(queries[active] * high, queries[active] * low).sum(axis=1)
            done = (best.min(axis=1) > unseen) if best.shape[1] == k else np.zeros(len(active), bool)
        query, place = np.nonzero((best > lowest) & done[:, None])
        found.append((active[query], ids[best_rows[query, place]], best[query, place].astype(np.int64)))
        active, best, best_rows = active[~done], best[~done], best_rows[~done]
        begin, level = end, 2 * level
    parts = list(zip(*found)) or [[np.zeros(0, np.int64)]] * 3
    return tuple(np.concatenate(p) for p in parts)


def _search(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if vectors.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        vectors = vectors.sort_values("vec_id")
        query_ids = queries["vec_id"].to_numpy()
        query, ids, scores = top_of_block(
            vectors["vec_id"].to_numpy(),
            np.stack(vectors["vector"].to_list()).astype(np.int64),
            query_ids,
            np.stack(queries["vector"].to_list()).astype(np.int64),
            k,
        )
        return pd.DataFrame({"query_id": query_ids[query], "vec_id": ids, "score": scores})

    return search


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query.

    Both tables have vec_id (long) and vector (array<long>).  A vector is not
    compared with the query of the same vec_id, nor with queries of another
    length.  Rows with a null id or vector, a null in it or no components take
    no part.  Returns query_id, rank (from 1; ties to the smaller vec_id),
    vec_id and score (long).  Every query meets every vector, in blocks.
    """
    whole = "vec_id is not null and size(vector) > 0 and forall(vector, x -> x is not null)"
    vectors = materialize(vectors.select("vec_id", "vector").where(whole), "vectors")
    queries = materialize(queries.select("vec_id", "vector").where(whole), "queries")
    vector_blocks = max(1, -(-vectors.count() // BLOCK_VECTORS))
    query_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))

    def dealt(rows: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        return (
            rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>")))
            .withColumn("width", F.size("vector"))
        )

    keys = ["width", "v", "q"]
    found = (
        dealt(vectors, "v", vector_blocks, "q", query_blocks)
        .groupBy(*keys)
        .cogroup(dealt(queries, "q", query_blocks, "v", vector_blocks).groupBy(*keys))
        .applyInPandas(_search(k), "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
