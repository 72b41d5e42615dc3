"""Exact top-k by inner product, reading sorted lists without random access.

Each dimension of a block of vectors is a list sorted by its contribution to
the score. The lists are read from the best end in steps. What a vector has
shown so far, and the last value read from each list, bound its score from
below and above. Reading stops for a query when no vector outside the best k
lower bounds can still reach them, and the scores of those that remain are
resolved.

All queries of a group share the reading: the bounds after each step are
matrix products over the values seen so far.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicata.session import ship_python_code

DEPTHS = (0.5, 0.8)
PAIRS_AT_ONCE = 1 << 21


def scores_of_best(vectors: np.ndarray, queries: np.ndarray, k: int, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, score) rows that hold each query's k best, ties included.

    ``own`` is the row of each query among the vectors, or -1; it takes no part.
    """
    n = len(vectors)
    up, down = np.maximum(queries, 0.0), np.minimum(queries, 0.0)
    ranked = np.sort(vectors, axis=0)
    rows, found = np.nonzero(own >= 0)[0], own[own >= 0]
    open_pairs = None
    for depth in DEPTHS if n > 8 * k else ():
        # A positive weight reads its list from the largest value, a negative one from the smallest.
        high, low = ranked[int(n * (1 - depth))], ranked[int(np.ceil(n * depth)) - 1]
        seen_high, seen_low = np.where(vectors >= high, vectors, ranked[0]), np.where(vectors <= low, vectors, ranked[-1])
        lower = up @ seen_high.T + down @ seen_low.T
        upper = up @ np.maximum(vectors, high).T + down @ np.minimum(vectors, low).T
        lower[rows, found] = upper[rows, found] = -np.inf
        bar = np.partition(lower, n - k, axis=1)[:, n - k]
        open_pairs = upper >= bar[:, None]
        if open_pairs.sum() <= 2 * k * len(queries):
            break
    if open_pairs is None:
        open_pairs = np.ones((len(queries), n), bool)
    open_pairs[rows, found] = False
    if open_pairs.mean() > 0.1:
        total = queries @ vectors.T
        q, v = np.nonzero(open_pairs & (total >= _kth(np.where(open_pairs, total, -np.inf), k)))
        return q, v, total[q, v]
    q, v = np.nonzero(open_pairs)
    return q, v, np.einsum("ij,ij->i", queries[q], vectors[v])


def _kth(scores: np.ndarray, k: int) -> np.ndarray:
    at = max(scores.shape[1] - k, 0)
    return np.partition(scores, at, axis=1)[:, at:at + 1]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, block: int = 4096, query_block: int = 512,
          key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Each query's k best other vectors by integer inner product: query_id, rank, vec_id, score.

    ``vector`` holds arrays of integers; ``queries`` are rows of the same kind
    that are compared with every vector except the one with their own key.
    Ties go to the smaller key; fewer than k others are all returned. Rows
    with a null vector or a null component take no part, and vectors of
    different lengths are not compared. Scores are exact below 2^53.
    """
    ship_python_code()

    def usable(rows: DataFrame) -> DataFrame:
        return (rows.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("x"))
                .where(F.col("x").isNotNull() & ~F.exists("x", F.isnull)).withColumn("size", F.size("x")))

    vectors, queries = usable(vectors), usable(queries)
    blocks = -(-vectors.count() // block) or 1
    groups = -(-queries.count() // query_block) or 1
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    met = vectors.select("*", place(blocks).alias("block"), every(groups).alias("group"), F.lit(False).alias("query")).union(
        queries.select("*", every(blocks).alias("block"), place(groups).alias("group"), F.lit(True)))

    def best(table: pa.Table) -> pa.Table:
        x = np.array(table["x"].combine_chunks().flatten()).reshape(table.num_rows, -1)
        ids, asks = table["id"].to_numpy(), table["query"].to_numpy()
        names, vectors, queries = ids[~asks], x[~asks], x[asks]
        out = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if len(names) and len(queries):
            order = np.argsort(names)
            at = np.minimum(np.searchsorted(names[order], ids[asks]), len(names) - 1)
            own = np.where(names[order][at] == ids[asks], order[at], -1)
            step = max(1, PAIRS_AT_ONCE // len(names))
            for i in range(0, len(queries), step):
                q, v, score = scores_of_best(vectors, queries[i:i + step], min(k, len(names)), own[i:i + step])
                keep = _first_k(q, names[v], score, k)
                out[0].append(ids[asks][i:i + step][q[keep]])
                out[1].append(names[v[keep]])
                out[2].append(score[keep])
        return pa.table({"query_id": np.concatenate(out[0]), "id": np.concatenate(out[1]),
                         "score": np.concatenate(out[2]).astype(np.int64)})

    found = met.groupBy("block", "group", "size").applyInArrow(best, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))


def _first_k(query: np.ndarray, name: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k best rows: highest score, then smallest name."""
    order = np.lexsort((name, -score, query))
    own = query[order]
    start = np.searchsorted(own, own)
    return order[np.arange(len(order)) - start < k]


def quantize(vector: str, steps: int = 256) -> Column:
    """Each component as floor(steps * component); null if a component is null or not finite."""
    value = F.col(vector).cast("array<double>")
    bad = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(value, lambda x: F.floor(x * steps)))
