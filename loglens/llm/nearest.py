"""Exact nearest vectors by inner product, with the threshold algorithm.

Every block of candidate vectors gets one sorted list per dimension. The lists are
read from both ends, a step further each time; every vector met is scored in full.
The values at the current depth bound the score of all vectors not met yet, and a
query leaves the block as soon as that bound is below its k-th best score so far.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Components in the vectors of a task's queries, and of its candidates (32 MB each).
COMPONENTS = 2 ** 22
#: Candidate vectors with sorted lists of their own, and queries scored together.
BLOCK, GROUP = 4_096, 512


def _matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """Rows of a list array as a matrix, short ones filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), max(width, int(sizes.max(initial=0)))))
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = vectors.flatten()
    return out


class Best:
    """The k best (score, id) of each query of a group so far; ties go to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k, self.floor = k, np.full(queries, -np.inf)
        self.query, self.score, self.id, self.row = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        """Take in scores of queries with candidates, each with its id and its row number in the task."""
        q, s, i, r = (np.concatenate(x) for x in ((self.query, query), (self.score, score), (self.id, ids), (self.row, rows)))
        order = np.lexsort((i, -s, q))
        q, s, i, r = q[order], s[order], i[order], r[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        self.query, self.score, self.id, self.row = (x[rank < self.k] for x in (q, s, i, r))
        last = rank == self.k - 1
        self.floor[q[last]] = s[last]


def search_block(values: np.ndarray, ids: np.ndarray, order: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, best: Best, rows: np.ndarray) -> int:
    """Bring ``best`` up to date with one block; ``order`` sorts each column of ``values``. Returns how many scores it took."""
    n, columns, depth, scored = len(values), np.arange(values.shape[1]), 0, 0
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    active, met = np.arange(len(queries)), np.zeros(n, bool)
    while True:
        most, least = values[order[n - 1 - depth], columns], values[order[depth], columns]
        active = active[up[active] @ most + down[active] @ least >= best.floor[active]]
        if not len(active):
            return scored
        after = min(n, max(16, 4 * depth))
        fresh = np.unique(np.concatenate([order[depth:after], order[n - after:n - depth]]))
        fresh = fresh[~met[fresh]]
        met[fresh] = True
        scores = queries[active] @ values[fresh].T
        scored += scores.size
        scores[query_ids[active][:, None] == ids[fresh][None, :]] = -np.inf
        floor = best.floor[active]
        if len(fresh) > best.k:
            floor = np.maximum(floor, np.partition(scores, -best.k, axis=1)[:, -best.k])
        row, column = np.nonzero((scores >= floor[:, None]) & (scores > -np.inf))
        best.add(active[row], scores[row, column], ids[fresh[column]], rows[fresh[column]])
        if met.all():
            return scored
        depth = after


def quantised(vectors: DataFrame, id_col: str, vector_col: str, factor: float) -> DataFrame:
    """(id, vector) with every component as floor(factor * x); vectors with a null or non-finite part are left out."""
    x = F.col(vector_col).cast("array<double>")
    usable = F.col(id_col).isNotNull() & x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    return vectors.where(usable).select(F.col(id_col).cast("bigint").alias("id"), F.transform(
        x, lambda v: F.when(F.abs(factor * v) < 2.0 ** 53, F.floor(factor * v).cast("double")).otherwise(factor * v)).alias("vector"))


def nearest(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k largest inner products of each query with the other rows.

    Both tables have (id, vector). A query is never compared with rows of its own id;
    ties go to the smaller id; with fewer than k candidates all are returned. Shorter
    vectors count as filled up with zeros. Of queries with the same id the smallest
    vector counts, candidates that come twice stay twice. A score that a bigint cannot
    hold is null.

    Both tables are dealt into blocks of bounded size, and each task searches one block of
    candidates for one block of queries. Every block is sent once for each block of the
    other table; a task's k best for each of its queries is all that is sent on.
    """
    wanted = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    counted = candidates.groupBy("id", "vector").agg(F.count(F.lit(1)).alias("copies"))
    size = [F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))]
    (asked, q_width), (rows, c_width) = queries.agg(*size).first(), candidates.agg(*size).first()
    most = max(1, COMPONENTS // max(q_width, c_width, 1))
    # Small tables are still spread over all cores.
    across = max(1, ceil(rows / most), min(candidates.sparkSession.sparkContext.defaultParallelism, ceil(rows / BLOCK)))
    down = max(1, ceil(asked / most))

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    wanted = wanted.select(F.pmod(F.xxhash64("id"), F.lit(down)).cast("int").alias("q"), every(across).alias("c"), "id", "vector")
    counted = counted.select(every(down).alias("q"), F.pmod(F.xxhash64("id", "vector"), F.lit(across)).cast("int").alias("c"), "id", "vector", "copies")
    tasks = min(down * across, 20_000)
    pairs = wanted.repartition(tasks, "q", "c").groupBy("q", "c").cogroup(counted.repartition(tasks, "q", "c").groupBy("q", "c"))
    found = pairs.applyInArrow(_search(k), "query_id bigint, vec_id bigint, score double, copies bigint")
    found = found.select("query_id", "vec_id", "score", F.explode(F.array_repeat(F.lit(0), F.least("copies", F.lit(k)).cast("int"))))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", F.col("score").try_cast("bigint").alias("score"))


def _search(k: int):
    def per_pair(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out = [pa.table({"query_id": pa.array([], "int64"), "vec_id": pa.array([], "int64"), "score": pa.array([], "float64"), "copies": pa.array([], "int64")})]
        if not len(queries) or not len(candidates):
            return out[0]
        wanted, query_ids = _matrix(queries["vector"].combine_chunks()), queries["id"].to_numpy()
        vectors, ids, copies = candidates["vector"].combine_chunks(), candidates["id"].to_numpy(), candidates["copies"].to_numpy()
        groups = range(0, len(wanted), GROUP)
        best = [Best(min(GROUP, len(wanted) - g), k) for g in groups]
        for start in range(0, len(ids), BLOCK):
            values = _matrix(vectors.slice(start, BLOCK), wanted.shape[1])
            wide = np.pad(wanted, ((0, 0), (0, values.shape[1] - wanted.shape[1])))
            order, rows = np.argsort(values, axis=0), np.arange(start, start + len(values))
            for g, b in zip(groups, best):
                search_block(values, ids[start:start + BLOCK], order, wide[g:g + GROUP], query_ids[g:g + GROUP], b, rows)
        for g, b in zip(groups, best):
            out.append(pa.table({"query_id": query_ids[g:g + GROUP][b.query], "vec_id": b.id, "score": b.score, "copies": copies[b.row]}))
        return pa.concat_tables(out)

    return per_pair
