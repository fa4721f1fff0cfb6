"""Exact top-k search by inner product over an impact-ordered index.

A block of vectors is indexed like text: each dimension has postings, ordered by
value and cut into segments of about equal impact. For a query, the segments of
all dimensions are taken by descending impact. They add lower bounds to the
vectors' sums until what is left to add proves that only a few vectors can still
be among the best. Those, and all ties with them, are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEVELS = 16  # impact levels per dimension
ROW_BLOCK, QUERY_BLOCK = 4096, 16384
CHECKS = 12  # times per query that the bounds are compared
FOUND = "query_id long, vec_id long, score long"


class ImpactIndex:
    """Postings of one block of integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.low, high = vectors.min(axis=0), vectors.max(axis=0)
        self.step = (high - self.low) // LEVELS + 1
        levels = (vectors - self.low) // self.step
        self.order = np.argsort(levels, axis=0, kind="stable").T.copy()
        # Where each level's segment begins in its dimension's postings.
        self.begin = np.array([np.searchsorted(levels[o, d], np.arange(LEVELS + 1))
                               for d, o in enumerate(self.order)])

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of every vector that may be among the k best, and no fewer than k."""
        n = len(self.ids)
        # Least and greatest gain of each segment over its dimension's worst level.
        rank = np.where(query[:, None] >= 0, np.arange(LEVELS), np.arange(LEVELS)[::-1])
        width = np.abs(query) * self.step
        least = rank * width[:, None]
        filled = np.diff(self.begin, axis=1) > 0
        dims, levels = np.nonzero(filled & (least > 0))
        by_impact = np.argsort(-least[dims, levels], kind="stable")
        dims, levels = dims[by_impact], levels[by_impact]
        gains = least[dims, levels]
        sums = np.zeros(n, np.int64)
        # Still to gain in each dimension: one level's width, or the best segment not yet taken.
        to_gain = np.where(filled, least, 0).max(axis=1) + width
        every = max(1, len(dims) // CHECKS)
        members = np.arange(n)
        for i, (d, level, gain) in enumerate(zip(dims.tolist(), levels.tolist(), gains.tolist())):
            sums[self.order[d, self.begin[d, level]:self.begin[d, level + 1]]] += gain
            to_gain[d] = gain  # the next level's upper end, and the slack of those taken
            if (i + 1) % every == 0 and n > k:
                bound = np.partition(sums, n - k)[n - k]
                members = np.flatnonzero(sums + np.maximum(to_gain, width).sum() >= bound)
                if len(members) <= max(4 * k, n // 32):
                    break
        return members, self.vectors[members] @ query


def _matrix(table: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    return (table.column("vec_id").to_numpy(),
            [np.asarray(v, np.int64) for v in table.column("vector").to_pylist()])


def _padded(vectors: list[np.ndarray], size: int) -> np.ndarray:
    out = np.zeros((len(vectors), size), np.int64)
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each query, the k vectors with the largest inner product.

    Both tables have vec_id and vector (integers); a query never finds the rows
    that carry its own vec_id. Returns query_id, rank (from 1), vec_id and score;
    ties go to the smaller vec_id, and a query gets fewer rows if there are fewer
    vectors. A shorter vector counts as ending in zeros. Scores are 64-bit sums.
    """
    blocks = max(1, -(-vectors.count() // ROW_BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(own),
                         F.explode(F.expr(f"sequence(0L, {m - 1}L)")).alias(other))

    def search(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        out = [(np.empty(0, np.int64),) * 3]
        if rows.num_rows and wanted.num_rows:
            (ids, found), (query_ids, asked) = _matrix(rows), _matrix(wanted)
            size = max(map(len, found + asked))
            index = ImpactIndex(ids, _padded(found, size))
            own = dict(zip(*np.unique(ids, return_counts=True)))
            for query_id, query in zip(query_ids, _padded(asked, size)):
                members, scores = index.search(query, k + int(own.get(query_id, 0)))
                others = ids[members] != query_id
                members, scores = ids[members][others], scores[others]
                best = np.lexsort((members, -scores))[:k]
                out.append((np.full(len(best), query_id), members[best], scores[best]))
        return pa.table([pa.array(np.concatenate(c), pa.int64()) for c in zip(*out)],
                        ["query_id", "vec_id", "score"])

    found = (dealt(vectors, "rows", blocks, "asked", query_blocks).groupBy("rows", "asked")
             .cogroup(dealt(queries, "asked", query_blocks, "rows", blocks).groupBy("rows", "asked"))
             .applyInArrow(search, FOUND))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
