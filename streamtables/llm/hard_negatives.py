"""Hard negatives for contrastive training, found through one-bit codes.

For an anchor and one of its positives (near vectors of its own label), a hard
negative is a vector of another label that scores almost as high, but not so high
that it may be a wrongly labelled positive.

Vectors are compared by codes first. A vector is rotated at random, and the signs
of its components are kept as bits, with its alignment to the code: the length of
the vector's part along it. What the code leaves over is rotated and coded again,
a few times. For an anchor, bit counts give the share of each code in the inner
product, and by Cauchy-Schwarz the rest can't exceed the product of the lengths of
what is left over and the anchor. So every score lies in a known interval. Only
vectors whose interval reaches among the best are scored in full, in integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtables.llm.batches import saved

ROW_BLOCK, ANCHOR_BLOCK = 16384, 4096
CODES = 6  # codes of each vector, one for what the last one left over
PLANES = 7  # bits of each component of a rotated anchor
Bounds = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    padded = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), bool)
    padded[..., :bits.shape[-1]] = bits
    return np.packbits(padded, axis=-1).view(np.uint64)


class CodedVectors:
    """Codes of one block of integer vectors."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        n, self.size = vectors.shape
        draw = np.random.Generator(np.random.PCG64(self.size))
        rest = vectors.astype(float)
        self.length = np.linalg.norm(rest, axis=1)
        self.turns, self.words, self.ones = [], [], []
        self.aligned, self.left = np.empty((CODES, n)), np.empty((CODES, n))
        for i in range(CODES):
            self.turns.append(np.linalg.qr(draw.normal(size=(self.size, self.size)))[0])
            rest = rest @ self.turns[i]
            signs = rest >= 0
            self.aligned[i] = np.abs(rest).sum(axis=1) / np.sqrt(self.size)
            rest -= np.where(signs, 1, -1) * (self.aligned[i] / np.sqrt(self.size))[:, None]
            self.left[i] = np.linalg.norm(rest, axis=1)
            self.words.append(_packed(signs))
            self.ones.append(signs.sum(axis=1))

    def candidates(self, anchor: np.ndarray, members: np.ndarray, wanted: Bounds) -> np.ndarray:
        """Those of ``members`` that ``wanted`` keeps by the bounds of their scores."""
        turned = anchor.astype(float)
        length = np.linalg.norm(turned)
        score, error = np.zeros(len(members)), 1 + 1e-9 * length * self.length[members]
        for i in range(CODES):
            turned = turned @ self.turns[i]
            least = turned.min()
            step = max((turned.max() - least) / (2**PLANES - 1), 1e-30)
            levels = np.rint((turned - least) / step).astype(np.int64)
            off = np.linalg.norm(turned - least - step * levels)
            planes = _packed(levels >> np.arange(PLANES)[:, None] & 1 == 1)
            words = self.words[i][members]
            shared = sum(np.bitwise_count(words & plane).sum(axis=1, dtype=np.int64) << p
                         for p, plane in enumerate(planes))
            along = (step * (2 * shared - levels.sum())
                     + least * (2 * self.ones[i][members] - self.size)) / np.sqrt(self.size)
            score += self.aligned[i][members] * along
            error += self.aligned[i][members] * off
            slack = error + self.left[i][members] * length
            kept = wanted(score - slack, score + slack)
            members, score, error = members[kept], score[kept], error[kept]
        return members


def _kth(values: np.ndarray, k: int) -> float:
    """The k-th largest value; without so many, less than any."""
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else -np.inf


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    """Lists of integers as rows of one matrix, short ones filled up with zeros."""
    lengths = pc.list_value_length(column).to_numpy()
    rows = np.repeat(np.arange(len(lengths)), lengths)
    out = np.zeros((len(lengths), size), np.int64)
    out[rows, np.arange(len(rows)) - (np.cumsum(lengths) - lengths)[rows]] = (
        pc.list_flatten(column).to_numpy())
    return out


def _search(vectors: DataFrame, anchors: DataFrame, schema: str,
            find: Callable[..., Iterator[tuple]]) -> DataFrame:
    """Call ``find(block, ids, labels, anchor, vector)`` for every anchor and block of vectors."""
    blocks = max(1, -(-vectors.count() // ROW_BLOCK))
    anchor_blocks = max(1, -(-anchors.count() // ANCHOR_BLOCK))
    names = [field.split()[0] for field in schema.split(", ")]

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        # New names for the columns, as both sides may come from the same table.
        return df.select(*(F.col(c).alias(c) for c in df.columns),
                         F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(own),
                         F.explode(F.expr(f"sequence(0L, {m - 1}L)")).alias(other))

    def run(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = [[] for _ in names]
        if rows.num_rows and asked.num_rows:
            size = max(1, *(pc.max(pc.list_value_length(t.column("vector"))).as_py()
                            for t in (rows, asked)))
            block = CodedVectors(_matrix(rows.column("vector"), size))
            ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
            for anchor, vector in zip(asked.drop(["vector"]).to_pylist(),
                                      _matrix(asked.column("vector"), size)):
                for row in find(block, ids, labels, anchor, vector):
                    for values, value in zip(found, row):
                        values.append(value)
        return pa.table([pa.array(v, pa.int64()) for v in found], names)

    return (dealt(vectors, "rows", blocks, "asked", anchor_blocks).groupBy("rows", "asked")
            .cogroup(dealt(anchors, "asked", anchor_blocks, "rows", blocks).groupBy("rows", "asked"))
            .applyInArrow(run, schema))


def nearest_of_label(vectors: DataFrame, anchors: DataFrame, k: int) -> DataFrame:
    """The k best other vectors of each anchor's label: anchor_id, positive_id, positive_score."""
    def find(block: CodedVectors, ids: np.ndarray, labels: np.ndarray, anchor: dict,
             vector: np.ndarray) -> Iterator[tuple]:
        members = block.candidates(
            vector, np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"])),
            lambda low, high: high >= _kth(low, k))
        scores = block.vectors[members] @ vector
        for i in _best(ids[members], scores, k):
            yield anchor["vec_id"], ids[members[i]], scores[i]

    found = _search(vectors, anchors, "anchor_id long, positive_id long, positive_score long", find)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    return (found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
            .drop("place"))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95) -> DataFrame:
    """The best negatives for each anchor and each of its positives.

    Both tables have vec_id (unique), vector (integers) and label, none null; a
    shorter vector counts as ending in zeros. An anchor's positives are the other
    vectors of its label with the highest inner products. Negatives have another
    label and a score from ``least`` to ``most`` percent of the positive's. Higher
    scores come first, ties go to the smaller vec_id. Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score; no
    row for a positive without negatives. Scores are 64-bit sums.
    """
    def find(block: CodedVectors, ids: np.ndarray, labels: np.ndarray, anchor: dict,
             vector: np.ndarray) -> Iterator[tuple]:
        limits = [(p["positive_id"], p["positive_score"], -(-least * p["positive_score"] // 100),
                   most * p["positive_score"] // 100) for p in anchor["positives"]]

        def wanted(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            kept = np.zeros(len(low), bool)
            for _, _, bottom, top in limits:
                surely = low[(low >= bottom) & (high <= top)]
                kept |= (low <= top) & (high >= max(bottom, _kth(surely, negatives)))
            return kept

        members = block.candidates(vector, np.flatnonzero(labels != anchor["label"]), wanted)
        scores = block.vectors[members] @ vector
        for positive, score, bottom, top in limits:
            inside = np.flatnonzero((scores >= bottom) & (scores <= top))
            for i in inside[_best(ids[members[inside]], scores[inside], negatives)]:
                yield anchor["vec_id"], positive, ids[members[i]], score, scores[i]

    near = nearest_of_label(vectors, anchors, positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = _search(vectors, saved(anchors.join(near, "vec_id")),
                    "anchor_id long, positive_id long, negative_id long, positive_score long, "
                    "negative_score long", find)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(
        F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                    "negative_score"))
