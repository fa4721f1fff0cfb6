"""Document quality: logistic regression over hashed word n-grams.

Features are the words and word pairs of a text, hashed to 2^18 weights; a
pair of equal words counts as one feature of its own. Weights are learned with
follow-the-regularised-leader (FTRL-proximal) updates in parallel over parts
of the labelled rows, then averaged. A score is a sparse dot product: the mean
weight over all n-grams of the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtables.llm.batches import slices, texts_of
from streamtables.llm.words import mix, word_hashes

BITS = 18
TRAIN_ROWS = 24_000  # labelled documents drawn for training, on average
PARTS = 6  # models learned in parallel
EPOCHS = 2
SCALE = 20.0
ALPHA, BETA, L1, L2 = 1.0, 1.0, 0.02, 0.01
BIAS, SAME_PAIR = 0, 1  # features that are no hashed n-gram


def ngrams(hashes: np.ndarray) -> np.ndarray:
    """Feature numbers of a text's words, followed by those of its word pairs."""
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:]) >> np.uint64(64 - BITS)
    pairs[hashes[:-1] == hashes[1:]] = SAME_PAIR
    return np.concatenate([hashes >> np.uint64(64 - BITS), pairs]).astype(np.int64)


class FtrlModel:
    """FTRL-proximal state for sparse logistic regression."""

    def __init__(self) -> None:
        self.z, self.n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[at]
        rate = (BETA + np.sqrt(self.n[at])) / ALPHA + L2
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / rate)

    def learn(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        w = self.weights(features)
        gradient = (1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label) * values
        old = self.n[features]
        self.n[features] = old + gradient**2
        self.z[features] += gradient - (np.sqrt(self.n[features]) - np.sqrt(old)) / ALPHA * w


def example(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of one text with their values; the bias always has value 1."""
    features, counts = np.unique(ngrams(hashes), return_counts=True)
    values = counts * (SCALE / max(1, counts.sum()))
    return np.append(features, BIAS), np.append(values, 1.0)


def _train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = []
    for batch in slices(batches):
        hashes, begin = word_hashes(batch.column("text").to_pylist())
        for i, label in enumerate(batch.column("quality").to_pylist()):
            examples.append((*example(hashes[begin[i]:begin[i + 1]]), label))
    model, order = FtrlModel(), np.random.Generator(np.random.PCG64(1))
    for _ in range(EPOCHS):
        for i in order.permutation(len(examples)):
            model.learn(*examples[i])
    if examples:
        weights = model.weights()
        used = np.union1d(np.flatnonzero(weights), [BIAS])  # every part reports its examples with the bias
        yield pa.record_batch([pa.array(used), pa.array(weights[used]),
                               pa.array(np.full(len(used), len(examples)))],
                              ["feature", "weight", "examples"])


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> np.ndarray:
    """Weights learned from about ``rows`` labelled documents, drawn by a hash of their id.

    ``labels`` has doc_id and quality (0 or 1); rows with a null in either, or
    without a document in ``docs``, are not used. Without usable rows all weights are 0, and every text scores 0.5.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("long").alias("quality"))
    known = known.join(docs.select(F.col("doc_id").cast("long").alias("doc_id")), "doc_id", "left_semi")
    total = known.count()
    draw = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000)) / 1_000_000
    drawn = known.where(draw < rows / max(total, 1)).dropDuplicates(["doc_id"])
    parts = (texts_of(docs).join(F.broadcast(drawn), "doc_id")  # at most some TRAIN_ROWS pairs of numbers
             .repartition(PARTS, "doc_id")
             .mapInArrow(_train, "feature long, weight double, examples long"))
    found = parts.groupBy("feature").agg(F.sum(F.col("weight") * F.col("examples")).alias("w"),
                                         F.sum("examples").alias("examples"))
    weights, examples = np.zeros(1 << BITS), 1
    for row in found.toLocalIterator():
        weights[row["feature"]] = row["w"]
        if row["feature"] == BIAS:
            examples = row["examples"]
    return weights / examples


def scores(texts: list[bytes], weights: np.ndarray) -> np.ndarray:
    """The probability of label 1 for each text."""
    hashes, begin = word_hashes(texts)
    out = np.full(len(texts), weights[BIAS])
    singles = np.concatenate([[0.0], np.cumsum(weights[(hashes >> np.uint64(64 - BITS)).astype(np.int64)])])
    pairs = np.zeros(len(hashes) + 1)
    if len(hashes) > 1:
        pairs[1:-1] = np.cumsum(weights[ngrams(hashes)[len(hashes):]])
        pairs[-1] = pairs[-2]
    start, end = begin[:-1], begin[1:]
    n = end - start
    some = n > 0
    total = singles[end] - singles[start]
    total[some] += pairs[end[some] - 1] - pairs[start[some]]
    out[some] += SCALE * total[some] / (2 * n[some] - 1)
    return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with the column quality_score, the probability (0 to 1) of label 1.

    Null texts count as empty; texts without words get the score of the bias
    alone. A column of that name in ``docs`` is replaced.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            part = pa.record_batch([texts], ["text"])
            yield pa.array(np.concatenate([np.empty(0), *(
                scores(s.column("text").to_pylist(), weights) for s in slices([part]))]))

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.withColumn("quality_score", F.arrow_udf(run, "double")(text))
