"""Scoring texts with a hashed maximum-entropy language model.

The probability of a word is that of its class, given the words before it, times
that of the word within its class. Frequent words and the end of a text are
classes of their own; other words are classed by their last two bytes, so that
unseen words have a class too. The class distribution is a softmax over weights
of hashed features: the previous word, the previous pair, and the words two and
three back. Within a class a word's probability follows its count.

Word counts cover all training documents. The most frequent words go to every
task in a table of bounded size; the others are looked up by a join. The class
weights are learned by gradient updates in every partition of the training
documents and averaged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtables.llm.batches import saved, slices, texts_of
from streamtables.llm.words import mix, words_and_endings

END = np.uint64(1)  # stands for the end of a text among word hashes
OWN, SHARED = 32, 32  # classes of one word (the end is the first), classes by ending
CLASSES = OWN + SHARED
BUCKETS = 1 << 13
TABLE_WORDS = 500_000  # frequent words that every task holds, 16 bytes each
BATCH = 512
RATE = 0.25
BLOCK = 8  # buckets averaged together


class Vocabulary(NamedTuple):
    """What tasks know of the word counts."""

    words: np.ndarray  # hashes of frequent words, sorted
    counts: np.ndarray
    own: np.ndarray  # hashes of words with a class of their own, sorted
    own_class: np.ndarray
    prior: np.ndarray  # log probability of each class without context


def shared_class(endings: np.ndarray) -> np.ndarray:
    return OWN + (mix(endings.astype(np.uint64)) % np.uint64(SHARED)).astype(np.int64)


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key would be in a sorted table, and whether it is there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


class Tokens(NamedTuple):
    """The tokens of some texts, each text followed by its end."""

    words: np.ndarray
    endings: np.ndarray
    begin: np.ndarray  # one entry more than texts

    @classmethod
    def of(cls, texts: list[bytes]) -> Tokens:
        words, begin, endings = words_and_endings(texts)
        return cls(np.insert(words, begin[1:], END), np.insert(endings, begin[1:], 0),
                   begin + np.arange(len(begin)))

    def classes(self, vocabulary: Vocabulary) -> np.ndarray:
        at, alone = _find(vocabulary.own, self.words)
        return np.where(alone, vocabulary.own_class[at], shared_class(self.endings))

    def features(self) -> np.ndarray:
        """Hashed features of the words before each token, one row per kind."""
        place = np.arange(len(self.words)) - np.repeat(self.begin[:-1], np.diff(self.begin))
        back = [np.where(place >= k, np.roll(self.words, k), END) for k in (1, 2, 3)]
        kinds = [back[0], back[0] * np.uint64(3) + back[1], back[1], back[2]]
        return np.stack([(mix(x + np.uint64(977 * i)) % np.uint64(BUCKETS)).astype(np.int64)
                         for i, x in enumerate(kinds)])


def log_softmax(prior: np.ndarray, weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Log probabilities of all classes, a row per token."""
    sums = weights[features[0]] + prior
    for kind in features[1:]:
        sums += weights[kind]
    sums -= sums.max(axis=1, keepdims=True)
    return sums - np.log(np.exp(sums).sum(axis=1, keepdims=True))


def learn(tokens: Tokens, vocabulary: Vocabulary, weights: np.ndarray, visits: np.ndarray) -> None:
    """One pass of gradient updates over ``tokens``, in place."""
    features, classes = tokens.features(), tokens.classes(vocabulary)
    flat, columns = weights.reshape(-1), np.arange(CLASSES)
    for at in range(0, len(classes), BATCH):
        now = features[:, at:at + BATCH]
        gradient = np.exp(log_softmax(vocabulary.prior, weights, now))
        gradient[np.arange(now.shape[1]), classes[at:at + BATCH]] -= 1
        np.add.at(visits, now.ravel(), 1)
        for buckets in now:
            step = gradient * (-RATE / np.sqrt(10 + visits[buckets])).astype(np.float32)[:, None]
            np.add.at(flat, (buckets[:, None] * CLASSES + columns).ravel(), step.ravel())


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, limit=16 << 20):
        tokens = Tokens.of(batch.column("text").to_pylist())
        words, first, counts = np.unique(tokens.words, return_index=True, return_counts=True)
        yield pa.record_batch([pa.array(words.astype(np.int64)), pa.array(shared_class(tokens.endings[first])),
                               pa.array(counts)], ["word", "class", "n"])


def _learn(vocabulary: Vocabulary) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros((BUCKETS, CLASSES), np.float32)
        visits = np.zeros(BUCKETS, np.int64)
        for batch in slices(batches):
            learn(Tokens.of(batch.column("text").to_pylist()), vocabulary, weights, visits)
        used = np.flatnonzero(visits)
        yield pa.record_batch([pa.array(used), pa.array(visits[used]),
                               pa.array([weights[i].tobytes() for i in used], pa.binary())],
                              ["bucket", "visits", "weights"])

    return run


def _average(table: pa.Table) -> pa.Table:
    """Weights of some buckets, averaged over partitions by their visits."""
    buckets, place = np.unique(table.column("bucket").to_numpy(), return_inverse=True)
    visits = table.column("visits").to_numpy().astype(float)
    sums = np.zeros((len(buckets), CLASSES))
    for i, n, row in zip(place, visits, table.column("weights").to_pylist()):
        sums[i] += n * np.frombuffer(row, np.float32)
    means = sums / np.bincount(place, visits)[:, None]
    return pa.table({"bucket": buckets, "weights": pa.array(
        [row.astype(np.float32).tobytes() for row in means], pa.binary())})


def _score(vocabulary: Vocabulary, weights: np.ndarray, sizes: np.ndarray) -> Callable[
        [Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    gains = np.log10(vocabulary.counts + 1.0)
    within = np.where(np.arange(CLASSES) >= OWN, np.log10(sizes), 0.0)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            tokens = Tokens.of(batch.column("text").to_pylist())
            features, classes = tokens.features(), tokens.classes(vocabulary)
            score = np.empty(len(classes))
            for at in range(0, len(classes), BATCH):
                logs = log_softmax(vocabulary.prior, weights, features[:, at:at + BATCH])
                score[at:at + BATCH] = logs[np.arange(len(logs)), classes[at:at + BATCH]]
            at, known = _find(vocabulary.words, tokens.words)
            gain = np.where(known, gains[at] if len(gains) else 0.0, 0.0)
            score = score / math.log(10) - within[classes] + np.where(classes >= OWN, gain, 0.0)
            start = tokens.begin[:-1]
            rare = np.flatnonzero(~known)
            offsets = np.searchsorted(rare, tokens.begin).astype(np.int32)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(np.diff(tokens.begin)),
                 pa.array(np.add.reduceat(known, start, dtype=np.int64)),
                 pa.array(np.add.reduceat(gain, start)), pa.array(np.add.reduceat(score, start)),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens.words[rare].astype(np.int64)))],
                ["doc_id", "n_tokens", "n_known", "gain", "score", "rare"])

    return run


def _frequent(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The words of highest count, at most ``most`` of them, sorted by hash."""
    level = F.floor(F.log2("n") * 16)
    held, least = 0, None
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        held += row["count"]
        if held > most:
            break
        least = row["level"]
    if least is None:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    found = counts.where(level >= least).select("word", "n").toArrow()
    words = found.column("word").to_numpy().astype(np.uint64)
    order = np.argsort(words)
    return words[order], found.column("n").to_numpy()[order]


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of every text under a model learned from some of them.

    ``training`` says which rows to learn from. Returns one row per input row:
    doc_id, n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, base_score (add-one unigram model with one share for all unseen
    words) and score (the class model). Null texts count as empty and have the end
    alone. Without training rows every token is unseen and all classes are alike.
    """
    known = texts_of(docs.where(training))
    counts = saved(known.mapInArrow(_count, "word long, class long, n long")
                   .groupBy("word").agg(F.min("class").alias("class"), F.sum("n").alias("n")))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words, numbers = _frequent(counts, TABLE_WORDS)
    best = words[np.argsort(-numbers, kind="stable")[:OWN]]
    alone = np.append(END, best[best != END][:OWN - 1])
    order = np.argsort(alone)

    # A word counts once more than it was seen, and all unseen words of a class once together.
    sizes = np.ones(CLASSES)
    kind = F.when(F.col("word").isin([int(w) for w in alone.astype(np.int64)]), F.col("word"))
    for row in (counts.groupBy(kind.alias("word"), F.when(kind.isNull(), F.col("class")).alias("class"))
                .agg((F.sum("n") + F.count("*")).alias("size")).collect()):
        if row["word"] is None:
            sizes[row["class"]] += row["size"]
        else:
            sizes[np.flatnonzero(alone.astype(np.int64) == row["word"])] = row["size"]
    vocabulary = Vocabulary(words, numbers, alone[order], order,
                            np.log(sizes / sizes.sum()).astype(np.float32))
    weights = np.zeros((BUCKETS, CLASSES), np.float32)
    parts = known.mapInArrow(_learn(vocabulary), "bucket long, visits long, weights binary")
    for row in (parts.groupBy(F.floor(F.col("bucket") / BLOCK)).applyInArrow(
            _average, "bucket long, weights binary").toLocalIterator()):
        weights[row["bucket"]] = np.frombuffer(row["weights"], np.float32)

    scored = saved(texts_of(docs).mapInArrow(
        _score(vocabulary, weights, sizes),
        "doc_id long, n_tokens long, n_known long, gain double, score double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()))
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
            .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("extra")))
    more, extra = F.coalesce("more", F.lit(0)), F.coalesce("extra", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + more).alias("n_known"),
        F.lit(total[0]).cast("long").alias("train_tokens"),
        (F.col("gain") + extra - F.col("n_tokens") * math.log10(total[0] + total[1] + 1)).alias("base_score"),
        (F.col("score") + extra).alias("score"))
