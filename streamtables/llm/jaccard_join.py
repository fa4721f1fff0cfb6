"""Similarity join of documents on combinations of shingles.

Two different sets with a Jaccard similarity of at least 0.8 differ in few
shingles, so they must share some of any larger number. Each set is indexed by a
prefix of its shingles, rare ones first, long enough for that:

1. A shingle that only one set holds can't be shared. A set with more of them
   than it may differ in has no partner and leaves the search. A quarter of all
   possible shingles settles it for most sets.
2. Rare shingles are index keys by themselves. Frequent ones are dealt to
   classes, and only two of the same class together make a key; the prefix
   grows by one shingle for each class it holds, so that partners still meet.
3. Sets that meet under a key are compared in full. Each is first compared with
   one central set of the key, and links are joined into components. Only sets
   of a key that are still apart after that are compared with each other. Sizes
   and parities of 512 classes of shingles rule out most pairs before that: sets
   differ in at least one shingle of every class in which their parities do. The
   numbers of shingles in these classes settle it for large sets.

No key, set or partner is left out at any size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtables.llm.batches import saved, slices, stored, texts_of
from streamtables.llm.components import components
from streamtables.llm.lookups import look_up
from streamtables.llm.near_dedup import shingle_sets
from streamtables.llm.words import mix

RARE = 32  # sets that may hold a shingle before it needs a second one beside it
MOST_FREQUENT = 1 << 20  # shingles known as frequent; no more can have a 2^20th of all rows
PER_CLASS = 4  # shingles in which a set may differ, for each class of frequent ones
SHARE = 4  # one possible shingle in four is looked at to find sets without partners
PARITIES = 512
OUTLINE = [f"parities{i}" for i in range(PARITIES // 64)]
SET = ["set_a", "set_b", "n_shingles"]


def _describe(width: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """doc_id with the size of its set and two 64-bit sums that identify the set."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = np.array([(len(s), s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64))
                             for s in shingle_sets(batch.column("text").to_pylist(), width)],
                            np.uint64).reshape(-1, 3).astype(np.int64)
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, rows.T)],
                                  ["doc_id", "n_shingles", "set_a", "set_b"])

    return run


def _sampled(width: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per set and shingle, for one in SHARE of all possible shingles."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(shingle_sets(batch.column("text").to_pylist(), width))
            taken = [s[s % np.uint64(SHARE) == 0].astype(np.int64) for s in sets]
            names = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).astype(np.int64)
            yield pa.record_batch(
                [pa.array(np.repeat(names, [len(t) for t in taken])),
                 pa.array(np.concatenate([np.empty(0, np.int64), *taken]))], ["set_a", "shingle"])

    return run


def _class_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, how many shingles it has in each class."""
    places = np.concatenate([np.empty(0, np.uint64), *sets]) >> np.uint64(20)
    places = (places % np.uint64(PARITIES)).astype(np.int64)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    return np.bincount(owners * PARITIES + places, minlength=len(sets) * PARITIES).reshape(-1, PARITIES)


def _sets(width: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(shingle_sets(batch.column("text").to_pylist(), width))
            sizes = _class_sizes(sets)
            parities = np.packbits(sizes & 1 == 1, axis=1).view(np.int64)
            yield pa.record_batch(
                [batch.column("node"), pa.array([len(s) for s in sets], pa.int64()),
                 *(pa.array(words) for words in parities.T.copy()),
                 pa.array([s.tobytes() for s in np.minimum(sizes, 255).astype(np.uint8)], pa.binary()),
                 pa.array([s.astype(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["node", "n", *OUTLINE, "sizes", "shingles"])

    return run


def _pairs(shingles: np.ndarray, classes: np.ndarray, salt: int) -> Iterator[np.ndarray]:
    """A key for every two shingles of the same class."""
    order = np.argsort(classes, kind="stable")
    shingles, classes = shingles[order], classes[order]
    for apart in range(1, len(order)):
        same = np.flatnonzero(classes[apart:] == classes[:-apart])
        if not len(same):
            break
        yield mix(mix(shingles[same] + np.uint64(salt)) * np.uint64(3) + shingles[same + apart])


def index_keys(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """The keys of a set of shingles; ``frequent`` holds all frequent ones, sorted.

    Any two different sets that are similar enough get a key in common.
    """
    n = len(shingles)
    differ = n * (100 - percent) // 100
    common = np.isin(shingles, frequent, assume_unique=True, kind="sort")
    rare, common = shingles[~common], shingles[common]
    if len(rare) > differ:
        return rare[:differ + 1]
    keys = [rare]
    # Partners may be larger by a quarter: a set is also indexed among those of the next size.
    for size in {n.bit_length(), (n * 100 // percent).bit_length()}:
        classes = mix(common) % np.uint64(max(1, 2**(size - 1) * (100 - percent) // 100 // PER_CLASS))
        new = np.zeros(len(common), np.int64)
        new[np.unique(classes, return_index=True)[1]] = 1
        # The prefix ends where more shingles must be shared than one for each class.
        shared = len(rare) - differ + np.arange(1, len(common) + 1)
        end = int(np.argmax(shared > np.cumsum(new))) + 1
        keys += _pairs(common[:end], classes[:end], size)
    return np.unique(np.concatenate(keys))


def _index(percent: int, frequent: Broadcast[np.ndarray]) -> Callable[
        [Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [index_keys(s.values.to_numpy().astype(np.uint64), frequent.value, percent)
                    for s in batch.column("shingles")]
            sizes = [len(k) for k in keys]
            yield pa.record_batch(
                [pa.array(np.repeat(batch.column("node").to_numpy(), sizes)),
                 pa.array(np.concatenate([np.empty(0, np.uint64), *keys]).astype(np.int64))],
                ["node", "key"])

    return run


def _possible(x: str, y: str, percent: int) -> Column:
    """Whether two sets can be similar enough, by their sizes and parities."""
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    differ = sum((F.bit_count(F.col(f"{x}.{c}").bitwiseXOR(F.col(f"{y}.{c}"))) for c in OUTLINE),
                 F.lit(0))
    return (F.least(n, m) * 100 >= F.greatest(n, m) * percent) & (
        differ * (100 + percent) <= (n + m) * (100 - percent))


def _close(percent: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep the pairs whose class sizes differ by no more than similar sets can."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8)
                    .reshape(-1, PARITIES).astype(np.int16) for c in ("sizes_a", "sizes_b"))
            differ = np.abs(x - y).sum(axis=1, dtype=np.int64)
            kept = differ * (100 + percent) <= batch.column("total").to_numpy() * (100 - percent)
            yield batch.select(["a", "b"]).filter(pa.array(kept))

    return run


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full sets are similar enough."""
    sized = sets.select("node", "n", "sizes")
    pairs = (pairs.join(sized.toDF("a", "n_a", "sizes_a"), "a").join(sized.toDF("b", "n_b", "sizes_b"), "b")
             .select("a", "b", (F.col("n_a") + F.col("n_b")).alias("total"), "sizes_a", "sizes_b")
             .mapInArrow(_close(percent), "a long, b long"))
    both = F.size(F.array_intersect("x.shingles", "y.shingles"))
    sets = sets.select("node", "n", "shingles")
    return (pairs.join(sets.alias("x"), F.col("a") == F.col("x.node"))
            .join(sets.alias("y"), F.col("b") == F.col("y.node"))
            .where(both * 100 >= (F.col("x.n") + F.col("y.n") - both) * percent).select("a", "b"))


def similar_documents(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Components of documents linked by similar sets of ``width``-word shingles.

    Two documents are linked when their sets have a Jaccard similarity of at
    least ``percent`` / 100 (above 50). Returns one row per input row: doc_id,
    n_shingles (size of its set) and component_id (smallest doc_id reachable
    over links, itself included). A text with fewer words than ``width`` has its
    whole word sequence as its one shingle. Null texts count as empty; texts
    without words, and rows without a doc_id, are linked with nothing.
    """
    texts = texts_of(docs)
    described = saved(texts.mapInArrow(
        _describe(width), "doc_id long, n_shingles long, set_a long, set_b long"))
    distinct = (described.where("n_shingles > 0 and doc_id is not null")
                .groupBy(*SET).agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")))

    own = (texts.mapInArrow(_sampled(width), "set_a long, shingle long")
           .groupBy("shingle").agg(F.min("set_a").alias("set_a"), F.max("set_a").alias("last"))
           .where("set_a = last").groupBy("set_a").agg(F.count("*").alias("own")))
    size = F.col("n_shingles")
    searched = stored(
        distinct.where(size * 100 >= (size + 1) * percent).join(own, "set_a", "left")
        .where(F.coalesce("own", F.lit(0)) * 100 <= size * (100 - percent)).select("node"),
        "searched-sets")

    # The join is the same for tables of every size.
    sets = stored(texts.withColumnRenamed("doc_id", "node").join(searched.hint("merge"), "node")
                  .mapInArrow(_sets(width), "node long, n long, "
                              + ", ".join(f"{c} long" for c in OUTLINE)
                              + ", sizes binary, shingles array<long>"),
                  "shingle-sets")
    total = sets.agg(F.sum("n")).first()[0] or 0
    frequent = (sets.select(F.explode("shingles").alias("shingle")).groupBy("shingle").count()
                .where(F.col("count") > max(RARE, total // MOST_FREQUENT)).select("shingle").toArrow())
    frequent = docs.sparkSession.sparkContext.broadcast(
        np.sort(frequent.column("shingle").to_numpy().astype(np.uint64)))
    keys = stored(sets.select("node", "shingles").mapInArrow(
        _index(percent, frequent), "node long, key long"), "shingle-keys")

    met = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(look_up(keys, met, ["key"], "members").where("members is not null"),
                     "shingle-meetings")
    # The set that meets most others is near the middle of its group.
    weights = stored(members.groupBy("node").agg(F.sum("members").alias("weight")), "set-weights")
    central = (members.join(weights, "node").groupBy("key")
               .agg(F.max(F.struct("weight", "node")).alias("centre")))
    pairs = (members.join(central, "key").select("node", F.col("centre.node").alias("centre"))
             .where("node <> centre").select(F.least("node", "centre").alias("a"),
                                             F.greatest("node", "centre").alias("b")).distinct())
    outlines = sets.drop("sizes", "shingles")
    pairs = (pairs.join(outlines.alias("x"), F.col("a") == F.col("x.node"))
             .join(outlines.alias("y"), F.col("b") == F.col("y.node"))
             .where(_possible("x", "y", percent)).select("a", "b"))
    links = saved(_links(pairs, sets, percent))
    groups = saved(components(links))
    placed = members.join(groups, "node", "left").select(
        "key", "node", F.coalesce("component", "node").alias("component"))
    apart = placed.groupBy("key").agg(F.min("component").alias("low"),
                                      F.max("component").alias("high")).where("low < high")
    rest = placed.join(apart.select("key"), "key", "left_semi").join(outlines, "node")
    pairs = (rest.alias("x").join(rest.alias("y"), (F.col("x.key") == F.col("y.key"))
                                  & (F.col("x.component") < F.col("y.component"))
                                  & _possible("x", "y", percent))
             .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    across = saved(_links(pairs, sets, percent))
    if not across.isEmpty():
        groups = saved(components(links.unionAll(across)))

    known = (distinct.join(groups, "node", "left").where("copies > 1 or component is not null")
             .select(*SET, F.coalesce("component", "node").alias("component"), "copies"))
    usable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    return look_up(described, known, SET, "copies").select(
        "doc_id", "n_shingles",
        F.when(usable, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
        .alias("component_id"))
