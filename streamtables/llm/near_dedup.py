"""Near-duplicate documents by b-bit MinHash.

Documents are compared by their sets of word shingles. 128 minima per set give
32 band keys of four minima each, which propose candidates; two low bits of
each minimum, packed into four longs, then give a similarity estimate by bit
counts, corrected for chance collisions. What the estimate leaves is compared
on the full sets, so every link returned is exact.

Within a band's bucket, members are first compared with one central member
only. Once those links are joined into components, members of one bucket that
are still in different components are compared with each other inside the join
that brings them together. Pairs are never written out unless they are links,
and no link between two components is left out.
A pair at the similarity asked for (0.8) misses all 32 bands with a probability
below 1e-7; there is no cap on buckets, partners or candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtables.llm.batches import saved, slices, texts_of
from streamtables.llm.components import components
from streamtables.llm.words import mix, word_hashes

HASHES, ROWS = 128, 4  # minima per set, minima per band
PACKED = [f"bits{i}" for i in range(2 * HASHES // 64)]
SLACK = 0.25  # the estimate may lie this far below the threshold: six standard errors
EVEN_BITS = 0x5555555555555555
_draw = np.random.Generator(np.random.PCG64(77))
_FACTORS = _draw.integers(1, 2**63, (HASHES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _draw.integers(0, 2**63, (HASHES, 1), dtype=np.uint64)
_PLACES = _draw.integers(1, 2**63, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer than ``width`` words has one shingle, its whole word
    sequence; a text without words has none.
    """
    hashes, begin = word_hashes(texts)
    for start, end in zip(begin[:-1], begin[1:]):
        words = hashes[start:end]
        n = max(min(len(words), 1), len(words) - width + 1)
        rolled = np.zeros(n, np.uint64)
        for k in range(min(width, len(words))):
            rolled = mix(rolled * np.uint64(3) + words[k:k + n])
        yield np.unique(rolled)


def signature(shingles: np.ndarray) -> np.ndarray:
    """128 minima of a non-empty set under independent hash functions."""
    least = np.full(HASHES, np.uint64(2**64 - 1))
    for at in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[at:at + 4096] * _FACTORS + _SHIFTS).min(axis=1))
    return least


def _sign(width: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    weights = np.uint64(1) << np.arange(0, 64, 2, dtype=np.uint64)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(shingle_sets(batch.column("text").to_pylist(), width))
            minima = np.array([signature(s) if len(s) else np.zeros(HASHES, np.uint64)
                               for s in sets], np.uint64).reshape(-1, HASHES)
            low = (minima >> np.uint64(32)) & np.uint64(3)
            packed = (low.reshape(len(sets), -1, 32) * weights).sum(axis=2, dtype=np.uint64)
            bands = minima.reshape(len(sets), -1, ROWS)
            keys = mix((mix(bands) * _PLACES).sum(axis=2, dtype=np.uint64)
                       + np.arange(bands.shape[1], dtype=np.uint64))
            totals = np.array([(s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64))
                               for s in sets], np.uint64).reshape(-1, 2)
            offsets = np.arange(len(sets) + 1, dtype=np.int32) * keys.shape[1]
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 *(pa.array(totals[:, i].astype(np.int64)) for i in (0, 1)),
                 *(pa.array(packed[:, i].astype(np.int64)) for i in range(len(PACKED))),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel().astype(np.int64)))],
                ["doc_id", "n_shingles", "set_a", "set_b", *PACKED, "bands"])

    return run


def _sets(width: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [s.astype(np.int64) for s in
                    shingle_sets(batch.column("text").to_pylist(), width)]
            yield pa.record_batch([batch.column("node"), pa.array(sets, pa.list_(pa.int64()))],
                                  ["node", "shingles"])

    return run


def _estimate(a: str, b: str) -> Column:
    """Similarity from equal 2-bit codes, less the quarter that is equal by chance."""
    differ = sum((F.bit_count((x := F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}")))
                              .bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(EVEN_BITS)))
                  for c in PACKED), F.lit(0))
    return ((HASHES - differ) / F.lit(HASHES) - 0.25) / 0.75


def _likely(a: str, b: str, percent: int) -> Column:
    """Whether two sets can reach the similarity, by their sizes and the estimate."""
    sizes = F.least(f"{a}.n_shingles", f"{b}.n_shingles") * 100 >= (
        F.greatest(f"{a}.n_shingles", f"{b}.n_shingles") * percent)
    return sizes & (_estimate(a, b) >= percent / 100 - SLACK)


def _alike(a: str, b: str, percent: int) -> Column:
    """Whether two full sets are similar enough."""
    both = F.size(F.array_intersect(a, b))
    return both * 100 >= (F.size(a) + F.size(b) - both) * percent


def _leaders(crowded: DataFrame) -> DataFrame:
    """For each bucket, the member that shares the most buckets with other nodes.

    Such a member is near the middle of its group, so most others link to it.
    """
    weights = crowded.groupBy("node").agg(F.sum("members").alias("weight"))
    return (crowded.select("band", "node").join(weights, "node")
            .groupBy("band").agg(F.max_by("node", "weight").alias("leader")))


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """For every document, its group of near duplicates.

    Two documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100 (80 or more). Returns one
    row per input row: doc_id, n_shingles, component_id (smallest doc_id
    reachable over links), kept (doc_id = component_id). Null texts count as
    empty; documents without words are linked with nothing and stay. doc_id is
    a unique number; rows without one stay and are linked with nothing.
    """
    signed = saved(texts_of(docs).mapInArrow(
        _sign(width), "doc_id long, n_shingles long, set_a long, set_b long, "
        + ", ".join(f"{c} long" for c in PACKED) + ", bands array<long>"))
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    same_set = ["set_a", "set_b", "n_shingles"]
    first = usable.groupBy(same_set).agg(F.min("doc_id").alias("node"))
    nodes = usable.join(first.withColumnRenamed("node", "doc_id"), [*same_set, "doc_id"],
                        "left_semi").withColumnRenamed("doc_id", "node").drop("set_a", "set_b")
    nodes = saved(nodes.dropDuplicates(["node"]))

    banded = nodes.select("node", F.explode("bands").alias("band"))
    sizes = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    crowded = saved(banded.join(sizes, "band"))
    pairs = (crowded.join(_leaders(crowded), "band").where("node <> leader")
             .select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct())
    sets = saved(texts_of(docs).withColumnRenamed("doc_id", "node")
                 .join(crowded.select("node").distinct(), "node", "left_semi")
                 .mapInArrow(_sets(width), "node long, shingles array<long>")
                 .join(nodes, "node"))
    links = saved(pairs.join(sets.alias("x"), F.col("a") == F.col("x.node"))
                  .join(sets.alias("y"), F.col("b") == F.col("y.node"))
                  .where(_likely("x", "y", percent) & _alike("x.shingles", "y.shingles", percent))
                  .select("a", "b"))
    groups = saved(components(links))

    labelled = crowded.select("band", "node").join(groups, "node", "left").select(
        "band", "node", F.coalesce("component", "node").alias("component"))
    split = labelled.groupBy("band").agg(F.min("component").alias("low"),
                                         F.max("component").alias("high")).where("low < high")
    members = labelled.join(split.select("band"), "band", "left_semi").join(sets, "node")
    x, y = members.alias("x"), members.alias("y")
    across = saved(x.join(y, (F.col("x.band") == F.col("y.band"))
                          & (F.col("x.component") < F.col("y.component"))
                          & _likely("x", "y", percent)
                          # Compare a pair in one of the buckets it shares, not in all.
                          & (F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("x.band"))
                          & _alike("x.shingles", "y.shingles", percent))
                   .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    if not across.isEmpty():
        groups = components(links.unionAll(across))

    found = first.join(groups, "node").select(*same_set, "component")
    joined = signed.select("doc_id", *same_set).join(
        first.join(found, same_set, "left").select(
            *same_set, F.coalesce("component", "node").alias("component")), same_set, "left")
    component = F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0),
                       F.col("component")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.col("doc_id").eqNullSafe(component).alias("kept"))
