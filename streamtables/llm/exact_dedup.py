"""Exact duplicates of whole texts, found with a cuckoo-filter index.

Texts are equal when identical after lower-casing A-Z. A text is known by the
SHA-256 of its normalised UTF-8 form. The digests are dealt over shards; each
shard keeps a cuckoo filter of its live digests and, bucketed like the filter,
the stored keys: full digest, largest doc_id and number of copies. A digest
the filter does not know is new. A hit is checked against the stored keys of
its bucket. Digests can leave the index again, and a full filter is rebuilt at
twice the size from the stored keys.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtables.llm.batches import ascii_lower, shuffle_partitions

SLOTS = 4  # fingerprints in a bucket
MAX_KICKS = 200
LIVE_SCHEMA = "digest binary, keep_id long, copies long"


class CuckooFilter:
    """16-bit fingerprints of 64-bit hashes, each in one of two buckets."""

    def __init__(self, buckets: int) -> None:
        self.mask = buckets - 1  # buckets is a power of two
        self.slots = array("H", bytes(2 * SLOTS * buckets))

    def places(self, key: int) -> tuple[int, int, int]:
        """The fingerprint (never 0) and its two buckets."""
        mark = (key & 0xFFFF) or 1
        first = (key >> 16) & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ ((mark * 0x5BD1E995 >> 8) & self.mask)

    def _put(self, bucket: int, mark: int) -> bool:
        for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
            if not self.slots[slot]:
                self.slots[slot] = mark
                return True
        return False

    def contains(self, key: int) -> bool:
        mark, first, second = self.places(key)
        slots = self.slots
        return (mark in slots[first * SLOTS:first * SLOTS + SLOTS]
                or mark in slots[second * SLOTS:second * SLOTS + SLOTS])

    def insert(self, key: int) -> bool:
        """False if no free slot was found; the filter must then be rebuilt larger."""
        mark, bucket, second = self.places(key)
        if self._put(bucket, mark) or self._put(second, mark):
            return True
        for kick in range(MAX_KICKS):
            slot = bucket * SLOTS + (mark + kick) % SLOTS
            self.slots[slot], mark = mark, self.slots[slot]
            bucket = self._other(bucket, mark)
            if self._put(bucket, mark):
                return True
        return False

    def delete(self, key: int) -> None:
        """Forget one insertion of a key that was inserted."""
        mark, *both = self.places(key)
        for bucket in both:
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self.slots[slot] == mark:
                    self.slots[slot] = 0
                    return


class LiveTexts:
    """One shard of the index: a cuckoo filter before bucketed stored keys."""

    def __init__(self, buckets: int = 1024) -> None:
        self._start(buckets)

    def _start(self, buckets: int) -> None:
        self.filter = CuckooFilter(buckets)
        self.stored: dict[int, list[list]] = {}

    def _bucket(self, key: int) -> list[list]:
        return self.stored.setdefault((key >> 16) & self.filter.mask, [])

    def add(self, digest: bytes, doc_id: int | None, copies: int) -> None:
        """Count copies of a text; its largest doc_id is the one that stays."""
        key = int.from_bytes(digest[:8], "big")
        if self.filter.contains(key):
            for entry in self._bucket(key):
                if entry[0] == digest:
                    if entry[1] is None or (doc_id is not None and doc_id > entry[1]):
                        entry[1] = doc_id
                    entry[2] += copies
                    return
        self._bucket(key).append([digest, doc_id, copies])
        if not self.filter.insert(key):
            self._grow()

    def remove(self, digest: bytes) -> None:
        """Take a text with all its copies out of the index."""
        key = int.from_bytes(digest[:8], "big")
        if self.filter.contains(key):
            bucket = self._bucket(key)
            for i, entry in enumerate(bucket):
                if entry[0] == digest:
                    del bucket[i]
                    self.filter.delete(key)
                    return

    def _grow(self) -> None:
        entries = list(self)
        buckets = (self.filter.mask + 1) * 2
        while True:
            self._start(buckets)
            if all(self.filter.insert(int.from_bytes(e[0][:8], "big")) for e in entries):
                break
            buckets *= 2
        for entry in entries:
            self._bucket(int.from_bytes(entry[0][:8], "big")).append(entry)

    def __iter__(self) -> Iterator[list]:
        for bucket in self.stored.values():
            yield from bucket


def digests(docs: DataFrame) -> DataFrame:
    """doc_id and the SHA-256 of the normalised text of every document."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.unhex(F.sha2(ascii_lower(F.col("text")), 256)).alias("digest"))


def _collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the copies inside each batch, so that a flood of copies travels as few rows."""
    for batch in batches:
        table = pa.Table.from_batches([batch]).group_by(["digest", "removed"]).aggregate(
            [("keep_id", "max"), ("copies", "sum")])
        yield from table.rename_columns(["digest", "removed", "keep_id", "copies"]).select(
            ["digest", "keep_id", "copies", "removed"]).combine_chunks().to_batches()


def _index_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    live, gone = LiveTexts(), []
    for batch in batches:
        for digest, doc_id, copies, removed in zip(*(c.to_pylist() for c in batch.columns)):
            if removed:
                gone.append(digest)
            else:
                live.add(digest, doc_id, copies)
    for digest in gone:
        live.remove(digest)
    rows = list(live)
    for at in range(0, len(rows), 10_000):
        some = list(zip(*rows[at:at + 10_000]))
        yield pa.record_batch([pa.array(some[0], pa.binary()), pa.array(some[1], pa.int64()),
                               pa.array(some[2], pa.int64())], ["digest", "keep_id", "copies"])


def live_texts(docs: DataFrame, index: DataFrame | None = None,
               removed: DataFrame | None = None, shards: int | None = None) -> DataFrame:
    """The index after adding ``docs``: digest, keep_id and copies of every live text.

    ``index`` is an earlier result to go on from. The texts of ``removed`` leave
    the index with all their copies. Each shard holds its live digests in one
    task's memory, so ``shards`` (default: the session's shuffle partitions)
    grows with the corpus. Rows without a doc_id count as copies but stay only
    where no copy has one.
    """
    rows = digests(docs).select("digest", F.col("doc_id").alias("keep_id"),
                                F.lit(1).cast("long").alias("copies"),
                                F.lit(False).alias("removed"))
    if removed is not None:
        rows = rows.unionByName(digests(removed).select(
            "digest", F.col("doc_id").alias("keep_id"), F.lit(0).cast("long").alias("copies"),
            F.lit(True).alias("removed")))
    rows = rows.mapInArrow(_collapse, LIVE_SCHEMA + ", removed boolean")
    if index is not None:
        rows = rows.unionByName(index.select("digest", "keep_id", "copies",
                                             F.lit(False).alias("removed")))
    return (rows.repartition(shards or shuffle_partitions(docs), "digest")
            .mapInArrow(_index_shard, LIVE_SCHEMA))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every document, which copy of its text stays.

    Returns one row per input row: doc_id, keep_id (largest doc_id with an equal
    text), group_size, kept, text_sha256 (lowercase hex). Null texts count as
    empty, and all empty texts are equal. Rows that repeat a doc_id share its
    fate. An empty table gives no rows.
    """
    repeated = live_texts(docs).where("copies > 1")
    joined = digests(docs).join(repeated, "digest", "left")
    return joined.select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
