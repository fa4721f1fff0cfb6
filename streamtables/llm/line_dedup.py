"""Dropping lines that many documents share.

The lines that repeat between documents are put into a sharded index: per
shard a minimal perfect hash function over the line hashes, and arrays of
fingerprints, document counts and keepers in the order it gives. The hashes of all
lines go to the tasks that hold their shards and are looked up there, so that a
task reads few shards however large the index is. Only the numbers of the lines to
drop come back to the documents.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtables.llm.batches import saved, slices, texts_of
from streamtables.llm.words import WHITE, mix
from streamtables.session import fresh_dir

SHARD_LINES = 1 << 18
NO_ID = np.iinfo(np.int64).min
ROW_KEY = ["doc_id", "hash1", "hash2"]  # rows that agree in these lose the same lines


class PerfectHash:
    """Minimal perfect hash of distinct pairs of 64-bit values.

    Level by level, keys that are alone in their place of a bit array get that
    place; the others go on to the next, smaller level. A key's number is the
    count of set bits before its place.
    """

    def __init__(self, sizes: list[int], words: np.ndarray) -> None:
        self.sizes, self.words = sizes, words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @staticmethod
    def _places(level: int, size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (mix((b if level % 2 else a) + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, a: np.ndarray, b: np.ndarray) -> PerfectHash:
        sizes, parts = [], [np.empty(0, np.uint64)]
        while len(a):
            size = 64 * (1 + len(a) * 3 // 128)
            at = cls._places(len(sizes), size, a, b)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            parts.append(np.packbits(alone, bitorder="little").view(np.uint64))
            a, b = a[~alone[at]], b[~alone[at]]
        return cls(sizes, np.concatenate(parts))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Numbers of the keys; of others, any number or -1."""
        found, base = np.full(len(a), -1), 0
        left = np.arange(len(a))
        for level, size in enumerate(self.sizes):
            at = base + self._places(level, size, a[left], b[left])
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = word[hit] & ((np.uint64(1) << bit[hit]) - np.uint64(1))
            found[left[hit]] = self.before[at[hit] >> 6] + np.bitwise_count(below)
            left, base = left[~hit], base + size
        return found


def line_hashes(text: bytes, min_length: int) -> list[tuple[int, int, int]]:
    """Line number and two 64-bit hashes of every line whose key is long enough.

    A line's key is the line without white space at both ends, A-Z lower-cased.
    """
    out = []
    for number, line in enumerate(text.lower().split(b"\n")):
        key = line.strip(WHITE)
        if len(key) >= min_length and (key.isascii() or len(key.decode("utf-8", "replace")) >= min_length):
            both = xxhash.xxh3_128_intdigest(key)
            out.append((number, both >> 64, both & 0xFFFFFFFFFFFFFFFF))
    return out


def _keys(min_length: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [(a, b, doc_id) for doc_id, text in
                    zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                    for a, b in {x[1:] for x in line_hashes(text, min_length)}]
            a, b, ids = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch([pa.array(np.array(x, np.uint64).astype(np.int64)) for x in (a, b)]
                                  + [pa.array(ids, pa.int64())], ["a", "b", "doc_id"])

    return run


def _numbered(min_length: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every long line of every text, with the columns that name its row."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [(row, *x) for row, text in enumerate(batch.column("text").to_pylist())
                     for x in line_hashes(text, min_length)]
            row, number, a, b = (np.array(x, np.uint64).astype(np.int64)
                                 for x in (zip(*found) if found else [()] * 4))
            named = batch.select(ROW_KEY).take(pa.array(row))
            yield pa.record_batch([*named.columns, pa.array(number), pa.array(a), pa.array(b)],
                                  [*ROW_KEY, "number", "a", "b"])

    return run


def _build_shard(key: tuple, table: pa.Table) -> pa.Table:
    a, b = (table.column(c).to_numpy().astype(np.uint64) for c in ("a", "b"))
    index = PerfectHash.build(a, b)
    order = np.empty(len(a), np.int64)
    order[index(a, b)] = np.arange(len(a))
    arrays = {"sizes": np.array(index.sizes, np.int64), "words": index.words, "prints": b[order],
              "documents": table.column("documents").to_numpy()[order],
              "keepers": table.column("keeper").to_numpy()[order]}
    return pa.table({"shard": pa.array([key[0].as_py()], pa.int64()),
                     **{k: pa.array([v.tobytes()], pa.binary()) for k, v in arrays.items()}})


@functools.lru_cache(maxsize=2)
def _shard(uri: str) -> tuple[PerfectHash, np.ndarray, np.ndarray, np.ndarray]:
    """One shard's arrays; lines come sorted by shard, so a worker needs few at a time."""
    system, path = FileSystem.from_uri(uri)
    with system.open_input_file(path) as handle:
        row = pq.ParquetFile(handle).read().to_pylist()[0]
    kinds = {"sizes": np.int64, "words": np.uint64, "prints": np.uint64, "documents": np.int64,
             "keepers": np.int64}
    sizes, *rest = (np.frombuffer(row[k], kind) for k, kind in kinds.items())
    return PerfectHash(sizes.tolist(), rest[0]), *rest[1:]


def _look_up(files: dict[int, str], min_documents: int) -> Callable[
        [Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The lines that are frequent and kept by another document."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch.column(c).to_numpy().astype(np.uint64) for c in ("a", "b"))
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
            home, drop = batch.column("shard").to_numpy(), np.zeros(len(a), bool)
            for shard in np.unique(home):
                if shard in files:
                    index, prints, documents, keepers = _shard(files[shard])
                    mine = np.flatnonzero(home == shard)
                    at = index(a[mine], b[mine])
                    known = (at >= 0) & (prints[at] == b[mine])
                    drop[mine] = known & (documents[at] >= min_documents) & (keepers[at] != ids[mine])
            yield batch.select([*ROW_KEY, "number"]).filter(pa.array(drop))

    return run


def _without(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every text without the lines whose numbers come with it."""
    for batch in slices(batches):
        texts, lines, dropped = [], [], []
        for text, numbers in zip(batch.column("text").to_pylist(), batch.column("numbers").to_pylist()):
            drop = set(numbers or ())
            lines.append(text.count(b"\n") + 1)
            dropped.append(len(drop))
            texts.append(b"\n".join([line for n, line in enumerate(text.split(b"\n")) if n not in drop])
                         if drop else text)
        yield pa.record_batch([batch.column("doc_id"), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64()),
                               pa.array(texts, pa.binary())], ["doc_id", "n_lines", "n_dropped", "text"])


def _home(shards: int) -> Column:
    """A line's shard: its first hash, read as unsigned, modulo the number of shards."""
    return F.expr("cast(cast(a as decimal(20,0)) + if(a < 0, 18446744073709551616, 0) as decimal(20,0))"
                  f" % {shards}").cast("long")


def drop_repeated_lines(docs: DataFrame, min_documents: int = 5, min_length: int = 40) -> DataFrame:
    """Every document without the lines that at least ``min_documents`` documents hold.

    Lines are equal when their keys are (see ``line_hashes``); keys of fewer than
    ``min_length`` characters are left alone. The document with the largest
    doc_id that holds a line keeps it, each time it occurs there. Returns one row
    per input row: doc_id, n_lines (before), n_dropped and text (what remains, as
    UTF-8 bytes). Null and empty texts have one empty line. Rows without doc_id
    keep a line only where no other document holds it.
    """
    lines = texts_of(docs).mapInArrow(_keys(min_length), "a long, b long, doc_id long")
    repeated = saved(lines.groupBy("a", "b").agg(
        F.count("*").alias("documents"), F.coalesce(F.max("doc_id"), F.lit(int(NO_ID))).alias("keeper"))
        .where("documents > 1"))
    shards = max(1, -(-repeated.count() // SHARD_LINES))
    folder = fresh_dir(docs.sparkSession, "line-index")
    (repeated.withColumn("shard", _home(shards)).groupBy("shard").applyInArrow(
        _build_shard, "shard long, sizes binary, words binary, prints binary, documents binary, "
                      "keepers binary").write.partitionBy("shard").parquet(folder))
    files = {}
    if not repeated.isEmpty():
        files = {r["shard"]: r["file_path"] for r in docs.sparkSession.read.parquet(folder)
                 .select("shard", "_metadata.file_path").collect()}
    rows = (texts_of(docs).withColumn("hash1", F.xxhash64("text"))
            .withColumn("hash2", F.xxhash64(F.lit(1), "text")))
    # Ranges of (shard, document) are of even size, also where one line is in most documents.
    dropped = (rows.mapInArrow(_numbered(min_length), "doc_id long, hash1 long, hash2 long, number long, "
                                                      "a long, b long")
               .withColumn("shard", _home(shards)).repartitionByRange("shard", "doc_id", "hash1")
               .sortWithinPartitions("shard")
               .mapInArrow(_look_up(files, min_documents), "doc_id long, hash1 long, hash2 long, number long")
               .groupBy(*ROW_KEY).agg(F.collect_set("number").alias("numbers")).alias("dropped"))
    same_row = [F.col(f"rows.{c}").eqNullSafe(F.col(f"dropped.{c}")) for c in ROW_KEY]
    return (rows.alias("rows").join(dropped.hint("merge"), same_row, "left")
            .select("rows.doc_id", "text", "numbers")
            .mapInArrow(_without, "doc_id long, n_lines long, n_dropped long, text binary"))
