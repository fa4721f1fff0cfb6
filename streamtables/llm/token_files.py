"""Token ids in compressed files that answer queries: one wavelet matrix per file.

Each file holds the ids of consecutive documents. Bit-plane by bit-plane, from
the highest, the ids are split stably by that bit; counts of set bits then lead
from plane to plane. So single ids, occurrence counts and places of a token are
found without unpacking the file, and all ids can be read back in order.
"""

from __future__ import annotations

import functools
import json
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtables.llm.batches import saved, shuffle_partitions, slices
from streamtables.llm.tokens import encoder
from streamtables.session import fresh_dir

FILE_TOKENS = 2 << 20
MAGIC = b"WVLT0001"


class WaveletMatrix:
    """A sequence of ids as bit-planes with rank support."""

    def __init__(self, length: int, zeros: list[int], planes: list[np.ndarray]) -> None:
        self.length, self.zeros, self.planes = length, zeros, planes  # planes: packed, in 64-bit words

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        zeros, planes = [], []
        if ids.max(initial=1) < 1 << 16:
            ids = ids.astype(np.uint16)
        for plane in reversed(range(int(ids.max(initial=1)).bit_length())):
            bits = (ids >> plane & 1).astype(bool)
            packed = np.packbits(bits, bitorder="little")
            planes.append(np.pad(packed, (0, -len(packed) % 8)).view(np.uint64))
            ids = np.concatenate([ids[~bits], ids[bits]])
            zeros.append(len(bits) - int(np.count_nonzero(bits)))
        return cls(len(ids), zeros, planes)

    @functools.cached_property
    def before(self) -> list[np.ndarray]:
        """For each plane, the set bits before each 64-bit word."""
        return [np.concatenate([[0], np.cumsum(np.bitwise_count(p), dtype=np.int64)]) for p in self.planes]

    def _ones(self, plane: int, at: int) -> int:
        """Set bits of a plane before position ``at``."""
        word, bit = at >> 6, at & 63
        part = int(self.planes[plane][word]) & ((1 << bit) - 1) if bit else 0
        return int(self.before[plane][word]) + part.bit_count()

    def __getitem__(self, at: int) -> int:
        value = 0
        for plane, zeros in enumerate(self.zeros):
            ones = self._ones(plane, at)
            bit = int(self.planes[plane][at >> 6]) >> (at & 63) & 1
            at = zeros + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        start = 0
        for plane, zeros in enumerate(self.zeros):
            a, b = self._ones(plane, start), self._ones(plane, end)
            one = token >> (len(self.zeros) - 1 - plane) & 1
            start, end = (zeros + a, zeros + b) if one else (start - a, end - b)
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before position ``end`` (default: all)."""
        if token >> len(self.zeros):
            return 0
        start, stop = self._range(token, self.length if end is None else end)
        return stop - start

    def find(self, token: int, nth: int) -> int:
        """Position of the nth occurrence (from 0) of ``token``, or -1."""
        if not 0 <= nth < self.count(token):
            return -1
        low, high = 0, self.length - 1  # the first position up to which nth + 1 occur
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.count(token, middle + 1) > nth else (middle + 1, high)
        return low

    def ids(self) -> np.ndarray:
        """All ids in order."""
        ids = np.zeros(self.length, np.uint32)
        for level, (zeros, words) in enumerate(zip(reversed(self.zeros), reversed(self.planes))):
            bits = np.unpackbits(words.view(np.uint8), count=self.length, bitorder="little").astype(bool)
            merged = np.empty_like(ids)
            merged[~bits] = ids[:zeros]
            merged[bits] = ids[zeros:] | np.uint32(1 << level)
            ids = merged
        return ids


def write_file(folder: str, doc_ids: list[int | None], sizes: list[int], ids: np.ndarray) -> str:
    """Write one file of documents and their ids under a new name; returns its URI.

    After the magic: the header's length (4 bytes), a JSON header, then the
    document table and every plane, each compressed by zstandard.
    """
    matrix, squeeze = WaveletMatrix.build(ids), zstandard.ZstdCompressor(level=1).compress
    table = squeeze(json.dumps([doc_ids, sizes]).encode())
    planes = [squeeze(p.tobytes()) for p in matrix.planes]
    header = json.dumps({"tokens": matrix.length, "zeros": matrix.zeros, "documents": len(table),
                         "planes": [len(p) for p in planes]}).encode()
    uri = f"{folder}/{uuid.uuid4().hex}.tokens"
    system, path = FileSystem.from_uri(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    with system.open_output_stream(path) as out:
        out.write(b"".join([MAGIC, len(header).to_bytes(4, "little"), header, table, *planes]))
    return uri


def read_file(uri: str) -> tuple[list[int | None], list[int], WaveletMatrix]:
    """Documents, their sizes in ids, and the ids of one file."""
    system, path = FileSystem.from_uri(uri)
    with system.open_input_file(path) as handle:
        if handle.read(8) != MAGIC:
            raise ValueError(f"{uri} is no token file")
        header = json.loads(handle.read(int.from_bytes(handle.read(4), "little")))
        unpack = zstandard.ZstdDecompressor().decompress
        doc_ids, sizes = json.loads(unpack(handle.read(header["documents"])))
        planes = [np.frombuffer(unpack(handle.read(n)), np.uint64) for n in header["planes"]]
    return doc_ids, sizes, WaveletMatrix(header["tokens"], header["zeros"], planes)


def _write(folder: str, tokenizer: str, end_id: int) -> Callable[
        [Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        doc_ids: list[int | None] = []
        found: list[bytes] = []

        def flush() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(found), np.uint32)
            uri = write_file(folder, doc_ids, [len(x) // 4 for x in found], ids)
            row = {"first_id": doc_ids[0], "last_id": doc_ids[-1], "tokens": len(ids), "file": uri}
            doc_ids.clear()
            found.clear()
            return pa.RecordBatch.from_pylist([row], pa.schema(
                [("first_id", pa.int64()), ("last_id", pa.int64()), ("tokens", pa.int64()),
                 ("file", pa.string())]))

        for batch in slices(batches, limit=1 << 20):
            doc_ids += batch.column("doc_id").to_pylist()
            found += [ids + end for ids in encode(batch.column("text").to_pylist())]
            if sum(map(len, found)) >= 4 * FILE_TOKENS:
                yield flush()
        if found:
            yield flush()

    return run


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode all documents and write their ids, in ascending doc_id order, to ``folder``.

    Every document ends with ``end_id``; null texts count as empty. Returns the
    files written: first_id, last_id, tokens, file and start (ids in all files
    before it). Files of failed attempts are not listed. ``folder`` is a URI that
    all executors reach; by default a new one in the shared folder.
    """
    folder = folder or fresh_dir(docs.sparkSession, "token-files")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    files = saved(rows.repartitionByRange(shuffle_partitions(docs), "doc_id").sortWithinPartitions("doc_id")
                  .mapInArrow(_write(folder, tokenizer, end_id),
                              "first_id long, last_id long, tokens long, file string"))
    # One row per file of some two million ids, so this window stays small.
    earlier = Window.orderBy(F.col("first_id").asc_nulls_first(), F.col("last_id").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents of the listed files: doc_id, start, n_tokens and ids.

    start counts the ids of all documents before; ids are little-endian unsigned
    32-bit integers.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                doc_ids, sizes, matrix = read_file(uri)
                ends = np.cumsum(sizes, dtype=np.int64)
                data = matrix.ids().tobytes()
                for at in range(0, len(sizes), 1000):
                    part = slice(at, at + 1000)
                    begin = ends[part] - np.array(sizes[part])
                    # Copies, not memoryviews: pyarrow never releases a view it was given,
                    # so each would keep the whole file's ids in the worker.
                    yield pa.record_batch(
                        [pa.array(doc_ids[part], pa.int64()), pa.array(start + begin),
                         pa.array(sizes[part], pa.int64()),
                         pa.array([data[4 * a:4 * b] for a, b in zip(begin, ends[part])], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])

    spread = files.select("file", "start").repartition(shuffle_partitions(files), "file")
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
