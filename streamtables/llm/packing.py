"""Packing documents into training sequences of fixed length.

A document is its token ids and an end id. It is cut into full sequences and
one rest. Rests are packed by first-fit decreasing in groups of pieces drawn by
a hash of all their columns, so that missing or repeated ids and the pieces of a
giant document spread over the groups. A tournament tree over the free room of a
group's open sequences finds the first one with room in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtables.llm.batches import slices
from streamtables.llm.tokens import encoder

GROUP_PIECES = 8192
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


class RoomTree:
    """First of ``n`` bins, all with the same room at first, that can take a size."""

    def __init__(self, n: int, room: int) -> None:
        self.leaves = 1 << max(0, n - 1).bit_length()
        self.most = [room] * (2 * self.leaves)

    def take(self, size: int) -> int:
        """Put ``size`` into the first bin with that much room and return the bin."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < size:
                node += 1
        most[node] -= size
        found = node - self.leaves
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return found


def first_fit_decreasing(lengths: list[int], room: int) -> list[tuple[int, int]]:
    """Bin and offset of each piece; no length may exceed ``room``."""
    tree, filled = RoomTree(len(lengths), room), [0] * len(lengths)
    out = [(0, 0)] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = tree.take(lengths[i])
        out[i] = (at, filled[at])
        filled[at] += lengths[i]
    return out


def _cut(path: str, end_id: int, room: int) -> Callable[
        [Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        for batch in slices(batches):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(),
                                   encode(batch.column("text").to_pylist())):
                ids += end
                total = len(ids) // 4
                rows += [(doc_id, at, min(room, total - at), total, ids[4 * at:4 * (at + room)])
                         for at in range(0, total, room)]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (
                *[pa.int64()] * 4, pa.binary()))], ["doc_id", "start", "length", "doc_tokens", "ids"])

    return run


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int, room: int = 2048) -> DataFrame:
    """Token ids of every document with its end id, in pieces of at most ``room``.

    Columns: doc_id, start (ids of the document before the piece), length,
    doc_tokens, and ids as little-endian unsigned 32-bit integers. Null texts
    count as empty and give the end id alone.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(_cut(tokenizer, end_id, room), PIECE_SCHEMA)


def most_pieces(docs: DataFrame, room: int = 2048) -> int:
    """The largest number of pieces that ``docs`` can give: no token is shorter than a byte."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.agg(F.coalesce(F.sum(F.floor(size / room) + 1), F.lit(0))).first()[0]


def pack(pieces: DataFrame, most: int, room: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with sequence_id and offset: which sequence each lies in, and where.

    ``most`` is the largest number of pieces there can be (see ``most_pieces``). It
    sets the number of groups packed apart, so that a group stays small however long
    the documents are. Sequences are filled from offset 0 without gaps. Every other
    column of ``pieces`` is kept.
    """
    groups = max(1, -(-most // group_pieces))
    schema = pieces.drop("sequence_id", "offset").schema.add("sequence_id", "long").add("offset", "long")

    def run(key: tuple, table: pa.Table) -> pa.Table:
        table = table.drop_columns(["_group"])
        placed = first_fit_decreasing(table.column("length").to_pylist(), room)
        return (table.append_column("sequence_id", pa.array(
                    [key[0].as_py() + groups * at for at, _ in placed], pa.int64()))
                .append_column("offset", pa.array([offset for _, offset in placed], pa.int64())))

    rest = pieces.drop("sequence_id", "offset")
    group = F.pmod(F.xxhash64(*rest.columns), F.lit(groups))
    return rest.withColumn("_group", group).groupBy("_group").applyInArrow(run, schema)
