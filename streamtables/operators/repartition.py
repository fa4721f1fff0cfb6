"""Moving a topic to another number of partitions without breaking the order of updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtables.operators.ordered import numbered, prior_max, with_parts
from streamtables.session import staged

# 32-bit murmur2, as Kafka's producers hash keys: its seed and its multiplier.
SEED = 0x9747B28C
FACTOR = 0x5BD1E995
UNSIGNED = 0xFFFFFFFF

LOG_ORDER = ["clock", "partition", "offset"]


def murmur2(data: Column) -> Column:
    """The murmur2 hash of binary ``data`` as an unsigned 32-bit number in a long."""
    digits, size = F.hex(data), F.octet_length(data)

    def times(x: Column) -> Column:
        return (x * FACTOR).bitwiseAND(F.lit(UNSIGNED))

    def fold(x: Column, bits: int) -> Column:
        return x.bitwiseXOR(F.shiftright(x, bits))

    def word(i: Column) -> Column:
        """Up to four bytes from 4 * i on, the first one lowest."""
        pairs = [F.substring(digits, i * 8 + at, F.lit(2)) for at in (7, 5, 3, 1)]
        return F.conv(F.concat(*pairs), 16, 10).cast("long")

    def step(h: Column, i: Column) -> Column:
        return times(h).bitwiseXOR(times(fold(times(word(i)), 24)))

    def finish(h: Column) -> Column:
        rest = F.when(size % 4 == 0, h).otherwise(times(h.bitwiseXOR(word(F.floor(size / 4).cast("int")))))
        return fold(times(fold(rest, 13)), 15)

    words = F.when(size >= 4, F.sequence(F.lit(0), F.floor(size / 4).cast("int") - 1)).otherwise(
        F.array().cast("array<int>"))
    return F.aggregate(words, F.lit(SEED).cast("long").bitwiseXOR(size.cast("long")), step, finish)


def partition_of_key(key: Column, partitions: int) -> Column:
    """Where Kafka's producers put a message with this key; null without a key."""
    return (murmur2(key).bitwiseAND(F.lit(0x7FFFFFFF)) % partitions).cast("int")


def new_positions(messages: DataFrame, partitions: int) -> DataFrame:
    """Where each message of a topic goes: partition, offset, new_partition, new_offset.

    ``messages`` has one row per message. Those with a key go where producers would
    put them, the others take turns. All keep the order of their clocks, then of
    their old partition and offset. A message's clock is the latest timestamp that
    its partition had reached by then, so two messages of one old partition never
    swap. Only positions, times and hashes are sorted, in parts of equal size.
    """
    log = with_parts(messages.select("partition", "offset", "timestamp",
                                     partition_of_key(F.col("key"), partitions).alias("new_partition")),
                     ["partition"], "offset")
    clocked = staged(prior_max(log, ["partition"], "part", ["offset"], "timestamp").select(
        "partition", "offset", "new_partition", F.greatest("timestamp", "prior_max").alias("clock")),
        "message-clocks")
    without_key = with_parts(clocked.where("new_partition IS NULL"), ["clock", "partition"], "offset",
                             scan_by=[])
    in_turn = numbered(without_key, [], "part", LOG_ORDER, "turn").withColumn(
        "new_partition", (F.col("turn") % partitions).cast("int"))
    placed = clocked.where("new_partition IS NOT NULL").unionByName(in_turn.select(*clocked.columns))
    return numbered(with_parts(placed, ["new_partition", "clock", "partition"], "offset",
                               scan_by=["new_partition"]),
                    ["new_partition"], "part", LOG_ORDER, "new_offset").select(
        "partition", "offset", "new_partition", "new_offset")


def repartition_topic(messages: DataFrame, partitions: int, path: str) -> DataFrame:
    """Write a topic's messages to ``path`` as a log of ``partitions`` partitions.

    Key, value and timestamp stay as they are. Files hold ranges of the new log, in
    its order. Returns the new log with each message's old_partition and old_offset.
    """
    moved = messages.join(new_positions(messages, partitions), ["partition", "offset"]).select(
        "key", "value", "topic", F.col("new_partition").alias("partition"), F.col("new_offset").alias("offset"),
        "timestamp", "timestampType", F.col("partition").alias("old_partition"),
        F.col("offset").alias("old_offset"))
    (moved.repartitionByRange("partition", "offset").sortWithinPartitions("partition", "offset")
     .write.parquet(path))
    return messages.sparkSession.read.schema(moved.schema).parquet(path)
