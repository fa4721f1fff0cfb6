"""Publishing messages to a topic: Kafka, or a folder of envelope files.

The folder transport is Spark's own Parquet sink writing the envelope schema;
it is how jobs run where no broker is reachable. It promises no offsets or
ordering: the partition is derived from the key like a default partitioner
would, and offsets stay null.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtables.sources.envelopes import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA


def as_message(key: Column | str | None, value: Column) -> list[Column]:
    """(key, value) columns as binary; a string key is a constant key text."""
    if key is None:
        key_col = F.lit(None).cast("binary")
    elif isinstance(key, str):
        key_col = F.lit(key).cast("binary")
    else:
        key_col = key.cast("binary")
    return [key_col.alias("key"), value.cast("binary").alias("value")]


def _next_offset(messages: DataFrame, path: str) -> int:
    """An offset beyond all that the topic folder holds; 0 for a new topic."""
    try:
        stored = messages.sparkSession.read.schema(ENVELOPE_SCHEMA).parquet(path)
    except AnalysisException:
        return 0
    last = stored.agg(F.max("offset")).first()[0]
    return 0 if last is None else last + 1


def publish(messages: DataFrame, topic: str, transport: dict, partitions: int = 8) -> None:
    """Write (key, value) rows to ``topic``; every replica acknowledges each write.

    ``transport`` is ``{"kafka": {"kafka.bootstrap.servers": ...}}`` or
    ``{"folder": path}``.
    """
    if "kafka" in transport:
        options = {"kafka.acks": "all", **transport["kafka"]}
        (messages.select("key", "value").write.format("kafka").options(**options)
         .option("topic", topic).save())
        return
    folder = transport["folder"]
    partition = F.when(F.col("key").isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64("key"), F.lit(partitions))).cast("int")
    envelopes = messages.select(
        "key", "value", F.lit(topic).alias("topic"), partition.alias("partition"),
        (F.monotonically_increasing_id() + _next_offset(messages, f"{folder}/{topic}")).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"))
    envelopes.select(*ENVELOPE_COLUMNS).write.mode("append").parquet(f"{folder}/{topic}")


def published(spark, topic: str, transport: dict) -> DataFrame:
    """Read back what a folder transport holds for ``topic``."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{transport['folder']}/{topic}")
