"""Streaming jobs: replay, restart from checkpoint, replayed batches, stream equals batch."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from streamtables.sources.envelopes import (ENVELOPE_SCHEMA, read_envelope_stream,
                                            topic_read)

BASE = dt.datetime(2026, 11, 2, 6, 0, 0, tzinfo=dt.timezone.utc)


def envelope(offset, value, seconds, topic="profile_updates", key=b"k", partition=0):
    raw = None if value is None else value.encode()
    return (key, raw, topic, partition, offset, BASE + dt.timedelta(seconds=seconds), 0)


def write_file(spark, folder, name, rows):
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def upd(i, n, t):
    return f'{{"id":{i},"name":"{n}","time":{t}}}'


def table_rows(spark, table):
    return Counter(tuple(r) for r in spark.table(table).collect())


def event(offset, i, n, second, arrival):
    return envelope(offset, f'{{"id":{i},"name":"{n}","time":{1793599200 + second}}}', arrival,
                    topic="profile_events")


def test_published_messages_stream_back_in_full(spark):
    from streamtables.sources.topics import publish

    folder = tempfile.mkdtemp(prefix="published-")
    for _ in range(2):
        messages = spark.range(25).select(F.lit("k").cast("binary").alias("key"),
                                          F.col("id").cast("string").cast("binary").alias("value"))
        publish(messages, "out", {"folder": folder})
    stream = topic_read(read_envelope_stream(spark, f"{folder}/out"), "out")
    query = (stream.writeStream.format("parquet").option("path", f"{folder}/back")
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.read.parquet(f"{folder}/back").count() == 50
