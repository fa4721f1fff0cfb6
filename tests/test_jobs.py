"""Behaviour of the writing jobs: completeness, idempotence, stream equals batch."""

from __future__ import annotations

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from streamtables.functions.records import envelope_records
from streamtables.plans import topic_reports
from streamtables.sources.envelopes import ENVELOPE_SCHEMA, read_envelope_stream, topic_read
from tests.compare import spark_rows


def test_quarantine_and_clean_split_every_record_once(spark, odd):
    clean, bad = topic_reports.quarantine_split(spark, odd)
    msgs = topic_reports.topic_messages(spark, odd, "profile_updates")
    recs = envelope_records(msgs, keep=["partition", "offset", "timestamp"])
    keys = ["partition", "offset", "item"]
    record_keys = Counter(spark_rows(recs.select(*keys)))
    clean_keys = Counter(spark_rows(clean.select(*keys)))
    bad_record_keys = Counter(spark_rows(
        bad.where(~F.col("reason").isin("tombstone", "blank")).select(*keys)))
    assert clean_keys + bad_record_keys == record_keys
    assert not (set(clean_keys) & set(bad_record_keys))
    empty = msgs.where(F.col("value").isNull()
                       | F.col("value").cast("string").rlike(r"^\s*$")).count()
    assert bad.where(F.col("reason").isin("tombstone", "blank")).count() == empty
    valid = recs.where(F.col("id").isNotNull() & F.col("time").isNotNull()).count()
    assert clean.count() == valid


def test_topic_read_as_stream_equals_batch(spark, sf0001):
    batch = topic_reports.topic_read_updates(spark, sf0001)
    stream = read_envelope_stream(spark, sf0001, glob="envelopes.parquet")
    out = tempfile.mkdtemp(prefix="topic-read-")
    query = (topic_read(stream, "profile_updates").writeStream.format("parquet")
             .option("path", f"{out}/rows").option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    streamed = spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{out}/rows")
    assert Counter(spark_rows(streamed)) == Counter(spark_rows(batch))
    latest = topic_reports.topic_read_updates(spark, sf0001, start="latest")
    assert latest.count() == 0
