"""Topics written anew with more partitions, and reports of the fields that payloads carry."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from streamtables.functions.fields import object_fields
from streamtables.operators.repartition import murmur2, partition_of_key, repartition_topic
from streamtables.session import fresh_dir
from streamtables.sources.envelopes import ENVELOPE_SCHEMA

# Keys and their signed hashes under Kafka's producers.
HASHES = {"21": -973932308, "foobar": -790332482, "a-little-bit-long-string": -985981536,
          "a-little-bit-longer-string": -1486304829, "abc": 479470107}


def test_keys_hash_as_under_producers(spark):
    rows = spark.createDataFrame([(k,) for k in [*HASHES, ""]], "key string").withColumn(
        "hash", murmur2(F.col("key").cast("binary"))).collect()
    got = {r.key: r.hash - (1 << 32 if r.hash >= 1 << 31 else 0) for r in rows}
    assert {k: got[k] for k in HASHES} == HASHES
    assert got[""] is not None


def _bytes(value):
    return None if value is None else bytes(value)


def test_a_topic_with_more_partitions_keeps_its_order(spark):
    draw, start = random.Random(3), dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(draw.choice([None, b"1", b"1", b"1", b"", b"key", b"77"]), f"{p} {o}".encode(), "t", p, o * 3,
             start + dt.timedelta(seconds=9999 if (p, o) == (1, 50) else o // 4 + draw.randint(-2, 2)), 0)
            for p in range(3) for o in range(200)]
    messages = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    homes = {_bytes(r.key): r.home for r in messages.select(
        "key", partition_of_key(F.col("key"), 6).alias("home")).distinct().collect()}
    clocks, latest = [], {}
    for row in rows:
        latest[row[3]] = max(latest.get(row[3], row[5]), row[5])
        clocks.append((latest[row[3]], row[3], row[4], row))
    want, used, turn = {}, [0] * 6, 0
    for _, partition, offset, row in sorted(clocks, key=lambda x: x[:3]):
        home = homes[row[0]]
        if row[0] is None:
            home, turn = turn % 6, turn + 1
        want[partition, offset] = (home, used[home], row[0], row[1], row[5])
        used[home] += 1
    log = repartition_topic(messages, 6, fresh_dir(spark, "topics")).collect()
    got = {(r.old_partition, r.old_offset): (r.partition, r.offset, _bytes(r.key), _bytes(r.value),
                                             r.timestamp.astimezone(dt.timezone.utc)) for r in log}
    assert len(log) == len(rows) and got == want
    assert repartition_topic(messages.limit(0), 1, fresh_dir(spark, "topics")).count() == 0


def test_fields_of_payloads():
    assert object_fields('{"a": 1, "a": 2, "a": 1.0, "b c": {"x": 1}, "": null}') == [
        "decimal a", "integer a", "null ", "object b c"]
    assert object_fields('[{"a": true}, 7, [{"b": 1}], {"a": false, "\\u0061": []}]') == [
        "boolean a", "array a", "boolean a"]
    assert object_fields('{"n": 123456789012345678901234567890, "e": 1e3, "\\ud800": "x"}') == [
        "decimal e", "integer n", "string �"]
    for text in (None, "", " ", "plain", '{"a": 1', '{"a": NaN}', '{"a": 1} {}', '"{}"', "7", "[" * 100_000):
        assert object_fields(text) == []
