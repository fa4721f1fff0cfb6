"""Consumer positions and the record counts that the snapshot job logs on every slide."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from streamtables.operators import offsets
from streamtables.plans import catalog_jobs
from streamtables.session import fresh_name

COMMITS = "group_id string, topic string, partition int, next_offset long, committed_at timestamp"
SLIDE = dt.timedelta(seconds=15)


def at(minutes: float) -> dt.datetime:
    return dt.datetime(2026, 11, 2, 6, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)


def check_counts(counted, by_window, arrivals):
    """One row per slide from the first arrival to the last, zeros included."""
    got = {row.window_end: row["count"] for row in counted.collect()}
    want = {row.window_end: row["count"] for row in by_window.collect()}
    first, last = arrivals.agg(F.min("timestamp"), F.max("timestamp")).first()
    assert counted.count() == len(got)
    assert min(got) - SLIDE <= first < min(got) and max(got) - SLIDE <= last < max(got)
    assert len(got) == (max(got) - min(got)) / SLIDE + 1
    assert got == {end: want.get(end, 0) for end in got}


def test_starting_offsets_as_text(spark):
    commits = spark.createDataFrame([
        ("g", "b", 0, 3, at(0)), ("g", "a", 10, 7, at(0)), ("g", "a", 2, 5, at(0)),
        ("g", "a", 2, 4, at(1)), ("h", "b", 0, 1, at(0))], COMMITS)
    messages = spark.createDataFrame(
        [("a", 0, 15), ("a", 0, 16), ("a", 2, 1), ("b", 0, 0), ("c", 0, 0)],
        "topic string, partition int, offset long")
    got = {r.group_id: r.starting_offsets for r in offsets.starting_offsets(commits, messages).collect()}
    assert got == {"g": '{"a":{"0":15,"2":4,"10":7},"b":{"0":3}}', "h": '{"b":{"0":1}}'}
    assert json.loads(got["g"])["a"]["2"] == 4


def test_commit_cadence(spark):
    commits = spark.createDataFrame([
        ("g", "a", 0, 1, at(0)), ("g", "a", 0, 1, at(0)), ("g", "a", 0, 2, at(10)),
        ("g", "a", 0, 3, at(90)), ("h", "a", 0, 1, at(30)), ("h", "a", 0, 9, at(1530))], COMMITS)
    minute = 60_000
    got = {(r.group_id, r.hour): (r.commits, r.max_gap_ms)
           for r in offsets.commit_cadence(commits).withColumn("hour", F.unix_seconds("hour")).collect()}
    hour = int(at(0).timestamp())
    assert got == {("g", hour): (2, 80 * minute), ("g", hour + 3600): (1, 1440 * minute),
                   ("h", hour): (1, 1500 * minute), ("h", hour + 25 * 3600): (1, 0)}


def test_rerun_leaves_created_archived_and_merged_tables_alone(spark, odd):
    for job in (catalog_jobs.snapshot_create_as, catalog_jobs.topic_archive_dedup):
        name = fresh_name("rerun")
        first = job(spark, odd, name=name).count()
        assert job(spark, odd, name=name).count() == first > 0
    once, twice = (catalog_jobs.snapshot_upsert_merge(spark, odd, reruns=n) for n in (0, 1))
    assert once.exceptAll(twice).count() == twice.exceptAll(once).count() == 0
