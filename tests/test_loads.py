"""Incremental loads: dumps sent again, and a snapshot that catches up after a crash."""

from __future__ import annotations

import datetime as dt

import pytest

from streamtables.operators import dumps
from streamtables.session import fresh_dir, fresh_name

LINES = "path string, line_no int, line string"
RECORDS = "topic string, partition int, offset long, item int, id int, name string, time long"
COMMITS = "group_id string, topic string, partition int, next_offset long, committed_at timestamp"
ID = ["partition", "offset", "item"]


def dump(path, *lines):
    return [(path, i, line) for i, line in enumerate(lines, 1)]


def test_each_dump_is_loaded_once_in_this_and_later_runs(spark):
    name, root = fresh_name("kv_loaded"), fresh_dir(spark, "kv-loads")
    first = [*dump("a", "1\x01x", "1\x01x", ""), *dump("a-again", "1\x01x", "1\x01x", ""),
             *dump("b", "1\x01x", "1\x01x", "\r"), *dump("c", "1\x01X", "1\x01x", "")]

    def load(rows):
        report = dumps.load_new_dumps(spark.createDataFrame(rows, LINES), name, root)
        return {r.path: r.same_as for r in report.collect()}, spark.table(name).count()

    assert load(first) == ({"a": None, "a-again": "a", "b": None, "c": None}, 9)
    assert load([*dump("new/c", "1\x01X", "1\x01x", ""), *dump("d", "1\x01X", "1\x01x")]) == (
        {"new/c": "c", "d": None}, 11)
    assert load(first) == ({"a": "a", "a-again": "a", "b": "b", "c": "c"}, 11)
    assert load([]) == ({}, 11)


def test_files_with_equal_fingerprints_are_told_apart_by_their_lines(spark, monkeypatch):
    plain = dumps.fingerprints
    monkeypatch.setattr(dumps, "fingerprints", lambda lines: plain(lines).selectExpr(
        "path", "'same' AS dump", "lines"))
    rows = [*dump("a", "1\x01x"), *dump("b", "2\x01x"), *dump("c", "2\x01x")]
    name = fresh_name("kv_loaded")
    report = dumps.load_new_dumps(spark.createDataFrame(rows, LINES), name, fresh_dir(spark, "kv-loads"))
    assert {r.path: r.same_as for r in report.collect()} == {"a": None, "b": None, "c": "b"}
    assert sorted(r.key for r in spark.table(name).collect()) == [1, 2]


AFTER = (sorted([(1, "old", 5), (1, "tie", 5), (2, "kept", 1), (2, "other", 9), (3, "new", 1), (4, "first", 2)]),
         {0: 4, 1: 9})
