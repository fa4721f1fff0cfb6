"""Streaming jobs over many batches: side tables that stay small, wrong clocks, late rows."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from streamtables.operators.latest import slide_differences, sliding_latest
from streamtables.sources.envelopes import ENVELOPE_SCHEMA, hours_landing_in_turn
from streamtables.streaming.late_rows import LateRowLog

BASE = dt.datetime(2026, 11, 2, 6, 0, 0, tzinfo=dt.timezone.utc)
ROW = ["window_end", "id", "name", "maxtime"]


def update(offset, i, name, time, at):
    value = f'{{"id":{i},"name":"{name}","time":{time}}}'
    return (b"k", value.encode(), "profile_updates", 0, offset, at, 0)


def test_slide_differences_show_planted_rows(spark):
    rows = [(BASE, 1, "a", 5), (BASE, 1, "a", 5), (BASE, 2, None, 5),
            (BASE + dt.timedelta(seconds=15), 1, "b", 6)]
    schema = "window_end timestamp, id int, name string, maxtime long"
    left = spark.createDataFrame(rows, schema)
    right = spark.createDataFrame([rows[0], rows[2], (BASE, 3, "c", 5), rows[3]], schema)
    got = [tuple(r)[1:] for r in slide_differences(left, right).orderBy("window_end").collect()]
    assert got == [(3, 3, 2), (1, 1, 0)]


def test_replay_without_messages_has_one_empty_step(spark):
    nothing = spark.createDataFrame([], ENVELOPE_SCHEMA)
    steps = list(hours_landing_in_turn(nothing, tempfile.mkdtemp(prefix="none-") + "/topic"))
    assert len(steps) == 1 and steps[0].isStreaming


def late_rows_one_by_one(rows):
    """The log as defined: a step's watermark trails the largest time of all earlier steps."""
    steps, largest, log = {}, None, {}
    for at, time in rows:
        steps.setdefault(int(at.timestamp()) // 15, []).append(time)
    for step in sorted(steps):
        mark = None if largest is None else largest - dt.timedelta(seconds=5)
        times = [t for t in steps[step] if t is not None]
        log[15 * (step + 1)] = (mark and mark.timestamp(), len(steps[step]),
                                sum(mark is not None and t <= mark for t in times))
        largest = max([*times, *([largest] if largest else [])], default=None)
    return log


@pytest.mark.parametrize("batches", [1, 4, 9])
def test_late_rows_do_not_depend_on_batches_or_restarts(spark, batches):
    drawn = random.Random(3)
    rows = []
    for n in range(60):
        at = BASE + dt.timedelta(seconds=3 * n - drawn.choice([0, 0, 0, 40]))
        time = None if n < 8 or n % 11 == 0 else at - dt.timedelta(seconds=drawn.choice([0, 2, 5, 30]))
        rows.append((at, time))
    work = tempfile.mkdtemp(prefix="late-rows-")
    for b in range(batches):
        log = LateRowLog(spark, work, fold_every=2)
        part = rows[len(rows) * b // batches:len(rows) * (b + 1) // batches]
        log.handle(spark.createDataFrame(part, "timestamp timestamp, time timestamp"), b)
    got = {int(r.window_end.timestamp()): (r.watermark and r.watermark.timestamp(), r["rows"], r.dropped)
           for r in log.read().collect()}
    want = late_rows_one_by_one(rows)
    assert got == want
    assert sum(dropped for _, _, dropped in want.values()) > 3
