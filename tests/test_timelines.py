"""As-of joins, sessions, read delays and slide changes on small rows, against brute force."""

from __future__ import annotations

import datetime as dt
import random

from streamtables.operators import latest, offsets, ordered, timelines
from streamtables.operators.ordered import with_parts
from streamtables.plans import topic_reports
from streamtables.sources.envelopes import ENVELOPE_SCHEMA

EVENT, UPDATE = "id int, at long, event int", "id int, at long, seq int, name string"
MOMENT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def hot_rows(seed, n=600):
    """Most rows belong to one id and to one second; some have no id or no time."""
    draw = random.Random(seed)
    return [(draw.choice([1, 1, 1, 1, 2, 3, None]), draw.choice([None, *range(0, 1000, 7)]), i)
            for i in range(n)]


def test_a_large_key_runs_through_many_parts(spark):
    rows = [(1, i % 500) for i in range(4000)] + [(2, 5)]
    parts = with_parts(spark.createDataFrame(rows, "id int, at long"), ["id"], "at", 8).collect()
    sizes = {}
    for r in (r for r in parts if r.id == 1):
        sizes.setdefault(r.part, []).append(r.at)
    assert len(sizes) >= 6 and max(map(len, sizes.values())) < 1500
    spans = sorted((min(ats), max(ats)) for part, ats in sizes.items() if len(ats) > 1)
    assert all(high < low for (_, high), (low, _) in zip(spans, spans[1:]))


def test_parts_stay_small_however_many_rows_there_are(spark, monkeypatch):
    monkeypatch.setattr(ordered, "PART_ROWS", 200)
    for n in (1000, 8000):
        found = with_parts(spark.range(n).selectExpr("id % 50 AS id", "id AS at"), ["id"], "at")
        sizes = [len(rows) for rows in found.rdd.glom().collect()]
        assert sum(sizes) == n and max(sizes) < 800


def test_as_of_matches_brute_force_across_parts(spark):
    events = hot_rows(1)
    updates = [(i, at, seq, random.Random(seq).choice(["a", "b", None])) for i, at, seq in hot_rows(2, 90)]
    got = timelines.as_of(spark.createDataFrame(events, EVENT), spark.createDataFrame(updates, UPDATE),
                          "id", "at", ["seq"], parts=7)
    got = sorted((r.event, r.update and (r.update.at, r.update.seq, r.update.name)) for r in got.collect())
    want = []
    for i, at, event in events:
        known = [(u[1], u[2], u[3]) for u in updates if None not in (i, at, u[1]) and u[0] == i and u[1] <= at]
        want.append((event, max(known, key=lambda u: u[:2], default=None)))
    assert got == sorted(want)


def test_sessions_go_on_across_parts_and_end_after_the_pause(spark):
    rows = ([(1, at) for at in range(0, 6000, 10)] + [(1, 5990)] * 3  # one session through all parts
            + [(2, 0), (2, 10), (2, 21), (2, -2**63), (2, 2**63 - 1), (None, 4), (3, None)])
    found = timelines.sessions(spark.createDataFrame(rows, "id int, time long"), "id", "time", 10, parts=6)
    assert sorted(map(tuple, found.collect())) == [
        (1, 0, 5990, 603), (2, -2**63, -2**63, 1), (2, 0, 10, 2), (2, 21, 21, 1), (2, 2**63 - 1, 2**63 - 1, 1)]


def test_sessions_of_nothing(spark):
    assert timelines.sessions(spark.createDataFrame([], "id int, time long"), "id", "time", 10).count() == 0


def test_read_delay_ignores_resets_and_repeated_commits(spark):
    def at(seconds):
        return MOMENT + dt.timedelta(seconds=seconds)

    commits = [("g", "t", 0, 10, at(100)), ("g", "t", 0, 10, at(100)), ("g", "t", 0, 0, at(200)),
               ("g", "t", 0, 5, at(300)), ("g", "t", 0, 5000, at(2000)), ("g", "t", 1, 3, at(9)),
               ("h", "t", 0, 0, at(1)), ("h", "none", 0, 7, at(1))]
    messages = [("t", 0, 0, at(0)), ("t", 0, 9, at(150)), ("t", 0, 10, at(160)), ("t", 0, 4999, at(170)),
                ("t", 0, 5000, at(180)), ("other", 0, 1, at(0))]
    found = offsets.read_delay(
        spark.createDataFrame(commits, "group_id string, topic string, partition int, next_offset long, "
                                       "committed_at timestamp"),
        spark.createDataFrame(messages, "topic string, partition int, offset long, timestamp timestamp"))
    rows = {r.group_id: (r.topic, r.partition, r.messages, r.unread, r.late, r.max_delay_ms)
            for r in found.collect()}
    assert rows == {"g": ("t", 0, 5, 1, 2, 1_840_000), "h": ("t", 0, 5, 5, 0, None)}


def test_slide_changes_keep_both_laws(spark):
    draw = random.Random(3)
    slides = [[(draw.randint(1, 9), draw.choice(["a", "b", None]), draw.randint(1, 2)) for _ in range(8)]
              for _ in range(6)]
    slides[3] = []  # an empty window removes every id
    rows = [(MOMENT + dt.timedelta(seconds=15 * n), *row) for n, slide in enumerate(slides) for row in slide]
    found = latest.slide_changes(spark.createDataFrame(
        rows, "window_end timestamp, id int, name string, maxtime long"))
    got = {r.seconds // 15: (r.added, r.removed, r.changed, r.unchanged) for r in found.selectExpr(
        "*", f"unix_seconds(window_end) - {int(MOMENT.timestamp())} AS seconds").collect()}
    for n in range(7):
        new, old = ({i: {r for r in s if r[0] == i} for i, _, _ in s}
                    for s in ((slides + [[]])[n], slides[n - 1] if n else []))
        both = new.keys() & old.keys()
        same = sum(new[i] == old[i] for i in both)
        want = (len(new) - len(both), len(old) - len(both), len(both) - same, same)
        assert got.get(n, (0, 0, 0, 0)) == want


def test_events_are_parsed_by_the_tasks_that_read_them(spark, tmp_path):
    value = b'{"id":1,"name":"a","time":1793599202}'
    rows = [(None, value, "profile_events", 0, i // 2, MOMENT, 0) for i in range(6)]  # stored twice
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(f"{tmp_path}/envelopes.parquet")
    events = topic_reports.event_rows(spark, str(tmp_path))
    assert sorted((r.offset, r.id, r.name) for r in events.collect()) == [(i, 1, "a") for i in range(3)]
    after_shuffle = events._jdf.queryExecution().optimizedPlan().toString().split("Aggregate", 1)[0]
    assert "from_json" not in after_shuffle
