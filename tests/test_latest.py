"""Latest-per-key, merges and ordered scans on small rows, against brute force."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamtables.operators.latest import (latest_per_key, max_per_key, sliding_latest,
                                           snapshot_changes, upsert_latest)
from streamtables.operators.ordered import neighbour, prior_max

SCHEMA = "id int, name string, time long"


def brute_latest(rows):
    best = {}
    for i, _, t in rows:
        if i is not None and t is not None:
            best[i] = max(best.get(i, t), t)
    return Counter((i, n, t) for i, n, t in rows
                   if i is not None and t is not None and best[i] == t)


def test_ties_duplicates_and_nulls(spark):
    rows = [(1, "a", 1000), (1, "b", 2000), (2, "c", 3000), (2, "d", 3000), (3, "e", 4000),
            (3, "e", 4000), (4, "f", None), (None, "g", 5000), (5, None, 6000), (5, "h", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = Counter(tuple(r) for r in latest_per_key(df).collect())
    assert got == Counter([(1, "b", 2000), (2, "c", 3000), (2, "d", 3000), (3, "e", 4000),
                           (3, "e", 4000), (5, None, 6000)])
    maxima = {r.id: r.maxtime for r in max_per_key(df).collect()}
    assert maxima == {1: 2000, 2: 3000, 3: 4000, 4: None, None: 5000, 5: 6000}


rows_strategy = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)),
                                   st.sampled_from(["a", "b", None]),
                                   st.one_of(st.none(), st.integers(0, 5))), max_size=30)


@settings(max_examples=15, deadline=None)
@given(a=rows_strategy, b=rows_strategy)
def test_latest_of_latest_union_new_is_latest_of_all(spark, a, b):
    dfa = spark.createDataFrame(a, SCHEMA)
    dfb = spark.createDataFrame(b, SCHEMA)
    once = latest_per_key(dfa).withColumnRenamed("maxtime", "time")
    incremental = latest_per_key(once.unionByName(dfb))
    assert Counter(tuple(r) for r in incremental.collect()) == brute_latest(a + b)


def test_upsert_keeps_untouched_ids_and_time_less_rows(spark):
    current = spark.createDataFrame([(1, "old", 10), (2, "keep", 20), (3, "x", None),
                                     (4, "tie", 40)], "id int, name string, maxtime long")
    updates = spark.createDataFrame([(1, "new", 11, 0, 0), (1, "new", 11, 0, 0),
                                     (4, "tie2", 40, 0, 1), (5, "add", 50, 0, 2),
                                     (3, "bad", None, 0, 3)],
                                    "id int, name string, time long, partition int, offset long")
    merged = upsert_latest(current, updates, once_by=["partition", "offset"])
    again = upsert_latest(merged, updates, once_by=["partition", "offset"])
    assert Counter(tuple(r)[:3] for r in again.collect()) == Counter(
        tuple(r)[:3] for r in merged.collect())
    assert Counter(tuple(r)[:3] for r in merged.collect()) == Counter(
        [(1, "new", 11), (2, "keep", 20), (3, "x", None), (4, "tie", 40), (4, "tie2", 40),
         (5, "add", 50)])


def test_snapshot_changes(spark):
    cols = "id int, name string, maxtime long"
    old = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (3, None, 3), (5, "e", 5)], cols)
    new = spark.createDataFrame([(1, "a", 1), (2, "b", 3), (3, None, 3), (4, "d", 4),
                                 (3, None, 3)], cols)
    got = {r.id: r.change for r in snapshot_changes(old, new).collect()}
    assert got == {2: "changed", 4: "added", 5: "removed"}


def test_sliding_latest_lets_a_stale_record_win_after_newer_ones_leave(spark):
    # Arrivals in seconds after a slide boundary; a stale record wins once newer ones leave.
    base = 1_704_067_200_000
    rows = [(1, "a", 100, 1), (2, "b", 110, 2), (1, "stale", 50, 16), (2, "c", 120, 17),
            (3, "d", 130, 31)]
    df = spark.createDataFrame([(i, n, t, base + a * 1000) for i, n, t, a in rows],
                               "id int, name string, time long, arrival_ms long") \
        .withColumn("arrival", F.timestamp_millis("arrival_ms"))
    got = {}
    for r in sliding_latest(df, "arrival").collect():
        got.setdefault(int(r.window_end.timestamp() * 1000) - base, set()).add(
            (r.id, r.name, r.maxtime))
    assert got[15_000] == {(1, "a", 100), (2, "b", 110)}
    assert got[30_000] == {(1, "a", 100), (2, "c", 120)}
    assert got[45_000] == {(1, "a", 100), (2, "c", 120), (3, "d", 130)}
    assert got[60_000] == {(1, "stale", 50), (2, "c", 120), (3, "d", 130)}
    assert got[75_000] == {(3, "d", 130)}
    assert 90_000 not in got


def test_bucketed_scans_equal_plain_scans(spark):
    rows = [(k, b, o, v) for k in (1, 2) for o, (b, v) in enumerate(
        [(0, 5), (0, 3), (0, None), (1, 7), (1, 2), (3, 9), (3, 1), (3, 8)])]
    df = spark.createDataFrame(rows, "k int, b long, o int, v long")
    got = {(r.k, r.o): r.prior_max for r in prior_max(df, ["k"], "b", ["b", "o"], "v").collect()}
    for k in (1, 2):
        seen = None
        for o in range(8):
            assert got[(k, o)] == seen
            v = rows[(k - 1) * 8 + o][3]
            seen = v if seen is None else (seen if v is None else max(seen, v))
    prev = neighbour(df, ["k"], "b", ["b", "o"], "v", "prev_v", "has_prev").collect()
    by_key = {(r.k, r.o): (r.prev_v, r.has_prev) for r in prev}
    for k in (1, 2):
        for o in range(8):
            expect = (rows[(k - 1) * 8 + o - 1][3], True) if o else (None, False)
            assert by_key[(k, o)] == expect
    nxt = neighbour(df, ["k"], "b", ["b", "o"], "v", "next_v", "has_next", "next").collect()
    by_key = {(r.k, r.o): (r.next_v, r.has_next) for r in nxt}
    for k in (1, 2):
        for o in range(8):
            expect = (rows[(k - 1) * 8 + o + 1][3], True) if o < 7 else (None, False)
            assert by_key[(k, o)] == expect


def test_compaction_keeps_the_last_message_per_key(spark, odd):
    from streamtables.operators.latest import compacted_topics
    from streamtables.plans.topic_reports import envelopes, topic_compaction
    last = {}
    for m in envelopes(spark, odd).collect():
        where = (m.topic, m.partition, None if m.key is None else bytes(m.key))
        if m.key is not None and (where not in last or last[where].offset < m.offset):
            last[where] = m
    want = sorted((*where[:2], m.offset, where[2], bytes(m.value), m.timestamp)
                  for where, m in last.items() if m.value is not None)

    def plain(rows):
        return sorted((r.topic, r.partition, r.offset, bytes(r.key), bytes(r.value), r.timestamp)
                      for r in rows.collect())

    assert plain(topic_compaction(spark, odd)) == want
    deleted = envelopes(spark, odd).limit(0).unionByName(spark.createDataFrame(
        [(b"a", b"1", "t", 0, 1, None, 0), (b"a", None, "t", 0, 2, None, 0), (b"", b"", "t", 0, 3, None, 0),
         (None, b"x", "t", 0, 4, None, 0)], envelopes(spark, odd).schema))
    assert [(r.offset, bytes(r.key)) for r in compacted_topics(deleted).collect()] == [(3, b"")]
