"""A key holding a third of all rows: results stay exact, plans stay trimmed."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from streamtables.operators.latest import latest_per_key
from streamtables.operators.quality import name_change_history, out_of_order_arrivals

BASE = dt.datetime(2026, 11, 2, 6, 0, tzinfo=dt.timezone.utc)


def skewed_records(spark, n=3000, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        rid = 1 if i % 3 == 0 else rng.randint(2, 200)
        arrival = BASE + dt.timedelta(seconds=i * 7)
        time = int(arrival.timestamp() * 1000) - rng.choice([0, 0, 0, 5_000, 3_600_000])
        rows.append((i % 4, i, 0, arrival, rid, rng.choice(["a", "b", "c"]), time))
    schema = ("partition int, offset long, item int, timestamp timestamp, id int, "
              "name string, time long")
    return rows, spark.createDataFrame(rows, schema)


def test_hot_key_latest_and_ordered_scans_match_brute_force(spark):
    rows, df = skewed_records(spark)
    best = {}
    for r in rows:
        best[r[4]] = max(best.get(r[4], r[6]), r[6])
    want = Counter((r[4], r[5], r[6]) for r in rows if r[6] == best[r[4]])
    assert Counter(tuple(r) for r in latest_per_key(df).collect()) == want

    by_arrival = sorted(rows, key=lambda r: (r[3], r[0], r[1], r[2]))
    seen, stale = {}, set()
    for r in by_arrival:
        prior = seen.get(r[4])
        if prior is not None and r[6] < prior:
            stale.add((r[0], r[1], r[2], r[4], r[6], prior))
        seen[r[4]] = r[6] if prior is None else max(prior, r[6])
    got = {tuple(r) for r in out_of_order_arrivals(df).collect()}
    assert got == stale

    stretches = []
    by_time = sorted(rows, key=lambda r: (r[4], r[6], r[3], r[0], r[1], r[2]))
    for i, r in enumerate(by_time):
        if i == 0 or by_time[i - 1][4] != r[4] or by_time[i - 1][5] != r[5]:
            stretches.append([r[4], r[5], r[6], None])
            if len(stretches) > 1 and stretches[-2][0] == r[4]:
                stretches[-2][3] = r[6]
    for stored in (df, df.union(df)):  # records stored twice add no stretches
        got = Counter(tuple(r) for r in name_change_history(stored).collect())
        assert got == Counter(tuple(s) for s in stretches)


def test_rank_form_trims_before_the_shuffle(spark):
    _, df = skewed_records(spark, n=300)
    plan = latest_per_key(df.where(F.col("id") > 0)) \
        ._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    exchange = max(i for i, line in enumerate(lines) if "Exchange hashpartitioning(id" in line)
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines[exchange:])
