"""Approximate jobs stay inside their error bounds, checked against exact DuckDB answers."""

from __future__ import annotations

import bisect

import pytest

from streamtables.plans import text_reports, topic_reports
from streamtables.plans.reference_sql import TOKENS_CTE, records_cte
from tests.compare import duckdb_rows, spark_rows

EXACT_WORDS = TOKENS_CTE + """
SELECT token, count(*) FROM toks WHERE token <> '' GROUP BY token"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def test_frequent_words_bound(spark, folder):
    exact = dict(duckdb_rows(folder, EXACT_WORDS))
    n = sum(exact.values())
    got = dict(spark_rows(text_reports.approx_word_frequency(spark, folder)))
    for word, est in got.items():
        assert exact[word] <= est <= exact[word] + 0.0001 * n
        assert est >= 0.001 * n
    for word, count in exact.items():
        if count >= 0.001 * n:
            assert word in got
        if count < 0.0009 * n:
            assert word not in got


def test_distinct_words_within_five_percent(spark, folder):
    exact = len(duckdb_rows(folder, EXACT_WORDS))
    (est,), = spark_rows(text_reports.approx_distinct_words(spark, folder))
    assert abs(est - exact) <= 0.05 * exact


def test_distinct_ids_per_window(spark, folder):
    exact = dict(duckdb_rows(folder, records_cte() + """
SELECT (epoch_us("timestamp") // 15000000) * 15000000, count(DISTINCT id)
FROM recs WHERE id IS NOT NULL GROUP BY 1"""))
    got = dict(spark_rows(topic_reports.approx_distinct_ids_per_window(spark, folder)))
    assert set(got) == set(exact)
    errors = [abs(got[w] - exact[w]) / exact[w] for w in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_lag_quantiles_rank_bound(spark, folder):
    lags = {}
    for hour, lag in duckdb_rows(folder, records_cte() + """
SELECT (epoch_us("timestamp") // 3600000000) * 3600000000, epoch_us("timestamp") // 1000 - time
FROM valid"""):
        lags.setdefault(hour, []).append(lag)
    rows = spark_rows(topic_reports.arrival_lag_quantiles(spark, folder))
    assert {r[0] for r in rows} == set(lags)
    for hour, records, p50, p90, p99 in rows:
        values = sorted(lags[hour])
        assert records == len(values)
        for q, v in ((0.5, p50), (0.9, p90), (0.99, p99)):
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            target = q * records
            assert lo - 0.01 * records <= target <= hi + 0.01 * records
