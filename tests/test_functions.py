"""Edge cases of the column functions, on small rows built here."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from streamtables.functions.kv import load_problem, parse_kv_lines
from streamtables.functions.records import (FLAT_OBJECT, RECORD_SCHEMA, STRICT, compact_update_json,
                                            json_records, parse_timestamp_form, parsed_elements,
                                            payload_elements)
from streamtables.functions.text import tokenize


def test_delimited_lines_read_like_a_hive_text_table(spark):
    lines = ["1\x01a", "2\x01b", "x\x01c", "4", "5\x01\\N", "6\x01f\x01extra", "7\x01",
             '8\x01"q"', "", " 9\x01v", "-3\x01m", "3000000000\x01big", "10\x01v\r", "11\tv",
             "12\r", "13\r\x01v", "14\n"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "n int, line string")
    got = {r.n: (r.key, r.value) for r in parse_kv_lines(df, "line", ["n"]).collect()}
    assert got == {0: (1, "a"), 1: (2, "b"), 2: (None, "c"), 3: (4, None), 4: (5, None),
                   5: (6, "f"), 6: (7, ""), 7: (8, '"q"'), 8: (None, None), 9: (None, "v"),
                   10: (-3, "m"), 11: (None, "big"), 12: (10, "v\r"), 13: (None, None),
                   14: (None, None), 15: (None, "v"), 16: (None, None)}


def test_load_problems_take_the_first_defect(spark):
    lines = ["", "4", "x\x01c", "6\x01f\x01extra", "x\x01f\x01extra", "1\x01a", "\\N\x01v"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r.p for r in df.select(load_problem(F.col("line")).alias("p")).collect()]
    assert got == ["empty_line", "no_separator", "bad_key", "extra_fields", "bad_key", None,
                   "bad_key"]


def _records(spark, payloads):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "m int, message string")
    return sorted(tuple(r) for r in json_records(df, "message", ["m"]).collect())


def test_json_records_follow_the_record_rules(spark):
    payloads = [
        '{"id":1,"name":"a","time":1704067200000}',
        '{"id":2}',
        '{"id":"x","name":"b","time":5}',
        '{"id":3000000000,"name":"b","time":5}',
        '{"id":4,"name":"d","time":5,"z":1}',
        '{"ID":4,"name":"d","time":5}',
        "plain text",
        "",
        "   ",
        None,
        '[{"id":7,"name":"a","time":1},{"id":8,"name":"b","time":2}]',
        '{"id":9,"name":"e","time":5.5}',
        '{"id":10,"name":"e","time":"5"}',
        '{"id":11,"name":5,"time":1}',
        '{\n  "id" : 12,\n  "name" : "p",\n  "time" : 3\n}',
        '{"id":13,"name":"trunc',
        '[{"id":14,"name":"a","time":1}, 5]',
        "[]",
        '{"time":2,"name":"\\u00f1a","id":15}',
    ]
    assert _records(spark, payloads) == sorted([
        (0, 0, 1, "a", 1704067200000), (1, 0, 2, None, None), (2, 0, None, "b", 5),
        (3, 0, None, "b", 5), (4, 0, 4, "d", 5), (5, 0, None, "d", 5),
        (6, 0, None, None, None),
        (10, 0, 7, "a", 1), (10, 1, 8, "b", 2),
        (11, 0, 9, "e", None), (12, 0, 10, "e", None), (13, 0, 11, "5", 1),
        (14, 0, 12, "p", 3), (15, 0, None, None, None),
        (16, 0, 14, "a", 1), (16, 1, None, None, None),
        (18, 0, 15, "ña", 2),
    ])


def test_timestamp_form_reads_iso_text_and_epoch_seconds(spark):
    payloads = [
        '{"id":1,"name":"a","time":"2024-01-01T00:00:00Z"}',
        '{"id":1,"name":"a","time":1704067200}',
        '{"id":1,"name":"a","time":"2024-01-01T01:00:00+01:00"}',
        '{"id":1,"name":"a","time":"2024-01-01 00:00:00"}',
        '{"id":1,"name":"a","time":"2024-01-01T00:00:00.250Z"}',
        '{"id":1,"name":"a","time":"1704067200"}',
        '{"id":1,"name":"a","time":1704067200.5}',
        '{"id":1,"name":"a","time":"yesterday"}',
        '[{"id":1,"name":"a","time":1704067200}]',
        "",
        None,
    ]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "m int, v string")
    rows = (df.select("m", parse_timestamp_form(F.col("v")).alias("p"))
            .select("m", "p.id", F.unix_micros("p.time").alias("us")).orderBy("m").collect())
    base = 1704067200 * 1_000_000
    assert [r.us for r in rows] == [base, base, base, base, base + 250_000, None, None, None,
                                    None, None, None]
    assert [r.id for r in rows] == [1] * 8 + [None] * 3


def test_compact_json_escapes_and_round_trips(spark):
    # Names made up for the test, with quotes, backslashes, controls and accents.
    names = ['a"b\\c', "tab\there", "nl\nx", " lead ", "", "ñé€😀", None, "\x01"]
    df = spark.createDataFrame([(i, n, 10 * i if i != 3 else None) for i, n in enumerate(names)],
                               "id int, name string, t long")
    out = df.select("id", "name", "t", compact_update_json(F.col("id"), F.col("name"),
                                                           F.col("t")).alias("v")).collect()
    for row in out:
        assert " " not in row.v.replace(row.name or "", "")
        assert json.loads(row.v) == {"id": row.id, "name": row.name, "time": row.t}
        assert list(json.loads(row.v)) == ["id", "name", "time"]
    assert out[0].v == '{"id":0,"name":"a\\"b\\\\c","time":0}'
    assert out[5].v == '{"id":5,"name":"ñé€😀","time":50}'


def test_tokens_follow_single_space_split(spark):
    lines = ["a b", "a  b", " a", "a b  ", "", "   ", "a\tb", "A a,", "x\r", "  \r", " \n"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "n int, line string")
    got = {}
    for r in tokenize(df, "line", ["n"]).collect():
        got.setdefault(r.n, []).append((r.pos, r.token))
    assert {n: [t for _, t in sorted(v)] for n, v in got.items()} == {
        0: ["a", "b"], 1: ["a", "", "b"], 2: ["", "a"], 3: ["a", "b"], 4: [""],
        6: ["a\tb"], 7: ["A", "a,"], 8: ["x\r"], 9: ["", "", "\r"], 10: ["", "\n"]}


def test_only_whole_valid_objects_are_records(spark):
    """Made-up payloads, most of them no valid JSON object."""
    good = '{"id":1,"name":"a","time":5}'
    texts = [good, f" {good}\n", f"{good} garbage", f"{good}{good}", good + "}", good.replace('"', "'"),
             f"{good},2", "[" + good + ', "{\\"id\\":1}", 7, null]', '{"id":1']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, message string")
    got = {}
    for r in json_records(df, "message", ["n"]).collect():
        got.setdefault(r.n, []).append(r.id)
    assert got == {0: [1], 1: [1], **{i: [None] for i in range(2, 7)}, 7: [1, None, None, None], 8: [None]}


def test_times_beyond_timestamps_and_long_fractions(spark):
    texts = ['{"id":1,"time":1793599200000000}', '{"id":2,"time":-9223372036854775808}',
             '{"id":3,"time":"2026-11-02T06:00:00.123456789012Z"}']
    df = spark.createDataFrame([(t,) for t in texts], "message string")
    rows = df.select(parse_timestamp_form(F.col("message")).alias("p")).select(
        "p.id", F.unix_micros("p.time").alias("t")).collect()
    assert [(r.id, r.t) for r in rows] == [(1, None), (2, None), (3, 1793599200123456)]


def test_flat_payloads_are_parsed_as_strictly_as_all_others(spark):
    # Made-up payloads, most of them broken on purpose.
    texts = ['{"id":1,"name":"a","time":2}', ' {"id":1,"name":"a"}\n', '{"id":1}}', '{"id":1}{"id":2}', '{"id":1} x',
             '{"id":1', '{"id":1,"time":NaN}', '{"id":1,oops}', '{"id":1},"end":1', "{'id':1}", '{"id":1,"x":{"id":2}}',
             '{"id":3000000000,"name":"a\\9","name":"b"}', '{"id":"1","name":"b"}', "{}"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    whole = F.transform(payload_elements(F.col("t")), lambda e: F.from_json(e, RECORD_SCHEMA, STRICT))
    for row in df.select("t", parsed_elements(F.col("t")).alias("got"), whole.alias("want")).collect():
        assert [tuple(r or [None] * 3) for r in row.got] == [tuple(r or [None] * 3) for r in row.want], row.t
    flat = df.where(F.col("t").rlike(FLAT_OBJECT))
    assert {'{"id":1,"name":"a","time":2}', "{}"} <= {r.t for r in flat.collect()}
