"""Reference SQL (DuckDB) for the batch and streaming jobs whose result SQL can state.

Every statement runs over the tables registered as views under their own
names (``envelopes``, ``text_files``, ``kv_lines``, ``profile_snapshot``,
``consumer_commits``) and returns the rows of the job of the same name. They
restate the record rules independently of the Spark code: JSON is typed
with ``json_type`` rather than parsed into a schema, windows and hours are
epoch arithmetic, and rows stored twice are removed with ``QUALIFY``.
"""

from __future__ import annotations


def _messages(topic: str) -> str:
    """One row per stored message of ``topic``."""
    return f"""
    SELECT "partition", "offset", "timestamp", key, value FROM envelopes
    WHERE topic = '{topic}'
    QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY "timestamp") = 1"""


def _fields(j: str) -> str:
    """id, name, time (epoch ms) of the JSON object text ``j`` (null when not an object)."""
    return f"""
      CASE WHEN json_type({j}, '$.id') IN ('BIGINT', 'UBIGINT')
           THEN TRY_CAST(json_extract_string({j}, '$.id') AS INTEGER) END AS id,
      CASE json_type({j}, '$.name')
           WHEN 'VARCHAR' THEN json_extract_string({j}, '$.name')
           WHEN 'NULL' THEN NULL
           ELSE json_extract({j}, '$.name')::VARCHAR END AS name"""


def records_cte(topic: str = "profile_updates") -> str:
    """CTEs ``msg`` (stored messages) and ``recs`` (their records, zero or more each)."""
    return f"""
WITH msg AS ({_messages(topic)}),
txt AS (
  SELECT "partition", "offset", "timestamp", key, decode(value) AS v FROM msg
  WHERE value IS NOT NULL AND NOT regexp_full_match(decode(value), '\\s*')),
arrays AS (
  SELECT *, CASE WHEN json_valid(v) THEN v END AS jv FROM txt),
elems AS (
  SELECT "partition", "offset", "timestamp", key, v, 0 AS item, v AS e FROM arrays
  WHERE jv IS NULL OR json_type(jv) <> 'ARRAY'
  UNION ALL
  SELECT "partition", "offset", "timestamp", key, v,
         (generate_subscripts(json_extract(jv, '$[*]'), 1) - 1)::INTEGER AS item,
         unnest(json_extract(jv, '$[*]'))::VARCHAR AS e
  FROM arrays WHERE jv IS NOT NULL AND json_type(jv) = 'ARRAY'),
objs AS (
  SELECT *, CASE WHEN json_valid(e) THEN e END AS je FROM elems),
obj AS (
  SELECT *, CASE WHEN json_type(je) = 'OBJECT' THEN je END AS j FROM objs),
recs AS (
  SELECT "partition", "offset", "timestamp", key, v, item, j IS NOT NULL AS is_object,
         {_fields('j')},
         CASE WHEN json_type(j, '$.time') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(j, '$.time') AS BIGINT) END AS time
  FROM obj),
valid AS (SELECT * FROM recs WHERE id IS NOT NULL AND time IS NOT NULL)"""


def _floor_div(x: str, n: int) -> str:
    """Integer division rounding down, also for negative ``x``."""
    return f"((({x}) - ((({x}) % {n}) + {n}) % {n}) // {n})"


def _ms(ts: str) -> str:
    return f"(epoch_us({ts}) // 1000)"


def _ts_ms(ms: str) -> str:
    """Epoch milliseconds as a UTC timestamp."""
    return f"timezone('UTC', epoch_ms(({ms})::BIGINT))"


def _hour(ts: str) -> str:
    return _ts_ms(f"(epoch_us({ts}) // 3600000000) * 3600000")


ISO = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?"

EVENTS_CTE = f"""
WITH msg AS ({_messages('profile_events')}),
txt AS (SELECT "partition", "offset", "timestamp",
               CASE WHEN value IS NOT NULL THEN decode(value) END AS v FROM msg),
objs AS (SELECT *, CASE WHEN v IS NOT NULL AND json_valid(v) THEN v END AS jv FROM txt),
obj AS (SELECT *, CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS j FROM objs),
rows0 AS (
  SELECT "partition", "offset", "timestamp", {_fields('j')},
         json_type(j, '$.time') AS tt, json_extract_string(j, '$.time') AS ts_text FROM obj),
ev AS (
  SELECT "partition", "offset", "timestamp", id, name,
         CASE WHEN tt IN ('BIGINT', 'UBIGINT') THEN to_timestamp(TRY_CAST(ts_text AS BIGINT))
              WHEN tt = 'VARCHAR' AND regexp_full_match(ts_text, '{ISO}')
              THEN TRY_CAST(CASE WHEN regexp_matches(ts_text, '(Z|[+-]\\d{{2}}:\\d{{2}})$')
                                 THEN ts_text ELSE ts_text || 'Z' END AS TIMESTAMPTZ)
         END AS time
  FROM rows0)"""

TOKENS_CTE = """
WITH lines AS (SELECT path, line_no, line FROM text_files
               WHERE NOT regexp_full_match(line, ' +')),
toks AS (SELECT path, line_no,
                (generate_subscripts(string_split(rtrim(line, ' '), ' '), 1) - 1)::INTEGER AS pos,
                unnest(string_split(rtrim(line, ' '), ' ')) AS token FROM lines)"""

KV_CTE = """
WITH f AS (SELECT path, line_no, line, string_split(line, chr(1)) AS parts FROM kv_lines),
kv AS (SELECT path, line_no, line, parts,
              CASE WHEN regexp_full_match(parts[1], '-?[0-9]+')
                   THEN TRY_CAST(parts[1] AS INTEGER) END AS key,
              CASE WHEN len(parts) >= 2 AND parts[2] <> '\\N' THEN parts[2] END AS value
       FROM f)"""


def _json_name(col: str) -> str:
    """A string as a compact JSON string literal (no control characters in the data)."""
    return (f"CASE WHEN {col} IS NULL THEN 'null' ELSE '\"' || "
            f"replace(replace(replace(replace(replace({col}, '\\', '\\\\'), '\"', '\\\"'), "
            f"chr(10), '\\n'), chr(13), '\\r'), chr(9), '\\t') || '\"' END")


def _update_json(i: str, n: str, t: str) -> str:
    return (f"'{{\"id\":' || coalesce({i}::VARCHAR, 'null') || ',\"name\":' || {_json_name(n)} "
            f"|| ',\"time\":' || coalesce({t}::VARCHAR, 'null') || '}}'")


_LATEST = records_cte() + """
, m AS (SELECT id, max(time) AS maxtime FROM valid GROUP BY id)
SELECT r.id, r.name, r.time AS maxtime FROM valid r JOIN m ON r.id = m.id AND r.time = m.maxtime"""

_HISTORY = records_cte() + """
, w AS (SELECT (""" + _ms('"timestamp"') + """ // 15000 + k) * 15000 AS end_ms, valid.*
        FROM valid, (VALUES (1), (2), (3)) t(k)),
m AS (SELECT end_ms, id, max(time) AS maxtime FROM w GROUP BY end_ms, id)
SELECT """ + _ts_ms("w.end_ms") + """ AS window_end, w.id, w.name, w.time AS maxtime
FROM w JOIN m ON w.end_ms = m.end_ms AND w.id = m.id AND w.time = m.maxtime"""

_FINAL_WINDOW = records_cte() + """
, last AS (SELECT (max(""" + _ms('"timestamp"') + """) // 15000 + 1) * 15000 AS end_ms FROM msg),
w AS (SELECT valid.* FROM valid, last
      WHERE """ + _ms('"timestamp"') + """ >= last.end_ms - 45000
        AND """ + _ms('"timestamp"') + """ < last.end_ms),
m AS (SELECT id, max(time) AS maxtime FROM w GROUP BY id)
SELECT w.id, w.name, w.time AS maxtime FROM w JOIN m ON w.id = m.id AND w.time = m.maxtime"""

_SLOTS = records_cte() + """
, s AS (SELECT DISTINCT """ + _ms('"timestamp"') + """ // 15000 AS slot FROM recs),
ends AS (SELECT DISTINCT slot + k AS e FROM s, (VALUES (1), (2), (3)) t(k)),
span AS (SELECT min(e) AS lo, max(e) AS hi FROM ends)"""

_TUMBLING = EVENTS_CTE + """
SELECT id, """ + _ts_ms("(epoch_us(time) // 15000000) * 15000") + """ AS window_start,
       """ + _ts_ms("(epoch_us(time) // 15000000 + 1) * 15000") + """ AS window_end,
       count(*) AS count
FROM ev WHERE time IS NOT NULL GROUP BY ALL"""

_CHAT_TOKENS = f"""
WITH msg AS ({_messages('chat_lines')}),
lines AS (SELECT "timestamp", decode(value) AS line FROM msg
          WHERE value IS NOT NULL AND NOT regexp_full_match(decode(value), ' +')),
toks AS (SELECT "timestamp", unnest(string_split(rtrim(line, ' '), ' ')) AS value FROM lines)"""

_POSITIONS = """
WITH c AS (SELECT DISTINCT * FROM consumer_commits),
pos AS (SELECT group_id, topic, "partition", next_offset AS committed_offset, committed_at
        FROM c QUALIFY row_number() OVER (PARTITION BY group_id, topic, "partition"
                                          ORDER BY committed_at DESC, next_offset DESC) = 1),
stored AS (SELECT DISTINCT topic, "partition", "offset" FROM envelopes)"""

REFERENCE_SQL: dict[str, str] = {
    "json_records_read": records_cte() + """
SELECT "partition", "offset", item, id, name, time FROM recs""",

    "json_parse_timestamp_form": EVENTS_CTE + """
SELECT "partition", "offset", id, name, time FROM ev""",

    "json_encode": f"""
SELECT id, {_update_json('id', 'name', 'maxtime')} AS value FROM profile_snapshot""",

    "latest_per_key": _LATEST,
    "snapshot_create_as": _LATEST,

    "max_per_key": records_cte() + """
SELECT id, max(time) AS maxtime FROM recs GROUP BY id""",

    "windowed_snapshot_history": _HISTORY,

    "snapshot_as_of": records_cte() + """
, w AS (SELECT * FROM valid
        WHERE """ + _ms('"timestamp"') + """ >= 1793610000000 - 45000
          AND """ + _ms('"timestamp"') + """ < 1793610000000),
m AS (SELECT id, max(time) AS maxtime FROM w GROUP BY id)
SELECT w.id, w.name, w.time AS maxtime FROM w JOIN m ON w.id = m.id AND w.time = m.maxtime""",

    "event_time_latest_window": records_cte() + """
, w AS (SELECT (""" + _floor_div("time", 15000) + """ + k) * 15000 AS end_ms, valid.*
        FROM valid, (VALUES (1), (2), (3)) t(k)),
m AS (SELECT end_ms, id, max(time) AS maxtime FROM w GROUP BY end_ms, id)
SELECT """ + _ts_ms("w.end_ms") + """ AS window_end, w.id, w.name, w.time AS maxtime
FROM w JOIN m ON w.end_ms = m.end_ms AND w.id = m.id AND w.time = m.maxtime""",

    "snapshot_upsert_merge": records_cte() + """
, cand AS (SELECT id, name, maxtime AS time FROM profile_snapshot
           UNION ALL SELECT id, name, time FROM valid),
m AS (SELECT id, max(time) AS maxtime FROM cand GROUP BY id)
SELECT c.id, c.name, c.time AS maxtime FROM cand c JOIN m ON c.id = m.id AND c.time = m.maxtime
UNION ALL
SELECT s.id, s.name, s.maxtime FROM profile_snapshot s JOIN m ON s.id = m.id
WHERE m.maxtime IS NULL""",

    "snapshot_diff": _LATEST.replace("SELECT r.id, r.name, r.time AS maxtime FROM valid r",
                                     ", new AS (SELECT r.id, r.name, r.time AS maxtime FROM valid r")
    + """),
old AS (SELECT DISTINCT id, name, maxtime FROM profile_snapshot),
nw AS (SELECT DISTINCT id, name, maxtime FROM new),
ids AS (SELECT id FROM old UNION SELECT id FROM nw),
cmp AS (
  SELECT ids.id,
         EXISTS (SELECT 1 FROM old o WHERE o.id = ids.id) AS in_old,
         EXISTS (SELECT 1 FROM nw n WHERE n.id = ids.id) AS in_new,
         (SELECT count(*) FROM (SELECT name, maxtime FROM old o WHERE o.id = ids.id
                                EXCEPT SELECT name, maxtime FROM nw n WHERE n.id = ids.id)) +
         (SELECT count(*) FROM (SELECT name, maxtime FROM nw n WHERE n.id = ids.id
                                EXCEPT SELECT name, maxtime FROM old o WHERE o.id = ids.id))
           AS differ
  FROM ids)
SELECT id, CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed'
                ELSE 'changed' END AS change
FROM cmp WHERE NOT in_old OR NOT in_new OR differ > 0""",

    "snapshot_staleness": records_cte() + """
, s AS (SELECT id, max(maxtime) AS snapshot_maxtime FROM profile_snapshot GROUP BY id),
t AS (SELECT id, max(time) AS topic_maxtime FROM valid GROUP BY id)
SELECT s.id, s.snapshot_maxtime, t.topic_maxtime, t.topic_maxtime - s.snapshot_maxtime AS behind_ms
FROM s LEFT JOIN t ON s.id = t.id""",

    "hourly_distinct_ids": records_cte() + f"""
SELECT {_hour('"timestamp"')} AS hour, count(*) AS records, count(DISTINCT id) AS ids
FROM valid GROUP BY 1""",

    "heavy_hitter_ids": records_cte() + """
, c AS (SELECT id, count(*) AS records FROM valid GROUP BY id)
SELECT (row_number() OVER (ORDER BY records DESC, id))::INTEGER AS rank, id, records
FROM c ORDER BY records DESC, id LIMIT 10""",

    "hot_key_skew_report": """
WITH msg AS (SELECT topic, "partition", "offset", key FROM envelopes
             QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1),
tot AS (SELECT topic, count(*) AS messages, count(*) FILTER (WHERE key IS NULL) AS null_keys
        FROM msg GROUP BY topic),
per AS (SELECT topic, key, count(*) AS n FROM msg WHERE key IS NOT NULL GROUP BY ALL),
top AS (SELECT topic, count(*) AS distinct_keys, arg_max(key, n) AS _unused, max(n) AS top_n
        FROM per GROUP BY topic),
pick AS (SELECT topic, key FROM per
         QUALIFY row_number() OVER (PARTITION BY topic ORDER BY n DESC, key) = 1)
SELECT tot.topic, messages, null_keys, coalesce(distinct_keys, 0) AS distinct_keys,
       decode(pick.key) AS top_key, coalesce(top_n, 0) AS top_key_messages,
       coalesce(top_n, 0) / messages AS top_share
FROM tot LEFT JOIN top USING (topic) LEFT JOIN pick USING (topic)""",

    "chat_line_word_count": _CHAT_TOKENS + """
SELECT value, count(*) AS count FROM toks GROUP BY value""",

    "chat_word_count_per_window": _CHAT_TOKENS + """
SELECT """ + _ts_ms("(epoch_us(\"timestamp\") // 15000000) * 15000") + """ AS window_start,
       value, count(*) AS count FROM toks GROUP BY ALL""",

    "tokenize": TOKENS_CTE + """
SELECT path, line_no, pos, token FROM toks""",

    "word_count_top_k": TOKENS_CTE + """
, c AS (SELECT token AS value, count(*) AS count FROM toks WHERE token <> '' GROUP BY token)
SELECT (row_number() OVER (ORDER BY count DESC, value COLLATE "C"))::INTEGER AS rank,
       value, count FROM c ORDER BY count DESC, value COLLATE "C" LIMIT 100""",

    "kv_parse_delimited": KV_CTE + """
SELECT path, line_no, key, value FROM kv""",

    "kv_table_load": KV_CTE + """
SELECT key, value FROM kv""",

    "row_count": """SELECT count(*) AS count FROM kv_lines""",

    "kv_load_validation": KV_CTE + """
SELECT path, line_no, CASE WHEN line = '' THEN 'empty_line'
                           WHEN strpos(line, chr(1)) = 0 THEN 'no_separator'
                           WHEN key IS NULL THEN 'bad_key'
                           WHEN len(parts) > 2 THEN 'extra_fields' END AS problem
FROM kv WHERE line = '' OR strpos(line, chr(1)) = 0 OR key IS NULL OR len(parts) > 2""",

    "kv_duplicate_keys": KV_CTE + """
SELECT key, count(*) AS rows,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS distinct_values
FROM kv WHERE key IS NOT NULL GROUP BY key HAVING count(*) >= 2""",

    "key_id_mismatch": records_cte() + """
SELECT "partition", "offset", item, decode(key) AS key, id FROM recs
WHERE id IS NOT NULL AND key IS NOT NULL AND id::VARCHAR <> decode(key)""",

    "duplicate_text_files": """
WITH files AS (SELECT path, count(*) AS n,
                      string_agg(line_no::VARCHAR || ':' || length(line)::VARCHAR || ':' || line,
                                 chr(0) ORDER BY line_no) AS body
               FROM text_files GROUP BY path),
g AS (SELECT n, body, min(path COLLATE "C") AS first_path, count(*) AS copies
      FROM files GROUP BY n, body HAVING count(*) >= 2)
SELECT f.path, g.first_path, g.copies FROM files f JOIN g USING (n, body)""",

    "commit_resets": """
WITH c AS (SELECT DISTINCT group_id, topic, "partition", committed_at, next_offset
           FROM consumer_commits),
o AS (SELECT *, lag(next_offset) OVER (PARTITION BY group_id, topic, "partition"
                                       ORDER BY committed_at, next_offset) AS previous_offset
      FROM c)
SELECT group_id, topic, "partition", committed_at, next_offset, previous_offset FROM o
WHERE next_offset < previous_offset""",

    "consumer_lag": _POSITIONS + """
, ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM stored GROUP BY ALL)
SELECT p.group_id, p.topic, p."partition", p.committed_offset, p.committed_at, e.end_offset,
       e.end_offset - p.committed_offset AS lag_offsets,
       (SELECT count(*) FROM stored s WHERE s.topic = p.topic AND s."partition" = p."partition"
          AND s."offset" >= p.committed_offset) AS lag_messages
FROM pos p LEFT JOIN ends e ON e.topic = p.topic AND e."partition" = p."partition\"""",

    "commit_offsets_after_run": """
SELECT 'snapshot-writer' AS group_id, 'profile_updates' AS topic, "partition",
       max("offset") + 1 AS next_offset
FROM envelopes WHERE topic = 'profile_updates' GROUP BY "partition\"""",

    "resume_from_committed_offsets": _POSITIONS + """
, mine AS (SELECT * FROM pos WHERE group_id = 'snapshot-writer'),
msgs AS (SELECT topic, "partition", "offset", key, value, "timestamp" FROM envelopes
         WHERE topic IN (SELECT topic FROM mine)
         QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1)
SELECT m.* FROM msgs m LEFT JOIN mine p ON m.topic = p.topic AND m."partition" = p."partition"
WHERE p.committed_offset IS NULL OR m."offset" >= p.committed_offset""",

    "topic_partition_summary": """
WITH per AS (SELECT topic, "partition", "offset", count(*) AS n, any_value("timestamp") AS ts,
                    bool_or(key IS NULL) AS nk, bool_or(value IS NULL) AS tomb,
                    max(octet_length(value)) AS bytes
             FROM envelopes GROUP BY ALL)
SELECT topic, "partition", count(*) AS messages, sum(n)::BIGINT AS stored_rows,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS offset_gaps,
       min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (WHERE nk) AS null_keys, count(*) FILTER (WHERE tomb) AS tombstones,
       coalesce(sum(bytes), 0)::BIGINT AS value_bytes
FROM per GROUP BY ALL""",

    "topic_archive_dedup": f"""
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType,
       {_hour('"timestamp"')} AS hour
FROM envelopes
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1""",

    "topic_read": """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM envelopes
WHERE topic = 'profile_updates'
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1""",

    "envelope_dump": """
SELECT topic, "partition", "offset", decode(key) AS key, decode(value) AS value, "timestamp",
       timestampType FROM envelopes
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1""",

    "message_value": f"""
WITH msg AS ({_messages('chat_lines')})
SELECT "partition", "offset", decode(value) AS message FROM msg""",

    "message_key_value": f"""
WITH msg AS ({_messages('profile_updates')})
SELECT "partition", "offset", decode(key) AS key, decode(value) AS value FROM msg""",

    "preview": f"""
WITH msg AS ({_messages('profile_updates')})
SELECT "partition", "offset", decode(key) AS key, decode(value) AS value FROM msg
ORDER BY "partition", "offset" LIMIT 20""",

    "publish_text_lines": """SELECT 'key' AS key, line AS value FROM text_files""",

    "publish_profile_updates": f"""
SELECT id::VARCHAR AS key, {_update_json('id', 'name', 'maxtime')} AS value
FROM profile_snapshot""",

    "clean_topic_republish": records_cte() + f"""
SELECT DISTINCT id::VARCHAR AS key, {_update_json('id', 'name', 'time')} AS value FROM valid""",

    "malformed_message_quarantine": records_cte() + """
SELECT "partition", "offset", 0 AS item,
       CASE WHEN value IS NULL THEN 'tombstone' ELSE 'blank' END AS reason,
       CASE WHEN value IS NOT NULL THEN decode(value) END AS message
FROM msg WHERE value IS NULL OR regexp_full_match(decode(value), '\\s*')
UNION ALL
SELECT "partition", "offset", item,
       CASE WHEN NOT is_object THEN 'not_json' WHEN id IS NULL THEN 'bad_id'
            ELSE 'bad_time' END AS reason, v AS message
FROM recs WHERE id IS NULL OR time IS NULL""",

    "parse_error_rate": records_cte() + """
, bad_msgs AS (SELECT DISTINCT "partition", "offset" FROM recs WHERE id IS NULL OR time IS NULL
               UNION SELECT "partition", "offset" FROM msg
               WHERE value IS NULL OR regexp_full_match(decode(value), '\\s*')),
flag AS (SELECT m."partition", """ + _hour('m."timestamp"') + """ AS hour,
                b."offset" IS NOT NULL AS bad
         FROM msg m LEFT JOIN bad_msgs b ON m."partition" = b."partition"
                                        AND m."offset" = b."offset")
SELECT "partition", hour, count(*) AS messages, count(*) FILTER (WHERE bad) AS bad,
       count(*) FILTER (WHERE bad) / count(*) AS bad_share
FROM flag GROUP BY ALL""",

    "late_update_report": records_cte() + """
, l AS (SELECT id, """ + _ms('"timestamp"') + """ - time AS lag_ms FROM valid)
SELECT id, count(*) AS records, count(*) FILTER (WHERE lag_ms > 5000) AS late,
       count(*) FILTER (WHERE lag_ms < 0) AS future, max(lag_ms) AS max_lag_ms
FROM l GROUP BY id""",

    "event_profile_as_of": """
WITH e AS (SELECT * FROM (""" + EVENTS_CTE + """ SELECT * FROM ev)),
u AS (SELECT * FROM (""" + records_cte() + """ SELECT * FROM valid)
      QUALIFY row_number() OVER (PARTITION BY id, time ORDER BY "timestamp" DESC, "partition" DESC,
                                 "offset" DESC, item DESC) = 1)
SELECT e."partition", e."offset", e.id, e.time, e.name, u.name AS profile_name, u.time AS profile_time
FROM e LEFT JOIN u ON u.id = e.id AND u.time = (
  SELECT max(time) FROM u AS o WHERE o.id = e.id AND o.time <= """ + _floor_div("epoch_us(e.time)", 1000) + """)""",

    "profile_activity_sessions": records_cte() + """
, o AS (SELECT id, time, lag(time) OVER w AS prev FROM valid WINDOW w AS (PARTITION BY id ORDER BY time)),
n AS (SELECT id, time, sum((prev IS NULL OR time::HUGEINT - prev > 1800000)::INT)
                         OVER (PARTITION BY id ORDER BY time) AS session FROM o)
SELECT id, min(time) AS session_start, max(time) AS session_end, count(*) AS records
FROM n GROUP BY id, session""",

    "snapshot_churn": """
WITH h AS (SELECT epoch_us(window_end) // 15000000 AS e, id, list(DISTINCT {'n': name, 't': maxtime}
                                                            ORDER BY {'n': name, 't': maxtime}) AS s
           FROM (""" + _HISTORY + """) GROUP BY ALL),
last AS (SELECT max(epoch_us("timestamp")) // 15000000 + 1 AS e FROM envelopes WHERE topic = 'profile_updates'),
b AS (SELECT coalesce(x.e, y.e + 1) AS e, x.s AS new, y.s AS old
      FROM h x FULL JOIN h y ON x.id = y.id AND x.e = y.e + 1)
SELECT """ + _ts_ms("e * 15000") + """ AS window_end, count(*) FILTER (old IS NULL) AS added,
       count(*) FILTER (new IS NULL) AS removed, count(*) FILTER (new <> old) AS changed,
       count(*) FILTER (new = old) AS unchanged
FROM b WHERE e <= (SELECT e FROM last) GROUP BY e""",

    "consumer_read_delay": """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM envelopes),
c AS (SELECT DISTINCT group_id, topic, "partition", next_offset, committed_at FROM consumer_commits),
g AS (SELECT DISTINCT group_id, topic, "partition" FROM c),
r AS (SELECT g.group_id, m.*, (SELECT min(committed_at) FROM c WHERE c.group_id = g.group_id AND c.topic = m.topic
        AND c."partition" = m."partition" AND c.next_offset > m."offset") AS read_at
      FROM g JOIN m ON g.topic = m.topic AND g."partition" = m."partition"),
d AS (SELECT *, """ + _floor_div('epoch_us(read_at) - epoch_us("timestamp")', 1000) + """ AS delay FROM r)
SELECT group_id, topic, "partition", """ + _hour('"timestamp"') + """ AS hour, count(*) AS messages,
       count(*) FILTER (read_at IS NULL) AS unread, count(*) FILTER (delay > 900000) AS late, max(delay) AS max_delay_ms
FROM d GROUP BY 1, 2, 3, 4""",

    "snapshot_catch_up": records_cte() + """
, c AS (SELECT "partition", arg_max(next_offset, (committed_at, next_offset)) AS at FROM consumer_commits
        WHERE group_id = 'snapshot-writer' AND topic = 'profile_updates' GROUP BY 1),
n AS (SELECT valid.* FROM valid LEFT JOIN c USING ("partition") WHERE c.at IS NULL OR "offset" >= c.at),
a AS (SELECT id, name, maxtime FROM profile_snapshot WHERE id IN (SELECT id FROM n)
      UNION ALL SELECT id, name, time FROM n)
SELECT * FROM profile_snapshot WHERE id NOT IN (SELECT id FROM n)
UNION ALL
SELECT a.* FROM a JOIN (SELECT id, max(maxtime) AS t FROM a GROUP BY id) m ON a.id = m.id AND a.maxtime = m.t""",

    "kv_incremental_load": KV_CTE + """

SELECT key, value FROM kv WHERE path IN (
  SELECT min(path) FROM (SELECT path, list({'n': line_no, 'l': line} ORDER BY line_no) AS content
                         FROM kv_lines GROUP BY path) GROUP BY content)""",

    "out_of_order_arrivals": records_cte() + """
, o AS (SELECT *, max(time) OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset",
                                  item ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  AS prior_max FROM valid)
SELECT "partition", "offset", item, id, time, prior_max FROM o WHERE time < prior_max""",

    "name_change_history": records_cte() + """
, o AS (SELECT *, lag(name) OVER w AS prev_name, row_number() OVER w AS rn FROM valid
        WINDOW w AS (PARTITION BY id ORDER BY time, "timestamp", "partition", "offset", item)),
s AS (SELECT * FROM o WHERE rn = 1 OR name IS DISTINCT FROM prev_name)
SELECT id, name, time AS valid_from,
       lead(time) OVER (PARTITION BY id ORDER BY time, "timestamp", "partition", "offset", item)
         AS valid_to
FROM s""",

    "id_first_last_seen": records_cte() + """
SELECT id, count(*) AS records, min(time) AS first_time, max(time) AS last_time,
       min("timestamp") AS first_arrival, max("timestamp") AS last_arrival,
       count(DISTINCT name) AS names FROM valid GROUP BY id""",

    "duplicate_message_report": f"""
WITH msg AS ({_messages('profile_updates')})
SELECT decode(value) AS value, count(*) AS copies, min("timestamp") AS first_arrival,
       max("timestamp") AS last_arrival
FROM msg WHERE value IS NOT NULL AND NOT regexp_full_match(decode(value), '\\s*')
GROUP BY value HAVING count(*) >= 2""",

    "sliding_window_assign": records_cte() + """
SELECT """ + _ts_ms("(" + _ms('"timestamp"') + " // 15000 + k) * 15000") + """ AS window_end,
       "partition", "offset", item, id, name, time
FROM recs, (VALUES (1), (2), (3)) t(k)""",

    "window_row_count": records_cte() + """
SELECT """ + _ts_ms("(" + _ms('"timestamp"') + " // 15000 + k) * 15000") + """ AS window_end,
       count(*) AS count
FROM recs, (VALUES (1), (2), (3)) t(k) GROUP BY 1""",

    "empty_window_report": _SLOTS + """
, cand AS (SELECT unnest(range(lo, hi + 1)) AS e FROM span)
SELECT """ + _ts_ms("e * 15000") + """ AS window_end FROM cand
WHERE e NOT IN (SELECT e FROM ends)""",

    "tumbling_count": _TUMBLING,
    "window_sort": _TUMBLING,

    "tumbling_max": EVENTS_CTE + """
SELECT """ + _ts_ms("(epoch_us(time) // 5000000) * 5000") + """ AS window_start,
       """ + _ts_ms("(epoch_us(time) // 5000000 + 1) * 5000") + """ AS window_end,
       max(time) AS maxtime, count(*) AS count
FROM ev WHERE time IS NOT NULL GROUP BY 1, 2""",

    "update_value_lookup": records_cte() + ", " + KV_CTE.strip().removeprefix("WITH ") + """
, last_line AS (SELECT key, value FROM kv WHERE key IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY key ORDER BY path DESC, line_no DESC) = 1)
SELECT "partition", "offset", item, id, name, time, last_line.value
FROM recs LEFT JOIN last_line ON last_line.key = recs.id""",

    "payload_field_report": """
WITH msg AS (
  SELECT topic, "timestamp", decode(value) AS v FROM envelopes WHERE value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp") = 1),
whole AS (SELECT *, row_number() OVER () AS n FROM (
  SELECT topic, "timestamp", CASE WHEN json_valid(v) THEN v END AS j FROM msg) WHERE j IS NOT NULL),
objects AS (
  SELECT topic, "timestamp", n, 0 AS item, j FROM whole WHERE json_type(j) = 'OBJECT'
  UNION ALL
  SELECT * FROM (SELECT topic, "timestamp", n, generate_subscripts(json_extract(j, '$[*]'), 1) AS item,
                        unnest(json_extract(j, '$[*]'))::VARCHAR AS j
                 FROM whole WHERE json_type(j) = 'ARRAY') WHERE json_type(j) = 'OBJECT'),
fields AS (
  SELECT DISTINCT topic, "timestamp", n, item, e.key AS field,
         CASE WHEN e.type = 'VARCHAR' THEN 'string'
              WHEN e.type IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN 'integer'
              WHEN e.type = 'DOUBLE' THEN 'decimal' ELSE lower(e.type) END AS type
  FROM objects, json_each(objects.j) e)
SELECT topic, field, type, count(*) AS objects, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM fields GROUP BY ALL""",
}
