"""Batch jobs over the stored topic log (the ``envelopes`` table of a folder).

Every function takes the session and the folder that holds the tables
(``envelopes.parquet`` and friends) and returns a DataFrame. Topic filters
and column selections reach the Parquet scan. Rows stored twice are removed
up front where a job counts or lists messages, and only among the winners
where a job keeps maxima or latest rows (copies are identical, so they win
or lose together).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.functions.fields import field_report
from streamtables.functions.records import (envelope_records, json_encode,
                                            timestamp_form_rows)
from streamtables.functions.text import line_tokens
from streamtables.operators import latest, offsets, quality, windows, words
from streamtables.sources.envelopes import (ENVELOPE_COLUMNS, MESSAGE_ID, on_topics, read_envelopes,
                                            spread, stored_messages, topic_read, utf8_text)

UPDATES = "profile_updates"
EVENTS = "profile_events"
CHAT = "chat_lines"
RECORD_ID = ["partition", "offset", "item"]
SLIDE_MS = 15_000
LENGTH_MS = 45_000


def envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return read_envelopes(spark, f"{folder}/envelopes.parquet")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def topic_messages(spark: SparkSession, folder: str, topic: str, once: bool = True) -> DataFrame:
    """Messages of one topic; ``once`` collapses rows stored twice."""
    msgs = spread(on_topics(envelopes(spark, folder), topic).select(*ENVELOPE_COLUMNS))
    return stored_messages(msgs, ["partition", "offset"]) if once else msgs


def update_records(spark: SparkSession, folder: str, once: bool = True,
                   with_key: bool = False) -> DataFrame:
    """Records of profile_updates: partition, offset, timestamp, item, id, name, time.

    With ``once``, rows stored twice are collapsed after parsing, so records
    are shuffled and payloads are not.
    """
    msgs = topic_messages(spark, folder, UPDATES, once=False)
    keep = ["partition", "offset", "timestamp"]
    if with_key:
        msgs = msgs.withColumn("key_text", utf8_text("key"))
        keep.append("key_text")
    records = envelope_records(msgs, keep=keep)
    return records.dropDuplicates(RECORD_ID) if once else records


def payload_field_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and types that each topic's JSON payloads carry, and since when."""
    return field_report(spread(envelopes(spark, folder).select(*MESSAGE_ID, "timestamp", "value")))


# -- reading and decoding ---------------------------------------------------

def json_records_read(spark: SparkSession, folder: str) -> DataFrame:
    """Profile update payloads as records under the declared schema."""
    return update_records(spark, folder).select(*RECORD_ID, "id", "name", "time")


def json_parse_timestamp_form(spark: SparkSession, folder: str) -> DataFrame:
    """profile_events payloads, one typed row each, time as a timestamp."""
    return event_rows(spark, folder)


def json_encode_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Each snapshot row as a compact update message."""
    return json_encode(table(spark, folder, "profile_snapshot"))


def topic_read_updates(spark: SparkSession, folder: str, topics=UPDATES,
                       start: str = "earliest") -> DataFrame:
    """Envelopes of the subscribed topics, each message once."""
    return topic_read(envelopes(spark, folder), topics, start)


def message_value(spark: SparkSession, folder: str, topic: str = CHAT) -> DataFrame:
    """Payloads of a text topic as strings."""
    return topic_messages(spark, folder, topic).select(
        "partition", "offset", utf8_text("value").alias("message"))


def message_key_value(spark: SparkSession, folder: str, topic: str = UPDATES) -> DataFrame:
    """Key and payload of each message as strings."""
    return topic_messages(spark, folder, topic).select(
        "partition", "offset", utf8_text("key").alias("key"), utf8_text("value").alias("value"))


def envelope_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Every message of every topic as readable text with its envelope fields."""
    return stored_messages(envelopes(spark, folder)).select(
        "topic", "partition", "offset", utf8_text("key").alias("key"),
        utf8_text("value").alias("value"), "timestamp", "timestampType")


def preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` messages of profile_updates by partition and offset."""
    msgs = topic_messages(spark, folder, UPDATES, once=False)
    first = first_messages(msgs, n, ["partition", "offset"])
    return first.select("partition", "offset", utf8_text("key").alias("key"),
                        utf8_text("value").alias("value"))


def first_messages(msgs: DataFrame, n: int, order: list[str]) -> DataFrame:
    """The ``n`` smallest messages by ``order``, rows stored twice counted once.

    A top-``m`` (taken per partition, then merged) is widened until it holds
    ``n`` distinct messages or the whole topic, so only ``m`` rows ever
    leave the scan; copies are identical and sort next to each other.
    """
    ordered = msgs.orderBy(*order)
    m = max(n, 1)
    while True:
        top = ordered.limit(m)
        distinct = top.dropDuplicates(order)
        if distinct.count() >= n or top.count() < m:
            return distinct.orderBy(*order).limit(n)
        m *= 2


# -- latest rows and maxima ---------------------------------------------------

def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Latest record(s) per id over all of profile_updates."""
    recs = update_records(spark, folder, once=False)
    return latest.latest_per_key(recs, ["id"], "time", ["name"], once_by=RECORD_ID)


def max_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Largest time per id; a null id is one group."""
    return latest.max_per_key(update_records(spark, folder, once=False))


def windowed_snapshot_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every snapshot the windowed job writes, with its window end."""
    recs = update_records(spark, folder, once=False)
    return latest.sliding_latest(recs, "timestamp", SLIDE_MS, LENGTH_MS, once_by=RECORD_ID)


def event_time_latest_window(spark: SparkSession, folder: str) -> DataFrame:
    """Latest record(s) per id in sliding windows over event time."""
    recs = update_records(spark, folder, once=False)
    return latest.sliding_latest(recs, "time", SLIDE_MS, LENGTH_MS, once_by=RECORD_ID,
                                 clock_is_millis=True)


def snapshot_as_of(spark: SparkSession, folder: str,
                   at: str = "2026-11-02 09:00:00") -> DataFrame:
    """The snapshot table as the windowed job left it at ``at`` (UTC)."""
    moment = datetime.fromisoformat(at)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    at_ms = int(moment.timestamp() * 1000)
    end_ms = (at_ms // SLIDE_MS) * SLIDE_MS
    start_ms = end_ms - LENGTH_MS
    msgs = topic_messages(spark, folder, UPDATES, once=False).where(
        (F.col("timestamp") >= F.timestamp_millis(F.lit(start_ms)))
        & (F.col("timestamp") < F.timestamp_millis(F.lit(end_ms))))
    recs = envelope_records(msgs, keep=["partition", "offset", "timestamp"])
    return latest.latest_per_key(recs, ["id"], "time", ["name"], once_by=RECORD_ID)


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Ids the topic's latest rows would add to, remove from or change in the snapshot."""
    new = latest.latest_per_key(update_records(spark, folder, once=False))
    return latest.snapshot_changes(table(spark, folder, "profile_snapshot"), new)


def snapshot_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Per id of the stored snapshot: how far its time trails the topic's newest record.

    ``snapshot_maxtime`` is the id's largest snapshot time, ``topic_maxtime``
    the largest time among its valid records on profile_updates (null if it
    has none) and ``behind_ms`` their difference. Both sides are per-id
    aggregates (partial, map-side), so the join is between two id-sized
    tables and a hot id costs nothing extra.
    """
    snap = table(spark, folder, "profile_snapshot").groupBy("id").agg(
        F.max("maxtime").alias("snapshot_maxtime"))
    valid = update_records(spark, folder, once=False).where(
        F.col("id").isNotNull() & F.col("time").isNotNull())
    topic = latest.max_per_key(valid, ["id"], "time", "topic_maxtime")
    return (snap.join(topic, "id", "left")
            .select("id", "snapshot_maxtime", "topic_maxtime",
                    (F.col("topic_maxtime") - F.col("snapshot_maxtime")).alias("behind_ms")))


# -- windows ------------------------------------------------------------------

def sliding_window_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Each record in each of its three 45 s arrival windows."""
    recs = update_records(spark, folder)
    return windows.assign_sliding(recs, "timestamp", SLIDE_MS, LENGTH_MS).select(
        "window_end", *RECORD_ID, "id", "name", "time")


def window_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Records per 45 s arrival window, malformed ones included."""
    msgs = topic_messages(spark, folder, UPDATES)
    slots = windows.slot_record_counts(msgs, utf8_text("value"), "timestamp", SLIDE_MS)
    return windows.window_counts(slots, SLIDE_MS, LENGTH_MS)


def empty_window_report(spark: SparkSession, folder: str) -> DataFrame:
    """Slides whose window held no record (the job emptied the table)."""
    msgs = topic_messages(spark, folder, UPDATES, once=False)
    slots = windows.slot_record_counts(msgs, utf8_text("value"), "timestamp", SLIDE_MS)
    return windows.empty_windows(spark, slots, SLIDE_MS, LENGTH_MS)


def event_rows(spark: SparkSession, folder: str) -> DataFrame:
    """profile_events in the timestamp form, one row per stored message.

    Rows stored twice are collapsed after parsing, so every task that reads the
    topic parses its share, however few the shuffled rows are dealt to.
    """
    rows = timestamp_form_rows(topic_messages(spark, folder, EVENTS, once=False))
    return rows.dropDuplicates(["partition", "offset"])


def tumbling_count(spark: SparkSession, folder: str) -> DataFrame:
    """profile_events per id and 15 s event-time window."""
    return windows.tumbling_count(event_rows(spark, folder), "time", "15 seconds", ("id",))


def window_sort(spark: SparkSession, folder: str) -> DataFrame:
    """The per-id 15 s windowed counts in window order."""
    return windows.sorted_by_window(tumbling_count(spark, folder))


def tumbling_max(spark: SparkSession, folder: str) -> DataFrame:
    """Latest event time and rows per 5 s event-time window."""
    return windows.tumbling_max(event_rows(spark, folder), "time", "5 seconds")


def approx_distinct_ids_per_window(spark: SparkSession, folder: str,
                                   rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct ids per 15 s arrival window (partial, mergeable)."""
    recs = update_records(spark, folder, once=False).where(F.col("id").isNotNull())
    start = F.timestamp_millis(F.floor(F.unix_millis("timestamp") / SLIDE_MS) * SLIDE_MS)
    return (recs.groupBy(start.alias("window_start"))
            .agg(F.approx_count_distinct("id", rsd).cast("double").alias("distinct_ids")))


# -- quality --------------------------------------------------------------------

def quarantine_split(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return quality.quarantine(topic_messages(spark, folder, UPDATES))


def parse_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of bad messages per partition and arrival hour."""
    return quality.parse_error_rate(topic_messages(spark, folder, UPDATES)).select(
        "partition", "hour", "messages", "bad", "bad_share")


def key_id_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose message key is not their id."""
    recs = update_records(spark, folder, with_key=True).withColumnRenamed("key_text", "key")
    return quality.key_id_mismatch(recs)


def late_update_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per id: late and future updates relative to event time."""
    return quality.late_update_report(update_records(spark, folder))


def out_of_order_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Updates that arrived after a newer one of the same id."""
    return quality.out_of_order_arrivals(update_records(spark, folder))


def name_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of equal name per id over event time."""
    # A copy of a record comes right after it in time order, with the same name.
    return quality.name_change_history(update_records(spark, folder, once=False))


def id_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per id: counts, first and last event time and arrival, distinct names."""
    return quality.id_first_last_seen(update_records(spark, folder))


def duplicate_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads sent more than once."""
    return quality.duplicate_payloads(topic_messages(spark, folder, UPDATES, once=False),
                                      once_by=["partition", "offset"])


def hourly_distinct_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records and exact distinct ids per arrival hour."""
    return quality.hourly_distinct_ids(update_records(spark, folder))


def heavy_hitter_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The ten ids with the most valid updates."""
    return quality.heavy_hitters(update_records(spark, folder), 10)


def arrival_lag_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of arrival lag per arrival hour (rank error 1/accuracy)."""
    from streamtables.sources.envelopes import hour_of
    recs = quality.valid_records(update_records(spark, folder))
    lag = quality.arrival_lag_ms()
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (recs.groupBy(hour_of("timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
            .select("hour", "records", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


# -- offsets and partitions -------------------------------------------------------

def hot_key_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: how unevenly message keys are spread."""
    return offsets.key_skew(stored_messages(envelopes(spark, folder).select(
        "topic", "partition", "offset", "key")))


def topic_partition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Health summary of every topic partition."""
    return offsets.partition_summary(envelopes(spark, folder).select(
        "topic", "partition", "offset", "key", "value", "timestamp"))


def commit_resets(spark: SparkSession, folder: str) -> DataFrame:
    """Commits that moved a group's position backwards."""
    return offsets.commit_resets(table(spark, folder, "consumer_commits"))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per group and partition: how far the position trails the log end."""
    msgs = stored_messages(envelopes(spark, folder).select("topic", "partition", "offset"))
    return offsets.consumer_lag(table(spark, folder, "consumer_commits"), msgs)


def topic_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic's current state: the last message per key, deletions applied."""
    return latest.compacted_topics(envelopes(spark, folder))


def group_start_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Every consumer group's restart positions as one text for a live topic reader."""
    return offsets.starting_offsets(table(spark, folder, "consumer_commits"), envelopes(spark, folder))


def consumer_commit_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Commits per hour and the longest gap between them, to spot stalled consumers."""
    return offsets.commit_cadence(table(spark, folder, "consumer_commits"))


def resume_from_committed_offsets(spark: SparkSession, folder: str,
                                  group: str = "snapshot-writer") -> DataFrame:
    """What a group reads when it restarts from its committed positions."""
    msgs = envelopes(spark, folder).select("topic", "partition", "offset", "key", "value",
                                           "timestamp")
    starts = offsets.resume_positions(table(spark, folder, "consumer_commits"),
                                      msgs.select("topic", "partition", "offset"), group)
    topics = [r[0] for r in starts.select("topic").distinct().collect()]
    picked = offsets.messages_from(msgs.where(F.col("topic").isin(topics)), starts,
                                   "start_offset")
    return stored_messages(picked.select("topic", "partition", "offset", "key", "value",
                                         "timestamp"))


# -- words on topics ------------------------------------------------------------

def chat_tokens_once(spark: SparkSession, folder: str, window: bool) -> DataFrame:
    """Token counts over chat_lines, each stored message counted once.

    Every stored row is tokenized, then the tokens of the extra copies of
    messages stored twice are subtracted. Copies are found on narrow
    (partition, offset) keys, so the payload bytes are never shuffled to
    de-duplicate them; only the (few) copied messages are tokenized twice.
    """
    msgs = topic_messages(spark, folder, CHAT, once=False).where(F.col("value").isNotNull())
    start = F.timestamp_millis(F.floor(F.unix_millis("timestamp") / SLIDE_MS) * SLIDE_MS)
    keys = ["window_start", "value"] if window else ["value"]

    def tokens(df: DataFrame, weight) -> DataFrame:
        cols = [start.alias("window_start")] if window else []
        return df.select(*cols, F.explode(line_tokens(utf8_text("value"))).alias("value"),
                         weight.alias("_w"))

    copies = (msgs.groupBy("partition", "offset").agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1))
    extra = msgs.join(copies, ["partition", "offset"], "inner").dropDuplicates(
        ["partition", "offset"])
    weighted = tokens(msgs, F.lit(1).cast("long")).unionByName(
        tokens(extra, 1 - F.col("_n")))
    return weighted.groupBy(*keys).agg(F.sum("_w").alias("count"))


def chat_line_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Token frequencies over chat_lines messages."""
    return chat_tokens_once(spark, folder, window=False)


def chat_word_count_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Token frequencies per 15 s arrival window over chat_lines."""
    return chat_tokens_once(spark, folder, window=True)
