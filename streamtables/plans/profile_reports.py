"""Jobs that follow profiles over time, and how soon their updates are read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.operators import latest, offsets, timelines
from streamtables.operators.dumps import last_values
from streamtables.plans.text_reports import kv_lines
from streamtables.plans.topic_reports import (RECORD_ID, SLIDE_MS, UPDATES, envelopes, event_rows,
                                              table, topic_messages, update_records,
                                              windowed_snapshot_history)
from streamtables.sources.envelopes import stored_messages

PAUSE_MS = 30 * 60 * 1000


def event_profile_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every profile event with the name that its profile had at that moment."""
    events = event_rows(spark, folder).select("partition", "offset", "id", "time", "name",
                                              F.unix_millis("time").alias("at"))
    updates = update_records(spark, folder, once=False).withColumn("at", F.col("time"))
    found = timelines.as_of(events, updates, "id", "at", ["timestamp", *RECORD_ID])
    return found.select("partition", "offset", "id", "time", "name",
                        F.col("update.name").alias("profile_name"), F.col("update.time").alias("profile_time"))


def profile_activity_sessions(spark: SparkSession, folder: str, pause_ms: int = PAUSE_MS) -> DataFrame:
    """Each profile's updates in sessions of activity, parted by pauses of over 30 minutes."""
    return timelines.sessions(update_records(spark, folder), "id", "time", pause_ms)


def snapshot_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Ids added, removed, changed and unchanged on every slide of the windowed snapshot.

    The job's last slide is the first one after the topic's latest arrival.
    """
    changes = latest.slide_changes(windowed_snapshot_history(spark, folder), f"{SLIDE_MS // 1000} seconds")
    arrived = topic_messages(spark, folder, UPDATES, once=False).agg(F.max("timestamp").alias("latest"))
    return (changes.join(F.broadcast(arrived))
            .where(F.unix_millis("window_end") - SLIDE_MS <= F.unix_millis("latest")).drop("latest"))


def update_value_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every profile update with the value that the key/value dumps hold for its profile.

    Each key has one value, so no update is doubled, and a profile with a large part
    of all updates can be joined in several tasks.
    """
    updates = update_records(spark, folder).select(*RECORD_ID, "id", "name", "time")
    values = last_values(kv_lines(spark, folder)).withColumnRenamed("key", "id")
    return updates.join(values, "id", "left").select(*updates.columns, "value")


def consumer_read_delay(spark: SparkSession, folder: str) -> DataFrame:
    """How long messages wait for each consumer group, and how many it reads too late."""
    messages = envelopes(spark, folder).select("topic", "partition", "offset", "timestamp")
    return offsets.read_delay(table(spark, folder, "consumer_commits"), stored_messages(messages))
