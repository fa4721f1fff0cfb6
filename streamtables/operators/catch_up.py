"""Bring a stored snapshot up to date with the messages that its group has not read yet."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.operators.latest import upsert_latest
from streamtables.operators.offsets import messages_from, positions
from streamtables.operators.tables import replace_with_version, version_positions
from streamtables.session import staged


def merge_records(snapshot: DataFrame, records: DataFrame, once_by: Sequence[str]) -> DataFrame:
    """The snapshot (id, name, maxtime) after new records (id, name, time, ``once_by``).

    An id without new records keeps its rows as they are. For any other, old rows
    and new records compete, and all with the largest time stay.
    """
    records = records.where(F.col("id").isNotNull() & F.col("time").isNotNull())
    touched = records.select("id").distinct()
    merged = upsert_latest(snapshot.join(touched, "id", "left_semi"), records, once_by=once_by)
    return snapshot.join(touched, "id", "left_anti").select("id", "name", "maxtime").unionByName(
        merged.select("id", "name", "maxtime"))


def unread_starts(spark: SparkSession, table: str, commits: DataFrame, messages: DataFrame,
                  group: str) -> DataFrame:
    """topic, partition and start_offset: where the group goes on in ``messages``.

    Its last commit on the partition, or the earliest stored message without one.
    What the current version of the table has read already counts as committed: a
    run may have stopped after it had switched the table and before it committed.
    """
    committed = positions(commits.where(F.col("group_id") == group)).select(
        "topic", "partition", F.col("committed_offset").alias("start_offset"))
    merged = version_positions(spark, table).where(F.col("group_id") == group).select(
        "topic", "partition", F.col("next_offset").alias("start_offset"))
    known = committed.unionByName(merged).groupBy("topic", "partition").agg(
        F.max("start_offset").alias("known"))
    return (messages.groupBy("topic", "partition").agg(F.min("offset").alias("earliest"))
            .join(known, ["topic", "partition"], "left")
            .select("topic", "partition", F.coalesce("known", "earliest").alias("start_offset")))


def catch_up(messages: DataFrame, parse: Callable[[DataFrame], DataFrame], table: str, root: str,
             commits: str, group: str, once_by: Sequence[str]) -> int:
    """Merge a topic's unread messages into a versioned snapshot, then commit the positions.

    ``parse`` turns messages into records with id, name, time and the ``once_by``
    columns that tell stored records apart. The new version and how far it has read
    become visible in one step, when the catalog switches to it; the commit to the
    table ``commits`` follows. A run that stops in between is completed by the next,
    which merges nothing twice. Returns the number of partitions that moved on.
    """
    spark = messages.sparkSession
    starts = staged(unread_starts(spark, table, spark.table(commits), messages, group), "unread-starts")
    unread = messages_from(messages, starts)
    ends = staged(unread.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
                  .select(F.lit(group).alias("group_id"), "topic", "partition", "next_offset"), "read-ends")
    moved = ends.count()
    if moved:
        records = staged(parse(unread).select("id", "name", "time", *once_by), "unread-records")
        reached = version_positions(spark, table).unionByName(ends).groupBy(
            "group_id", "topic", "partition").agg(F.max("next_offset").alias("next_offset"))
        replace_with_version(merge_records(spark.table(table), records, once_by), table, root, reached)
    commit_version(spark, table, commits, group)
    return moved


def commit_version(spark: SparkSession, table: str, commits: str, group: str) -> None:
    """Commit what the table's current version has read, where no commit says so yet."""
    known = positions(spark.table(commits)).select("group_id", "topic", "partition", "committed_offset")
    behind = (version_positions(spark, table).where(F.col("group_id") == group)
              .join(known, ["group_id", "topic", "partition"], "left")
              .where(F.col("committed_offset").isNull() | (F.col("committed_offset") < F.col("next_offset"))))
    (staged(behind.select("group_id", "topic", "partition", "next_offset",
                          F.current_timestamp().alias("committed_at")), "new-commits")
     .write.mode("append").format("parquet").saveAsTable(commits))
