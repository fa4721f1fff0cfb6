"""Consumer positions, lag, resets and per-partition log health.

A consumer group's position on a partition is the ``next_offset`` of its
latest commit (latest ``committed_at``; on a tie, the larger offset). Commits
are small metadata; the topic log is the big side. Jobs here never join the
log on (topic, partition) alone, which would put a whole partition's history
in one task: they either broadcast a position table whose size is checked, or
join on (topic, partition, offset bucket) so every join key holds a bounded
slice of the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtables.operators.ordered import neighbour, prior_max, with_parts
from streamtables.sources.envelopes import hour_of

PARTITION_KEY = ["topic", "partition"]
GROUP_KEY = ["group_id", "topic", "partition"]
# Offsets per bucket when a position is joined to the log without broadcasting.
OFFSET_BUCKET = 1 << 20
# Largest position table broadcast to every task; above it the bucketed join runs.
BROADCAST_POSITIONS = 200_000
# Offsets per bucket when every message is joined to the commit that first covers it.
READ_BUCKET = 1 << 12


def positions(commits: DataFrame) -> DataFrame:
    """Each (group, topic, partition)'s current position and when it was committed."""
    latest = F.max_by(F.struct("committed_at", "next_offset"),
                      F.struct("committed_at", "next_offset"))
    return (commits.groupBy(*GROUP_KEY).agg(latest.alias("_c"))
            .select(*GROUP_KEY, F.col("_c.next_offset").alias("committed_offset"),
                    F.col("_c.committed_at").alias("committed_at")))


def commit_resets(commits: DataFrame) -> DataFrame:
    """Commits whose position is below the one committed just before it.

    Identical commit rows count once. The per-partition commit history is
    scanned in day buckets so a long history does not land in one task.
    """
    distinct = commits.select(*GROUP_KEY, "committed_at", "next_offset").distinct()
    bucketed = distinct.withColumn("_day", F.floor(F.unix_seconds("committed_at") / 86400))
    scanned = neighbour(bucketed, GROUP_KEY, "_day", ["committed_at", "next_offset"],
                        "next_offset", "previous_offset", "_has_previous")
    return (scanned.where(F.col("_has_previous")
                          & (F.col("next_offset") < F.col("previous_offset")))
            .select(*GROUP_KEY, "committed_at", "next_offset", "previous_offset"))


def messages_from(messages: DataFrame, starts: DataFrame,
                  start_col: str = "start_offset") -> DataFrame:
    """Messages at or above a per-partition start offset (inner join on partition).

    ``starts`` has topic, partition and ``start_col``.
    A small start table is broadcast (its size is counted first); a large
    one is joined on (topic, partition, offset bucket): each start is
    repeated for the buckets from its own to the partition's last, so no
    join key holds more than one bucket of the log.
    """
    n_starts = starts.count()
    if n_starts <= BROADCAST_POSITIONS:
        joined = messages.join(F.broadcast(starts), PARTITION_KEY, "inner")
        return joined.where(F.col("offset") >= F.col(start_col))
    last_bucket = messages.groupBy(*PARTITION_KEY).agg(
        F.floor(F.max("offset") / OFFSET_BUCKET).alias("_last"))
    spread = (starts.join(last_bucket, PARTITION_KEY, "inner")
              .withColumn("_bucket", F.explode(F.sequence(
                  F.floor(F.greatest(F.col(start_col), F.lit(0)) / OFFSET_BUCKET),
                  F.greatest(F.col("_last"),
                             F.floor(F.greatest(F.col(start_col), F.lit(0)) / OFFSET_BUCKET)))))
              .drop("_last"))
    keyed = messages.withColumn("_bucket", F.floor(F.col("offset") / OFFSET_BUCKET))
    return (keyed.join(spread, [*PARTITION_KEY, "_bucket"], "inner")
            .where(F.col("offset") >= F.col(start_col)).drop("_bucket"))


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Per group and partition: position, log end, lag in offsets and in messages.

    ``messages`` is one row per stored message (topic, partition, offset).
    Messages at or above each position are counted per offset bucket: whole
    buckets above the position's bucket come from a small per-bucket count,
    and only the position's own bucket is joined row by row.
    """
    pos = positions(commits)
    offsets = messages.select(*PARTITION_KEY, "offset").withColumn(
        "_bucket", F.floor(F.col("offset") / OFFSET_BUCKET))
    per_bucket = offsets.groupBy(*PARTITION_KEY, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    ends = offsets.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("end_offset"))
    pos_b = pos.withColumn("_bucket", F.floor(F.col("committed_offset") / OFFSET_BUCKET))
    whole = (pos_b.alias("p").join(per_bucket.alias("b"), PARTITION_KEY, "inner")
             .where(F.col("b._bucket") > F.col("p._bucket"))
             .groupBy(*GROUP_KEY).agg(F.sum("_n").alias("_whole")))
    partial = (pos_b.join(offsets, [*PARTITION_KEY, "_bucket"], "inner")
               .where(F.col("offset") >= F.col("committed_offset"))
               .groupBy(*GROUP_KEY).agg(F.count(F.lit(1)).alias("_partial")))
    return (pos.join(ends, PARTITION_KEY, "left")
            .join(whole, GROUP_KEY, "left").join(partial, GROUP_KEY, "left")
            .select(*GROUP_KEY, "committed_offset", "committed_at", "end_offset",
                    (F.col("end_offset") - F.col("committed_offset")).alias("lag_offsets"),
                    (F.coalesce(F.col("_whole"), F.lit(0))
                     + F.coalesce(F.col("_partial"), F.lit(0))).alias("lag_messages")))


def resume_positions(commits: DataFrame, messages: DataFrame, group: str) -> DataFrame:
    """Where ``group`` resumes on each partition of the topics it consumes.

    The committed position where there is one; the earliest stored offset on
    partitions of those topics that have no commit.
    """
    pos = positions(commits.where(F.col("group_id") == group)).select(
        *PARTITION_KEY, "committed_offset")
    # The topic names a group consumes: a handful, read as a list so the
    # filter reaches the scan of the log.
    topics = [r[0] for r in pos.select("topic").distinct().collect()]
    earliest = (messages.where(F.col("topic").isin(topics))
                .groupBy(*PARTITION_KEY).agg(F.min("offset").alias("_earliest")))
    return (earliest.join(pos, PARTITION_KEY, "full")
            .select(*PARTITION_KEY, F.coalesce(F.col("committed_offset"), F.col("_earliest"))
                    .alias("start_offset")))


def starting_offsets(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Each group's restart positions as the JSON text that Kafka reads take as startingOffsets.

    Partitions that a group has no commit for, on topics that it consumes, start
    at their earliest stored offset.
    """
    pos = positions(commits).select(*GROUP_KEY, "committed_offset")
    earliest = messages.groupBy(*PARTITION_KEY).agg(F.min("offset").alias("_earliest"))
    known = pos.select("group_id", "topic").distinct().join(earliest, "topic")
    starts = known.join(pos, GROUP_KEY, "full").select(
        *GROUP_KEY, F.coalesce("committed_offset", "_earliest").alias("_start"))

    def in_order(part: str, text: Column) -> Column:
        """A JSON object of the group's ``text`` entries, ascending by ``part``."""
        entries = F.array_sort(F.collect_list(F.struct(F.col(part), text.alias("_text"))))
        return F.concat(F.lit("{"), F.array_join(F.transform(entries, lambda e: e["_text"]), ","), F.lit("}"))

    name = F.to_json(F.array("topic"))
    per_topic = starts.groupBy("group_id", "topic").agg(
        in_order("partition", F.format_string('"%d":%d', "partition", "_start")).alias("_partitions"))
    return per_topic.groupBy("group_id").agg(in_order("topic", F.concat(
        F.substring(name, F.lit(2), F.length(name) - 2), F.lit(":"), F.col("_partitions")))
        .alias("starting_offsets"))


def commit_cadence(commits: DataFrame) -> DataFrame:
    """Commits per hour of each group and partition, and the longest gap that begins in the hour.

    The gap after a partition's last commit lasts until the latest commit of all,
    so a consumer that has stopped shows too.
    """
    distinct = commits.select(*GROUP_KEY, "committed_at", "next_offset").distinct()
    bucketed = distinct.withColumn("_day", F.floor(F.unix_seconds("committed_at") / 86400))
    following = neighbour(bucketed, GROUP_KEY, "_day", ["committed_at", "next_offset"],
                          "committed_at", "_next", "_has_next", direction="next")
    end = commits.agg(F.unix_micros(F.max("committed_at"))).first()[0]
    gap = F.coalesce(F.unix_micros("_next"), F.lit(end).cast("long")) - F.unix_micros("committed_at")
    return (following.groupBy(*GROUP_KEY, hour_of("committed_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("commits"),
                 F.floor(F.max(gap) / 1000).cast("long").alias("max_gap_ms")))


def first_reads(commits: DataFrame) -> DataFrame:
    """When each group first committed past every offset, as ranges of offsets.

    A commit counts only if no earlier one went as far. Those that count form a
    staircase: the further the offset, the later the commit. Returns the group,
    topic and partition with from_offset, to_offset (not included) and read_at,
    which is null for the last range, offsets that the group has never read.
    """
    steps = commits.groupBy(*GROUP_KEY, "next_offset").agg(F.min("committed_at").alias("read_at"))
    never = steps.select(*GROUP_KEY).distinct().select(
        *GROUP_KEY, F.lit(2**63 - 1).alias("next_offset"), F.lit(None).cast("timestamp").alias("read_at"))
    steps = (steps.unionByName(never).withColumn("down", -F.col("next_offset"))
             .withColumn("sooner", -F.unix_micros("read_at")))
    scanned = prior_max(with_parts(steps, GROUP_KEY, "down"), GROUP_KEY, "part", ["down"], "sooner")
    stairs = scanned.where(F.col("read_at").isNull() | F.col("prior_max").isNull()
                           | (F.col("sooner") > F.col("prior_max"))).drop("prior_max")
    return neighbour(stairs, GROUP_KEY, "part", ["down"], "next_offset", "from_offset", "_has_lower",
                     direction="next").select(
        *GROUP_KEY, F.coalesce("from_offset", F.lit(-2**63)).alias("from_offset"),
        F.col("next_offset").alias("to_offset"), "read_at")


def read_delay(commits: DataFrame, messages: DataFrame, late_ms: int = 900_000) -> DataFrame:
    """Per group, partition and hour: messages, unread and late ones, and the longest delay.

    ``messages`` has topic, partition, offset and timestamp, each message once. A
    message counts as read at the group's first commit past it; later resets don't
    undo that. Ranges and messages meet by buckets of offsets, so no join key holds
    more than a short stretch of the log.
    """
    bucket = F.floor(F.col("offset") / READ_BUCKET)
    held = messages.groupBy(*PARTITION_KEY).agg(F.min(bucket).alias("low"), F.max(bucket).alias("high"))
    first = F.greatest(F.floor(F.col("from_offset") / READ_BUCKET), "low")
    last = F.least(F.floor((F.col("to_offset") - 1) / READ_BUCKET), "high")
    ranges = (first_reads(commits).join(held, PARTITION_KEY)
              .withColumn("first", first).withColumn("last", last).where("first <= last")
              .withColumn("bucket", F.explode(F.sequence("first", "last")))
              .drop("low", "high", "first", "last"))
    waited = F.unix_micros("read_at") - F.unix_micros("timestamp")
    delay = F.when(F.col("read_at").isNotNull(), (waited - F.pmod(waited, F.lit(1000))) / 1000).cast("long")
    return (messages.withColumn("bucket", bucket).join(ranges, [*PARTITION_KEY, "bucket"])
            .where("offset >= from_offset and offset < to_offset")
            .withColumn("delay_ms", delay)
            .groupBy(*GROUP_KEY, hour_of("timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("read_at").isNull()).alias("unread"),
                 F.count_if(F.col("delay_ms") > late_ms).alias("late"), F.max("delay_ms").alias("max_delay_ms")))


def next_commits(messages: DataFrame, group: str, topic: str) -> DataFrame:
    """The position a group commits after consuming ``topic`` to its end."""
    return (messages.where(F.col("topic") == topic)
            .groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))
            .select(F.lit(group).alias("group_id"), F.lit(topic).alias("topic"),
                    "partition", "next_offset"))


def partition_summary(envelopes: DataFrame) -> DataFrame:
    """Health of every topic partition, counting rows stored twice once.

    One aggregate per stored message (keyed on its offset, so it spreads
    evenly), then one small aggregate per partition.
    """
    per_message = (envelopes.groupBy(*PARTITION_KEY, "offset")
                   .agg(F.count(F.lit(1)).alias("_rows"),
                        F.first("timestamp").alias("timestamp"),
                        F.first(F.col("key").isNull()).alias("_null_key"),
                        F.first(F.col("value").isNull()).alias("_tombstone"),
                        F.first(F.octet_length("value")).alias("_bytes")))
    return (per_message.groupBy(*PARTITION_KEY)
            .agg(F.count(F.lit(1)).alias("messages"), F.sum("_rows").alias("stored_rows"),
                 F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                 F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
                 F.count(F.when(F.col("_null_key"), 1)).alias("null_keys"),
                 F.count(F.when(F.col("_tombstone"), 1)).alias("tombstones"),
                 F.coalesce(F.sum("_bytes"), F.lit(0)).cast("long").alias("value_bytes"))
            .select(*PARTITION_KEY, "messages", "stored_rows", "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages"))
                    .alias("offset_gaps"),
                    "first_ts", "last_ts", "null_keys", "tombstones", "value_bytes"))


def key_skew(messages: DataFrame) -> DataFrame:
    """Per topic: messages, null keys, distinct keys and the most frequent key.

    Keys are counted with a partial aggregate, so a key that holds a third of
    a topic costs no more than any other; the top key (ties: smallest bytes)
    is a ``min_by`` over the per-key counts.
    """
    per_key = (messages.where(F.col("key").isNotNull())
               .groupBy("topic", "key").agg(F.count(F.lit(1)).alias("_n")))
    top = (per_key.groupBy("topic")
           .agg(F.count(F.lit(1)).alias("distinct_keys"),
                F.min_by(F.col("key"), F.struct(-F.col("_n"), F.col("key"))).alias("_top"),
                F.max("_n").alias("top_key_messages")))
    totals = messages.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"))
    joined = totals.join(top, "topic", "left")
    top_n = F.coalesce(F.col("top_key_messages"), F.lit(0))
    return joined.select(
        "topic", "messages", "null_keys",
        F.coalesce(F.col("distinct_keys"), F.lit(0)).alias("distinct_keys"),
        F.make_valid_utf8(F.col("_top").cast("string")).alias("top_key"),
        top_n.alias("top_key_messages"),
        (top_n / F.col("messages")).alias("top_share"))
