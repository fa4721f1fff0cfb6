"""Validation and traffic-quality reports over profile update records.

A record is *valid* when its id and its time are both present. Everything
else is quarantined with a reason. The reports here find producers that send
junk, keys that break per-id partitioning, late or stale updates and
re-sent payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtables.functions.records import (RECORD_SCHEMA, is_blank, json_records_with_validity,
                                            parsed_elements)
from streamtables.operators.ordered import neighbour, prior_max, with_parts
from streamtables.sources.envelopes import epoch_millis, hour_of, utf8_text

MESSAGE_KEY = ["partition", "offset"]
RECORD_KEY = ["partition", "offset", "item"]
ARRIVAL_ORDER = ["timestamp", "partition", "offset", "item"]


def valid_records(records: DataFrame) -> DataFrame:
    return records.where(F.col("id").isNotNull() & F.col("time").isNotNull())


def quarantine(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split stored messages into (clean records, quarantined rows).

    ``messages`` holds one row per stored message with partition, offset,
    timestamp and value. Quarantine rows are (partition, offset, item,
    reason, message): 'tombstone' for a null value, 'blank' for empty or
    white-space-only text, and per invalid record 'not_json' (the value or
    array element is not a JSON object), else 'bad_id', else 'bad_time'.
    Every record and every blank or null message lands in exactly one side.
    """
    text = utf8_text("value")
    staged = messages.select(*MESSAGE_KEY, "timestamp", text.alias("message"))
    empty = staged.where(F.col("message").isNull() | is_blank(F.col("message"))).select(
        *MESSAGE_KEY, F.lit(0).alias("item"),
        F.when(F.col("message").isNull(), F.lit("tombstone")).otherwise(F.lit("blank"))
        .alias("reason"), "message")
    records = json_records_with_validity(staged, "message", [*MESSAGE_KEY, "timestamp", "message"])
    reason = (F.when(~F.col("is_object"), F.lit("not_json"))
              .when(F.col("id").isNull(), F.lit("bad_id"))
              .when(F.col("time").isNull(), F.lit("bad_time")))
    flagged = records.withColumn("reason", reason)
    bad = flagged.where(F.col("reason").isNotNull()).select(*RECORD_KEY, "reason", "message")
    clean = flagged.where(F.col("reason").isNull()).select(
        *RECORD_KEY, "timestamp", *[f.name for f in RECORD_SCHEMA.fields])
    return clean, empty.unionByName(bad)


def message_is_bad(text_col: str = "message"):
    """True when a message would put at least one row in the quarantine.

    Evaluated per message with a higher-order function over its elements,
    so no records are exploded and nothing is shuffled.
    """
    text = F.col(text_col)

    def invalid(record):
        return record.getField("id").isNull() | record.getField("time").isNull()

    return text.isNull() | is_blank(text) | F.exists(parsed_elements(text), invalid)


def parse_error_rate(messages: DataFrame, once_by: list[str] | None = None) -> DataFrame:
    """Share of bad messages per partition and arrival hour.

    With ``once_by``, rows stored twice are collapsed on the narrow flag
    rows (message, hour, bad), after the payloads were judged.
    """
    once_by = list(once_by or [])
    keep = [c for c in once_by if c != "partition"]
    flagged = messages.select("partition", *keep, hour_of("timestamp").alias("hour"),
                              utf8_text("value").alias("message"))
    flagged = flagged.select("partition", *keep, "hour",
                             message_is_bad().cast("long").alias("bad"))
    if once_by:
        flagged = flagged.dropDuplicates(once_by)
    return (flagged.groupBy("partition", "hour")
            .agg(F.count(F.lit(1)).alias("messages"), F.sum("bad").alias("bad"))
            .withColumn("bad_share", F.col("bad") / F.col("messages")))


def key_id_mismatch(records: DataFrame) -> DataFrame:
    """Records whose message key differs from the id in the payload.

    ``records`` carries the message key as text in column ``key``.
    """
    return (records.where(F.col("id").isNotNull() & F.col("key").isNotNull())
            .where(F.col("id").cast("string") != F.col("key"))
            .select(*RECORD_KEY, "key", "id"))


def arrival_lag_ms() -> Column:
    """Arrival less event time in ms; beyond 64 bits, the nearest 64-bit integer."""
    return F.coalesce(F.try_subtract(epoch_millis("timestamp"), F.col("time")),
                      F.when(F.col("time") < 0, F.lit(2**63 - 1)).when(F.col("time") > 0, F.lit(-2**63)))


def late_update_report(records: DataFrame, late_ms: int = 5000) -> DataFrame:
    """Per id: valid records, late ones (lag above ``late_ms``), future ones, max lag."""
    lag = arrival_lag_ms()
    return (valid_records(records).select("id", lag.alias("lag_ms"))
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("lag_ms") > late_ms, 1)).alias("late"),
                 F.count(F.when(F.col("lag_ms") < 0, 1)).alias("future"),
                 F.max("lag_ms").alias("max_lag_ms")))


def out_of_order_arrivals(records: DataFrame) -> DataFrame:
    """Valid records that arrived after a newer record of the same id.

    ``prior_max`` is the largest time among the id's valid records earlier in
    arrival order (arrival timestamp, partition, offset, item). The scan is
    split into parts of arrival time, so a hot id does not serialise the job.
    """
    valid = valid_records(records).select(*RECORD_KEY, "timestamp", "id", "time")
    scanned = prior_max(with_parts(valid, ["id"], "timestamp"), ["id"], "part", ARRIVAL_ORDER, "time")
    return (scanned.where(F.col("time") < F.col("prior_max"))
            .select(*RECORD_KEY, "id", "time", "prior_max"))


def name_change_history(records: DataFrame) -> DataFrame:
    """One row per stretch of an id's records (in time order) with one name.

    Order within an id: time, then arrival timestamp, partition, offset,
    item. A row starts where the name differs from the previous record's
    (null equals null); ``valid_to`` is the next stretch's start. Records stored
    twice start no row of their own.
    """
    order = ["time", *ARRIVAL_ORDER]
    valid = with_parts(valid_records(records).select("id", "name", *order), ["id"], "time")
    with_prev = neighbour(valid, ["id"], "part", order, "name", "_prev_name", "_has_prev")
    starts = with_prev.where(~F.col("_has_prev") | ~F.col("name").eqNullSafe(F.col("_prev_name")))
    with_next = neighbour(starts.select("id", "name", *ARRIVAL_ORDER, "time", "part"),
                          ["id"], "part", order, "time", "valid_to", "_has_next",
                          direction="next")
    return with_next.select("id", "name", F.col("time").alias("valid_from"), "valid_to")


def id_first_last_seen(records: DataFrame) -> DataFrame:
    """Per id: valid records, first/last event time and arrival, distinct names."""
    return (valid_records(records).groupBy("id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("time").alias("first_time"), F.max("time").alias("last_time"),
                 F.min("timestamp").alias("first_arrival"),
                 F.max("timestamp").alias("last_arrival"),
                 F.count_distinct("name").alias("names")))


def duplicate_payloads(messages: DataFrame,
                       once_by: list[str] | None = None) -> DataFrame:
    """Payloads held by two or more stored messages, compared byte for byte.

    With ``once_by`` (the columns naming a stored message) ``messages`` may
    hold rows stored twice; they count once. Payloads are first grouped by a
    128-bit hash on narrow rows (message key, arrival, hashes), so the bulk
    of the topic never ships its bytes; only messages whose hash repeats are
    then grouped by their exact bytes, so a hash collision cannot merge two
    payloads.
    """
    once_by = list(once_by or [])
    kept = (messages.where(F.col("value").isNotNull() & ~is_blank(utf8_text("value")))
            .withColumn("_h1", F.xxhash64("value")).withColumn("_h2", F.hash("value")))
    narrow = kept.select(*once_by, "_h1", "_h2")
    if once_by:
        narrow = narrow.dropDuplicates(once_by)
    repeated = (narrow.groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= 2).select("_h1", "_h2"))
    candidates = kept.join(repeated, ["_h1", "_h2"], "left_semi")
    if once_by:
        candidates = candidates.dropDuplicates(once_by)
    return (candidates.groupBy("value")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("timestamp").alias("first_arrival"),
                 F.max("timestamp").alias("last_arrival"))
            .where(F.col("copies") >= 2)
            .select(utf8_text("value").alias("value"), "copies", "first_arrival", "last_arrival"))


def hourly_distinct_ids(records: DataFrame) -> DataFrame:
    """Per arrival hour: valid records and exact distinct ids among them."""
    return (valid_records(records).groupBy(hour_of("timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("id").alias("ids")))


def heavy_hitters(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` ids with the most valid records, ties broken by smaller id.

    Counting is a partial aggregate; the top-k is taken per partition and
    merged, so only k rows per partition reach the final step.
    """
    counts = valid_records(records).groupBy("id").agg(F.count(F.lit(1)).alias("records"))
    top = counts.orderBy(F.col("records").desc(), F.col("id").asc()).limit(k)
    ranking = Window.orderBy(F.col("records").desc(), F.col("id").asc())
    return top.select(F.row_number().over(ranking).cast("int").alias("rank"), "id", "records")
