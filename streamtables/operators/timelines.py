"""Joins and groups along each key's timeline: as-of lookups and activity sessions.

Both split a large key's timeline into parts of about equal size and carry one
small row per part to the next (see ``ordered``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtables.operators.ordered import with_parts
from streamtables.session import staged


def as_of(events: DataFrame, updates: DataFrame, key: str, time: str, order: Sequence[str],
          parts: int | None = None) -> DataFrame:
    """Each event with the update of the same key that was in force at its time.

    That is the update with the largest ``time`` not after the event's; among
    those, the last by ``order``. Both tables have ``key`` and ``time`` (of one
    type). Returns the columns of ``events`` and ``update``, a struct with those
    of ``updates``: null where there is none, as for events without key or time.
    """
    events = staged(events, "as-of-events")  # read three times below
    event = F.struct(*events.columns)
    in_force = (updates.where(F.col(key).isNotNull() & F.col(time).isNotNull()).groupBy(key, time)
                .agg(F.max_by(F.struct(*updates.columns), F.struct(*order)).alias("update")))
    placed = F.col(key).isNotNull() & F.col(time).isNotNull()
    timeline = in_force.unionByName(events.where(placed).select(key, time, event.alias("event")),
                                    allowMissingColumns=True)
    timeline = with_parts(timeline, [key], time, parts)
    # At equal times, the update comes first.
    so_far = (Window.partitionBy(key, "part").orderBy(time, F.col("event").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = timeline.withColumn("here", F.last("update", ignorenulls=True).over(so_far))
    last = F.max_by("update", F.when(F.col("update").isNotNull(), F.col(time)))
    before = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = timeline.groupBy(key, "part").agg(last.alias("edge")).select(
        key, "part", F.last("edge", ignorenulls=True).over(before).alias("carried"))
    found = (scanned.where(F.col("event").isNotNull()).join(carried, [key, "part"], "left")
             .select("event.*", F.coalesce("here", "carried").alias("update")))
    return found.unionByName(events.where(~placed), allowMissingColumns=True)


def _pause_before(time: Column, previous: Column, pause: int) -> Column:
    """Whether more than ``pause`` lies between two times, also where the gap passes 64 bits."""
    return previous.isNull() | F.coalesce(F.try_subtract(time, previous) > pause, F.lit(True))


def sessions(records: DataFrame, key: str, time: str, pause: int,
             parts: int | None = None) -> DataFrame:
    """Each key's records grouped where no more than ``pause`` lies between two of them.

    ``time`` is an integer. Records without key or time take no part. Returns key,
    session_start, session_end and records, one row per session of any length.
    """
    times = (records.where(F.col(key).isNotNull() & F.col(time).isNotNull())
             .groupBy(key, F.col(time).alias("at")).agg(F.count(F.lit(1)).alias("records")))
    times = with_parts(times, [key], "at", parts)
    inside = Window.partitionBy(key, "part").orderBy("at")
    previous = F.lag("at").over(inside)
    opens = previous.isNotNull() & _pause_before(F.col("at"), previous, pause)
    scanned = times.withColumn("opens", opens.cast("long")).withColumn(
        "number", F.sum("opens").over(inside))
    across = Window.partitionBy(key).orderBy("part")
    edges = scanned.groupBy(key, "part").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.sum("opens").alias("opened"))
    joins = F.when(_pause_before(F.col("first"), F.lag("last").over(across), pause), 1).otherwise(0)
    # The number of a part's first session: all that opened before it, and its own unless it goes on.
    numbered = edges.withColumn("joins", joins).select(key, "part", (
        F.sum(F.col("opened") + F.col("joins")).over(across) - F.col("opened")).alias("base"))
    return (scanned.join(numbered, [key, "part"])
            .groupBy(key, (F.col("base") + F.col("number")).alias("session"))
            .agg(F.min("at").alias("session_start"), F.max("at").alias("session_end"),
                 F.sum("records").alias("records")).drop("session"))
