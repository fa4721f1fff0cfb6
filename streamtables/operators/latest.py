"""Latest row(s) per key, maxima per key, and the snapshot merges built on them.

"Latest" keeps *every* row at its key's largest time: ties (same key and
time, other payload) and exact duplicates all survive, which is why it is a
``rank() = 1`` filter and not ``dropDuplicates``/``max_by``. Rows with a null
key or a null time never win.

Spark trims such a filter with a partial ``WindowGroupLimit`` before the
shuffle, so each map task ships only its local winners and a key that holds a
third of all rows costs one local sort, not a third of the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Epoch milliseconds of the first moment of year 1 and the last of year 9999, less a day.
TIMESTAMP_MILLIS = (-62_135_510_400_000, 253_402_214_399_999)


def _valid(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    cond = F.col(order).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def latest_rows(df: DataFrame, keys: Sequence[str] = ("id",), order: str = "time") -> DataFrame:
    """Every row whose ``order`` equals the largest of its key; all columns kept."""
    keys = list(keys)
    valid = _valid(df, keys, order)
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return (valid.withColumn("_rank", F.rank().over(w))
            .where(F.col("_rank") == 1)
            .drop("_rank"))


def latest_per_key(df: DataFrame, keys: Sequence[str] = ("id",), order: str = "time",
                   payload: Sequence[str] = ("name",), once_by: Sequence[str] | None = None,
                   out_order: str = "maxtime") -> DataFrame:
    """Latest row(s) per key as ``keys + payload + [out_order]``.

    ``once_by`` names columns that identify one stored row (for example
    partition, offset, item): rows stored twice are then counted once. The
    copies are identical, so they win or lose together, and the
    de-duplication only runs over the winners, never over the whole input.
    """
    winners = latest_rows(df, keys, order)
    if once_by:
        winners = winners.dropDuplicates(list(once_by))
    return winners.select(*keys, *payload, F.col(order).alias(out_order))


def max_per_key(df: DataFrame, keys: Sequence[str] = ("id",), column: str = "time",
                alias: str = "maxtime") -> DataFrame:
    """Largest non-null value per key; a null key is a group of its own.

    A plain aggregate: partial maxima are taken map-side, so neither skewed
    keys nor rows stored twice change the cost or the result.
    """
    return df.groupBy(*keys).agg(F.max(column).alias(alias))


def sliding_latest(df: DataFrame, clock: str, slide_ms: int = 15_000, length_ms: int = 45_000,
                   keys: Sequence[str] = ("id",), order: str = "time",
                   payload: Sequence[str] = ("name",), once_by: Sequence[str] | None = None,
                   clock_is_millis: bool = False) -> DataFrame:
    """Latest row(s) per key in every sliding window, with ``window_end``.

    Windows end at multiples of ``slide_ms`` since the epoch; the one ending
    at E holds rows whose clock lies in [E - length, E). ``clock`` is a
    timestamp column (arrival) or, with ``clock_is_millis``, epoch
    milliseconds (event time). Each row is copied into its
    ``length / slide`` windows inside the map stage.

    ``rank() = 1`` per (window, key) is trimmed before the one shuffle. Event
    times outside the years 1 to 9999 lie in no window that a timestamp can name.
    """
    if length_ms % slide_ms:
        raise ValueError("the window length must be a multiple of the slide")
    n = length_ms // slide_ms
    keys = list(keys)
    valid = _valid(df, keys, order)
    if clock_is_millis:
        valid = valid.where(F.col(clock).between(*TIMESTAMP_MILLIS))
        slot = F.floor(F.col(clock) / slide_ms)
    else:
        slot = F.floor(F.unix_micros(F.col(clock)) / (slide_ms * 1000))
    expanded = valid.withColumn("_slot", slot).withColumn(
        "_end", F.explode(F.sequence(F.col("_slot") + 1, F.col("_slot") + n)))
    w = Window.partitionBy("_end", *keys).orderBy(F.col(order).desc())
    winners = expanded.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1)
    if once_by:
        winners = winners.dropDuplicates(["_end", *once_by])
    return winners.select(F.timestamp_millis(F.col("_end") * slide_ms).alias("window_end"),
                          *keys, *payload, F.col(order).alias("maxtime"))


def upsert_latest(current: DataFrame, updates: DataFrame, keys: Sequence[str] = ("id",),
                  once_by: Sequence[str] | None = None) -> DataFrame:
    """Merge new records into a latest-per-key table.

    ``current`` has ``keys, name, maxtime``; ``updates`` has ``keys, name,
    time`` plus the ``once_by`` columns that identify a stored record. Per
    key, every candidate at the largest non-null time survives, ties and
    duplicates from either side included. A key whose candidates all lack a
    time keeps its current rows; keys present on one side only keep or gain
    their rows.

    The result keeps the ``once_by`` columns (null for rows that did not
    come from ``updates``). When ``current`` carries them too, a record
    merged by an earlier run is recognised and not doubled, so running the
    merge again with the same input changes nothing.
    """
    keys = list(keys)
    once_by = list(once_by or [])
    carried = [F.col(c) if c in current.columns
               else F.lit(None).cast(updates.schema[c].dataType).alias(c) for c in once_by]
    cur = current.select(*keys, "name", F.col("maxtime").alias("time"), *carried)
    new = _valid(updates, keys, "time").select(*keys, "name", "time", *once_by)
    w = Window.partitionBy(*keys).orderBy(F.col("time").desc_nulls_last())
    ranked = cur.unionByName(new).withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1)
    if once_by:
        untracked = F.col(once_by[0]).isNull()
        ranked = ranked.where(untracked).unionByName(
            ranked.where(~untracked).dropDuplicates(once_by))
    return ranked.select(*keys, "name", F.col("time").alias("maxtime"), *once_by)


def snapshot_changes(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """Ids whose set of distinct (name, maxtime) differs between two snapshots.

    ``change`` is 'added' (only in new), 'removed' (only in old) or
    'changed'. Grouping treats nulls as equal, which is the comparison
    wanted here, and both aggregations combine partially before shuffling.
    """
    cols = [key, "name", "maxtime"]
    tagged = (old.select(*cols, F.lit(1).alias("_old"), F.lit(0).alias("_new"))
              .unionByName(new.select(*cols, F.lit(0).alias("_old"), F.lit(1).alias("_new"))))
    pairs = tagged.groupBy(*cols).agg(F.max("_old").alias("o"), F.max("_new").alias("n"))
    per_id = pairs.groupBy(key).agg(F.max("o").alias("any_old"), F.max("n").alias("any_new"),
                                    F.min(F.col("o") * F.col("n")).alias("all_both"))
    change = (F.when(F.col("any_old") == 0, F.lit("added"))
              .when(F.col("any_new") == 0, F.lit("removed"))
              .when(F.col("all_both") == 0, F.lit("changed")))
    return per_id.select(key, change.alias("change")).where(F.col("change").isNotNull())


def slide_changes(history: DataFrame, slide: str = "15 seconds", key: str = "id") -> DataFrame:
    """Per slide of a windowed snapshot, how its keys differ from the slide before.

    ``history`` has the rows of every slide: window_end, ``key``, name, maxtime.
    Each row counts on its own slide and, as an old one, on the next; a key is
    ``unchanged`` if both slides hold the same distinct rows of it. No slide is
    gathered or joined, and a key's slides are compared apart from each other.
    """
    row = [key, "name", "maxtime"]
    tagged = history.select("window_end", *row, F.lit(0).alias("_old"), F.lit(1).alias("_new")).unionByName(
        history.select((F.col("window_end") + F.expr(f"INTERVAL {slide}")).alias("window_end"), *row,
                       F.lit(1).alias("_old"), F.lit(0).alias("_new")))
    rows = tagged.groupBy("window_end", *row).agg(F.max("_old").alias("o"), F.max("_new").alias("n"))
    keys = rows.groupBy("window_end", key).agg(F.max("o").alias("old"), F.max("n").alias("new"),
                                               F.min(F.col("o") * F.col("n")).alias("same"))
    return keys.groupBy("window_end").agg(
        F.count_if(F.col("old") == 0).alias("added"), F.count_if(F.col("new") == 0).alias("removed"),
        F.count_if((F.col("old") + F.col("new") == 2) & (F.col("same") == 0)).alias("changed"),
        F.count_if(F.col("same") == 1).alias("unchanged"))


def slide_differences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Per slide, the rows of two windowed snapshots and how many have no equal row in the other.

    Equal rows pair off one to one, nulls being equal. Both sides are counted in
    one pass, so slides are neither joined nor gathered.
    """
    row = ["window_end", "id", "name", "maxtime"]
    counted = (left.select(*row, F.lit(1).alias("_l"), F.lit(0).alias("_r"))
               .unionByName(right.select(*row, F.lit(0).alias("_l"), F.lit(1).alias("_r")))
               .groupBy(*row).agg(F.sum("_l").alias("l"), F.sum("_r").alias("r")))
    return counted.groupBy("window_end").agg(
        F.sum("l").alias("left_rows"), F.sum("r").alias("right_rows"),
        F.sum(F.abs(F.col("l") - F.col("r"))).alias("different_rows"))


def compacted_topics(envelopes: DataFrame) -> DataFrame:
    """The last message of every key on each partition, without deleted and null keys.

    A null value deletes its key. Each task sends one message per key at most, so a
    hot key costs no more than any other. Compacting an earlier result together
    with the messages that came after it gives the same rows.
    """
    last = F.max_by(F.struct("offset", "value", "timestamp"), "offset")
    return (envelopes.where(F.col("key").isNotNull()).groupBy("topic", "partition", "key")
            .agg(last.alias("_last")).where(F.col("_last.value").isNotNull())
            .select("topic", "partition", "_last.offset", "key", "_last.value", "_last.timestamp"))
