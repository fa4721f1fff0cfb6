"""Ordered scans within a key that stay parallel when one key is huge.

A window ``partitionBy(key).orderBy(...)`` sends all rows of a key to one
task. When one profile id holds a tenth (or a third) of all traffic, that task
is the whole job. These helpers split each key's sequence into parts that
follow the order:

1. ``with_parts`` sorts rows into ranges of about equal size, wherever they lie
   in time, so a large key runs through many of them;
2. the scan runs inside each (key, part), in parallel;
3. one row per (key, part) carries the part's edge (its first or last row, or
   its maximum), and a small window over those rows per key gives what each
   part inherits from those before or after it;
4. a join on (key, part) adds the inherited value back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtables.session import staged

# Rows that one task scans in order, and those below which more tasks gain nothing.
PART_ROWS = 250_000
SMALL_PART_ROWS = 10_000


def with_parts(df: DataFrame, key: Sequence[str], order: str, parts: int | None = None,
               scan_by: Sequence[str] | None = None) -> DataFrame:
    """Stage the rows with a column ``part`` that never falls along ``order`` within a key.

    Parts are ranges of (key, order) that hold about as many rows each, as a
    sample shows; rows equal in both stay together. ``parts`` sets their number;
    by default it follows the number of rows, so that a part takes a task the same
    memory however large the table is. The rows come dealt out by part and
    ``scan_by``, the key of the scans that follow (``key`` by default), which
    therefore run on tasks of that size too.
    """
    rows = staged(df, "ordered-rows")
    parts = parts or _parts_for(rows)
    ranges = rows.repartitionByRange(parts, *key, order).withColumn("part", F.spark_partition_id())
    return staged(ranges, "ordered-parts").repartition(parts, *(key if scan_by is None else scan_by), "part")


def _parts_for(rows: DataFrame) -> int:
    """Parts of at most ``PART_ROWS`` rows; of fewer if that leaves cores idle."""
    n = rows.count()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(-(-n // PART_ROWS), min(cores, n // SMALL_PART_ROWS), 1)


def prior_max(df: DataFrame, key: Sequence[str], bucket: str, order: Sequence[str],
              value: str, out: str = "prior_max") -> DataFrame:
    """Largest ``value`` among rows of the same key that come earlier in ``order``.

    ``bucket`` must be non-decreasing along ``order`` within a key. Rows that
    tie on every order column are not "earlier" than each other only if the
    order is total; pass a total order.
    """
    key = list(key)
    inside = Window.partitionBy(*key, bucket).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    scanned = df.withColumn("_inside", F.max(value).over(inside))
    per_bucket = scanned.groupBy(*key, bucket).agg(F.max(value).alias("_bucket_max"))
    before = Window.partitionBy(*key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*key, bucket, F.max("_bucket_max").over(before).alias("_before"))
    return (scanned.join(carried, [*key, bucket], "left")
            .withColumn(out, F.greatest(F.col("_inside"), F.col("_before")))
            .drop("_inside", "_before"))


def numbered(df: DataFrame, key: Sequence[str], bucket: str, order: Sequence[str], out: str) -> DataFrame:
    """Number the rows of each key from 0 along ``order``, a total order; all rows if ``key`` is empty.

    ``bucket`` must be non-decreasing along ``order`` within a key.
    """
    key = list(key)
    inside = F.row_number().over(Window.partitionBy(*key, bucket).orderBy(*order))
    before = Window.partitionBy(*key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = df.groupBy(*key, bucket).agg(F.count(F.lit(1)).alias("_rows")).select(
        *key, bucket, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    return (df.withColumn("_inside", inside).join(carried, [*key, bucket])
            .withColumn(out, F.col("_before") + F.col("_inside") - 1).drop("_inside", "_before"))


def neighbour(df: DataFrame, key: Sequence[str], bucket: str, order: Sequence[str],
              value: str, out: str, exists_out: str, direction: str = "previous") -> DataFrame:
    """The ``value`` of the previous (or next) row of the same key in ``order``.

    Adds ``out`` (the neighbour's value, possibly null) and ``exists_out``
    (whether there is a neighbour at all, so a null value is told apart from
    no neighbour). ``bucket`` must be non-decreasing along ``order``.
    """
    key = list(key)
    sort_key = F.struct(*[F.col(c) for c in order])
    w = Window.partitionBy(*key, bucket).orderBy(*order)
    wb = Window.partitionBy(*key).orderBy(bucket)
    if direction == "previous":
        shift, edge_of = F.lag, F.max_by
    elif direction == "next":
        shift, edge_of = F.lead, F.min_by
    else:
        raise ValueError("direction must be 'previous' or 'next'")
    scanned = (df.withColumn(out, shift(F.col(value)).over(w))
               .withColumn(exists_out, shift(F.lit(True)).over(w).isNotNull()))
    edges = scanned.groupBy(*key, bucket).agg(edge_of(F.col(value), sort_key).alias("_edge"))
    inherited = edges.select(*key, bucket, shift(F.col("_edge")).over(wb).alias("_inherited"),
                             shift(F.lit(True)).over(wb).isNotNull().alias("_has_inherited"))
    joined = scanned.join(inherited, [*key, bucket], "left")
    return (joined
            .withColumn(out, F.when(F.col(exists_out), F.col(out)).otherwise(F.col("_inherited")))
            .withColumn(exists_out, F.col(exists_out) | F.coalesce(F.col("_has_inherited"),
                                                                     F.lit(False)))
            .drop("_inherited", "_has_inherited"))
