"""Load each delimited dump once, however often and under whatever path it is sent.

The table itself is the record of what was loaded: beside key and value it keeps
each row's dump, line number and raw line. So the record can't disagree with the
rows, whatever a run was doing when it stopped. Readers of key and value don't
pay for the other columns, which Parquet stores apart.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.functions.kv import parse_kv_lines
from streamtables.operators.tables import create_table
from streamtables.session import staged

LOADED_DDL = "key INT, value STRING, path STRING, dump STRING, line_no INT, line STRING, load STRING"


def fingerprints(lines: DataFrame) -> DataFrame:
    """path and dump: the number of lines of each file and two sums of 64-bit hashes of them.

    Equal files have equal fingerprints; the reverse is left to a comparison of lines.
    """
    sums = [F.sum(F.xxhash64(F.lit(seed), "line_no", "line").cast("decimal(38,0)")) for seed in (1, 2)]
    return lines.groupBy("path").agg(
        F.concat_ws(":", F.count(F.lit(1)), *sums).alias("dump"), F.count(F.lit(1)).alias("lines"))


def _already_loaded(lines: DataFrame, loaded: DataFrame) -> DataFrame:
    """path and same_as for files whose every line equals that of a loaded file."""
    return (lines.join(loaded.select("dump", "line_no", "line", F.col("path").alias("same_as")),
                       ["dump", "line_no", "line"])
            .groupBy("path", "same_as", "lines").agg(F.count(F.lit(1)).alias("equal"))
            .where("equal = lines").groupBy("path").agg(F.min("same_as").alias("same_as")))


def last_values(lines: DataFrame) -> DataFrame:
    """One row per key of the dumps: key and the value on its last line, which may be null.

    Dumps follow each other by path in code point order, lines by their number.
    """
    rows = parse_kv_lines(lines, keep=["path", "line_no"]).where("key IS NOT NULL")
    return rows.groupBy("key").agg(F.max_by("value", F.struct("path", "line_no")).alias("value"))


def load_new_dumps(lines: DataFrame, table: str, root: str) -> DataFrame:
    """Append the dumps among ``lines`` (path, line_no, line) that ``table`` lacks.

    The table is created if it is missing. Each load becomes one partition whose
    files are complete before the catalog names it, so a load that stops halfway
    leaves nothing behind that readers or later loads see. ``root`` is a shared
    folder for those files. Returns one row per path: whether it was loaded, and if
    not, which loaded file it repeats.
    """
    spark = lines.sparkSession
    create_table(spark, table, LOADED_DDL, partitioned_by=["load"])
    lines = staged(lines.select("path", "line_no", "line").join(fingerprints(lines), "path"), "offered-dumps")
    skipped = spark.createDataFrame([], "path string, same_as string")
    offered, waiting = lines.select("path", "dump").distinct(), lines
    while True:
        # A file is compared with what was loaded before, this call's earlier turns included.
        repeats = staged(_already_loaded(waiting, spark.table(table)), "repeated-dumps")
        skipped = skipped.unionByName(repeats)
        waiting = waiting.join(repeats, "path", "left_anti")
        chosen = staged(waiting.groupBy("dump").agg(F.min("path").alias("path")), "new-dumps")
        if chosen.isEmpty():
            break
        new = waiting.join(chosen, ["dump", "path"], "left_semi")
        _add_load(spark, new, table, root)
        waiting = waiting.join(chosen, ["dump", "path"], "left_anti")
    return offered.join(skipped, "path", "left").select(
        "path", F.col("same_as").isNull().alias("loaded"), "same_as")


def _add_load(spark: SparkSession, lines: DataFrame, table: str, root: str) -> None:
    load = uuid.uuid4().hex[:12]
    folder = f"{root.rstrip('/')}/load-{load}"
    parse_kv_lines(lines, "line", ["path", "dump", "line_no", "line"]).select(
        "key", "value", "path", "dump", "line_no", "line").write.parquet(folder)
    spark.sql(f"ALTER TABLE {table} ADD PARTITION (load = '{load}') LOCATION '{folder}'")
    spark.sql(f"REFRESH TABLE {table}")
