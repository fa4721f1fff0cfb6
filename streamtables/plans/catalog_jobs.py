"""Jobs that write: catalog tables, archives, quarantines and published topics.

Each run writes to a new table name or folder under the session's shared
work root, then returns what it wrote as a DataFrame read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.functions.records import compact_update_json, envelope_records
from streamtables.operators import dumps, latest, offsets, tables
from streamtables.operators.catch_up import catch_up
from streamtables.operators.repartition import repartition_topic
from streamtables.plans import topic_reports as reports
from streamtables.plans.text_reports import kv_lines, text_files
from streamtables.session import fresh_dir, fresh_name
from streamtables.sources import topics
from streamtables.sources.envelopes import ENVELOPE_SCHEMA, utf8_text


def _fresh_kv_table(spark: SparkSession) -> str:
    name = fresh_name("kv_table")
    tables.create_table(spark, name, tables.KV_TABLE_DDL)
    return name


def kv_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Create the key/value table, append every dump file, scan it."""
    name = _fresh_kv_table(spark)
    tables.load_delimited(kv_lines(spark, folder), name)
    return tables.scan(spark, name)


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the key/value table after every dump file is loaded once."""
    name = _fresh_kv_table(spark)
    tables.load_delimited(kv_lines(spark, folder), name)
    return tables.row_count(tables.scan(spark, name))


def table_create_listing(spark: SparkSession, folder: str,
                         database: str = "streamtables") -> DataFrame:
    """Create the key/value and snapshot tables if missing; list schemas and tables."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    tables.create_table(spark, f"{database}.kv_table", tables.KV_TABLE_DDL)
    tables.create_table(spark, f"{database}.profile_snapshot", tables.SNAPSHOT_TABLE_DDL)
    listing = tables.catalog_listing(spark)
    in_db = spark.sql(f"SHOW TABLES IN {database}").select(
        F.lit("table").alias("kind"), F.col("namespace"), F.col("tableName").alias("name"))
    return listing.unionByName(in_db).distinct()


def snapshot_create_as(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Create the snapshot table from latest-per-id only when it is missing."""
    name = name or fresh_name("profile_snapshot")
    tables.create_as_if_missing(reports.latest_per_key(spark, folder), name)
    return tables.scan(spark, name)


def upsert_snapshot(spark: SparkSession, folder: str, name: str, root: str) -> None:
    """Merge every record of profile_updates into the versioned table ``name``."""
    updates = reports.update_records(spark, folder, once=False)
    merged = latest.upsert_latest(tables.scan(spark, name), updates,
                                  once_by=reports.RECORD_ID)
    tables.replace_with_version(merged, name, root)


def snapshot_upsert_merge(spark: SparkSession, folder: str, reruns: int = 0) -> DataFrame:
    """Upsert the stored snapshot with every record of profile_updates.

    The table is versioned: each merge writes a new folder and repoints the
    table, so readers see the old or the new version, never a mix. The
    table keeps each merged record's (partition, offset, item); ``reruns``
    extra merges of the same input leave it as the first merge made it.
    """
    name = fresh_name("profile_snapshot")
    root = fresh_dir(spark, "snapshot-versions")
    start = reports.table(spark, folder, "profile_snapshot").select(
        "id", "name", "maxtime", F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"), F.lit(None).cast("int").alias("item"))
    tables.replace_with_version(start, name, root)
    for _ in range(1 + reruns):
        upsert_snapshot(spark, folder, name, root)
    return tables.scan(spark, name).select("id", "name", "maxtime")


def snapshot_catch_up(spark: SparkSession, folder: str, group: str = "snapshot-writer",
                      topic: str = reports.UPDATES) -> DataFrame:
    """Merge what the group has not read yet into the stored snapshot, then commit its positions."""
    name, commits = fresh_name("profile_snapshot"), fresh_name("consumer_commits")
    root = fresh_dir(spark, "snapshot-versions")
    none_read = spark.createDataFrame([], "group_id string, topic string, partition int, next_offset long")
    tables.replace_with_version(reports.table(spark, folder, "profile_snapshot").select(
        "id", "name", "maxtime"), name, root, none_read)
    (reports.table(spark, folder, "consumer_commits")
     .select("group_id", "topic", "partition", "next_offset", "committed_at")
     .write.format("parquet").saveAsTable(commits))
    catch_up(reports.topic_messages(spark, folder, topic, once=False), envelope_records, name, root,
             commits, group, reports.RECORD_ID)
    return tables.scan(spark, name)


def kv_incremental_load(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Load each key/value dump once, however many files carry it; scan the table."""
    name = name or fresh_name("kv_loaded")
    dumps.load_new_dumps(kv_lines(spark, folder), name, fresh_dir(spark, "kv-loads"))
    return tables.scan(spark, name).select("key", "value")


def malformed_message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid records to a clean table and the rest to a quarantine table."""
    clean, bad = reports.quarantine_split(spark, folder)
    clean_name, bad_name = fresh_name("profile_clean"), fresh_name("profile_quarantine")
    clean.write.format("parquet").saveAsTable(clean_name)
    bad.write.format("parquet").saveAsTable(bad_name)
    return spark.table(bad_name)


def topic_archive_dedup(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Archive every topic by topic and hour; a rerun on the same archive adds nothing."""
    name = name or fresh_name("topic_archive")
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ENVELOPE_SCHEMA.fields)
    tables.create_table(spark, name, ddl + ", `hour` timestamp",
                        partitioned_by=["topic", "hour"])
    tables.archive_new_messages(reports.envelopes(spark, folder), name)
    return spark.table(name).select("key", "value", "topic", "partition", "offset",
                                    "timestamp", "timestampType", "hour")


def topic_repartition(spark: SparkSession, folder: str, topic: str = reports.UPDATES) -> DataFrame:
    """Write a topic anew with twice as many partitions; returns where each message went."""
    messages = reports.topic_messages(spark, folder, topic)
    partitions = messages.select("partition").distinct().count()
    log = repartition_topic(messages, max(1, 2 * partitions), f"{fresh_dir(spark, 'topics')}/{topic}")
    return log.select(F.col("old_partition").alias("partition"), F.col("old_offset").alias("offset"),
                      F.col("partition").alias("new_partition"), F.col("offset").alias("new_offset"))


def commit_offsets_after_run(spark: SparkSession, folder: str, group: str = "snapshot-writer",
                             topic: str = reports.UPDATES, output: str | None = None,
                             commits: str | None = None) -> DataFrame:
    """Store a topic's messages in ``output``, then commit the group's position behind them.

    The positions come from what was stored, so a failed write commits nothing.
    """
    output, commits = output or fresh_name("consumed"), commits or fresh_name("consumer_commits")
    messages = reports.topic_messages(spark, folder, topic)
    messages.write.mode("append").format("parquet").saveAsTable(output)
    done = offsets.next_commits(spark.table(output), group, topic)
    (done.withColumn("committed_at", F.current_timestamp())
     .write.mode("append").format("parquet").saveAsTable(commits))
    return done


def _read_back(spark: SparkSession, topic: str, transport: dict) -> DataFrame:
    return topics.published(spark, topic, transport).select(
        utf8_text("key").alias("key"), utf8_text("value").alias("value"))


def publish_profile_updates(spark: SparkSession, folder: str,
                            topic: str = "profile_updates_out") -> DataFrame:
    """Publish each snapshot row as one JSON update keyed by id."""
    transport = {"folder": fresh_dir(spark, "topics")}
    snap = reports.table(spark, folder, "profile_snapshot")
    messages = snap.select(*topics.as_message(
        F.col("id").cast("string"),
        compact_update_json(F.col("id"), F.col("name"), F.col("maxtime"))))
    topics.publish(messages, topic, transport)
    return _read_back(spark, topic, transport)


def publish_text_lines(spark: SparkSession, folder: str, topic: str = "text_lines") -> DataFrame:
    """Send every landed line, blank ones included, as one message with key 'key'."""
    transport = {"folder": fresh_dir(spark, "topics")}
    lines = text_files(spark, folder)
    topics.publish(lines.select(*topics.as_message("key", F.col("line"))), topic, transport)
    return _read_back(spark, topic, transport)


def clean_topic_republish(spark: SparkSession, folder: str,
                          topic: str = "profile_updates_clean") -> DataFrame:
    """Republish each distinct valid record once as canonical JSON keyed by id."""
    transport = {"folder": fresh_dir(spark, "topics")}
    recs = reports.update_records(spark, folder, once=False)
    valid = recs.where(F.col("id").isNotNull() & F.col("time").isNotNull()) \
        .select("id", "name", "time").distinct()
    messages = valid.select(*topics.as_message(
        F.col("id").cast("string"), compact_update_json(F.col("id"), F.col("name"),
                                                        F.col("time"))))
    topics.publish(messages, topic, transport)
    return _read_back(spark, topic, transport)
