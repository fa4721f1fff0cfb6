"""Message envelopes: reading topics as bounded tables or as streams.

A topic is read either from Kafka or from a folder of Parquet files holding
envelopes (one file or many). Both give the same seven columns, declared here
and never inferred. Rows stored twice (same topic, partition and offset) are
one message; ``stored_messages`` keeps one of each.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark's Kafka source schema: the seven columns every topic message carries.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]
MESSAGE_ID = ["topic", "partition", "offset"]


def _as_list(topics: str | Sequence[str]) -> list[str]:
    return [topics] if isinstance(topics, str) else list(topics)


def read_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Bounded read of a Parquet envelope store (a file or a folder)."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def read_envelope_stream(spark: SparkSession, folder: str, glob: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded read of a folder of Parquet envelope files, oldest file first."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).format("parquet")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def read_kafka(spark: SparkSession, bootstrap: str, topics: str | Sequence[str],
               start: str = "earliest", stream: bool = True,
               options: dict[str, str] | None = None,
               min_partitions: int | None = None) -> DataFrame:
    """Subscribe to Kafka topics; needs the Kafka connector on the classpath.

    ``min_partitions`` (default: the cluster's parallelism) splits large
    offset ranges across tasks, so a topic with few partitions still parses
    on every core.
    """
    reader = spark.readStream if stream else spark.read
    parts = min_partitions or spark.sparkContext.defaultParallelism
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap)
              .option("subscribe", ",".join(_as_list(topics)))
              .option("startingOffsets", start)
              .option("minPartitions", str(parts)))
    if not stream:
        reader = reader.option("endingOffsets", "latest")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def spread(df: DataFrame) -> DataFrame:
    """Spread a bounded input over all cores when it arrives in too few splits.

    A topic with few partitions or a file with one row group reaches Spark
    as a handful of tasks, and everything pipelined after the scan (JSON
    parsing above all) would run on that many cores. Such an input is
    round-robin repartitioned to the cluster's parallelism first; an input
    that already has enough splits is left alone, so large inputs pay no
    extra shuffle.
    """
    if df.isStreaming:
        return df
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) leave the plan as it is.
        return df
    return df if splits >= cores else df.repartition(cores)


def on_topics(envelopes: DataFrame, topics: str | Sequence[str]) -> DataFrame:
    """Messages of the listed topics only; the filter reaches the Parquet scan."""
    names = _as_list(topics)
    cond = F.col("topic") == names[0] if len(names) == 1 else F.col("topic").isin(names)
    return envelopes.where(cond)


def stored_messages(envelopes: DataFrame, key: Sequence[str] = MESSAGE_ID) -> DataFrame:
    """One row per stored message: rows stored twice are all-column copies.

    One shuffle by message key. Select only the columns needed before, so that
    payloads travel only where the result has them. On a stream the keys seen are
    remembered without a watermark, so a message that arrives late still counts.
    """
    return envelopes.dropDuplicates(list(key))


def topic_read(envelopes: DataFrame, topics: str | Sequence[str] = "profile_updates",
               start: str = "earliest") -> DataFrame:
    """Subscribe to topics: every stored message of those topics, once.

    ``start="latest"`` on a finished log gives no rows, as a consumer that
    joins at the end of the log sees nothing until new messages arrive. On a
    stream it gives the messages that arrive after this call.
    """
    if start not in ("earliest", "latest"):
        raise ValueError("start must be 'earliest' or 'latest'")
    picked = on_topics(envelopes, topics).select(*ENVELOPE_COLUMNS)
    if start == "latest":
        now = datetime.now(timezone.utc)
        picked = picked.where(F.col("timestamp") > F.lit(now) if picked.isStreaming else F.lit(False))
    return stored_messages(picked)


def hours_landing_in_turn(envelopes: DataFrame, folder: str) -> Iterator[DataFrame]:
    """Replay messages as a stream whose files land hour by hour (UTC arrival).

    Each step moves the next hour into the landing folder and gives the stream
    over it, for a job to read to its end before the next step. The messages are
    written once, in files of even size, so a busy hour has several. Without any
    messages, there is one step over an empty folder.
    """
    spark = envelopes.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    hours = envelopes.withColumn("hour", F.floor(F.unix_seconds("timestamp") / 3600))
    hours.hint("rebalance", F.col("hour")).write.partitionBy("hour").parquet(f"{folder}/waiting")
    files.mkdirs(path(f"{folder}/landed/none"))
    written = spark.read.schema("hour long").parquet(f"{folder}/waiting").distinct().collect()
    for hour in sorted(r.hour for r in written):
        if not files.rename(path(f"{folder}/waiting/hour={hour}"), path(f"{folder}/landed/{hour}")):
            raise OSError(f"could not move hour {hour} to {folder}/landed")
        yield read_envelope_stream(spark, f"{folder}/landed/*")
    if not written:
        yield read_envelope_stream(spark, f"{folder}/landed/*")


def utf8_text(column: str | Column) -> Column:
    """Bytes decoded as UTF-8; invalid sequences become U+FFFD, null stays null."""
    col = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(col.cast("string"))


def epoch_millis(column: str | Column) -> Column:
    """A timestamp as whole epoch milliseconds, rounded down."""
    col = F.col(column) if isinstance(column, str) else column
    return F.unix_millis(col)


def hour_of(column: str | Column) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    col = F.col(column) if isinstance(column, str) else column
    return F.timestamp_seconds(F.floor(F.unix_seconds(col) / 3600) * 3600)
