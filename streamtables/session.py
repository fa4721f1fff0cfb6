"""Session settings and shared work folders.

Every job in this package needs the same few session settings: UTC as the
session time zone (hours and windows are UTC), adaptive query execution with
skew-join splitting (one profile id carries a tenth of all traffic), and a
shared folder for checkpoints and staged tables that every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a session needs for the jobs in this package, as key -> value.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "streamtables",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Taken from ``spark.checkpoint.dir`` when the cluster names one, then from
    the context's checkpoint directory, and last from the SQL warehouse, which
    is shared storage on a cluster. Never a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_streamtables"
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def fresh_name(prefix: str) -> str:
    """A new catalog table name for one run of a job."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a table of its own under the shared root and read it back.

    For rows that a job reads several times: they are computed once, survive lost
    executors and take no executor memory. The folder may be removed once the
    job's result is stored.
    """
    folder = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
