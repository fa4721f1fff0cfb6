"""Helpers for Arrow batches inside tasks, and for cutting long lineages."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtables.session import fresh_dir, shared_root

SLICE_BYTES = 4 << 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``limit`` bytes in each.

    A row is never split; one longer than the limit comes alone.
    """
    for batch in batches:
        start, held = 0, 0
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        for row, size in enumerate(sizes):
            if held and held + size > limit:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)


def texts_of(docs: DataFrame, *others: str) -> DataFrame:
    """doc_id, the named columns and the text as UTF-8 bytes, null counting as empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), *others,
                       F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def id_remainder(divisor: int) -> Column:
    """crc32 of the decimal doc_id modulo ``divisor``: a fixed split of the documents."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there.

    Later jobs read the files instead of computing ``df`` again, also after
    executors were lost.
    """
    context = df.sparkSession.sparkContext
    if not context._jsc.sc().getCheckpointDir().isDefined():
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """As ``saved``, in a compressed table: for many rows that later jobs read in part.

    The table lies in a folder of its own beside the checkpoints and may be removed
    like them once the results built on it are stored.
    """
    folder = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
