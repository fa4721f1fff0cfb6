"""Prepare a corpus for training: filter, remove duplicates, pack.

STAGES lists the steps in order. Each takes (spark, docs, folder), with docs as
read from Parquet files, and returns the documents it keeps, with the columns
they came with; the last returns packed pieces. ``run`` writes every stage's
result and reads it back for the next one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm import exact_dedup, language, near_dedup, packing, quality
from streamtables.llm.batches import saved
from streamtables.llm.queries import tokenizer_file
from streamtables.session import fresh_dir

MIN_QUALITY = 0.3
SENT_ROWS = 1_000_000  # dropped rows whose numbers are sent to every task


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language is recognised; dictionaries come from labelled ones."""
    found = language.predict_language(docs, language.learn_dictionaries(docs))
    return found.where("lang_accepted").select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the classifier, learned from ``labels``, does not reject."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = quality.score_quality(docs, quality.learn_quality(docs, labels))
    return scored.where(F.col("quality_score") >= MIN_QUALITY).select(*docs.columns)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every stored row, in the column _row.

    It comes from the row's file and its place there, so every job that reads
    the files gives a row the same number.
    """
    file = F.col("_metadata.file_path")
    files = docs.agg(F.sort_array(F.collect_set(file)).alias("files")).select(
        F.posexplode("files").alias("_number", "_file"))
    row = F.shiftleft(F.col("_number").cast("long"), 40) + F.col("_index")
    return (docs.select("*", file.alias("_file"), F.col("_metadata.row_index").alias("_index"))
            .join(F.broadcast(files), "_file").select(*docs.columns, row.alias("_row")))


def keep_one_of_each(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``find`` marks as kept.

    ``find`` gets row numbers in place of doc_id, which may be missing or repeated.
    The numbers of dropped rows go to every task if they are few, so that texts
    need not be shuffled; otherwise both sides are.
    """
    rows = numbered(docs)
    found = find(rows.select(F.col("_row").alias("doc_id"), "text"))
    dropped = saved(found.where("not kept").select(F.col("doc_id").alias("_row")))
    if dropped.count() <= SENT_ROWS:
        dropped = F.broadcast(dropped)
    return rows.join(dropped, "_row", "left_anti").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text, whatever their ids."""
    return keep_one_of_each(docs, exact_dedup.exact_duplicates)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its 5-word shingles, whatever their ids."""
    return keep_one_of_each(docs, near_dedup.near_duplicates)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents into token pieces and place these in sequences of 2048."""
    pieces = packing.document_pieces(docs, tokenizer_file("byte_bpe_50k.json"), end_id=50256)
    return packing.pack(pieces, packing.most_pieces(docs))


STAGES = [
    ("language", identify_language),
    ("quality", keep_good_quality),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
