"""Batch jobs over landed text files and delimited key/value dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.functions.kv import load_problem, parse_kv_lines
from streamtables.functions.text import tokenize as tokenize_lines
from streamtables.operators import words


def text_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/text_files.parquet")


def kv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/kv_lines.parquet")


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the landed files split into tokens on single spaces."""
    return tokenize_lines(text_files(spark, folder), "line", ["path", "line_no"])


def word_count_top_k(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words across all landed files."""
    return words.top_words(text_files(spark, folder).select("line"), k)


def approx_word_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Words that make up at least a thousandth of all words, with their counts."""
    return words.frequent_words(text_files(spark, folder).select("line"))


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog++)."""
    return words.distinct_words(text_files(spark, folder).select("line"))


def duplicate_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Paths whose content (line count and every line) another path repeats.

    Each file is reduced to a content fingerprint: its line count plus two
    independent 64-bit hashes summed over its (line number, text) pairs, an
    order-free aggregate that needs no file to be gathered in one place.
    Files with equal fingerprints form a group.
    """
    lines = text_files(spark, folder).select("path", "line_no", "line")
    prints = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)")).alias("h1"),
        F.sum(F.xxhash64(F.lit(1), "line_no", "line").cast("decimal(38,0)")).alias("h2"),
        F.sum(F.length("line").cast("long")).alias("chars"))
    groups = (prints.groupBy("n", "h1", "h2", "chars")
              .agg(F.min("path").alias("first_path"), F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") >= 2))
    return prints.join(groups, ["n", "h1", "h2", "chars"], "inner").select(
        "path", "first_path", "copies")


def kv_parse_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Dump lines as typed (key, value) records, one per line."""
    return parse_kv_lines(kv_lines(spark, folder), "line", ["path", "line_no"])


def kv_load_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Dump lines that would load with a defect, with the first defect."""
    lines = kv_lines(spark, folder)
    return (lines.select("path", "line_no", load_problem(F.col("line")).alias("problem"))
            .where(F.col("problem").isNotNull()))


def kv_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys held by two or more rows of the loaded table, with distinct values.

    A null value counts as one more distinct value.
    """
    rows = parse_kv_lines(kv_lines(spark, folder), "line").where(F.col("key").isNotNull())
    return (rows.groupBy("key")
            .agg(F.count(F.lit(1)).alias("rows"),
                 (F.count_distinct("value")
                  + F.max(F.col("value").isNull().cast("int"))).alias("distinct_values"))
            .where(F.col("rows") >= 2))
