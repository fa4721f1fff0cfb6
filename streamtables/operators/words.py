"""Word counts over text lines: all words, the top k, the frequent ones, distinct words.

Tokens come from ``functions.text.line_tokens`` (single-space split). Counts are
partial aggregates, so a task sends each of its words once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtables.functions.text import words


def word_count(lines: DataFrame, column: str = "line", keep_empty: bool = True) -> DataFrame:
    """One row per distinct token: ``value``, ``count``."""
    return words(lines, column, keep_empty).groupBy("value").agg(F.count(F.lit(1)).alias("count"))


def top_words(lines: DataFrame, k: int = 100, column: str = "line") -> DataFrame:
    """The ``k`` most frequent non-empty tokens, ties by code point order."""
    counts = word_count(lines, column, keep_empty=False)
    order = [F.col("count").desc(), F.col("value").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "value", "count")


def distinct_words(lines: DataFrame, column: str = "line", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct non-empty tokens."""
    return (words(lines, column, keep_empty=False)
            .agg(F.approx_count_distinct("value", rsd).cast("double").alias("distinct_words")))


def frequent_words(lines: DataFrame, column: str = "line", support: float = 0.001) -> DataFrame:
    """Tokens that make up at least ``support`` of all non-empty tokens, with ``est_count``.

    The count is exact: a partial aggregate sends each task's distinct words once,
    and costs less here than a summary with a bounded error.
    """
    total = words(lines, column, keep_empty=False).count()
    return (word_count(lines, column, keep_empty=False).where(F.col("count") >= support * total)
            .select("value", F.col("count").alias("est_count")))
