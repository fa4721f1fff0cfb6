"""Text lines: the space tokenizer shared by every word-count job.

Tokens follow Java's ``String.split(" ")``: the separator is the single space
character U+0020 only; two adjacent spaces give an empty token, a leading
space gives a leading empty token, trailing spaces give nothing, and an empty
line gives one empty token. A line of spaces only gives no token at all.
Tabs, carriage returns and other white space stay inside tokens; case,
punctuation and accents are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A line made of one or more space characters and nothing else.
SPACES_ONLY = r"^ +\z"


def line_tokens(line: Column) -> Column:
    """The tokens of one line as an array (empty for a line of spaces only)."""
    return (F.when(line.rlike(SPACES_ONLY), F.array().cast("array<string>"))
            .otherwise(F.split(F.rtrim(line), " ", -1)))


def tokenize(df: DataFrame, column: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (0-based) and ``token``."""
    keep = list(keep or [])
    return df.select(*keep, F.posexplode(line_tokens(F.col(column))).alias("pos", "token")) \
        .withColumn("pos", F.col("pos").cast("int"))


def words(df: DataFrame, column: str = "line", keep_empty: bool = True) -> DataFrame:
    """One row per token in column ``value``; optionally without the empty token."""
    out = df.select(F.explode(line_tokens(F.col(column))).alias("value"))
    return out if keep_empty else out.where(F.col("value") != "")
