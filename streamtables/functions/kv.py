"""Delimited key/value dump lines, read the way a Hive text table reads them.

A line is cut at every byte 0x01. The first field is the key, the second the
value, later fields are ignored. There is no quoting: ``\\N`` alone means null,
an empty value stays empty, quotes and carriage returns are kept. A key is an
integer only if it is an optional minus sign followed by ASCII digits that fit
in 32 bits; anything else (spaces, letters, tabs, ``\\N``) reads as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The key/value table's schema.
KV_SCHEMA = T.StructType([
    T.StructField("key", T.IntegerType(), True),
    T.StructField("value", T.StringType(), True),
])

FIELD_SEPARATOR = "\u0001"
NULL_MARKER = "\\N"
# Patterns end in \z: Java's $ would also match before a final line terminator.
INTEGER_TEXT = r"^-?[0-9]+\z"


def fields_of(line: Column) -> Column:
    return F.split(line, FIELD_SEPARATOR, -1)


def key_of(line: Column) -> Column:
    """The key as a 32-bit integer, or null."""
    text = fields_of(line).getItem(0)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def value_of(line: Column) -> Column:
    """The value text, null for ``\\N`` or a line without a separator."""
    text = F.get(fields_of(line), 1)
    return F.when(text != F.lit(NULL_MARKER), text)


def parse_kv_lines(df: DataFrame, column: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One typed (key, value) row per line, empty lines included."""
    keep = list(keep or [])
    line = F.col(column)
    return df.select(*keep, key_of(line).alias("key"), value_of(line).alias("value"))


def load_problem(line: Column) -> Column:
    """The first defect of a dump line, or null when it loads cleanly."""
    n_fields = F.size(fields_of(line))
    return (F.when(line == "", F.lit("empty_line"))
            .when(~line.contains(FIELD_SEPARATOR), F.lit("no_separator"))
            .when(key_of(line).isNull(), F.lit("bad_key"))
            .when(n_fields > 2, F.lit("extra_fields")))
