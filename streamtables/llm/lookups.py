"""Joins to a table with one row per key, safe when few keys hold most rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_KEYS = 10_000


def look_up(df: DataFrame, table: DataFrame, keys: Sequence[str], rows: str) -> DataFrame:
    """Left join of ``df`` to ``table``, which has each key once.

    Column ``rows`` of the table says how many rows of ``df`` carry the key.
    Keys with more than a ten-thousandth of all rows are broadcast: there can be
    no more than 10,000 of them. The other rows are shuffled by key.
    """
    least = df.count() // MOST_KEYS + 1
    frequent = F.broadcast(table.where(F.col(rows) > least))
    keys = list(keys)
    return (df.join(frequent, keys).unionByName(
        df.join(frequent.select(*keys), keys, "left_anti")
        .join(table.where(F.col(rows) <= least), keys, "left")))
