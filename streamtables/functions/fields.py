"""Which fields and types JSON payloads carry, whatever schema readers declare."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtables.sources.envelopes import MESSAGE_ID, utf8_text


class _Object(tuple):
    """The (name, value) pairs of a JSON object, repeated names included."""


TYPE_NAMES = {str: "string", bool: "boolean", type(None): "null", _Object: "object", list: "array",
              int: "integer", float: "decimal"}


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(object_pairs_hook=_Object, parse_int=lambda _: 0, parse_constant=_no_constant)


def object_fields(text: str | None) -> list[str]:
    """``type name`` for each own field of the payload's objects, once per object.

    The payload is one JSON object or an array; elements that are no objects, and
    anything that is not JSON as a whole, give nothing. So do values nested too
    deeply for the parser.
    """
    try:
        value = _DECODER.decode(text or "")
    except (ValueError, RecursionError):
        return []
    objects = [value] if type(value) is _Object else value if type(value) is list else []
    return [f"{kind} {name}" for one in objects if type(one) is _Object
            for kind, name in sorted({(TYPE_NAMES[type(v)], _whole(k)) for k, v in one})]


def _whole(name: str) -> str:
    """The name with halves of surrogate pairs, which UTF-8 cannot hold, as U+FFFD."""
    return name.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def payload_fields(text: Column) -> Column:
    """``object_fields`` as a column.

    Spark's own JSON functions refuse objects that repeat a field and read 1.0 as
    a whole number, so payloads are parsed in Arrow batches here.
    """
    @F.pandas_udf("array<string>")
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(object_fields)

    return run(text)


def field_report(messages: DataFrame) -> DataFrame:
    """Per topic, field and type: how many objects have it, and when it was first and last seen.

    Rows stored twice count once; they are collapsed after parsing, without payloads.
    """
    found = messages.where("value IS NOT NULL").select(
        *MESSAGE_ID, "timestamp", payload_fields(utf8_text("value")).alias("fields")).where(F.size("fields") > 0)
    each = found.dropDuplicates(MESSAGE_ID).select("topic", "timestamp", F.explode("fields").alias("entry"))
    kind = F.substring_index("entry", " ", 1)
    return (each.groupBy("topic", "entry")
            .agg(F.count("*").alias("objects"), F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen"))
            .select("topic", F.expr("substring(entry, instr(entry, ' ') + 1)").alias("field"), kind.alias("type"),
                    "objects", "first_seen", "last_seen"))
