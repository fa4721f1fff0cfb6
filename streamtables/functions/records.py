"""Profile update payloads: parsing JSON into records and writing it back.

A payload is one JSON object ``{"id": int, "name": string, "time": ...}``, a
JSON array of such objects, or junk. Two readings exist:

* the record form (``json_records``): zero, one or many records per message,
  ``time`` as epoch milliseconds; blank payloads give nothing, an array gives
  one record per element, anything else exactly one record;
* the timestamp form (``parse_timestamp_form``): exactly one row per message,
  ``time`` as a timestamp from ISO-8601 text or epoch seconds.

Both declare their schema and never infer it. Field names match exactly, a
field of the wrong JSON type becomes null without touching the others, and an
integer outside the declared width is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtables.sources.envelopes import utf8_text

# The record schema of profile updates, as the snapshot table stores it.
RECORD_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("time", T.LongType(), True),
])

# The timestamp form: time is kept as a variant so a JSON integer (epoch
# seconds) and ISO-8601 text can be told apart after a single parse.
_VARIANT_TIME_SCHEMA = "id int, name string, time variant"

# ISO-8601 instants accepted in the timestamp form: date, 'T' or space,
# hh:mm:ss, optional fraction, optional 'Z' or +hh:mm / -hh:mm offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"

# A value that holds nothing but white space (or nothing at all).
BLANK = r"^\s*\z"


def is_blank(text: Column) -> Column:
    """True for empty or white-space-only text (false for null)."""
    return text.rlike(BLANK)


# Text with one brace at each end and none between: an object in it can only end with the text.
# Escapes are left to the stricter checks of one_json_value.
FLAT_OBJECT = r"^[ \t\n\r]*\{[^{}\\]*\}[ \t\n\r]*\z"

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Epoch seconds of the years 1 to 9999, which a timestamp can hold.
TIMESTAMP_SECONDS = (-62_135_596_800, 253_402_300_799)


def one_json_value(text: Column) -> Column:
    """The text if it is one JSON value with nothing after it, else the JSON text ``null``."""
    closed = F.from_json(F.concat(F.lit('{"v":'), text, F.lit(',"end":1}')), "end int", STRICT)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.when(alone & (closed.getField("end") == 1), text).otherwise("null")


def payload_elements(text: Column) -> Column:
    """The JSON texts a payload holds: the elements of a top-level array, or itself.

    An array is split into its elements' JSON texts, so a non-object element
    becomes its own all-null record instead of nulling the whole array.
    Blank and null payloads give an empty list.
    """
    whole = one_json_value(text)
    elements = F.from_json(whole, T.ArrayType(T.StringType()), STRICT)
    # A string element may hold the text of an object without being one.
    objects = F.transform(F.from_json(whole, "array<variant>", STRICT),
                          lambda v: F.schema_of_variant(v).startswith("OBJECT"))
    as_array = F.coalesce(F.zip_with(elements, objects, lambda e, is_object: F.when(
        is_object, e).otherwise("null")), elements)
    looks_like_array = text.rlike(r"^\s*\[")
    return (F.when(text.isNull() | is_blank(text), F.array().cast("array<string>"))
            .otherwise(F.coalesce(F.when(looks_like_array, as_array), F.array(whole))))


def parsed_elements(text: Column, schema=None) -> Column:
    """The payload's elements parsed as records: an array of structs.

    Parsing inside ``transform`` keeps one parse per element with the whole
    schema; accessing fields of a bare ``from_json`` lets the optimizer split
    it into one parse per field. A flat object, as most payloads are, is parsed
    this once only: nothing can follow it that a parse would not refuse.
    """
    schema = schema if schema is not None else RECORD_SCHEMA
    elements = F.when(text.rlike(FLAT_OBJECT), F.array(text)).otherwise(payload_elements(text))
    return F.transform(elements, lambda e: F.from_json(e, schema, STRICT))


def _fields_or_nulls(parsed: Column, schema: T.StructType) -> list[Column]:
    return [parsed.getField(f.name).alias(f.name) for f in schema.fields]


def json_records(df: DataFrame, column: str | Column = "message",
                 keep: list[str] | None = None, outer: bool = False) -> DataFrame:
    """Read payloads as records: ``item`` (position in an array), id, name, time.

    ``column`` holds text; pass ``utf8_text("value")`` for raw envelopes. The
    columns in ``keep`` are carried along (for example partition and offset).
    The explode is a generator inside the same stage, so this is a narrow
    transformation: no shuffle, one JSON parse per element. With ``outer``
    a message without records keeps one row whose ``item`` is null.
    """
    text = F.col(column) if isinstance(column, str) else column
    keep = list(keep if keep is not None else [c for c in df.columns])
    explode = F.posexplode_outer if outer else F.posexplode
    exploded = df.select(*keep, explode(parsed_elements(text)).alias("item", "_rec"))
    return exploded.select(*keep, F.col("item").cast("int").alias("item"),
                           *_fields_or_nulls(F.col("_rec"), RECORD_SCHEMA))


def json_records_with_validity(df: DataFrame, column: str | Column,
                               keep: list[str]) -> DataFrame:
    """``json_records`` plus ``is_object``: whether the element is a JSON object."""
    text = F.col(column) if isinstance(column, str) else column
    checked = F.transform(payload_elements(text), lambda e: F.struct(
        F.from_json(e, RECORD_SCHEMA, STRICT).alias("r"),
        F.json_object_keys(e).isNotNull().alias("is_object")))
    exploded = df.select(*keep, F.posexplode(checked).alias("item", "_rec"))
    return exploded.select(*keep, F.col("item").cast("int").alias("item"),
                           *_fields_or_nulls(F.col("_rec.r"), RECORD_SCHEMA),
                           F.col("_rec.is_object").alias("is_object"))


def envelope_records(envelopes: DataFrame, keep: list[str] | None = None,
                     outer: bool = False) -> DataFrame:
    """Records of raw envelopes, keeping partition, offset and arrival by default."""
    keep = keep if keep is not None else ["partition", "offset", "timestamp"]
    return json_records(envelopes.select(*keep, utf8_text("value").alias("_text")),
                        "_text", keep, outer)


def iso_instant(text: Column) -> Column:
    """ISO-8601 text as a timestamp; no zone means UTC; anything else null."""
    text = F.regexp_replace(text, r"(\.\d{6})\d+", "$1")  # timestamps hold microseconds
    utc = F.when(text.rlike(r"(Z|[+-]\d{2}:\d{2})\z"), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(
        F.regexp_replace(utc, " ", "T"), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX")))


def parse_timestamp_form(text: Column) -> Column:
    """One struct (id, name, time as timestamp) per payload.

    Null, blank, invalid JSON, arrays and other non-objects give all nulls.
    ``time`` is ISO-8601 text read as that instant, or a JSON integer read as
    epoch seconds; decimals, other text and null give null.
    """
    value = F.when(text.rlike(FLAT_OBJECT), text).otherwise(one_json_value(text))
    parsed = F.transform(F.array(value),
                         lambda t: F.from_json(t, _VARIANT_TIME_SCHEMA, STRICT))[0]
    raw_time = parsed.getField("time")
    kind = F.schema_of_variant(raw_time)
    seconds = F.try_variant_get(raw_time, "$", "bigint")
    time = (F.when(kind == "BIGINT", F.timestamp_seconds(
                F.when(seconds.between(*TIMESTAMP_SECONDS), seconds)))
            .when(kind == "STRING",
                  iso_instant(F.try_variant_get(raw_time, "$", "string"))))
    return F.struct(parsed.getField("id").alias("id"), parsed.getField("name").alias("name"),
                    time.alias("time"))


def timestamp_form_rows(envelopes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Envelopes parsed in the timestamp form, as flat columns, one row each."""
    keep = keep if keep is not None else ["partition", "offset"]
    parsed = parse_timestamp_form(utf8_text("value"))
    return envelopes.select(*keep, parsed.alias("_p")).select(*keep, "_p.id", "_p.name", "_p.time")


def json_string(text: Column) -> Column:
    """A string as a JSON string literal, compact.

    Quote and backslash get a backslash; characters below U+0020 are escaped
    as \\n, \\r, \\t, \\b, \\f or \\u00XX; every other character is itself.
    """
    return F.regexp_replace(F.to_json(F.array(text)), r"^\[|\]\z", "")


def compact_update_json(id_col: Column, name_col: Column, time_col: Column) -> Column:
    """``{"id":I,"name":N,"time":T}`` with nulls written as null."""
    name_part = F.when(name_col.isNull(), F.lit("null")).otherwise(json_string(name_col))
    time_part = F.when(time_col.isNull(), F.lit("null")).otherwise(time_col.cast("string"))
    id_part = F.when(id_col.isNull(), F.lit("null")).otherwise(id_col.cast("string"))
    return F.concat(F.lit('{"id":'), id_part, F.lit(',"name":'), name_part,
                    F.lit(',"time":'), time_part, F.lit("}"))


def json_encode(df: DataFrame, id_col: str = "id", name_col: str = "name",
                time_col: str = "maxtime") -> DataFrame:
    """Serialise each row as one compact update message: columns id, value."""
    return df.select(F.col(id_col).alias("id"),
                     compact_update_json(F.col(id_col), F.col(name_col), F.col(time_col))
                     .alias("value"))


def struct_flatten(df: DataFrame, column: str) -> DataFrame:
    """Promote a struct column's fields to top-level columns, one level deep."""
    others = [c for c in df.columns if c != column]
    return df.select(*others, f"{column}.*")
