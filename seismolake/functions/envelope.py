"""Decoding stream records and reading typed fields out of GeoJSON features.

A stream record carries its envelope as base64 of UTF-8 JSON. Decoding is
three JVM-side steps (base64, UTF-8 validation, JSON parse); a failure in
any of them yields null instead of raising, so one bad record never aborts
a batch. The envelope's fields are parsed as VARIANT, which keeps the JSON
type of every leaf: a magnitude written as text, a bare NaN and an integer
literal stay distinguishable, and a field of an unexpected type never
turns the whole record into a corrupt one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"

# Envelope fields, parsed leniently: any JSON value fits a VARIANT field.
ENVELOPE_DDL = "source VARIANT, ingested_at_epoch_ms VARIANT, feature VARIANT"

# JSON options: bare NaN / Infinity tokens are numbers, as Python's json reads them.
JSON_OPTIONS = {
    "columnNameOfCorruptRecord": CORRUPT,
    "allowNonNumericNumbers": "true",
    "allowSingleQuotes": "false",
}

# Stands before a bare token that was turned into text (see quote_bare_numbers).
BARE_MARK = r"\u0001bare:"

# Everything up to the next bare token: whole strings, and characters that start none.
_BARE_TOKEN = r'\G((?:[^"NI-]++|-(?!I)|"(?:[^"\\]|\\.)*+")*+)(NaN|-?Infinity)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base64_utf8(data: Column | str) -> Column:
    """Text of base64-encoded UTF-8 bytes; null when either step fails."""
    binary = F.try_to_binary(_col(data), F.lit("base64"))
    return F.try_validate_utf8(binary.cast("string"))


def parse_object(text: Column | str, ddl: str = ENVELOPE_DDL) -> Column:
    """Struct of a JSON object's fields per ``ddl``; null unless the text is one whole JSON object.

    The JSON reader stops at the end of the first value. Reading the text
    as the one element of a list with a field after it makes it see, and
    refuse, anything that follows the object.
    """
    listed = F.concat(F.lit('{"doc":['), _col(text), F.lit('],"end":1}'))
    parsed = F.from_json(listed, f"doc ARRAY<STRUCT<{ddl}>>, end INT, {CORRUPT} STRING", JSON_OPTIONS)
    whole = parsed[CORRUPT].isNull() & (parsed["end"] == 1) & (F.size(parsed["doc"]) == 1)
    return F.when(whole, parsed["doc"][0])


def with_parsed(df: DataFrame, name: str, parsed: Column) -> DataFrame:
    """``df`` with a parsed column that each row computes once.

    The value passes through ``inline``: without it, Spark would copy the
    parsing into every later filter and parse each text again.
    """
    return df.withColumn("_parsed", parsed).select(*df.columns, F.inline(F.array(F.struct(F.col("_parsed").alias(name)))))


def quote_bare_numbers(text: Column | str) -> Column:
    """JSON text with its bare NaN and Infinity tokens as marked strings.

    A VARIANT written back as JSON shows such numbers as plain text. Mark
    them before parsing and write with :func:`json_text` to get them back.
    """
    text = _col(text)
    found = text.contains("NaN") | text.contains("Infinity")
    marked = F.regexp_replace(text, _BARE_TOKEN, '$1"' + BARE_MARK.replace("\\", "\\\\") + '$2"')
    return F.when(found, marked).otherwise(text)


def json_text(v: Column) -> Column:
    """A VARIANT as JSON text, with tokens marked by :func:`quote_bare_numbers` bare again."""
    text, mark = F.to_json(v), BARE_MARK.replace("\\", "\\\\")
    return F.when(text.contains(BARE_MARK), F.regexp_replace(text, f'"{mark}(NaN|-?Infinity)"', "$1")).otherwise(text)


def parse_document(text: Column | str) -> Column:
    """Any JSON document as one VARIANT, bare NaN / Infinity accepted; null when not JSON."""
    return F.from_json(_col(text), "variant", {"allowNonNumericNumbers": "true"})


def vget(v: Column, path: str, type_: str) -> Column:
    """Field at a JSON path inside a VARIANT, cast to ``type_``; null on absence or mismatch."""
    return F.try_variant_get(v, path, type_)


def vtype(v: Column, path: str) -> Column:
    """JSON type of the value at ``path``: 'STRING', 'BIGINT', 'DECIMAL(..)', 'DOUBLE', 'VOID', ..."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def is_object(v: Column) -> Column:
    """Whether a VARIANT is a JSON object, told without working out the types of all its fields."""
    return vget(v, "$", "struct<id: variant>").isNotNull()


def finite_or_null(c: Column) -> Column:
    """Null in place of NaN."""
    return F.when(~F.isnan(c), c)


def _numeric(v: Column, path: str, type_: str) -> Column:
    """Number at ``path``, read from its text: true and false are null, which a VARIANT would give as 1 and 0."""
    return vget(v, path, "string").try_cast(type_)


def number(v: Column, path: str) -> Column:
    """Double at ``path``: JSON numbers as is, numeric text parsed; NaN and other values null."""
    return finite_or_null(_numeric(v, path, "double"))


def truncated_long(v: Column, path: str) -> Column:
    """BIGINT at ``path``: numbers and numeric text, fractions truncated toward zero."""
    return _numeric(v, path, "decimal(38,6)").try_cast("bigint")


def integral_long(v: Column, path: str) -> Column:
    """BIGINT at ``path`` only when the value (number or numeric text) is integral."""
    d = _numeric(v, path, "decimal(38,6)")
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def text(v: Column, path: str) -> Column:
    """String at ``path``; numbers and booleans as their JSON text."""
    return vget(v, path, "string")


def feature_fields(feature: Column, *, integral_times: bool = True) -> dict[str, Column]:
    """The nine flat columns of a feature, keyed by output name.

    ``integral_times`` selects the stream rule (fractional times are null)
    over the batch rule (fractional times are truncated).
    """
    to_long = integral_long if integral_times else truncated_long
    return {
        "quake_id": text(feature, "$.id"),
        "mag": number(feature, "$.properties.mag"),
        "place": text(feature, "$.properties.place"),
        "title": text(feature, "$.properties.title"),
        "event_time_ms": to_long(feature, "$.properties.time"),
        "updated_ms": to_long(feature, "$.properties.updated"),
        "lon": number(feature, "$.geometry.coordinates[0]"),
        "lat": number(feature, "$.geometry.coordinates[1]"),
        "depth_km": number(feature, "$.geometry.coordinates[2]"),
    }


FLAT_COLUMNS = ["quake_id", "mag", "place", "title", "event_time_ms", "updated_ms", "lon", "lat", "depth_km"]
