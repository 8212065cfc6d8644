"""Shape checks for ranking reports read back from the output topic.

The value is parsed once into Spark's VARIANT type, and the checks read JSON
types from it, so a number where a string belongs is caught (a typed JSON
parse would quietly convert it).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankscope.functions.providers import TYPE_CODES
from rankscope.functions.text import utf8_text

_CELL = r"^([0-9]+)\$([0-9]+)\z"


def value_text(binary: Column) -> Column:
    """UTF-8 text of a message value, null when the bytes are not UTF-8."""
    return F.try_validate_utf8(binary.cast("string"))


def parse(binary: Column) -> Column:
    """The value as VARIANT; null when it is not one UTF-8 JSON document.

    The parser stops after the first document.  Text behind it shows when the
    value is put inside an array and inside an object: both must parse.
    """
    text = value_text(binary)
    whole = [F.try_parse_json(F.concat(F.lit(a), text, F.lit(b))).isNotNull() for a, b in (("[", "]"), ('{"v":', "}"))]
    return F.when(whole[0] & whole[1], F.try_parse_json(text))


def _json_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _positive(text: Column, type_name: str) -> Column:
    return F.coalesce(text.try_cast(type_name) > 0, F.lit(False))


def _cell_ok(cell: Column) -> Column:
    s = F.try_variant_get(cell, "$", "string")
    return (
        (F.schema_of_variant(cell) == "STRING")
        & s.rlike(_CELL)
        & _positive(F.regexp_extract(s, _CELL, 1), "int")
        & _positive(F.regexp_extract(s, _CELL, 2), "long")
    )


def _entry_ok(entry: Column) -> Column:
    cells = F.try_variant_get(entry, "$.positionCounts", "array<variant>")
    return (
        (_json_type(entry, "$.name") == "STRING")
        & cells.isNotNull()
        & F.forall(cells, _cell_ok)
    )


def is_report(v: Column) -> Column:
    """True when ``v`` is shaped like a ranking report.

    ``_id`` a string of decimal digits, ``type`` a known provider type and
    ``rankings`` an array of objects with a string ``name`` and an array
    ``positionCounts`` of ``<rank>$<count>`` strings, both positive.  Extra
    fields are allowed; one bad part invalidates the report.
    """
    rid = F.try_variant_get(v, "$._id", "string")
    typ = F.try_variant_get(v, "$.type", "string")
    rankings = F.try_variant_get(v, "$.rankings", "array<variant>")
    ok = (
        F.schema_of_variant(v).startswith("OBJECT")
        & (_json_type(v, "$._id") == "STRING")
        & rid.rlike(r"^[0-9]+\z")
        & rid.try_cast("long").isNotNull()
        & (_json_type(v, "$.type") == "STRING")
        & typ.isin(list(TYPE_CODES))
        & rankings.isNotNull()
        & F.forall(rankings, _entry_ok)
    )
    return F.coalesce(ok, F.lit(False))


def report_id_text(v: Column) -> Column:
    return F.try_variant_get(v, "$._id", "string")


def report_id(v: Column) -> Column:
    return report_id_text(v).cast("long")


def report_type(v: Column) -> Column:
    return F.try_variant_get(v, "$.type", "string")


def rankings(v: Column) -> Column:
    """Ranking entries as ``array<struct<name, positionCounts>>`` (valid reports)."""
    return F.try_variant_get(v, "$.rankings", "array<struct<name:string,positionCounts:array<string>>>")


def key_text(binary: Column) -> Column:
    return utf8_text(binary)
