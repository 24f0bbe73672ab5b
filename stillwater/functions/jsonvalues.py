"""Typed access to JSON documents held as text, through Spark's VARIANT type.

Strategy documents and sidecars spell booleans as JSON booleans or as strings
in any case, and numbers as JSON numbers or numeric strings.  These helpers
keep the JSON type visible so that each rule can accept exactly what it should.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse(body) -> Column:
    """VARIANT of a JSON text, NULL when it does not parse."""
    body = F.col(body) if isinstance(body, str) else body
    return F.call_function("try_parse_json", body)


def get(v: Column, path: str) -> Column:
    """Sub-value of a VARIANT at a JSON path (NULL when absent)."""
    return F.call_function("variant_get", v, F.lit(path))


def kind(v: Column) -> Column:
    """JSON kind of a VARIANT: object, array, string, boolean, number, null."""
    s = F.call_function("schema_of_variant", v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "VOID", "null")
        .otherwise("number")
    )


def as_string(v: Column) -> Column:
    return F.call_function("variant_get", v, F.lit("$"), F.lit("string"))


def as_double(v: Column) -> Column:
    return F.call_function("try_variant_get", v, F.lit("$"), F.lit("double"))


def as_boolean(v: Column) -> Column:
    return F.call_function("variant_get", v, F.lit("$"), F.lit("boolean"))


def boolean_like(v: Column) -> Column:
    """A JSON boolean, or the string true/false in any case; NULL otherwise."""
    k = kind(v)
    low = F.lower(as_string(v))
    return (
        F.when(k == "boolean", as_boolean(v))
        .when((k == "string") & (low == "true"), F.lit(True))
        .when((k == "string") & (low == "false"), F.lit(False))
    )


def number_like(v: Column) -> Column:
    """A JSON number, or a string holding a decimal number; NULL otherwise."""
    k = kind(v)
    text = F.trim(as_string(v))
    return F.when(k == "number", as_double(v)).when(
        (k == "string") & text.rlike(NUMBER_PATTERN), text.try_cast("double")
    )


def object_keys(v: Column) -> Column:
    """Keys of a VARIANT object (sorted by Spark); NULL for other kinds."""
    return F.when(kind(v) == "object", F.call_function("json_object_keys", F.call_function("to_json", v)))


def decimal_or_null(text) -> Column:
    """A text cell as a double when it is a plain decimal number, else NULL.

    ``n/a``, empty cells, ``NaN`` and ``inf`` all give NULL.
    """
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
