"""Access to landed JSON through Spark's VARIANT type.

``from_json`` cannot tell an absent key from a JSON null; the variant
functions can, and the parsers depend on that difference.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """Parse JSON text into a variant; NULL when it does not parse."""
    return F.try_parse_json(text)


def field(v: Column, path: str) -> Column:
    """Sub-variant at a JSON path; SQL NULL when the path is absent."""
    return F.try_variant_get(v, path, "variant")


def get(v: Column, path: str, type_: str) -> Column:
    """Value at a path cast to a Spark type; NULL when absent, null or not castable."""
    return F.try_variant_get(v, path, type_)


def is_json_null(v: Column) -> Column:
    """True for a present JSON null, false for a value, NULL for an absent key."""
    return F.is_variant_null(v)


def kind(v: Column) -> Column:
    """The variant's type name, such as OBJECT<...>, ARRAY<...>, STRING or BIGINT."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True when the variant is a JSON object (false when absent)."""
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("ARRAY"), F.lit(False))


def as_array(v: Column) -> Column:
    """The elements of a JSON array as ``array<variant>``; NULL when not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def as_map(v: Column) -> Column:
    """The members of a JSON object as ``map<string, variant>``; NULL when not an object."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def integral(v: Column) -> Column:
    """A JSON number as bigint when it is integral; NULL for strings, fractions and absence."""
    as_long = F.try_variant_get(v, "$", "bigint")
    as_double = F.try_variant_get(v, "$", "double")
    numeric = ~kind(v).isin("STRING", "BOOLEAN", "VOID") & ~kind(v).startswith("OBJECT") & ~kind(v).startswith("ARRAY")
    return F.when(numeric & (as_long.cast("double") == as_double), as_long)


def number(v: Column) -> Column:
    """A JSON number as double; NULL for strings, booleans, absence and null."""
    numeric = ~kind(v).isin("STRING", "BOOLEAN", "VOID") & ~kind(v).startswith("OBJECT") & ~kind(v).startswith("ARRAY")
    return F.when(numeric, F.try_variant_get(v, "$", "double"))
