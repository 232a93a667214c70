"""Typed access to JSON text held in a string column.

Landed ERP replies and API request bodies are untrusted JSON.  They are parsed once
into a VARIANT with ``try_parse_json`` (bad JSON gives null) and fields are read
with their JSON type checked, so ``"12"`` (text) and ``12`` (number) stay distinct.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON value type names as reported by schema_of_variant for scalar values.
JSON_INTEGER = "BIGINT"
JSON_TEXT = "STRING"
JSON_BOOLEAN = "BOOLEAN"
JSON_NULL = "VOID"
# A list of strings, and the empty list.
STRING_LISTS = ("ARRAY<STRING>", "ARRAY<VOID>")
# A whole date, and with it possibly a time and an offset; "10:30" or "2024" alone is no timestamp.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?\z"


def _path(field: str) -> str:
    return "$." + field if field.replace("_", "a").isalnum() else "$['" + field + "']"


def parse(text: Column) -> Column:
    """VARIANT of the text, null when it is not valid JSON."""
    return F.try_parse_json(text)


def object_or_null(text: Column) -> Column:
    """VARIANT of the text when it is a JSON object, else null."""
    return F.when(F.regexp_like(text, F.lit(r"^[ \t\r\n]*\{")), F.try_parse_json(text))


def field(v: Column, name: str) -> Column:
    """Raw VARIANT of a field (SQL null when absent)."""
    return F.try_variant_get(v, _path(name), "variant")


def field_type(v: Column, name: str) -> Column:
    """JSON type name of a field: BIGINT, STRING, BOOLEAN, VOID (JSON null), DECIMAL(p,s),
    DOUBLE, OBJECT<...>, ARRAY<...>; SQL null when the field is absent."""
    return F.schema_of_variant(field(v, name))


def field_types(v: Column, names) -> Column:
    """A struct of the JSON type names of ``names``.  Computing it once in its own projection lets
    many checks read a field's type without parsing the field again."""
    return F.struct(*[field_type(v, n).alias(n) for n in names])


def _t(v: Column, name: str, types: Column | None) -> Column:
    return field_type(v, name) if types is None else types.getField(name)


def is_present(v: Column, name: str, types: Column | None = None) -> Column:
    """Field is present and not JSON null."""
    t = _t(v, name, types)
    return t.isNotNull() & (t != JSON_NULL)


def text(v: Column, name: str, types: Column | None = None) -> Column:
    """Field value when it is a JSON string, else null."""
    return F.when(_t(v, name, types) == JSON_TEXT, F.variant_get(v, _path(name), "string"))


def integer(v: Column, name: str, types: Column | None = None) -> Column:
    """Field value when it is a JSON integer that fits a bigint, else null."""
    return F.when(_t(v, name, types) == JSON_INTEGER, F.variant_get(v, _path(name), "bigint"))


def small_integer(v: Column, name: str, types: Column | None = None) -> Column:
    """Field value when it is a JSON integer that fits an int, else null."""
    return integer(v, name, types).try_cast("int")


def is_true(v: Column, name: str, types: Column | None = None) -> Column:
    """True only when the field is the JSON literal true."""
    return F.coalesce((_t(v, name, types) == JSON_BOOLEAN) & F.variant_get(v, _path(name), "boolean"),
                      F.lit(False))


def is_number(v: Column, name: str, types: Column | None = None) -> Column:
    t = _t(v, name, types)
    return (t == JSON_INTEGER) | t.startswith("DECIMAL") | (t == "DOUBLE")


def number_as_decimal(v: Column, name: str, dtype: str = "decimal(18,4)", types: Column | None = None) -> Column:
    """A JSON number as an exact decimal, rounded half up to the type's scale; null when not a number."""
    return F.when(is_number(v, name, types), F.try_variant_get(v, _path(name), dtype))


def _without_nulls(items: Column) -> Column:
    return F.when(~F.exists(items, lambda x: x.isNull()), items)


def string_list(v: Column, name: str) -> Column:
    """A JSON list of strings, else null; so is a list with a null in it."""
    return _without_nulls(F.when(field_type(v, name).isin(*STRING_LISTS), F.try_variant_get(v, _path(name), "array<string>")))


def timestamp_text(v: Column, name: str) -> Column:
    """An ISO-8601 timestamp given as text, read as UTC; null when absent or unparsable."""
    value = text(v, name)
    return F.when(F.regexp_like(value, F.lit(ISO_TIMESTAMP)), F.try_to_timestamp(value))


def parse_string_list(text_col: Column) -> Column:
    """JSON text holding a list of strings, as array<string>; null when it is anything else."""
    v = F.try_parse_json(text_col)
    return _without_nulls(F.when(F.schema_of_variant(v).isin(*STRING_LISTS), F.try_variant_get(v, "$", "array<string>")))
