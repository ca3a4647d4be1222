"""Strict, type-aware JSON accessors built on Spark's variant type.

``from_json`` coerces types (the number 7 is accepted as a string) and cannot tell an absent key from a JSON null.
Validation needs both distinctions, so text is parsed to a variant and every accessor checks the JSON type.
An absent key is SQL null; a JSON null is a variant value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_TEXT = r"\A[+-]?(?:\d+\.?\d*|\.\d+)\z"


def get_path(value: Column, path: str) -> Column:
    """Return the value at a dot-separated ``path``, or SQL null if the path is absent."""
    return F.try_variant_get(value, f"$.{path}", "variant")


def is_missing(value: Column) -> Column:
    """Return whether a value is absent or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def is_object(value: Column) -> Column:
    """Return whether a value is a JSON object."""
    return value.try_cast("struct<any: variant>").isNotNull()


def is_non_empty_object(value: Column) -> Column:
    """Return whether a value is a JSON object with at least one key."""
    return F.coalesce(F.size(value.try_cast("map<string, variant>")) > 0, F.lit(False))


def as_string(value: Column) -> Column:
    """Return a JSON string, or null for any other type. Casts via binary because only strings allow that cast."""
    return value.try_cast("binary").cast("string")


def as_boolean(value: Column) -> Column:
    """Return a JSON boolean, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_int(value: Column) -> Column:
    """Return a JSON integer that fits in 32 bits, or null for anything else."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type."""
    return F.when(
        F.schema_of_variant(value).rlike("^(?:BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )


def as_lenient_number(value: Column) -> Column:
    """Return a JSON number or decimal string as a double, or null for anything else."""
    text = as_string(value)
    return F.coalesce(
        as_number(value), F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))
    )


def as_array(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return value.try_cast("array<variant>")


def get_objects(value: Column) -> Column:
    """Return the objects in a JSON array in order, or an empty array if ``value`` is not an array."""
    return F.filter(F.coalesce(as_array(value), F.array()), is_object)


def get_string(value: Column, path: str) -> Column:
    """Return the JSON string at ``path``, or null if it is absent or has another type."""
    return F.try_variant_get(value, f"$.{path}", "binary").cast("string")


def or_default(value: Column, convert, default) -> Column:
    """Return ``default`` if the value is absent, otherwise ``convert(value)``."""
    return F.when(value.isNull(), F.lit(default)).otherwise(convert(value))


def extract_object_text(text: Column | str) -> Column:
    """Extract the JSON object (first ``{`` to last ``}``) from a response that wraps it in prose or code fences."""
    return F.regexp_extract(text, r"(?s)\A[^{]*+(\{.*\})", 1)
