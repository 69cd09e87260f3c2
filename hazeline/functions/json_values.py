"""Typed accessors for JSON stored in ``variant`` columns.

The feeds mix strings, numbers and objects under the same key and use keys that differ only by case,
which ``from_json`` can't represent. Each accessor returns null unless the value has the expected JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    get,
    is_variant_null,
    schema_of_variant,
    to_json,
    try_variant_get,
    when,
)


def json_at(value: Column | str, path: str) -> Column:
    """Extract the value at ``path``. A missing path returns SQL null, while a JSON null is preserved."""
    return try_variant_get(value, path, "variant")


def json_length(value: Column | str, path: str) -> Column:
    """Return the length of the array at ``path``. Elements are cast to empty structs to avoid copying them."""
    return array_size(try_variant_get(value, path, "array<struct<>>"))


def is_present(value: Column) -> Column:
    """Check that the value is neither SQL null nor JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def json_string(value: Column) -> Column:
    """Extract a JSON string. Casting via binary rejects other types, which a direct string cast would accept."""
    return value.try_cast("binary").cast("string")


def json_number(value: Column) -> Column:
    """Extract a finite JSON number, detected by its first character because a direct cast also accepts "5" and true."""
    json_text = to_json(value)
    return when(
        F.ascii(json_text).isin(*map(ord, "-0123456789")), json_text.cast("double")
    )


def json_integer(value: Column) -> Column:
    """Extract a JSON integer that fits in 64 bits. Decimals such as 5.0 return null."""
    return when(schema_of_variant(value) == "BIGINT", value.cast("long"))


def first_string(*values: Column) -> Column:
    """Return the first non-empty JSON string in ``values``."""
    return get(F.filter(array(*map(json_string, values)), lambda text: text != ""), 0)


def first_integer(*values: Column) -> Column:
    """Return the first non-zero JSON integer in ``values``."""
    return get(
        F.filter(array(*map(json_integer, values)), lambda number: number != 0), 0
    )
