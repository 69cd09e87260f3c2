"""Schema enforcement and evolution: conform DataFrames to a declared schema and reconcile stored schemas with it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, raise_error
from pyspark.sql.types import StructField, StructType

NULL_IN_REQUIRED_COLUMN = "null in required column"


class SchemaConflictError(ValueError):
    """Raised when a stored column's type differs from its declared type."""


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast exactly the columns of ``schema``, in order. Missing columns are filled with null.

    Parquet doesn't enforce ``NOT NULL``, so a null in a non-nullable column fails the action that
    evaluates it, with an error naming the column. A write that fails this way commits nothing.
    """
    existing_cols = set(df.columns)

    def conform_column(field: StructField) -> Column:
        value = (df[field.name] if field.name in existing_cols else lit(None)).cast(
            field.dataType
        )
        if not field.nullable:
            value = coalesce(
                value, raise_error(f"{NULL_IN_REQUIRED_COLUMN} {field.name}")
            )
        return value.alias(field.name)

    return df.select(*map(conform_column, schema))


def plan_column_actions(
    stored: StructType | None, declared: StructType
) -> dict[str, str]:
    """Map each column to its reconciliation action: create, add, keep, extra or conflict.

    Names must match exactly. Nullability isn't compared because Parquet doesn't record it reliably.
    """
    if stored is None:
        return dict.fromkeys(declared.names, "create")
    actions = dict.fromkeys(stored.names, "extra")
    for field in declared:
        if field.name not in actions:
            actions[field.name] = "add"
        else:
            actions[field.name] = (
                "keep" if stored[field.name].dataType == field.dataType else "conflict"
            )
    return actions


def merge_schemas(stored: StructType | None, declared: StructType) -> StructType:
    """Return the stored columns followed by any newly declared columns, all nullable.

    Raises:
        SchemaConflictError: If any column types differ. The message lists every conflict.
    """
    actions = plan_column_actions(stored, declared)
    conflicts = [
        f"{name} is stored as {stored[name].dataType.simpleString()}"
        f" but declared as {declared[name].dataType.simpleString()}"
        for name, action in actions.items()
        if action == "conflict"
    ]
    if conflicts:
        raise SchemaConflictError("; ".join(conflicts))
    return StructType(
        [(declared if name in declared.names else stored)[name] for name in actions]
    ).toNullable()
