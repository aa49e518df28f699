"""Additive schema evolution: conform a flat batch to a table that only gains columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from flatbed.errors import NameCollisionError, TypeConflictError
from flatbed.functions import times, value_types
from flatbed.functions.sql_text import column

#: Column name -> warehouse type, in table order.
ColumnTypes = Mapping[str, str]


def to_warehouse_columns(schema: StructType) -> dict[str, str]:
    """Map lowercased column names to warehouse types; raise on duplicates or unsupported types."""
    column_types: dict[str, str] = {}
    for field in schema:
        name = field.name.lower()
        if name in column_types:
            raise NameCollisionError(f"the batch has two columns called {name!r}")
        column_types[name] = value_types.to_sql_type(field.name, field.dataType)
    return column_types


def new_columns(existing: ColumnTypes, incoming: ColumnTypes) -> dict[str, str]:
    """Return the ``incoming`` columns missing from ``existing``, compared case-insensitively."""
    existing_names = {name.lower() for name in existing}
    return {
        name: sql_type
        for name, sql_type in incoming.items()
        if name.lower() not in existing_names
    }


def conform_to_schema(batch_df: DataFrame, target_schema: ColumnTypes) -> DataFrame:
    """Match the names, order and types of ``target_schema``, filling missing columns with nulls.

    Values are never altered to fit. An incompatible type, such as a string for a numeric column,
    raises immediately; a number that overflows its column fails the job that reads it.
    """
    fields = {field.name.lower(): field for field in batch_df.schema}
    columns = [
        _cast_or_fail(fields.get(name.lower()), sql_type)
        for name, sql_type in target_schema.items()
    ]
    return batch_df.select(*columns).toDF(*target_schema)


def enforce_max_string_bytes(
    batch_df: DataFrame, max_bytes: int = value_types.MAX_TEXT_BYTES
) -> DataFrame:
    """Set ``maxlength`` metadata on string columns; fail on longer values instead of truncating."""
    columns = []
    for field in batch_df.schema:
        col = column(field.name)
        if isinstance(field.dataType, StringType):
            error_expr = F.raise_error(
                f"column {field.name!r} has a value over {max_bytes} bytes"
            )
            validated_col = F.when(
                F.octet_length(col) > max_bytes, error_expr
            ).otherwise(col)
            col = validated_col.alias(field.name, metadata={"maxlength": max_bytes})
        columns.append(col)
    return batch_df.select(*columns)


def _cast_or_fail(field: StructField | None, sql_type: str) -> Column:
    target_type = value_types.to_spark_type(sql_type)
    if field is None:
        return F.expr(f"CAST(NULL AS {target_type.simpleString()})")
    col = column(field.name)
    if isinstance(field.dataType, TimestampType):
        col = times.to_utc_ntz(col)
    if field.dataType == target_type:
        return col
    if not value_types.kind_of(field.dataType) & value_types.accepted_kinds(sql_type):
        raise TypeConflictError(
            f"column {field.name!r} is {field.dataType.simpleString()},"
            f" but the table has it as {sql_type}"
        )
    cast_col = col.try_cast(target_type)
    error_expr = F.raise_error(
        f"column {field.name!r} has a value that doesn't fit {sql_type}"
    )
    return F.when(col.isNotNull() & cast_col.isNull(), error_expr).otherwise(cast_col)
