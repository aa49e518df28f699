"""Serialize arrays to strings for warehouses that support only scalar columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    MapType,
    StringType,
    StructType,
)

EMPTY_ARRAY_TEXT = "[]"

# Enough optional decimal places to format the smallest double without rounding.
_PLAIN_NUMBER_FORMAT = "0." + "#" * 340


def array_to_json(values: Column, data_type: DataType) -> Column:
    """An array as a compact JSON array of strings: ``[1, null]`` gives ``["1","null"]``.

    Null and empty arrays give ``[]``. A nested element is first written as compact JSON with its
    keys sorted. A column that isn't an array, such as one inferred from nothing but nulls, keeps
    its text and only has its gaps filled.
    """
    if not isinstance(data_type, ArrayType):
        return F.coalesce(values.cast("string"), F.lit(EMPTY_ARRAY_TEXT))
    element_strings = F.transform(
        values,
        lambda element: F.coalesce(
            value_text(element, data_type.elementType), F.lit("null")
        ),
    )
    return F.coalesce(F.to_json(element_strings), F.lit(EMPTY_ARRAY_TEXT))


def value_text(value: Column, data_type: DataType) -> Column:
    """Convert a value to a string: numbers in decimal notation, nested values as compact JSON."""
    if isinstance(data_type, StringType):
        return value
    if isinstance(data_type, FractionalType):
        return _format_number(value)
    if isinstance(data_type, ArrayType | MapType | StructType):
        return F.to_json(_sort_keys(value, data_type), {"ignoreNullFields": "true"})
    return value.cast("string")


def _format_number(number: Column) -> Column:
    text = number.cast("string")
    return F.when(
        text.contains("E"),
        F.call_function(
            "format_number", text.cast("double"), F.lit(_PLAIN_NUMBER_FORMAT)
        ),
    ).otherwise(F.regexp_replace(text, r"\.0*$|(\.[0-9]*[1-9])0+$", "$1"))


def _sort_keys(value: Column, data_type: DataType) -> Column:
    if _has_sorted_keys(data_type):
        return value
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _sort_keys(element, data_type.elementType)
        )
    fields = sorted(data_type.fields, key=lambda field: field.name)
    columns = [
        _sort_keys(value[field.name], field.dataType).alias(field.name)
        for field in fields
    ]
    return F.when(value.isNotNull(), F.struct(*columns))


def _has_sorted_keys(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _has_sorted_keys(data_type.elementType)
    if isinstance(data_type, StructType):
        is_sorted = data_type.names == sorted(data_type.names)
        return is_sorted and all(
            _has_sorted_keys(field.dataType) for field in data_type
        )
    return True
