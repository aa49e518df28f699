"""Infer nested Spark schemas that parse JSON records losslessly."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from flatbed.functions import value_types as kinds
from flatbed.functions.json_values import Number, kind_of, text_of
from flatbed.operators.blocks import count_fields
from flatbed.operators.grouping import aggregate
from flatbed.session import ship_module_to_executors

ship_module_to_executors(__name__)

# Extra kind flags for numbers that would lose precision as doubles.
_LARGE_LONG = kinds.ANY_KIND + 1
_LONG_NUMBER = 2 * _LARGE_LONG

# Spark processes types recursively, so values nested deeper than this stay JSON strings.
_MAX_TYPE_DEPTH = 64

_SCALAR_TYPES = {
    "boolean": BooleanType(),
    "bigint": LongType(),
    "decimal": DecimalType(kinds.MAX_DECIMAL_DIGITS, 0),
    "double": DoubleType(),
}


def infer_fields(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the records' ``field_type`` and ``value_count`` per ``keys`` and ``field_path``.

    A field falls back to a JSON string if no other type represents all its values exactly.
    """
    return aggregate(
        count_fields(lines, keys, json.dumps, _classify_value, _MAX_TYPE_DEPTH),
        [*keys, "field_path"],
        "bit_or(kinds) AS kinds",
        "sum(value_count) AS value_count",
    ).selectExpr(
        "* EXCEPT (kinds)",
        f"""CASE WHEN {kinds.has_only_kinds_sql(kinds.OBJECT)} THEN 'struct'
                 WHEN {kinds.has_only_kinds_sql(kinds.ARRAY)} THEN 'array'
                 WHEN {kinds.has_only_kinds_sql(kinds.BOOLEAN)} THEN 'boolean'
                 WHEN {kinds.has_only_kinds_sql(kinds.INTEGER | _LARGE_LONG)} THEN 'bigint'
                 WHEN {kinds.has_only_kinds_sql(kinds.ANY_INTEGER | _LARGE_LONG)} THEN 'decimal'
                 WHEN {kinds.has_only_kinds_sql(kinds.INTEGER | kinds.NUMBER)} THEN 'double'
                 ELSE 'string' END AS field_type""",
    )


def build_schema(fields: Iterable[tuple[str, str]]) -> StructType:
    """Build a schema from ``(field_path, field_type)`` pairs, preserving their order."""
    children: dict[tuple, dict] = defaultdict(dict)
    for field_path, field_type in fields:
        *parent, key = json.loads(field_path)
        children[tuple(parent)][key] = field_type

    def build_type(path: tuple, field_type: str) -> DataType:
        if field_type not in ("struct", "array") or len(path) == _MAX_TYPE_DEPTH:
            return _SCALAR_TYPES.get(field_type, StringType())
        child_types = {
            key: build_type((*path, key), type_name)
            for key, type_name in children[path].items()
        }
        if field_type == "array":
            return ArrayType(child_types.get(None, StringType()))
        non_empty = [child for child in child_types.items() if child[1] != StructType()]
        return StructType([StructField(*child) for child in non_empty])

    return build_type((), "struct")


def _classify_value(value) -> int:
    if type(value) is Number and text_of(value) != text_of(Number(float(value))):
        return _LONG_NUMBER
    if type(value) is int and -(2**63) <= value < 2**63 and abs(value) > 2**53:
        return _LARGE_LONG
    return kind_of(value)
