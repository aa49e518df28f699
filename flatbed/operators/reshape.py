"""Projections that flatten a parsed, nested DataFrame into scalar columns.

All of them are driven by the input schema, never shuffle, and also work on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from flatbed.errors import MissingFieldError, NameCollisionError
from flatbed.functions.arrays import EMPTY_ARRAY_TEXT, array_to_json
from flatbed.functions.sql_text import column, identifier

KeyPath = tuple[str, ...]

NAME_SEPARATOR = "__"


def flatten_paths(df: DataFrame, separator: str = NAME_SEPARATOR) -> DataFrame:
    """Flatten structs recursively, renaming ``a.b.c`` to ``a__b__c``. Arrays are left intact."""
    return _flatten(df, separator.join)


def flatten_leaves(df: DataFrame) -> DataFrame:
    """Flatten structs recursively, renaming ``a.b.c`` to ``c``. Arrays are left intact."""
    return _flatten(df, lambda path: path[-1])


def explode_array(df: DataFrame, name: str) -> DataFrame:
    """Explode the array column ``name``. Null elements produce a row; null arrays do not."""
    field = require_field(df, name)
    return df.withColumn(field.name, F.explode(column(field.name)))


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the named columns if they exist, matching case-insensitively."""
    names_to_drop = {name.lower() for name in names}
    return df.drop(*[name for name in df.columns if name.lower() in names_to_drop])


def fill_null_strings(df: DataFrame, fill_value: str = "") -> DataFrame:
    """Fill nulls in every string column. Other types keep their nulls."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return (
        df.fillna(fill_value, [identifier(name) for name in string_cols])
        if string_cols
        else df
    )


def stringify_arrays(df: DataFrame, names: Iterable[str] | None = None) -> DataFrame:
    """Serialize the named array columns, or all of them by default, to JSON strings.

    A named column that is missing is added and filled with serialized empty arrays.
    """
    if names is None:
        names = [
            field.name for field in df.schema if isinstance(field.dataType, ArrayType)
        ]
    json_cols = {}
    for name in names:
        field = find_field(df, name)
        if field is None:
            json_cols[name] = F.lit(EMPTY_ARRAY_TEXT)
        else:
            json_cols[field.name] = array_to_json(column(field.name), field.dataType)
    return df.withColumns(json_cols)


def find_field(df: DataFrame, name: str) -> StructField | None:
    """Return the top-level field that matches ``name`` case-insensitively, or None."""
    return next(
        (field for field in df.schema if field.name.lower() == name.lower()), None
    )


def require_field(df: DataFrame, name: str) -> StructField:
    field = find_field(df, name)
    if field is None:
        raise MissingFieldError(f"the batch has no field {name!r}")
    return field


def leaf_paths(schema: StructType, prefix: KeyPath = ()) -> Iterator[KeyPath]:
    """Yield the key path of every non-struct field, depth first."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from leaf_paths(field.dataType, (*prefix, field.name))
        else:
            yield (*prefix, field.name)


def narrowed(data_type: DataType, paths: Sequence[KeyPath]) -> DataType:
    """Prune the type to the fields on or below the key paths, matching case-insensitively."""
    if isinstance(data_type, ArrayType):
        return ArrayType(narrowed(data_type.elementType, paths))
    if () in paths or not isinstance(data_type, StructType):
        return data_type
    pruned = StructType()
    for field in data_type:
        if subpaths := [
            path[1:] for path in paths if path[0].lower() == field.name.lower()
        ]:
            pruned.add(field.name, narrowed(field.dataType, subpaths))
    return pruned


def _flatten(df: DataFrame, path_to_name: Callable[[KeyPath], str]) -> DataFrame:
    source_paths: dict[str, KeyPath] = {}
    for path in leaf_paths(df.schema):
        name = path_to_name(path).lower()
        if name in source_paths:
            raise NameCollisionError(
                f"{'.'.join(source_paths[name])!r} and {'.'.join(path)!r} would both become {name!r}"
            )
        source_paths[name] = path
    leaf_cols = [".".join(map(identifier, path)) for path in source_paths.values()]
    return df.select(*leaf_cols).toDF(*source_paths)
