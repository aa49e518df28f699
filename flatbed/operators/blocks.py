"""Decode lines into columnar blocks of up to 128 lines from one file.

JSON decoding is the only step that runs outside the JVM, in Arrow batches. It needs no schema, and
Spark then handles one row per block and column rather than one per value. Blocks are independent,
so a file of any size can be split across many tasks.

A record's *leaves* are its strings, numbers, booleans and arrays reachable through objects only;
nulls are not leaves. The leaves in a block that share a column name form a *chunk*:

* ``column_name``: their keys joined with ``__``, lowercased;
* ``paths``: the key paths that map to this name, each as a JSON array. Two or more are a collision;
* ``first_rows``: the first row in which each path has a leaf, in ascending order;
* ``texts``: each row's value as text, or null. If a collision gives a row several values, one is
  stored at the row's index, preferring non-empty values, and the rest follow the last row;
* ``surplus_rows``: the row indices of those extra values;
* ``value_kinds``: the kind of each entry in ``texts``;
* ``kinds``, ``value_count``, ``max_bytes`` and ``digits``: summary statistics for these values.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from itertools import chain, groupby, repeat
from types import NoneType
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatbed.functions.arrays import EMPTY_ARRAY_TEXT
from flatbed.functions.json_values import (
    kind_of,
    make_record_parser,
    text_of,
    texts_and_kinds,
)
from flatbed.functions.value_types import ANY_NUMBER, integer_digits_sql
from flatbed.operators.reshape import NAME_SEPARATOR, KeyPath
from flatbed.session import ship_module_to_executors

ship_module_to_executors(__name__)

#: Chunks have a slot for every row, so this limits null padding when each line has different keys.
LINES_PER_BLOCK = 128
_LINES_PER_OUTPUT_BATCH = 1024

CHUNK_TYPE = """struct<column_name: string, paths: array<string>, first_rows: array<int>,
    kinds: smallint, value_count: int, max_bytes: int, digits: int,
    texts: array<string>, value_kinds: array<smallint>, surplus_rows: array<int>>"""

#: Chunk detail levels: skip, statistics only, or texts too. Numbers with thousands of zeros are
#: expanded in full (see :func:`text_of`) only on request: within arrays, or everywhere.
NOTHING, SUMS, TEXTS, FULL_ARRAYS, FULL_TEXTS = range(5)

#: One level for all chunks, or a function mapping a block's last key and a column name to a level.
DetailLevel = int | Callable[[str, str], int]


class _ColumnChunk(NamedTuple):
    name: str
    paths: Sequence[str]
    first_rows: Sequence[int]
    value_count: int
    texts: Sequence[str | None]
    kinds: Sequence[int]
    surplus_rows: Sequence[int] = ()
    #: If false, ``texts`` holds only the values needed to compute the statistics.
    whole: bool = True


def decode_blocks(
    lines: DataFrame,
    keys: Sequence[str],
    unnest: str = "NULL",
    *,
    detail: DetailLevel = TEXTS,
    numbered: bool = False,
    merge: bool = True,
) -> DataFrame:
    """Decode the ``body`` of each line into blocks grouped by ``keys``.

    Each block has the ``keys``, its ``chunks``, and the counts ``records``, ``malformed`` and
    ``row_count``. If ``numbered`` is set, ``row_lines`` lists the ``line_no`` of each row and
    ``malformed_lines`` lists that of each malformed line.

    Each record produces one row, and malformed lines produce none. Where the SQL expression
    ``unnest`` is not null, it names an array to explode into one row per element, and leaves are
    named by their last key only. If ``merge`` is false, colliding paths get separate chunks.
    """
    schema = f"records int, malformed int, row_count int, chunks array<{CHUNK_TYPE}>"
    if numbered:
        schema += ", row_lines array<bigint>, malformed_lines array<bigint>"
    decode_batch = partial(
        _decode_blocks,
        detail if callable(detail) else lambda *_: detail,
        numbered,
        merge,
    )
    sort_cols = [*keys, "line_no"] if numbered else keys
    location_cols = [
        name
        for name in ("file_name", "line_no")
        if name in {*lines.columns} - {*sort_cols}
    ]
    return _map_lines(
        lines,
        keys,
        sort_cols,
        [*location_cols, f"STRING({unnest}) AS unnest"],
        decode_batch,
        schema,
    )


def rows_to_blocks(
    df: DataFrame, keys: Sequence[str], name_expr: str, kind_expr: str
) -> DataFrame:
    """Convert each already flat row to a numbered block without leaving the JVM.

    Rows have a ``line_no`` and a ``texts`` array, which is null for a malformed line. ``name_expr``
    and ``kind_expr`` are SQL for the column name and value kind of the ``text`` at index ``place``.
    """
    chunk_expr = f"""nvl2(text, struct({name_expr}, array('[0]'), array(0), {kind_expr}, 1,
        octet_length(text), IF(({kind_expr} & {ANY_NUMBER}) = 0, 0, {integer_digits_sql("text")}),
        array(text), array({kind_expr}), array()), NULL)"""
    chunks_expr = f"array_compact(transform(coalesce(texts, array()), (text, place) -> {chunk_expr}))"
    return df.selectExpr(
        *keys,
        "INT(texts IS NOT NULL) AS records",
        "INT(texts IS NULL) AS malformed",
        "INT(texts IS NOT NULL) AS row_count",
        f"CAST({chunks_expr} AS array<{CHUNK_TYPE}>) AS chunks",
        "nvl2(texts, array(line_no), array()) AS row_lines",
        "nvl2(texts, array(), array(line_no)) AS malformed_lines",
    )


def count_fields(
    lines: DataFrame,
    keys: Sequence[str],
    spell: Callable[[tuple], str] | None = None,
    classify: Callable[[object], int] = kind_of,
    max_depth: int | None = None,
) -> DataFrame:
    """Return the ``kinds`` and ``value_count`` of non-null values per block and ``field_path``.

    Objects, arrays and everything inside arrays count as values. By default, a path is its keys
    joined with ``/``, with ``[]`` for each array level. ``spell`` overrides this format: it
    receives the keys, with None for each array level. If ``max_depth`` is given, deeper paths are
    skipped.
    """
    schema = (
        "fields array<struct<field_path: string, kinds: bigint, value_count: bigint>>"
    )
    count_batch = partial(_count, spell or _format_field_path, classify, max_depth)
    return _map_lines(lines, keys, keys, [], count_batch, schema).selectExpr(
        *keys, "inline(fields)"
    )


def is_valid_json_object(line: Column) -> Column:
    """Check that a line is exactly one JSON object, with no duplicate keys at any level."""

    def validate_batch(lines: pa.Array) -> pa.Array:
        records = map(make_record_parser(), lines.to_numpy(zero_copy_only=False))
        return pa.array([record is not None for record in records], pa.bool_())

    # Marked non-deterministic so that the optimizer never duplicates the call in a filter.
    return F.arrow_udf(validate_batch, "boolean").asNondeterministic()(
        line.cast("binary")
    )


def _map_lines(
    lines: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[str],
    extra_exprs: list[str],
    convert_batch: Callable,
    schema: str,
) -> DataFrame:
    def convert_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by([(name, "ascending") for name in sort_cols])
            for start in range(0, len(batch), _LINES_PER_OUTPUT_BATCH):
                yield convert_batch(
                    list(keys), batch.slice(start, _LINES_PER_OUTPUT_BATCH)
                )

    dtypes = dict(lines.dtypes)
    raw_df = lines.selectExpr(*sort_cols, *extra_exprs, "BINARY(body) AS body")
    return raw_df.mapInArrow(
        convert_partition, "".join(f"{key} {dtypes[key]}, " for key in keys) + schema
    )


def _read_blocks(
    lines: pa.RecordBatch, keys: list[str]
) -> Iterator[tuple[int, tuple, list]]:
    """Split sorted lines into (start index, key values, records); malformed lines become None."""
    parse_record, end = make_record_parser(), 0
    bodies, *key_columns = (
        lines[name].to_numpy(zero_copy_only=False) for name in ("body", *keys)
    )
    for key_values, group in groupby(zip(*key_columns)):
        group_start, end = end, end + len(list(group))
        for start in range(group_start, end, LINES_PER_BLOCK):
            block = bodies[start : min(start + LINES_PER_BLOCK, end)]
            yield start, key_values, list(map(parse_record, block))


def _decode_blocks(
    detail: Callable, numbered: bool, merge: bool, keys: list, lines: pa.RecordBatch
) -> pa.RecordBatch:
    get_column_name = cache(_path_to_column_name)
    serialize_path = cache(json.dumps)
    starts = []
    row_line_indices = []
    malformed_line_indices = []
    counts = []
    chunks = []
    for start, key_values, block in _read_blocks(lines, keys):
        unnest = lines["unnest"][start].as_py()
        line_indices, rows = _extract_rows(start, block, unnest)
        chunk_groups: dict[str | KeyPath, list[_ColumnChunk]] = {}
        for path, values, types in _iter_leaves(rows):
            if detail_level := detail(
                key_values[-1], name := get_column_name(path, unnest)
            ):
                try:
                    chunk = _build_chunk(
                        name, serialize_path(path), values, types, detail_level
                    )
                except OverflowError:
                    raise _build_overflow_error(
                        values, lines.take(line_indices)
                    ) from None
                chunk_groups.setdefault(name if merge else path, []).append(chunk)
        chunks += [
            group[0] if len(group) == 1 else _merged(group)
            for group in chunk_groups.values()
        ]
        malformed = [
            index for index, record in enumerate(block, start) if record is None
        ]
        starts.append(start)
        row_line_indices += line_indices
        malformed_line_indices += malformed
        counts.append(
            (len(block) - len(malformed), len(malformed), len(rows), len(chunk_groups))
        )

    records, malformed, row_count, chunk_count = np.array(counts, np.int32).T
    blocks = {name: lines[name].take(starts) for name in keys}
    blocks |= {"records": records, "malformed": malformed, "row_count": row_count}
    blocks["chunks"] = _to_list_array(_chunks_to_arrow(chunks), chunk_count)
    if numbered:
        line_numbers = lines["line_no"]
        blocks["row_lines"] = _to_list_array(
            line_numbers.take(np.int64(row_line_indices)), row_count
        )
        blocks["malformed_lines"] = _to_list_array(
            line_numbers.take(np.int64(malformed_line_indices)), malformed
        )
    return pa.record_batch(blocks)


def _extract_rows(
    start: int, block: list, unnest: str | None
) -> tuple[list[int], list[dict]]:
    """Return (source line indices, rows) for a block, exploding the ``unnest`` array if given."""
    rows = [
        (index, record)
        for index, record in enumerate(block, start)
        if record is not None
    ]
    if unnest is not None:
        rows = [
            (index, record | {unnest: element})
            for index, record in rows
            if type(record.get(unnest)) is list
            for element in record[unnest]
        ]
    return [index for index, _ in rows], [row for _, row in rows]


def _iter_leaves(rows: list[dict]) -> Iterator[tuple[KeyPath, list, set[type]]]:
    """Yield (key path, per-row values, value types) for each path with a leaf in any row."""
    stack, empty_object = [((), rows)], {}
    while stack:
        path, objects = stack.pop()
        for key in set().union(*objects):
            values = list(map(dict.get, objects, repeat(key)))
            types = set(map(type, values))
            types.discard(NoneType)
            if dict in types:
                types.remove(dict)
                nested_objects = [
                    value if type(value) is dict else empty_object for value in values
                ]
                stack.append(((*path, key), nested_objects))
                values = types and [
                    None if type(value) is dict else value for value in values
                ]
            if types:
                yield (*path, key), values, types


def _build_chunk(
    name: str, path: str, values: list, types: set[type], detail_level: int
) -> _ColumnChunk:
    value_count = len(values) - values.count(None)
    first_row = 0
    while values[first_row] is None:
        first_row += 1
    if detail_level == SUMS:
        values = _select_boundary_values(
            [value for value in values if value is not None], types
        )
    expand_numbers = detail_level >= (FULL_ARRAYS if list in types else FULL_TEXTS)
    texts, kinds = texts_and_kinds(values, types, expand_numbers)
    return _ColumnChunk(
        name, [path], [first_row], value_count, texts, kinds, whole=detail_level != SUMS
    )


def _select_boundary_values(values: list, types: set[type]) -> list:
    """Return the values needed to determine the column's type and width."""
    if types in ({int}, {bool}):
        return [min(values), max(values)]
    return (
        [max(values, key=len)]
        if types == {str} and "".join(values).isascii()
        else values
    )


def _merged(chunks: list[_ColumnChunk]) -> _ColumnChunk:
    """Merge chunks whose different key paths map to the same column name."""
    first_rows, paths = zip(
        *sorted((chunk.first_rows[0], chunk.paths[0]) for chunk in chunks)
    )
    columns, surplus = [list(zip(chunk.texts, chunk.kinds)) for chunk in chunks], []
    if has_all_values := chunks[0].whole:
        rows = [sorted(row, key=_empty_last_sort_key) for row in zip(*columns)]
        surplus = [
            (index, v)
            for index, row in enumerate(rows)
            for v in row[1:]
            if v[0] is not None
        ]
        columns = [[row[0] for row in rows], [value for _, value in surplus]]
    texts, kinds = zip(*chain(*columns))
    value_count = sum(chunk.value_count for chunk in chunks)
    surplus_rows = [index for index, _ in surplus]
    return _ColumnChunk(
        chunks[0].name,
        paths,
        first_rows,
        value_count,
        texts,
        kinds,
        surplus_rows,
        has_all_values,
    )


def _empty_last_sort_key(value: tuple) -> tuple:
    return value[0] is None, value[0] in ("", EMPTY_ARRAY_TEXT), value


def _build_overflow_error(values: list, lines: pa.RecordBatch) -> OverflowError:
    """Build an error listing the lines whose values are too long to expand in full."""
    messages = []
    for value, line in zip(values, lines.drop_columns(["unnest", "body"]).to_pylist()):
        try:
            text_of([value], in_full=True)
        except OverflowError as error:
            messages.append(f"{error}: {line}")
    return OverflowError("; ".join(messages))


def _path_to_column_name(path: KeyPath, unnest: str | None) -> str:
    return _sanitize_surrogates(
        (NAME_SEPARATOR.join(path) if unnest is None else path[-1]).lower()
    )


def _chunks_to_arrow(chunks: list[_ColumnChunk]) -> pa.Array:
    transposed = _ColumnChunk(
        *(zip(*chunks) if chunks else [()] * len(_ColumnChunk._fields))
    )
    texts = _to_string_array(list(chain(*transposed.texts)))
    sizes = np.int64(list(map(len, transposed.texts)))
    is_not_null = texts.is_valid().to_numpy(zero_copy_only=False)
    kinds = np.fromiter(chain(*transposed.kinds), np.int16, len(texts)) * is_not_null
    is_number = (kinds & ANY_NUMBER) > 0
    integer_parts = pc.list_element(pc.split_pattern(texts.filter(is_number), "."), 0)
    digits = np.zeros(len(texts), np.int32)
    digits[is_number] = pc.binary_length(pc.ascii_ltrim(integer_parts, "-"))
    offsets = np.cumsum(sizes) - sizes
    has_all_values = np.array(transposed.whole, bool)
    output_mask = np.repeat(has_all_values, sizes)
    return _to_struct_array(
        column_name=_to_string_array(transposed.name),
        paths=pa.array(transposed.paths, pa.list_(pa.string())),
        first_rows=pa.array(transposed.first_rows, pa.list_(pa.int32())),
        kinds=np.bitwise_or.reduceat(kinds, offsets),
        value_count=np.int32(transposed.value_count),
        max_bytes=np.maximum.reduceat(
            pc.binary_length(texts).fill_null(0).to_numpy(), offsets
        ),
        digits=np.maximum.reduceat(digits, offsets),
        texts=_to_list_array(texts.filter(output_mask), sizes * has_all_values),
        value_kinds=_to_list_array(
            pa.array(kinds[output_mask]), sizes * has_all_values
        ),
        surplus_rows=pa.array(transposed.surplus_rows, pa.list_(pa.int32())),
    )


def _count(
    spell: Callable,
    classify: Callable,
    max_depth: int | None,
    keys: list,
    lines: pa.RecordBatch,
) -> pa.RecordBatch:
    starts = []
    field_counts = []
    paths = []
    stats = []
    for start, _, block in _read_blocks(lines, keys):
        stack, prev_path_count = [((), block)], len(paths)
        while stack:
            path, values = stack.pop()
            children_by_key: dict[str | None, list] = {None: []}
            for value in values:
                if type(value) is list:
                    children_by_key[None] += value
                elif type(value) is dict:
                    for key, child in value.items():
                        children_by_key.setdefault(key, []).append(child)
            for key, children in children_by_key.items():
                if non_null := [value for value in children if value is not None]:
                    paths.append(spell((*path, key)))
                    stats.append((sum(set(map(classify, non_null))), len(non_null)))
                    if len(path) + 1 != max_depth and {dict, list} & set(
                        map(type, non_null)
                    ):
                        stack.append(((*path, key), non_null))
        starts.append(start)
        field_counts.append(len(paths) - prev_path_count)

    kinds, value_count = np.int64(stats).reshape(-1, 2).T
    fields = _to_struct_array(
        field_path=_to_string_array(paths), kinds=kinds, value_count=value_count
    )
    return (
        lines.select(keys)
        .take(starts)
        .append_column("fields", _to_list_array(fields, field_counts))
    )


def _format_field_path(path: tuple) -> str:
    return "/".join(["[]" if key is None else key for key in path])


def _sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON allows but UTF-8 cannot encode."""
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _to_string_array(texts: Sequence[str | None]) -> pa.Array:
    try:
        return pa.array(texts, pa.string())
    except UnicodeEncodeError:
        return pa.array(
            [text and _sanitize_surrogates(text) for text in texts], pa.string()
        )


def _to_list_array(items: pa.Array, sizes: Sequence[int]) -> pa.Array:
    return pa.ListArray.from_arrays(np.cumsum(np.r_[0, sizes], dtype=np.int32), items)


def _to_struct_array(**fields) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()
