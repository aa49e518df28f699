"""Report every validation failure in a defective file, with its column and line number."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from flatbed.functions import value_types as kinds
from flatbed.functions.sql_text import case, literal
from flatbed.operators.feed_rows import FIELD_KEYS, FeedRows
from flatbed.operators.grouping import aggregate
from flatbed.operators.routing import FILE_TABLE_KEYS
from flatbed.operators.validation import (
    VALIDATION_AGGREGATES,
    TOO_MANY_COLUMNS,
    Catalog,
    TableLimits,
    type_conflict,
    with_catalog_types,
    with_defects,
)

_DEFECT_HINTS = {
    "unreadable_file": "the file can't be read or unpacked to its end; deliver it again",
    "malformed_line": "not UTF-8, or not exactly one JSON object with unique keys",
    "name_collision": "different fields would share this column; rename one of them",
    "missing_field": "no row has this field, which the transform needs",
    "unsupported_type": "a value stays nested; add a transform that flattens it",
    "too_wide": f"a value has more than {kinds.MAX_TEXT_BYTES} bytes",
    "type_conflict": "a value doesn't fit the type of the column",
    TOO_MANY_COLUMNS: "the file has more columns than a table can hold; are ids used as keys?",
    "unsupported_name": "the warehouse can't have a column of this name",
    "unsupported_number": "an integer has more digits than the warehouse can store",
}

# SQL predicates for value-level defects, evaluated on the ``text`` at index ``place``.
_INVALID_VALUE_CONDITIONS = {
    "unsupported_type": f"(value_kinds[place] & {kinds.ARRAY | kinds.OBJECT}) <> 0",
    "too_wide": f"octet_length(text) > {kinds.MAX_TEXT_BYTES}",
    "type_conflict": type_conflict(
        "value_kinds[place]", kinds.integer_digits_sql("text")
    ),
}
# SQL predicates on chunk statistics that let most chunks skip the value-level checks.
_SUSPECT_CHUNK_CONDITIONS = {
    "unsupported_type": kinds.some(kinds.ARRAY | kinds.OBJECT),
    "too_wide": f"max_bytes > {kinds.MAX_TEXT_BYTES}",
    "type_conflict": type_conflict(),
}


def explain_defects(
    feed: FeedRows, catalog: Catalog, limits: Mapping[str, TableLimits] | None = None
) -> DataFrame:
    """Return one defect row per file, table, ``reason`` and ``column_name``, from numbered blocks.

    ``line_no`` is the first offending line; for a collision, the line that adds a second key path.
    ``bad_lines`` counts the lines that are malformed or hold an invalid value. Each is null when
    unknown or not applicable. ``message`` is a human-readable description of the defect.
    """
    fields_df = feed.fields(
        *VALIDATION_AGGREGATES,
        *[
            f"max({name}) AS {name}"
            for name in ("catalog_type", "allowed_kinds", "allowed_digits")
        ],
        *_line_defect_aggregates("min({}_at)", "sum({}_count)"),
        "min(second_line) AS second_line",
        "sort_array(collect_list(struct(opening_line AS line, get(paths, 0) AS path))) AS openings",
        chunks=_merge_chunks_by_paths(with_catalog_types(feed.chunks(), catalog)),
    )
    fields_df, reasons = with_defects(feed, fields_df, limits)

    line_exprs = {
        reason: f"{reason}_at, {reason}_count"
        for reason in ("malformed_line", *_INVALID_VALUE_CONDITIONS)
    }
    first_collision = (
        "get(filter(openings, opening -> opening.path <> openings[0].path), 0)"
    )
    line_exprs["name_collision"] = f"least(second_line, {first_collision}.line), 0"
    name_exprs = {
        "missing_field": "missing",
        TOO_MANY_COLUMNS: "nvl2(column_name, NULL, array(NULL))",
    }
    defect_structs = ", ".join(
        f"""CAST(struct('{reason}', IF({reason}, {name_exprs.get(reason, "array(column_name)")}, NULL),
                        {line_exprs.get(reason, "NULL, 0")})
            AS struct<reason: string, names: array<string>, line_no: bigint, lines: bigint>)"""
        for reason in reasons
    )
    hint_expr = case(
        "reason",
        {f"'{key}'": literal(text) for key, text in _DEFECT_HINTS.items()},
        "NULL",
    )
    column_label_expr = (
        "'column ' || column_name || coalesce(' of type ' || catalog_type, '')"
    )
    location_expr = (
        f"nullif(concat_ws(', ', 'line ' || line_no, {column_label_expr}), '')"
    )
    return (
        fields_df.selectExpr(
            *FILE_TABLE_KEYS, "catalog_type", f"inline(array({defect_structs}))"
        )
        .selectExpr("*", "explode(names) AS column_name")
        .selectExpr(
            *FILE_TABLE_KEYS,
            "reason",
            "column_name",
            "line_no",
            "nullif(lines, 0) AS bad_lines",
            f"concat_ws(': ', {location_expr}, {hint_expr}) AS message",
        )
    )


def _merge_chunks_by_paths(chunks_df: DataFrame) -> DataFrame:
    """Aggregate each field's chunks by key paths, tracking the offending lines."""
    row_index_expr = "IF(place < row_count, place, surplus_rows[place - row_count])"
    bad_line_exprs = [
        f"""IF({_SUSPECT_CHUNK_CONDITIONS[reason]}, array_distinct(array_compact(transform(texts,
            (text, place) -> IF(text IS NOT NULL AND {condition}, row_lines[{row_index_expr}], NULL)))), NULL)
            AS {reason}s"""
        for reason, condition in _INVALID_VALUE_CONDITIONS.items()
    ]
    sum_cols = ("value_count", "row_count", "records", "malformed")
    return aggregate(
        chunks_df.selectExpr("*", *bad_line_exprs),
        [
            *FIELD_KEYS,
            "paths",
            "unreadable",
            "catalog_type",
            "allowed_kinds",
            "allowed_digits",
        ],
        *[f"sum({name}) AS {name}" for name in sum_cols],
        "bit_or(kinds) AS kinds",
        "max(digits) AS digits",
        "max(max_bytes) AS max_bytes",
        """struct(min(first_line.line_no) AS line_no,
                  min_by(first_line.width, first_line.line_no) AS width) AS first_line""",
        "min(get(row_lines, get(first_rows, 0))) AS opening_line",
        "min(get(row_lines, get(first_rows, 1))) AS second_line",
        *_line_defect_aggregates("min(array_min({}s))", "sum(array_size({}s))"),
    )


def _line_defect_aggregates(first_line_template: str, count_template: str) -> list[str]:
    """Build SQL aggregates for the first occurrence and count of each line-level defect."""
    return [
        f"{template.format(reason)} AS {reason}_{suffix}"
        for reason in ("malformed_line", *_INVALID_VALUE_CONDITIONS)
        for suffix, template in (("at", first_line_template), ("count", count_template))
    ]
