"""Parse and transform raw lines from many files and feeds in a single scan.

Transforms are file-scoped: a file's columns, their types and their null fill values all depend on
that file alone. Inferring a schema per file would take a job per file, and inferring a shared one
would let files affect each other. Rows are therefore stored schemaless, in
:mod:`~flatbed.operators.blocks`. A file's schema is then an ordinary aggregate over its chunks,
combined map-side, and a file of any size can be distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatbed import storage
from flatbed.functions import value_types as kinds
from flatbed.functions.arrays import EMPTY_ARRAY_TEXT
from flatbed.functions.csv_lines import split_csv_sql
from flatbed.functions.sql_text import is_one_of, literal
from flatbed.operators.blocks import (
    CHUNK_TYPE,
    NOTHING,
    TEXTS,
    DetailLevel,
    decode_blocks,
    rows_to_blocks,
)
from flatbed.operators.grouping import aggregate
from flatbed.operators.routing import (
    FILE_TABLE_KEYS,
    Route,
    targets_any_route,
    is_routed,
    route_to_groups,
    route_within_groups,
)
from flatbed.operators.transforms import Derived, FeedRules

#: SQL predicate: ``body`` is empty or contains only spaces and tabs.
IS_BLANK = r"(body RLIKE r'\A[ \t]*+\z')"
#: SQL predicate: ``text`` is the empty string or an empty array.
IS_EMPTY_TEXT = f"text IN ('', '{EMPTY_ARRAY_TEXT}')"

#: The key columns of a field, and the window over all fields of its file.
FIELD_KEYS = [*FILE_TABLE_KEYS, "column_name", "is_derived"]
FILE_WINDOW = "OVER (PARTITION BY file_name, table_name)"

_BLOCK_KEYS = ["unreadable", *FILE_TABLE_KEYS]
_FIELD_AGGREGATES = (
    "coalesce(sum(value_count), 0) AS value_count",
    "bit_or(kinds) AS kinds",
    "max(digits) AS digits",
    "sum(IF(column_name IS NULL, row_count, 0)) AS row_count",
    "min_by(first_line.width, first_line.line_no) AS width",
)


class Profile(NamedTuple):
    #: The output of :meth:`FeedRows.fields`, plus a ``rows_with_value`` count per field.
    fields: DataFrame
    #: The values left after the transform: ``table_name``, ``column_name`` and ``text``, with their
    #: ``value_count``, ``kinds`` and ``digits``. The same text may appear in several rows.
    values: DataFrame


@dataclass(frozen=True)
class FeedRows:
    """Transformed rows and their routes.

    ``blocks`` are keyed by ``file_name`` and ``table_name``. Each holds the input ``chunks`` and
    the ``derived`` chunks, which have no paths. A CSV block also records the ``line_no`` and
    ``width`` of its ``first_line``, because a file's first line determines its column count. An
    ``unreadable`` block is a placeholder for the rest of a file that couldn't be read.
    """

    blocks: DataFrame
    routes: Sequence[Route]

    @classmethod
    def parse(
        cls,
        lines: DataFrame,
        routes: Sequence[Route],
        detail: DetailLevel = TEXTS,
        numbered: bool = False,
    ) -> FeedRows:
        """Route and transform lines with the columns ``file_name``, ``line_no`` and ``body``.

        For ``detail`` and ``numbered``, see :func:`decode_blocks`. A callable ``detail`` receives
        the table name and the column name.
        """
        groups = (
            [[route] for route in routes]
            if callable(detail)
            else group_routes_by_parsing(routes)
        )
        blocks = build_group_blocks(lines, groups, detail, numbered)
        return cls(route_within_groups(blocks, groups), routes)

    def chunks(self, predicate: str = "true") -> DataFrame:
        """Return one row per chunk, before columns are dropped, plus an unnamed row per block.

        Keeps the chunks that match ``predicate`` and those needed to determine a file's columns.
        """
        chunks = self.blocks.selectExpr(
            "* EXCEPT (chunks, derived)", "inline(concat(chunks, derived, array(NULL)))"
        )
        return self.narrowed(
            chunks.selectExpr("*", "size(paths) <=> 0 AS is_derived"), predicate
        )

    def narrowed(self, chunks: DataFrame, predicate: str) -> DataFrame:
        """Filter to the chunks that match ``predicate`` or are required by :meth:`fields`."""
        return chunks.filter(
            f"({predicate}) OR column_name IS NULL OR {self.by_rules(_is_discard_trigger_sql)}"
        )

    def fields(self, *agg_exprs: str, chunks: DataFrame | None = None) -> DataFrame:
        """Return one row per file, table and column name, separating input and derived columns.

        ``kept`` is whether the file retains the column after its transform, ``file_rows`` is the
        file's row count, and ``fill`` is a retained column's null fill value. The unnamed field
        holds the file's ``row_count``. ``agg_exprs`` are extra SQL aggregates over ``chunks``.
        """
        chunks = self.chunks() if chunks is None else chunks
        return self._in_their_files(
            aggregate(chunks, FIELD_KEYS, *_FIELD_AGGREGATES, *agg_exprs)
        )

    def columns(self, *agg_exprs: str, chunks: DataFrame | None = None) -> DataFrame:
        """Return the :meth:`fields` each file retains after its transform, with ``sql_type``."""
        retained_df = self.fields(*agg_exprs, chunks=chunks).filter("kept")
        return retained_df.selectExpr(
            "* EXCEPT (kept)", f"{kinds.NARROWEST_TYPE} AS sql_type"
        )

    def profile(self, predicate: str = "true") -> Profile:
        """Profile each file's fields and each table's values in one pass, and stage the result.

        Nearly all columns are retained or dropped by name, so their values are counted across
        files. For the few that depend on the rest of their file, values are counted per file until
        it is known whether the column is retained.
        """
        depends_on_file = f"first_line IS NOT NULL OR NOT is_derived AND {self.by_rules(_is_discardable_sql)}"
        # Position 0 is a sentinel that represents the whole chunk.
        explode_texts = (
            "posexplode(array_prepend(coalesce(texts, array()), '')) AS (place, text)"
        )
        entries_df = (
            self.chunks(predicate)
            .selectExpr("*", "size(texts) - row_count AS surplus")
            .selectExpr("* EXCEPT (texts)", explode_texts)
            .filter("text IS NOT NULL")
            .selectExpr(
                "* EXCEPT (file_name, value_count, kinds)",
                "place > 0 AS is_value",
                f"IF(place = 0 OR {depends_on_file}, file_name, NULL) AS file_name",
                "IF(place = 0, value_count, 1) AS value_count",
                "IF(place = 0, kinds, value_kinds[place - 1]) AS kinds",
            )
        )
        rows_with_value = (
            "sum(value_count - surplus) FILTER (WHERE NOT is_value) AS rows_with_value"
        )
        stats_df = aggregate(
            entries_df,
            ["is_value", *FIELD_KEYS, "text"],
            *_FIELD_AGGREGATES,
            rows_with_value,
        )
        stats_df = storage.stage(stats_df, "profile")

        fields = self._in_their_files(stats_df.filter("NOT is_value"))
        values = stats_df.filter("is_value")
        retained_values = values.join(
            fields.filter("kept").select(FIELD_KEYS), FIELD_KEYS, "left_semi"
        )
        return Profile(
            fields, values.filter("file_name IS NULL").unionByName(retained_values)
        )

    def by_rules(
        self, build_expr: Callable[[FeedRules], str | None], default: str = "false"
    ) -> str:
        """Build SQL that picks the expression for the rules of each row's table, or ``default``."""
        return _case_by_rules_sql(self.routes, build_expr, default)

    def _in_their_files(self, fields: DataFrame) -> DataFrame:
        """Add columns that depend on the whole file. The window has a row per column, not line."""
        file_width = f"max(IF(column_name IS NULL, width, NULL)) {FILE_WINDOW}"
        exceeds_width = (
            f"INT(nvl2(width, substr(column_name, 3), NULL)) >= {file_width}"
        )
        return fields.selectExpr(
            "*",
            f"sum(row_count) {FILE_WINDOW} AS file_rows",
            f"""value_count > 0 AND ({exceeds_width}) IS NOT TRUE
                AND (is_derived OR NOT {self.by_rules(_is_discarded_from_file_sql)}) AS kept""",
            f"{self.by_rules(_fill_value_sql, 'STRING(NULL)')} AS fill",
        )


def group_routes_by_parsing(routes: Sequence[Route]) -> list[list[Route]]:
    """Group routes by file format and rules, as such routes parse a file into identical blocks."""
    groups: dict[tuple, list[Route]] = {}
    for route in routes:
        groups.setdefault((route.file_format, route.rules), []).append(route)
    return list(groups.values())


def build_group_blocks(
    lines: DataFrame,
    groups: list[list[Route]],
    detail: DetailLevel = TEXTS,
    numbered: bool = False,
) -> DataFrame:
    """Parse and transform each line once per route group that matches its file.

    A block's ``table_name`` is that of its group's first route; see :func:`route_within_groups`.
    """

    def route_lines(route_groups: list[list[Route]]) -> DataFrame:
        is_matched = is_routed(route for group in route_groups for route in group)
        matched_df = lines.filter(f"{is_matched} AND {IS_BLANK} IS NOT TRUE")
        return route_to_groups(matched_df, route_groups).selectExpr(
            "*", "body IS NULL AS unreadable"
        )

    json_groups = [group for group in groups if group[0].is_json]
    csv_groups = [group for group in groups if not group[0].is_json]
    block_dfs = (
        [_build_csv_blocks(route_lines(csv_groups), numbered)] if csv_groups else []
    )
    if json_groups or not block_dfs:
        first_routes = [group[0] for group in json_groups]
        resolved_detail = _resolve_detail_level(first_routes, detail)
        block_dfs.append(
            _build_json_blocks(
                route_lines(json_groups), first_routes, resolved_detail, numbered
            )
        )
    return reduce(DataFrame.unionByName, reversed(block_dfs))


def build_flat_blocks(
    rows: DataFrame, name_sql: str, value_kinds: str, width: str = "NULL"
) -> DataFrame:
    """Build blocks from routed rows that need no transform. See :func:`rows_to_blocks`.

    ``width`` is a SQL expression for a row's column count. A file takes the width of its first row.
    """
    first_line = (
        f"nvl2({width}, struct(line_no, INT({width}) AS width), NULL) AS first_line"
    )
    derived = f"CAST(array() AS array<{CHUNK_TYPE}>) AS derived"
    return rows_to_blocks(
        rows, [*_BLOCK_KEYS, first_line, derived], name_sql, value_kinds
    )


def _case_by_rules_sql(
    routes: Sequence[Route],
    build_expr: Callable[[FeedRules], str | None],
    default: str = "NULL",
) -> str:
    cases = [
        f"WHEN {targets_any_route(route for route in routes if route.rules == rules)} THEN {expression}"
        for rules in dict.fromkeys(route.rules for route in routes)
        if (expression := build_expr(rules)) not in (None, default)
    ]
    return f"(CASE {' '.join(cases)} ELSE {default} END)" if cases else default


def _resolve_detail_level(routes: Sequence[Route], detail: DetailLevel) -> DetailLevel:
    """Raise the detail level to at least ``TEXTS`` for the sources of derived columns."""
    min_levels = {
        (route.name, spec.source): TEXTS
        for route in routes
        for spec in route.rules.derived
    }
    get_level = detail if callable(detail) else lambda *_: detail
    return lambda *column_key: max(
        get_level(*column_key), min_levels.get(column_key, NOTHING)
    )


def _build_json_blocks(
    lines: DataFrame, routes: Sequence[Route], detail: DetailLevel, numbered: bool
) -> DataFrame:
    unnest = _case_by_rules_sql(
        routes, lambda rules: literal(rules.unnest) if rules.unnest else None
    )
    blocks = decode_blocks(lines, _BLOCK_KEYS, unnest, detail=detail, numbered=numbered)
    null_first_line = "CAST(NULL AS struct<line_no: bigint, width: int>) AS first_line"
    return _clear_discarded_chunks(
        _with_derived_chunks(blocks.selectExpr("*", null_first_line), routes), routes
    )


def _build_csv_blocks(lines: DataFrame, numbered: bool) -> DataFrame:
    """Parse CSV lines into blocks with the string columns ``_c0``, ``_c1`` and so on."""
    rows = lines.selectExpr(
        "*", f"IF(is_valid_utf8(body), {split_csv_sql('body')}, NULL) AS texts"
    )
    blocks = build_flat_blocks(
        rows, "concat('_c', place)", str(kinds.STRING), "array_size(texts)"
    )
    return blocks if numbered else blocks.drop("row_lines", "malformed_lines")


def _with_derived_chunks(blocks: DataFrame, routes: Sequence[Route]) -> DataFrame:
    """Add a chunk for each derived column to the blocks that contain its source column."""
    derived_specs = dict.fromkeys(
        spec for route in routes for spec in route.rules.derived
    )
    source_exprs, text_cols, chunk_exprs = [], [], []
    for index, spec in enumerate(derived_specs):
        applies = targets_any_route(
            route for route in routes if spec in route.rules.derived
        )
        source_pos = (
            f"INT(array_position(chunks.column_name, {literal(spec.source)})) - 1"
        )
        source_exprs.append(
            f"IF({applies}, get(chunks, {source_pos}), NULL) AS source_{index}"
        )
        text_cols.append(
            _compute_derived_texts(spec, f"source_{index}").alias(f"texts_{index}")
        )
        chunk_exprs.append(_derived_chunk_sql(spec, f"texts_{index}"))
    derived_chunks = (
        f"array_compact(CAST(array({', '.join(chunk_exprs)}) AS array<{CHUNK_TYPE}>))"
    )
    return (
        blocks.selectExpr("*", *source_exprs)
        .select(*blocks.columns, *text_cols)
        .selectExpr(*blocks.columns, f"{derived_chunks} AS derived")
    )


def _compute_derived_texts(derived: Derived, source_col: str) -> Column:
    def derive(text: Column, index: Column) -> Column:
        if derived.integers_only:
            kind = F.col(f"{source_col}.value_kinds")[index]
            text = F.when(kind.bitwiseAND(kinds.INTEGER) != 0, text)
        return derived.compute(text).cast("string")

    return F.transform(F.expr(f"slice({source_col}.texts, 1, row_count)"), derive)


def _derived_chunk_sql(derived: Derived, texts: str) -> str:
    return f"""IF({texts} IS NULL, NULL, CAST(struct(
        {literal(derived.name)}, array(), array(), {derived.kind}, size(array_compact({texts})),
        array_max(transform({texts}, text -> octet_length(text))), 0,
        {texts}, array_repeat({derived.kind}S, row_count), array()) AS {CHUNK_TYPE}))"""


def _clear_discarded_chunks(blocks: DataFrame, routes: Sequence[Route]) -> DataFrame:
    """Clear chunks that are certain to be dropped, keeping names and paths for file validation."""
    metadata_fields = "chunk.column_name, chunk.paths, chunk.first_rows"
    empty_chunk = f"struct({metadata_fields}, 0, 0, 0, 0, array(), array(), array())"
    is_discarded = _case_by_rules_sql(routes, _is_discarded_from_block_sql, "false")
    chunks = f"transform(chunks, chunk -> IF({is_discarded}, CAST({empty_chunk} AS {CHUNK_TYPE}), chunk))"
    return blocks.withColumn("chunks", F.expr(chunks))


def _is_discard_trigger_sql(rules: FeedRules) -> str:
    """SQL predicate: ``column_name`` is an optional column's source, so it triggers drops."""
    return is_one_of(
        "column_name", [spec.source for spec in rules.derived if spec.optional]
    )


def _is_discardable_sql(rules: FeedRules) -> str:
    """SQL predicate: the input column is dropped if its file has an optional column's source."""
    optional_specs = [spec for spec in rules.derived if spec.optional]
    return is_one_of(
        "column_name", [name for spec in optional_specs for name in spec.displaced]
    )


def _is_discarded_from_file_sql(rules: FeedRules) -> str:
    return _is_discarded_sql(
        rules,
        "column_name",
        lambda name: f"bool_or(column_name = {name}) {FILE_WINDOW}",
    )


def _is_discarded_from_block_sql(rules: FeedRules) -> str:
    return _is_discarded_sql(
        rules,
        "chunk.column_name",
        lambda name: f"array_contains(chunks.column_name, {name})",
    )


def _is_discarded_sql(
    rules: FeedRules, name: str, is_present: Callable[[str], str]
) -> str:
    """SQL predicate: input column ``name`` is dropped. ``is_present`` builds a presence check."""
    always_dropped = [
        column
        for spec in rules.derived
        if not spec.optional
        for column in spec.displaced
    ]
    conditions = [
        f"({is_one_of(name, spec.displaced)} AND {is_present(literal(spec.source))})"
        for spec in rules.derived
        if spec.optional
    ]
    return " OR ".join(
        [is_one_of(name, [*rules.dropped, *always_dropped]), *conditions]
    )


def _fill_value_sql(rules: FeedRules) -> str:
    """Build SQL for the value that fills a field's nulls in one file, or null if there is none."""
    if rules.array_columns is None:
        is_array = f"kinds = {kinds.ARRAY}"
    else:
        is_array = is_one_of("column_name", rules.array_columns)
    is_fillable_text = (
        f"{kinds.NARROWEST_TYPE} = '{kinds.TEXT_TYPE}'" if rules.fills_text else "false"
    )
    return f"CASE WHEN {is_array} THEN '{EMPTY_ARRAY_TEXT}' WHEN {is_fillable_text} THEN '' END"
