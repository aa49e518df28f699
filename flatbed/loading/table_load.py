"""The second phase of a load: evolve a table's schema and append the rows of its valid files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from flatbed.functions.arrays import EMPTY_ARRAY_TEXT
from flatbed.functions.sql_text import case, literal
from flatbed.functions.value_types import NARROWEST_TYPE, TEXT_TYPE, to_spark_type
from flatbed.operators.evolution import ColumnTypes
from flatbed.operators.grouping import aggregate, top_per_group
from flatbed.operators.routing import FILE_TABLE_KEYS
from flatbed.operators.transforms import FeedRules
from flatbed.operators.validation import SOURCE_FILE

#: A table's per-file metadata is broadcast up to this size. Above it, the join shuffles the rows.
MAX_BROADCAST_BYTES = 64 << 20

#: Keep row groups small: blocks are large rows, and readers decode thousands at once per row group.
#: Disable dictionary encoding, which is slow because all block values share one Parquet column.
BLOCK_WRITE_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.block.row.count.limit": 500,
    "parquet.enable.dictionary": False,
}

# An upper bound on the in-memory size of one file's metadata.
_FILE_METADATA_BYTES_SQL = """
    128 + 48 * (size(discarded) + size(fills))
        + octet_length(concat_ws('', file_name, discarded, map_keys(fills)))"""
_RETAINED_TEXTS_SQL = """
    map_concat(
        map_filter(map_from_arrays(chunks.column_name, chunks.texts),
                   (name, texts) -> NOT array_contains(discarded, name)),
        map_from_arrays(derived.column_name, derived.texts))"""


@dataclass(frozen=True)
class NewColumn:
    name: str
    sql_type: str
    #: The earliest loaded file (by landing time) that contains the column, and that file's route.
    first_file: str
    route: str


@dataclass
class TableLoad:
    """The row count, failure count, size estimates and new columns for one table in a load."""

    row_count: int = 0
    failed_files: int = 0
    failed_name_bytes: int = 0
    instruction_bytes: int = 0
    new_columns: list[NewColumn] = field(default_factory=list)


def can_broadcast(size: int) -> bool:
    return size <= MAX_BROADCAST_BYTES


def plan_table_loads(
    status_df: DataFrame, max_new_columns: Mapping[str, int]
) -> dict[str, TableLoad] | None:
    """Aggregate file statuses by ``target``, collecting one row per table and per new column.

    Returns None if any table would exceed its ``max_new_columns``.
    """
    # The appended null entry produces a row with no column name, which represents the file itself.
    explode_sql = "inline(array_append(IF(appends, new_columns, array()), NULL))"
    summary = aggregate(
        status_df.filter("target IS NOT NULL").selectExpr("*", explode_sql),
        ["target", "name"],
        "bit_or(kinds) AS kinds",
        "max(digits) AS digits",
        "min(struct(landed_at, file_name, table_name)) AS first",
        "sum(IF(appends, row_count, 0)) AS row_count",
        "count(error) AS failed_files",
        "sum(nvl2(error, 64 + octet_length(file_name), 0)) AS failed_bytes",
        f"sum(IF(appends AND name IS NULL, {_FILE_METADATA_BYTES_SQL}, 0)) AS bytes",
    ).selectExpr(
        "* EXCEPT (first)",
        "first.file_name",
        "first.table_name",
        f"{NARROWEST_TYPE} AS sql_type",
    )
    load_plans: dict[str, TableLoad] = {}
    rows = summary.limit(
        sum(max_new_columns.values()) + len(max_new_columns) + 1
    ).collect()
    for row in sorted(rows, key=lambda row: row.name or ""):
        plan = load_plans.setdefault(row.target, TableLoad())
        if row.name is None:
            plan.row_count, plan.failed_files = row.row_count, row.failed_files
            plan.instruction_bytes, plan.failed_name_bytes = row.bytes, row.failed_bytes
        else:
            column = NewColumn(row.name, row.sql_type, row.file_name, row.table_name)
            plan.new_columns.append(column)
    within_limits = all(
        len(plan.new_columns) <= max_new_columns[target]
        for target, plan in load_plans.items()
    )
    return load_plans if within_limits else None


def find_files_over_column_limit(
    status_df: DataFrame, max_new_columns: Mapping[str, int]
) -> DataFrame:
    """Return the files and routes that would add a column beyond their table's ``max_new_columns``.

    Columns present in the most files take priority, then those from files with the fewest new
    columns. This stops files that use IDs as keys from displacing a feed's legitimate new fields.
    """
    file_columns = status_df.filter("appends").selectExpr(
        *FILE_TABLE_KEYS,
        "target",
        "landed_at",
        "size(new_columns) AS many",
        "explode(new_columns.name) name",
    )
    column_stats = aggregate(
        file_columns,
        ["target", "name"],
        "count(*) AS files",
        "min((many, landed_at, file_name)) first",
    )
    ranked_df = top_per_group(
        column_stats,
        ["target"],
        "files DESC, first, name",
        max(max_new_columns.values()),
        "n",
    )
    limit_sql = case(
        "target",
        {literal(target): size for target, size in max_new_columns.items()},
        "0",
    )
    accepted_df = ranked_df.filter(f"n <= {limit_sql}")
    return (
        file_columns.join(accepted_df, ["target", "name"], "left_anti")
        .select(*FILE_TABLE_KEYS)
        .distinct()
    )


def table_rows(
    blocks: DataFrame,
    rules: FeedRules,
    status_df: DataFrame,
    load_plan: TableLoad,
    columns: ColumnTypes,
) -> DataFrame:
    """Return the rows of the valid files in ``status_df``, conformed to the target table's schema.

    Blocks are joined to their file's status before any processing, so an invalid file can't fail
    the write. If the join shuffles, adaptive query execution handles skew from very large files.
    """
    file_metadata = status_df.select("file_name", "discarded", "fills")
    join_strategy = (
        "broadcast" if can_broadcast(load_plan.instruction_bytes) else "merge"
    )
    return unpack_blocks(
        blocks.join(file_metadata.hint(join_strategy), "file_name"), rules, columns
    )


def unpack_blocks(
    blocks: DataFrame, rules: FeedRules, columns: ColumnTypes
) -> DataFrame:
    """Explode blocks into typed rows. Each block must include its file's ``discarded`` and ``fills``."""
    text_exprs = {SOURCE_FILE: "array_repeat(file_name, row_count)"}
    fill_exprs = {}
    value_exprs = []
    for index, (original_name, sql_type) in enumerate(columns.items()):
        name = original_name.lower()
        text_alias = f"text_{index}"
        fill_alias = f"fill_{index}"
        if name == SOURCE_FILE:
            value_exprs.append(SOURCE_FILE)
            continue
        text_exprs[text_alias] = f"coalesce(texts[{literal(name)}], array())"
        if sql_type == TEXT_TYPE:
            always_array = name in (rules.array_columns or ())
            fill_exprs[fill_alias] = (
                f"'{EMPTY_ARRAY_TEXT}'" if always_array else f"fills[{literal(name)}]"
            )
            value_exprs.append(f"coalesce({text_alias}, {fill_alias})")
        else:
            value_exprs.append(
                f"CAST({text_alias} AS {to_spark_type(sql_type).simpleString()})"
            )
    return (
        blocks.selectExpr("*", f"{_RETAINED_TEXTS_SQL} AS texts")
        .selectExpr(
            *[f"{sql} AS {alias}" for alias, sql in (text_exprs | fill_exprs).items()]
        )
        .selectExpr(*fill_exprs, f"inline(arrays_zip({', '.join(text_exprs)}))")
        .selectExpr(*value_exprs)
        .toDF(*columns)
    )
