"""Validate files against their routes' rules and their tables' column types and limits."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatbed.functions import value_types as kinds
from flatbed.functions.sql_text import case, is_one_of, literal
from flatbed.operators.feed_rows import FILE_WINDOW, FeedRows
from flatbed.operators.grouping import aggregate
from flatbed.operators.routing import FILE_TABLE_KEYS
from flatbed.operators.transforms import FeedRules
from flatbed.session import MAX_METADATA_ROWS, create_local_dataframe

#: Table name -> column name -> warehouse type. A table that isn't listed doesn't exist.
Catalog = Mapping[str, Mapping[str, str]]

#: Column that records each row's source file.
SOURCE_FILE = "_flatbed_file"
#: Column that identifies the connection that wrote a row to a SQL database.
WRITER_SLICE = "_flatbed_slice"
#: Reserved columns added by the loader. Feeds must not contain them.
INTERNAL_COLUMNS = (SOURCE_FILE, WRITER_SLICE)

TOO_MANY_COLUMNS = "too_many_columns"

#: SQL aggregates over chunks, required by :func:`with_defects`.
VALIDATION_AGGREGATES = (
    "bool_or(unreadable) AS unreadable",
    "sum(malformed) AS malformed",
    "sum(records) AS records",
    "max(size(paths)) > 1 OR min(xxhash64(paths)) < max(xxhash64(paths)) AS collides",
    """bool_or(contains(get(paths, 0), '", "')) AS is_nested""",
    "max(max_bytes) AS max_bytes",
)


class TableLimits(NamedTuple):
    """Schema limits of a target table, excluding internal columns."""

    columns: int = 10_000
    name_length: int = 2**31 - 1
    decimal_digits: int = kinds.MAX_DECIMAL_DIGITS
    takes_empty_name: bool = True


def type_conflict(kinds_expr: str = "kinds", digits_expr: str = "digits") -> str:
    """Build a SQL predicate matching values incompatible with the target column's type.

    Requires the columns added by :func:`with_catalog_types`.
    """
    return f"((({kinds_expr} & ~allowed_kinds) <> 0 OR {digits_expr} > allowed_digits) IS TRUE)"


def is_new_column(catalog: Catalog) -> str:
    """Build a SQL predicate that is true if ``table_name`` exists but lacks ``column_name``."""
    predicates_by_table = {
        literal(table): f"NOT {is_one_of('column_name', map(str.lower, columns))}"
        for table, columns in catalog.items()
    }
    return case("table_name", predicates_by_table, "false")


def with_catalog_types(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Add the ``catalog_type`` and limits of each ``column_name``; null if not in the catalog."""
    entries = [
        (
            table,
            name.lower(),
            dtype,
            kinds.accepted_kinds(dtype),
            kinds.max_integer_digits(dtype),
        )
        for table, columns in catalog.items()
        for name, dtype in columns.items()
    ]
    catalog_types = create_local_dataframe(
        df.sparkSession,
        entries,
        "table_name string, column_name string, catalog_type string,"
        " allowed_kinds int, allowed_digits int",
    )
    if len(entries) <= MAX_METADATA_ROWS:
        catalog_types = F.broadcast(catalog_types)
    return df.join(catalog_types, ["table_name", "column_name"], "left")


def inspect_files(
    feed: FeedRows, catalog: Catalog, limits: Mapping[str, TableLimits] | None = None
) -> DataFrame:
    """Return one row per file and table with the validation results and metadata for a load.

    * ``defects``: all rejection reasons, most basic first; empty if the file is valid;
    * ``row_count``: rows after the transform, and ``width``: the field count of a CSV file;
    * ``new_columns``: ``name``, ``kinds`` and ``digits`` of columns missing from the table;
    * ``discarded``: source columns that the transform drops or replaces;
    * ``fills``: the fill value for each text or array column with missing values.

    Files are also checked against their tables' ``limits``, if provided. The last three columns
    are empty for a file with too many columns. Files without a nonblank line are omitted.
    """
    fields = with_catalog_types(feed.fields(*VALIDATION_AGGREGATES), catalog)
    fields, reasons = with_defects(feed, fields, limits)
    defects_sql = ", ".join(
        f"IF(bool_or({reason}), '{reason}', NULL)" for reason in reasons
    )
    filter_prefix = f"FILTER (WHERE NOT {TOO_MANY_COLUMNS} AND"
    return aggregate(
        fields,
        FILE_TABLE_KEYS,
        f"array_compact(array({defects_sql})) AS defects",
        "sum(row_count) AS row_count",
        "max(IF(column_name IS NULL, width, NULL)) AS width",
        f"""collect_list(struct(column_name AS name, kinds, digits))
               {filter_prefix} kept AND catalog_type IS NULL) AS new_columns""",
        f"collect_list(column_name) {filter_prefix} NOT kept AND NOT is_derived) AS discarded",
        f"""map_from_entries(collect_list(struct(column_name, fill))
               {filter_prefix} kept AND fill IS NOT NULL AND value_count < file_rows)) AS fills""",
    )


def with_defects(
    feed: FeedRows, fields: DataFrame, limits: Mapping[str, TableLimits] | None
) -> tuple[DataFrame, list[str]]:
    """Add a flag per rejection reason, plus ``missing``: required columns absent from the file.

    ``fields`` must include :data:`VALIDATION_AGGREGATES` and catalog types. Returns the flagged
    DataFrame and the names of the flag columns.
    """

    def limit_sql(name: str) -> str:
        by_table = {
            literal(table): getattr(spec, name)
            for table, spec in (limits or {}).items()
        }
        return case("table_name", by_table, "NULL")

    def missing_columns_sql(rules: FeedRules) -> str:
        exprs = [
            f"IF(bool_or(column_name <=> {name} AND NOT is_derived) {FILE_WINDOW}, NULL, {name})"
            for name in map(literal, rules.required)
        ]
        return f"array_compact(array({', '.join(exprs)}))" if exprs else empty_array

    empty_array = "CAST(array() AS array<string>)"
    is_new = "kept AND catalog_type IS NULL"
    checks = {
        "unreadable_file": "column_name IS NULL AND unreadable",
        "malformed_line": "column_name IS NULL AND malformed > 0 AND NOT unreadable",
        "name_collision": f"collides OR {is_one_of('column_name', INTERNAL_COLUMNS)}",
        "missing_field": "column_name IS NULL AND records > 0 AND size(missing) > 0",
        "unsupported_type": f"kept AND {feed.by_rules(stays_nested)}",
        "too_wide": f"kept AND max_bytes > {kinds.MAX_TEXT_BYTES}",
        "type_conflict": f"kept AND {type_conflict()}",
        TOO_MANY_COLUMNS: f"file_columns > {limit_sql('columns')}",
        "unsupported_name": f"""{is_new} AND (octet_length(column_name) > {limit_sql("name_length")}
            OR column_name = '' AND NOT {limit_sql("takes_empty_name")})""",
        "unsupported_number": f"""{is_new} AND {kinds.has_only_kinds_sql(kinds.ANY_INTEGER)}
            AND digits > {limit_sql("decimal_digits")}""",
    }
    file_exprs = (
        f"{feed.by_rules(missing_columns_sql, empty_array)} missing",
        f"count_if(kept) {FILE_WINDOW} file_columns",
    )
    flagged = fields.selectExpr("*", *file_exprs).selectExpr(
        "*", *[f"({check}) IS TRUE AS {reason}" for reason, check in checks.items()]
    )
    return flagged, list(checks)


def stays_nested(rules: FeedRules) -> str:
    """Build a SQL predicate matching a file's fields with non-scalar values after the transform."""
    conditions = [] if rules.flattens else ["is_nested"]
    if rules.array_columns is not None:
        is_serialized = is_one_of("column_name", rules.array_columns)
        conditions.append(
            f"{kinds.some(kinds.ARRAY | kinds.OBJECT)} AND NOT {is_serialized}"
        )
    return f"({' OR '.join(conditions)})" if conditions else "false"
