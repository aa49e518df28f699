"""Schema drift reports: how feed schemas change and how they differ from the warehouse schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatbed import storage
from flatbed.functions.value_types import NARROWEST_TYPE
from flatbed.operators.blocks import FULL_TEXTS, NOTHING, SUMS, DetailLevel
from flatbed.operators.feed_rows import IS_EMPTY_TEXT
from flatbed.operators.grouping import aggregate, top_per_group
from flatbed.operators.routing import FILE_TABLE_KEYS
from flatbed.operators.skew import with_previous_row, with_row_number
from flatbed.operators.validation import (
    Catalog,
    is_new_column,
    type_conflict,
    with_catalog_types,
)
from flatbed.session import create_local_dataframe
from flatbed.sources.archive import Archive

_COLUMN_KEYS = ["table_name", "column_name"]


def detect_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each file's columns that are missing from its existing table, with inferred types."""
    archive = Archive(spark, data_dir)
    feed = archive.feed_rows(detail=_detail_for_new_columns(archive.catalog, SUMS))
    is_new = is_new_column(archive.catalog)
    columns = feed.columns(chunks=feed.chunks(is_new)).filter(is_new)
    return archive.landed(columns).select(
        *FILE_TABLE_KEYS, "column_name", "sql_type", "value_count"
    )


def profile_new_columns(
    spark: SparkSession, data_dir: str, top_n: int = 20
) -> DataFrame:
    """Return the most frequent values of each new column across the files that contain it."""
    archive = Archive(spark, data_dir)
    is_new = is_new_column(archive.catalog)
    feed = archive.feed_rows(
        landed_only=True, detail=_detail_for_new_columns(archive.catalog, FULL_TEXTS)
    )
    profile = feed.profile(is_new)
    present_values = profile.values.filter(is_new).selectExpr(
        *_COLUMN_KEYS, "text", "value_count AS rows"
    )
    missing_values = profile.fields.filter(f"kept AND {is_new}").selectExpr(
        *_COLUMN_KEYS, "fill AS text", "file_rows - rows_with_value AS rows"
    )
    value_counts = aggregate(
        present_values.union(missing_values.filter("rows > 0")),
        [*_COLUMN_KEYS, "text AS value_text"],
        "sum(rows) AS row_count",
    )
    order_by = "row_count DESC, value_text NULLS LAST"
    ranked = top_per_group(value_counts, _COLUMN_KEYS, order_by, top_n, "value_rank")
    return ranked.select(*_COLUMN_KEYS, "value_rank", "value_text", "row_count")


def schema_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's distinct column sets, numbered in order of first appearance."""
    archive = Archive(spark, data_dir)
    file_schemas = aggregate(
        _get_file_columns(archive),
        FILE_TABLE_KEYS,
        "sort_array(collect_list(column_name)) AS column_names",
    )
    versions = aggregate(
        file_schemas.join(archive.files(), "file_name"),
        ["table_name", "column_names"],
        "count(*) AS file_count",
        "min(struct(landed_at, file_name)) AS first",
        "max(landed_at) AS last_landed_at",
    )
    return with_row_number(versions, "table_name", ["first"], "version_no").selectExpr(
        "table_name",
        "INT(version_no) AS version_no",
        "column_names",
        "file_count",
        "first.landed_at AS first_landed_at",
        "last_landed_at",
    )


def schema_changes_between_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns added, removed or retyped between consecutive files of a feed."""
    archive = Archive(spark, data_dir)
    file_schemas = aggregate(
        _get_file_columns(archive),
        FILE_TABLE_KEYS,
        "map_from_entries(collect_list(struct(column_name, sql_type))) AS types",
    ).join(archive.files(), "file_name")
    return (
        with_previous_row(file_schemas, "table_name", ["landed_at", "file_name"])
        .filter("previous IS NOT NULL")
        .selectExpr(
            "*",
            "explode(array_union(map_keys(types), map_keys(previous.types))) AS column_name",
        )
        .selectExpr(
            "*",
            "previous.types[column_name] AS old_type",
            "types[column_name] AS new_type",
        )
        .filter("old_type IS DISTINCT FROM new_type")
        .selectExpr(
            "table_name",
            "file_name",
            "column_name",
            "previous.file_name AS previous_file",
            """CASE WHEN old_type IS NULL THEN 'added'
                    WHEN new_type IS NULL THEN 'removed'
                    ELSE 'retyped' END AS change""",
            "old_type",
            "new_type",
        )
    )


def find_stale_columns(
    spark: SparkSession, data_dir: str, hours: int = 168
) -> DataFrame:
    """Find warehouse columns that no file has populated within ``hours`` of the latest arrival."""
    archive = Archive(spark, data_dir)
    column_usage = aggregate(
        _get_file_columns(archive).join(archive.files(), "file_name"),
        _COLUMN_KEYS,
        "count(*) AS files",
        "max(landed_at) AS last_fed_at",
    )
    catalog_columns = create_local_dataframe(
        spark,
        [
            (route.table_name, name.lower(), sql_type)
            for route in archive.routes
            for name, sql_type in archive.catalog.get(route.table_name, {}).items()
        ],
        "table_name string, column_name string, sql_type string",
    )
    cutoff = (
        archive.files().selectExpr(f"max(landed_at) - INTERVAL {hours} HOURS").scalar()
    )
    return (
        catalog_columns.join(column_usage, _COLUMN_KEYS, "left")
        .filter(F.col("last_fed_at").isNull() | (F.col("last_fed_at") < cutoff))
        .selectExpr(
            *_COLUMN_KEYS, "sql_type", "coalesce(files, 0) AS file_count", "last_fed_at"
        )
    )


def suggest_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the minimal type widening that resolves each column's type conflicts.

    Loads never change a column's type, so these suggestions are for manual review.
    """
    archive = Archive(spark, data_dir)
    columns = with_catalog_types(_get_file_columns(archive), archive.catalog)
    return aggregate(
        archive.landed(columns.filter(type_conflict())),
        [*_COLUMN_KEYS, "catalog_type AS sql_type"],
        "bit_or(kinds | allowed_kinds) AS kinds",
        "max(greatest(digits, allowed_digits)) AS digits",
        "count(*) AS refused_files",
        "sum(file_rows) AS refused_rows",
    ).selectExpr(
        *_COLUMN_KEYS,
        "sql_type",
        f"{NARROWEST_TYPE} AS wider_type",
        "refused_files",
        "refused_rows",
    )


def suggest_column_renames(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.5
) -> DataFrame:
    """Find old and new columns that never share a file but have a high Jaccard value similarity.

    To avoid a self-join, each distinct value is reduced to the set of columns it occurs in, and
    those sets are counted. The number of sets depends on a table's column count, not its row count.
    """
    archive = Archive(spark, data_dir)
    profile = archive.feed_rows(landed_only=True).profile()
    is_new = is_new_column(archive.catalog)

    def count_column_sets(df: DataFrame, group_key: str) -> DataFrame:
        column_sets = aggregate(
            df,
            ["table_name", group_key],
            f"sort_array(collect_set(column_name) FILTER (WHERE NOT {is_new})) AS old",
            f"sort_array(collect_set(column_name) FILTER (WHERE {is_new})) AS new",
        )
        return column_sets.groupBy("table_name", "old", "new").count()

    def explode_column_pairs(column_sets: DataFrame) -> DataFrame:
        return column_sets.selectExpr("*", "explode(old) AS old_column").selectExpr(
            "table_name", "old_column", "explode(new) AS new_column", "count"
        )

    values = profile.values.filter(f"NOT {IS_EMPTY_TEXT}")
    set_counts = storage.stage(count_column_sets(values, "text"), "column-sets")
    set_members = set_counts.selectExpr("*", "explode(concat(old, new)) AS column_name")
    cardinalities = aggregate(set_members, _COLUMN_KEYS, "sum(count)")
    cooccurring_pairs = explode_column_pairs(
        count_column_sets(profile.fields.filter("kept"), "file_name")
    )
    pair_keys = ["table_name", "old_column", "new_column"]
    return (
        aggregate(
            explode_column_pairs(set_counts), pair_keys, "sum(count) AS shared_values"
        )
        .join(
            cardinalities.toDF("table_name", "old_column", "old_values"),
            ["table_name", "old_column"],
        )
        .join(
            cardinalities.toDF("table_name", "new_column", "new_values"),
            ["table_name", "new_column"],
        )
        .selectExpr(
            *pair_keys,
            "shared_values",
            "shared_values / (old_values + new_values - shared_values) AS similarity",
        )
        .filter(F.col("similarity") >= min_similarity)
        .join(cooccurring_pairs, pair_keys, "left_anti")
    )


def _get_file_columns(archive: Archive) -> DataFrame:
    return archive.feed_rows(detail=SUMS).columns()


def _detail_for_new_columns(catalog: Catalog, detail: int) -> DetailLevel:
    """Return a detail selector that decodes only columns missing from an existing table."""
    known_columns = {
        table: set(map(str.lower, columns)) for table, columns in catalog.items()
    }
    return lambda table, name: (
        detail
        if table in known_columns and name not in known_columns[table]
        else NOTHING
    )
