"""Data quality checks that run on landed files without loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatbed import storage
from flatbed.functions import value_types as kinds
from flatbed.functions.sql_text import is_one_of, literal
from flatbed.operators.blocks import (
    FULL_ARRAYS,
    FULL_TEXTS,
    NOTHING,
    SUMS,
    is_valid_json_object,
)
from flatbed.operators.faults import explain_defects
from flatbed.operators.feed_rows import IS_BLANK
from flatbed.operators.grouping import aggregate, top_per_group
from flatbed.operators.routing import FILE_TABLE_KEYS, is_routed, route
from flatbed.operators.validation import (
    TableLimits,
    inspect_files,
    type_conflict,
    with_catalog_types,
)
from flatbed.sources.archive import Archive

_PLAIN_IDENTIFIER = literal(r"\A[a-z_][a-z0-9_]*\z")


def route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per landed file and matching route, with nulls for unrouted files."""
    archive = Archive(spark, data_dir)
    route_exprs = []
    for name in ("database_name", "schema_name", "file_format"):
        entries = [
            f"{literal(spec.table_name)}, {literal(getattr(spec, name))}"
            for spec in archive.routes
        ]
        lookup = f"CAST(map({', '.join(entries)}) AS map<string, string>)"
        route_exprs.append(f"{lookup}[table_name] AS {name}")
    return route(archive.files(), archive.routes, keep_unrouted=True).selectExpr(
        *FILE_TABLE_KEYS, *route_exprs
    )


def validate_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejection reason for each landed file and target table."""
    archive = Archive(spark, data_dir)
    results = inspect_files(archive.feed_rows(detail=SUMS), archive.catalog)
    return archive.landed(
        results.selectExpr(*FILE_TABLE_KEYS, "explode(defects) AS reason")
    )


def explain_failed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the reason, column and line of each defect that would prevent a file from loading."""
    archive = Archive(spark, data_dir)
    return archive.landed(
        explain_defects(archive.feed_rows(numbered=True), archive.catalog)
    )


def audit_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the loads a run would log: post-transform row counts per valid file and table."""
    files = _inspect_landed_files(Archive(spark, data_dir))
    return files.filter("error IS NULL").selectExpr(
        *FILE_TABLE_KEYS, "coalesce(row_count, 0) AS row_count"
    )


def audit_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the errors a run would log: each invalid file's first defect and its row count."""
    files = _inspect_landed_files(Archive(spark, data_dir))
    return files.filter("error IS NOT NULL").selectExpr(
        *FILE_TABLE_KEYS, "error", "row_count AS rows_held_up"
    )


def audit_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the columns a run would add to existing tables and the file that introduces each."""
    archive = Archive(spark, data_dir)
    loads_into_existing_table = (
        f"error IS NULL AND {is_one_of('table_name', archive.catalog)}"
    )
    return aggregate(
        _inspect_landed_files(archive)
        .filter(loads_into_existing_table)
        .selectExpr("*", "inline(new_columns)"),
        ["table_name", "name AS column_name"],
        "bit_or(kinds) AS kinds",
        "max(digits) AS digits",
        "min(struct(landed_at, file_name)).file_name AS file_name",
    ).selectExpr(
        "table_name", "column_name", f"{kinds.NARROWEST_TYPE} AS sql_type", "file_name"
    )


def quarantine_malformed_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Separate valid and malformed lines in JSON feeds so the valid ones can be loaded.

    Writes the ``verdict=record`` and ``verdict=malformed`` partitions in one pass to
    ``output_dir``, which must not exist yet. Returns the malformed lines, each with its file's
    valid record count.
    """
    archive = Archive(spark, data_dir)
    output_dir = (
        output_dir or f"{storage.create_scratch_folder(spark, 'quarantine')}/lines"
    )
    lines = archive.lines().filter(
        f"{is_routed(archive.json_routes)} AND NOT {IS_BLANK}"
    )
    line_status = F.when(is_valid_json_object(F.col("body")), "record").otherwise(
        "malformed"
    )
    classified_lines = lines.withColumn("verdict", line_status)
    classified_lines.write.partitionBy("verdict").parquet(output_dir)

    stored_lines = spark.read.schema(classified_lines.schema).parquet(
        storage.escape_glob(output_dir)
    )
    record_counts = (
        stored_lines.filter("verdict = 'record'").groupBy("file_name").count()
    )
    # Stage the counts: AQE can't split a skewed file's partition if a join side is an aggregate.
    record_counts = storage.stage(record_counts, "record-counts")
    return (
        stored_lines.filter("verdict = 'malformed'")
        .join(record_counts, "file_name", "left")
        .selectExpr(
            "file_name", "line_no", "body", "coalesce(count, 0) AS file_records"
        )
    )


def detect_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that multiple fields in one file map to, with the colliding field paths."""
    archive = Archive(spark, data_dir)
    chunks = archive.feed_rows(archive.json_routes, detail=SUMS).chunks()
    paths = chunks.selectExpr(*FILE_TABLE_KEYS, "column_name", "explode(paths) AS path")
    collisions = aggregate(
        paths, [*FILE_TABLE_KEYS, "column_name"], "collect_set(path) AS paths"
    )
    dotted_paths = (
        "transform(paths, path -> array_join(from_json(path, 'array<string>'), '.'))"
    )
    return archive.landed(collisions.filter("size(paths) > 1")).selectExpr(
        *FILE_TABLE_KEYS, "column_name", f"sort_array({dotted_paths}) AS key_paths"
    )


def detect_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values incompatible with the existing type per file and column, with an example."""
    archive = Archive(spark, data_dir)
    # Only decode values that the column type could reject, since only those can be reported.
    detail_by_type = {kinds.TEXT_TYPE: NOTHING, "DOUBLE PRECISION": FULL_ARRAYS}
    detail_by_column = {
        (table, name.lower()): detail_by_type.get(sql_type, FULL_TEXTS)
        for table, columns in archive.catalog.items()
        for name, sql_type in columns.items()
    }
    feed = archive.feed_rows(
        detail=lambda *column_key: detail_by_column.get(column_key, NOTHING)
    )
    chunks = feed.narrowed(
        with_catalog_types(feed.chunks(), archive.catalog), type_conflict()
    )
    is_incompatible = type_conflict(
        "value_kinds[place]", kinds.integer_digits_sql("text")
    )
    columns = feed.columns(
        "max(catalog_type) AS catalog_type",
        "sum(array_size(bad)) AS bad_values",
        "min(array_min(bad)) AS example",
        chunks=chunks.selectExpr(
            "* EXCEPT (texts, value_kinds)",
            f"filter(texts, (text, place) -> text IS NOT NULL AND {is_incompatible}) AS bad",
        ),
    )
    return archive.landed(columns.filter("bad_values > 0")).selectExpr(
        *FILE_TABLE_KEYS,
        "column_name",
        "catalog_type AS sql_type",
        "bad_values",
        "example",
    )


def enforce_string_width(
    spark: SparkSession, data_dir: str, max_bytes: int = kinds.MAX_TEXT_BYTES
) -> DataFrame:
    """Report each text column's maximum UTF-8 byte length and the files that exceed the limit."""
    archive = Archive(spark, data_dir)
    text_mask = kinds.STRING | kinds.ARRAY
    byte_lengths = f"""transform(texts, (text, place) ->
        IF((value_kinds[place] & {text_mask}) <> 0, octet_length(text), NULL))"""
    # Chunk statistics usually provide both metrics without scanning individual values.
    columns = archive.feed_rows(detail=FULL_ARRAYS).columns(
        f"""max(CASE WHEN {kinds.has_only_kinds_sql(text_mask)} THEN max_bytes
                     WHEN {kinds.some(text_mask)} THEN array_max({byte_lengths}) END) AS bytes""",
        f"""sum(IF(max_bytes > {max_bytes}, size(filter({byte_lengths}, size -> size > {max_bytes})), 0))
            AS wide""",
    )
    return aggregate(
        archive.landed(columns.filter("bytes IS NOT NULL")),
        ["table_name", "column_name"],
        "BIGINT(max(bytes)) AS max_bytes",
        "sum(wide) AS wide_values",
        "count_if(wide > 0) AS wide_files",
        "min(file_name) FILTER (WHERE wide > 0) AS first_wide_file",
    )


def sample_illegal_columns(
    spark: SparkSession, data_dir: str, sample_size: int = 20
) -> DataFrame:
    """Return the first few sorted values of each column whose name isn't a plain SQL identifier."""
    archive = Archive(spark, data_dir)
    # Columns kept or dropped per file all have plain names, so no file-level aggregation is needed.
    feed = archive.feed_rows(
        archive.json_routes,
        detail=lambda _, name: (
            NOTHING if name.isascii() and name.isidentifier() else FULL_TEXTS
        ),
    )
    illegal_chunks = archive.landed(
        feed.chunks().filter(f"column_name NOT RLIKE {_PLAIN_IDENTIFIER}")
    )
    values = illegal_chunks.selectExpr(
        "*", "explode(array_compact(texts)) AS value_text"
    )
    samples = top_per_group(
        values, ["table_name", "column_name"], "value_text", sample_size, "sample_no"
    )
    return samples.select("table_name", "column_name", "sample_no", "value_text")


def _inspect_landed_files(archive: Archive) -> DataFrame:
    """Return validation results and the first ``error`` for each landed file and route.

    Empty files are included.
    """
    limits = {spec.name: TableLimits() for spec in archive.routes}
    results = inspect_files(archive.feed_rows(detail=SUMS), archive.catalog, limits)
    files = route(archive.files(), archive.routes).join(
        results, FILE_TABLE_KEYS, "left"
    )
    return files.selectExpr("*", "get(defects, 0) AS error")
