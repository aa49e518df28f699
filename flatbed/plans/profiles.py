"""Exact and approximate profiling of the raw feeds' fields, values and fill rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatbed import storage
from flatbed.functions import value_types as kinds
from flatbed.operators.blocks import FULL_TEXTS, TEXTS, count_fields, decode_blocks
from flatbed.operators.feed_rows import IS_EMPTY_TEXT
from flatbed.operators.grouping import SKETCH_PRECISION, aggregate
from flatbed.operators.routing import FILE_TABLE_KEYS, route
from flatbed.session import collect_metadata, create_local_dataframe
from flatbed.sources.archive import Archive

_COLUMN_KEYS = ["table_name", "column_name"]


def flatten_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten JSON records to one row per leaf value, so new fields need no schema change."""
    lines = Archive(spark, data_dir).lines()
    blocks = decode_blocks(
        lines, ["file_name"], detail=FULL_TEXTS, numbered=True, merge=False
    )
    leaves = blocks.selectExpr("file_name", "row_lines", "inline(chunks)").selectExpr(
        "file_name",
        "column_name",
        "inline(arrays_zip(row_lines, value_kinds, texts)) AS (line_no, kinds, text)",
    )
    return leaves.filter("text IS NOT NULL").selectExpr(
        "file_name",
        "line_no",
        "column_name",
        f"""CASE kinds WHEN {kinds.STRING} THEN 'string'
                       WHEN {kinds.BOOLEAN} THEN 'boolean'
                       WHEN {kinds.ARRAY} THEN 'array'
                       ELSE 'number' END AS json_type""",
        "text AS value_text",
    )


def infer_feed_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each JSON feed's nested schema, including array elements, with field frequencies."""
    file_stats = aggregate(
        count_fields(_read_json_lines(spark, data_dir), FILE_TABLE_KEYS),
        [*FILE_TABLE_KEYS, "field_path"],
        "bit_or(kinds) AS kinds",
        "sum(value_count) AS value_count",
    )
    return aggregate(
        file_stats,
        ["table_name", "field_path"],
        "bit_or(kinds) AS kinds",
        "sum(value_count) AS value_count",
        "count(*) AS file_count",
    ).selectExpr(
        "table_name",
        "field_path",
        f"""CASE WHEN {kinds.has_only_kinds_sql(kinds.OBJECT)} THEN 'struct'
                 WHEN {kinds.has_only_kinds_sql(kinds.ARRAY)} THEN 'array'
                 WHEN {kinds.has_only_kinds_sql(kinds.BOOLEAN)} THEN 'boolean'
                 WHEN {kinds.has_only_kinds_sql(kinds.INTEGER)} THEN 'bigint'
                 WHEN {kinds.has_only_kinds_sql(kinds.ANY_INTEGER)} THEN 'decimal'
                 WHEN {kinds.has_only_kinds_sql(kinds.ANY_NUMBER)} THEN 'double'
                 ELSE 'string' END AS field_type""",
        "value_count",
        "file_count",
    )


def infer_schema_from_sample(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.1,
    min_lines: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Infer each JSON feed's common fields by parsing a random ``fraction`` of its lines.

    Sampling hashes the file name and line number, so it is deterministic regardless of partitioning.
    """
    archive = Archive(spark, data_dir)
    lines = route(archive.table("feed_lines"), archive.json_routes)
    line_counts = collect_metadata(lines.groupBy("table_name").count(), "routes")
    line_counts_df = create_local_dataframe(
        spark, line_counts, "table_name string, table_lines bigint"
    )
    uniform_hash = (
        f"shiftrightunsigned(xxhash64(file_name, line_no, {seed}), 11) / {2.0**53}D"
    )
    sample = lines.join(F.broadcast(line_counts_df), "table_name").filter(
        f"{uniform_hash} < greatest({fraction}D, {min_lines} / table_lines)"
    )
    keys = ["table_name", "table_lines"]
    # Also count each block's records under a null column name to get the sample size in one pass.
    chunks = decode_blocks(sample, keys).selectExpr(
        "*", "inline(array_append(chunks, NULL))"
    )
    count_expr = (
        "sum(coalesce(value_count - (size(texts) - row_count), records)) AS count"
    )
    return (
        aggregate(chunks, [*keys, "column_name"], count_expr)
        .selectExpr(
            *_COLUMN_KEYS,
            "count / max(count) OVER (PARTITION BY table_name) AS approx_share",
            "table_lines",
        )
        .filter("column_name IS NOT NULL")
    )


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics per transformed column: type, completeness, cardinality, range."""
    profile = Archive(spark, data_dir).feed_rows(landed_only=True).profile()
    value_stats = aggregate(
        profile.values,
        [*_COLUMN_KEYS, "text"],
        "sum(value_count) AS occurrences",
        "bit_or(kinds) AS kinds",
        "max(digits) AS digits",
    )
    numeric_value = f"IF({kinds.some(kinds.ANY_NUMBER)}, DOUBLE(text), NULL)"
    column_stats = aggregate(
        value_stats,
        _COLUMN_KEYS,
        "bit_or(kinds) AS kinds",
        "max(digits) AS digits",
        "sum(occurrences) AS value_count",
        f"sum(IF({IS_EMPTY_TEXT}, occurrences, 0)) AS empty_values",
        "count(*) AS distinct_values",
        f"min({numeric_value}) AS min_number",
        f"max({numeric_value}) AS max_number",
    )
    row_counts = aggregate(
        profile.fields, ["table_name"], "sum(row_count) AS table_rows"
    )
    return column_stats.join(row_counts, "table_name").selectExpr(
        *_COLUMN_KEYS,
        f"{kinds.NARROWEST_TYPE} AS sql_type",
        "table_rows",
        "value_count",
        "empty_values",
        "distinct_values",
        "min_number",
        "max_number",
    )


def column_fill_rates_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate by landing day for every column ever seen in each table."""
    archive = Archive(spark, data_dir)
    filled_count = (
        f"array_size(filter(slice(texts, 1, row_count), text -> NOT {IS_EMPTY_TEXT}))"
    )
    fields = archive.feed_rows().fields(
        f"sum(coalesce({filled_count}, row_count)) AS filled"
    )
    daily_counts = aggregate(
        fields.filter("kept OR column_name IS NULL").join(archive.files(), "file_name"),
        ["table_name", "to_date(landed_at) AS day", "column_name"],
        "sum(filled) AS filled",
    )
    daily_counts = storage.stage(daily_counts, "daily")
    daily_totals = daily_counts.filter("column_name IS NULL").selectExpr(
        "table_name", "day", "filled AS total_rows"
    )
    columns = (
        daily_counts.filter("column_name IS NOT NULL").select(*_COLUMN_KEYS).distinct()
    )
    return (
        daily_totals.filter("total_rows > 0")
        .join(columns, "table_name")
        .join(daily_counts, ["table_name", "day", "column_name"], "left")
        .selectExpr(
            "table_name",
            "day",
            "column_name",
            "total_rows",
            "coalesce(filled, 0) AS filled_rows",
            "filled_rows / total_rows AS fill_rate",
        )
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw field's cardinality. Only fixed-size HyperLogLog sketches are shuffled."""
    # Hash the values first because the sketch ignores empty strings.
    hashes = _read_raw_values(spark, data_dir).selectExpr(
        *_COLUMN_KEYS, "xxhash64(text) AS hash"
    )
    return aggregate(
        hashes,
        _COLUMN_KEYS,
        "count(*) AS value_count",
        f"hll_sketch_estimate(hll_sketch_agg(hash, {SKETCH_PRECISION})) AS approx_distinct",
    )


def approx_frequent_values(
    spark: SparkSession, data_dir: str, min_support: float = 0.05
) -> DataFrame:
    """Find values with a relative frequency of at least ``min_support`` in each raw field.

    The frequent-items sketch is sized for an error below ``min_support / 10``, and the threshold
    is lowered by that much: no frequent value is missed, and none with a frequency below
    ``0.8 * min_support`` is reported.
    """
    tolerance = min_support / 10
    top_k = int(1 / (min_support - 2 * tolerance)) + 1
    max_items_tracked = int(4 / tolerance)
    sketches = aggregate(
        _read_raw_values(spark, data_dir, FULL_TEXTS),
        _COLUMN_KEYS,
        f"approx_top_k(text, {top_k}, {max_items_tracked}) AS top",
        "count(*) AS column_values",
    )
    return sketches.selectExpr(
        *_COLUMN_KEYS, "inline(top) AS (value_text, approx_count)", "column_values"
    ).filter(f"approx_count >= {min_support - tolerance}D * column_values")


def _read_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = Archive(spark, data_dir)
    return route(archive.lines(), archive.json_routes)


def _read_raw_values(
    spark: SparkSession, data_dir: str, detail: int = TEXTS
) -> DataFrame:
    """Return ``table_name``, ``column_name`` and ``text`` for every non-null JSON leaf value."""
    blocks = decode_blocks(
        _read_json_lines(spark, data_dir), ["table_name"], detail=detail
    )
    chunks = blocks.selectExpr("table_name", "inline(chunks)")
    return chunks.selectExpr(*_COLUMN_KEYS, "explode(texts) AS text").filter(
        "text IS NOT NULL"
    )
