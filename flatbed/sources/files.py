"""Read plain JSON and CSV files into DataFrames, tagging each row with its source file."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from flatbed.errors import NameCollisionError
from flatbed.functions.csv_lines import split_csv_sql
from flatbed.functions.sql_text import make_unique_name
from flatbed.operators.blocks import is_valid_json_object
from flatbed.operators.feed_rows import IS_BLANK
from flatbed.operators.nested_schema import infer_fields, build_schema
from flatbed.operators.validation import SOURCE_FILE
from flatbed.session import collect_metadata

CORRUPT_RECORD = "_corrupt_record"

_SOURCE_FILE_SQL = f"_metadata.file_path AS {SOURCE_FILE}"
_LISTING_OPTIONS = {
    "recursiveFileLookup",
    "pathGlobFilter",
    "modifiedAfter",
    "modifiedBefore",
}


def read_json(
    spark: SparkSession,
    paths: str | list[str],
    rename_variants: bool = False,
    **options: str,
) -> DataFrame:
    """Read one row per nonblank line, using a lossless nested schema inferred from all records.

    A line that isn't exactly one JSON object is stored in ``_corrupt_record``, with null fields.
    Keys that differ only in case raise :class:`NameCollisionError`. With ``rename_variants``, the
    most frequent keeps its name and the others are suffixed with ``~2``, ``~3`` and so on.
    ``options`` are passed to Spark's text reader.
    """
    text_df = spark.read.options(**options).text(paths)
    lines_df = text_df.selectExpr("value AS body", _SOURCE_FILE_SQL).filter(
        f"NOT {IS_BLANK}"
    )
    fields = collect_metadata(
        infer_fields(lines_df.withColumn("all", F.lit(0)), ["all"]), "fields"
    )
    fields.sort(
        key=lambda row: (row.field_path.lower(), -row.value_count, row.field_path)
    )
    schema = build_schema((row.field_path, row.field_type) for row in fields)
    output_schema = _disambiguate_field_names(
        schema, rename_variants, [CORRUPT_RECORD, SOURCE_FILE]
    )

    # Spark also fails to parse some valid records, such as those nested over 1,000 levels deep.
    corrupt_column = make_unique_name(CORRUPT_RECORD, schema.names)
    parsed_record = F.from_json(
        "body",
        schema.add(corrupt_column, "string"),
        {"columnNameOfCorruptRecord": corrupt_column},
    ).cast(output_schema.add(CORRUPT_RECORD, "string"))
    corrupt_record = F.struct(*[F.lit(None)] * (len(output_schema) - 1), "body").cast(
        output_schema
    )
    record = F.when(is_valid_json_object(F.col("body")), parsed_record).otherwise(
        corrupt_record
    )
    return lines_df.withColumn("body", record).select("body.*", SOURCE_FILE)


def read_csv(spark: SparkSession, paths: str | list[str], **options: str) -> DataFrame:
    """Read CSV files, by default as string columns ``_c0``, ``_c1``, ... with headers as data.

    The default schema is as wide as the line with the most fields. Spark would otherwise infer the
    column count from the first line of an arbitrary file and truncate wider rows.
    """
    reader = spark.read.options(**options)
    if set(options) <= _LISTING_OPTIONS:
        lines_df = spark.read.options(**options).text(paths)
        (num_columns,) = lines_df.selectExpr(
            f"max(size({split_csv_sql('value')}))"
        ).first()
        reader = reader.schema(
            ", ".join(f"_c{i} string" for i in range(num_columns or 1))
        )
    return reader.csv(paths).selectExpr("*", _SOURCE_FILE_SQL)


def _disambiguate_field_names(
    data_type: DataType, rename_variants: bool, reserved_names: Iterable[str] = ()
) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(
            _disambiguate_field_names(data_type.elementType, rename_variants)
        )
    if not isinstance(data_type, StructType):
        return data_type
    output_schema = StructType()
    used_names = {name: name for name in reserved_names}
    for field in data_type:
        name, suffix = field.name, 1
        while name.lower() in used_names:
            if not rename_variants:
                raise NameCollisionError(
                    f"{used_names[name.lower()]!r} and {name!r} share a name"
                )
            name = f"{field.name}~{(suffix := suffix + 1)}"
        used_names[name.lower()] = name
        output_schema.add(
            name, _disambiguate_field_names(field.dataType, rename_variants)
        )
    return output_schema
