"""Read feed files with a unified schema, to explore a feed before it has a transform."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flatbed import storage
from flatbed.operators.reshape import flatten_paths
from flatbed.operators.routing import is_routed
from flatbed.operators.validation import SOURCE_FILE
from flatbed.sources.archive import Archive
from flatbed.sources.files import read_csv, read_json
from flatbed.sources.landing import LandingFolder
from flatbed.sources.restore import restore_files


def scan_json(spark: SparkSession, data_dir: str, table: str = "sendgrid") -> DataFrame:
    """Read and flatten a table's JSON files with one inferred schema, leaving values unchanged."""
    folder = _restore_table_files(Archive(spark, data_dir), table)
    records = read_json(
        spark, folder.root, rename_variants=True, recursiveFileLookup="true"
    )
    return flatten_paths(_with_file_names(records, folder))


def scan_csv(
    spark: SparkSession, data_dir: str, table: str = "subscribers"
) -> DataFrame:
    """Read a table's CSV files as strings, with enough columns for the widest row."""
    folder = _restore_table_files(Archive(spark, data_dir), table)
    return _with_file_names(
        read_csv(spark, folder.root, recursiveFileLookup="true"), folder
    )


def _restore_table_files(archive: Archive, table: str) -> LandingFolder:
    route_filter = is_routed(
        route for route in archive.routes if route.table_name == table
    )
    root = storage.create_scratch_folder(archive.spark, "landing")
    return restore_files(
        archive.files().filter(route_filter),
        archive.table("feed_lines").filter(route_filter),
        root,
    )


def _with_file_names(df: DataFrame, folder: LandingFolder) -> DataFrame:
    file_name_expr = f"{folder.file_name_at(SOURCE_FILE)} AS {SOURCE_FILE}"
    return df.selectExpr(file_name_expr, f"* EXCEPT ({SOURCE_FILE})")
