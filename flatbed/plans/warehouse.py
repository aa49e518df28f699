"""Jobs that verify and repair previously loaded warehouse data.

These jobs read ``warehouse_rows``, which has one record per stored row: its ``table_name``, its
lineage (``file_name`` and ``row_no``), and its load timestamp (``loaded_at``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from flatbed.functions.sql_text import literal
from flatbed.operators.grouping import aggregate
from flatbed.session import collect_metadata, run_concurrently
from flatbed.sinks.catalog import CatalogTable, CatalogWarehouse
from flatbed.sinks.journal import IS_LOAD
from flatbed.sources.archive import Archive

_HAS_LINEAGE = "file_name IS NOT NULL AND row_no IS NOT NULL"


def verify_loaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table and file pairs whose stored row count differs from the audit log."""
    archive = Archive(spark, data_dir)
    group_keys = ["table_name", "file_name"]
    loads_df = archive.table("audit_events").filter(IS_LOAD)
    loads_df = loads_df.selectExpr(
        *group_keys, "logged_at", "coalesce(row_count, 0) AS logged"
    ).distinct()
    combined_df = loads_df.selectExpr(*group_keys, "true AS is_load", "logged").union(
        archive.table("warehouse_rows").selectExpr(*group_keys, "false", "0L")
    )
    counts_df = aggregate(
        combined_df,
        group_keys,
        "count_if(is_load) AS loads",
        "sum(logged) AS logged_rows",
        "count_if(NOT is_load) AS stored_rows",
    )
    return counts_df.filter("stored_rows <> logged_rows").selectExpr(
        *group_keys,
        """CASE WHEN file_name IS NULL THEN 'untraced'
                WHEN loads = 0 THEN 'unlogged'
                WHEN stored_rows = 0 THEN 'missing'
                WHEN stored_rows < logged_rows THEN 'short'
                ELSE 'surplus' END AS state""",
        "loads",
        "logged_rows",
        "stored_rows",
    )


def repair_warehouse_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a scratch copy of each table and count the rows kept and removed per load."""
    rows_df = Archive(spark, data_dir).table("warehouse_rows")
    table_names = [
        name
        for (name,) in collect_metadata(
            rows_df.select("table_name").distinct(), "tables"
        )
    ]
    warehouse = CatalogWarehouse.scratch(spark)
    load_keys = ["table_name", "file_name", "loaded_at"]

    def repair_table(name: str) -> DataFrame:
        # Spark's catalog is case-insensitive and rejects most punctuation in table names.
        is_safe_name = name.isascii() and name.isidentifier() and name.islower()
        table = warehouse.table(name if is_safe_name else f"0x{name.encode().hex()}")
        table.append(rows_df.filter(f"table_name = {literal(name)}").drop("table_name"))
        deduplicate_reloaded_rows(table)
        return table.read().selectExpr(literal(name), "file_name", "loaded_at", "true")

    before_df = rows_df.selectExpr(*load_keys, "false AS after")
    return aggregate(
        reduce(
            DataFrame.union,
            run_concurrently(spark, repair_table, table_names),
            before_df,
        ),
        load_keys,
        "count_if(after) AS kept_rows",
        "count_if(NOT after) - count_if(after) AS removed_rows",
    )


def deduplicate_reloaded_rows(table: CatalogTable) -> None:
    """Deduplicate on ``file_name`` and ``row_no``, keeping the most recently loaded row.

    Rows with a null in either key are all kept and skip the shuffle. An interrupted run leaves the
    table unchanged.
    """
    df = table.read()
    latest_sql = "max_by(struct(*), loaded_at) AS last"
    deduped_df = aggregate(
        df.filter(_HAS_LINEAGE), ["file_name", "row_no"], latest_sql
    ).select("last.*")
    table.rewrite(deduped_df.union(df.filter(f"NOT ({_HAS_LINEAGE})")).write.parquet)
