"""Detect table changes that an interrupted run committed but did not log."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from flatbed.functions.sql_text import is_one_of, literal
from flatbed.operators.grouping import aggregate
from flatbed.operators.routing import FILE_TABLE_KEYS
from flatbed.operators.validation import SOURCE_FILE, Catalog, with_catalog_types
from flatbed.session import collect_metadata
from flatbed.sinks.base import Table
from flatbed.sinks.journal import ADDED_COLUMN, IS_LOAD, Journal


def reconcile_row_counts(
    tables: Mapping[str, Table], journal: Journal, target_sql: str
) -> DataFrame:
    """Return the ``logged_rows`` and ``table_rows`` counts per ``file_name`` and ``target``.

    ``target_sql`` is a SQL expression that maps a logged route to its table's key in ``tables``.
    """
    logged_df = (
        journal.events()
        .filter(IS_LOAD)
        .selectExpr(
            "file_name",
            f"{target_sql} AS target",
            "coalesce(row_count, 0) AS logged",
            "0L AS stored",
        )
    )
    table_dfs = [
        table.read().selectExpr(SOURCE_FILE, literal(name), "0L", "1L")
        for name, table in tables.items()
        if SOURCE_FILE in table.columns()
    ]
    return aggregate(
        reduce(
            DataFrame.union, table_dfs, logged_df.filter(is_one_of("target", tables))
        ),
        ["file_name", "target"],
        "sum(logged) AS logged_rows",
        "sum(stored) AS table_rows",
    )


class InterruptedRuns:
    """Runs that are still open in the journal, along with the file statuses they recorded."""

    def __init__(self, journal: Journal, run_ids: list[str]):
        self._journal, self._run_ids = journal, run_ids
        self._appends = journal.verdicts_of(run_ids).filter("appends")

    def with_unlogged_rows(
        self,
        validation_df: DataFrame,
        plan: DataFrame,
        tables: Mapping[str, Table],
        target_sql: str,
    ) -> DataFrame:
        """Flag files with any (``has_rows``) or all (``has_all_rows``) rows written but not logged.

        A table is scanned only if an interrupted run was to append a file that is now planned again.
        """
        in_doubt_df = plan.filter("NOT status <=> 'skipped'").join(
            self._appends, FILE_TABLE_KEYS, "left_semi"
        )
        table_names = collect_metadata(
            in_doubt_df.select("target").distinct(), "tables"
        )
        tables_to_scan = {name: tables[name] for (name,) in table_names}
        row_counts = reconcile_row_counts(tables_to_scan, self._journal, target_sql)
        unlogged_df = row_counts.selectExpr(
            "file_name", "target", "table_rows - logged_rows AS extra"
        )
        expected_rows_sql = "sum(IF(size(defects) = 0, row_count, 0)) OVER (PARTITION BY file_name, target)"
        return validation_df.join(
            unlogged_df, ["file_name", "target"], "left"
        ).selectExpr(
            "*",
            "(extra > 0) IS TRUE AS has_rows",
            f"extra = {expected_rows_sql} AS has_all_rows",
        )

    def unlogged_columns(self, catalog: Catalog, target_sql: str) -> DataFrame:
        """Build audit events for columns that the interrupted runs added but did not log."""
        column_keys = ["target", "column_name"]
        planned_columns = self._appends.filter("table_existed").selectExpr(
            *FILE_TABLE_KEYS,
            "target",
            "landed_at",
            "explode(new_columns.name) AS column_name",
        )
        first_seen_df = aggregate(
            planned_columns,
            column_keys,
            "min((landed_at, file_name, table_name)) AS first",
        )
        logged_df = self._journal.events().filter(f"msg_type = '{ADDED_COLUMN}'")
        return (
            with_catalog_types(first_seen_df.select(*column_keys, "first.*"), catalog)
            .filter("catalog_type IS NOT NULL")
            .join(
                logged_df.selectExpr(f"{target_sql} AS target", "column_name"),
                column_keys,
                "left_anti",
            )
            .selectExpr(
                f"'{ADDED_COLUMN}' AS msg_type", *FILE_TABLE_KEYS, "column_name"
            )
        )

    def close_reconciled(self, status_df: DataFrame) -> None:
        """Close each run whose files are all either logged or confirmed to have no rows written."""
        unwritten_df = status_df.filter("status <> 'skipped' AND NOT has_rows").select(
            *FILE_TABLE_KEYS
        )
        reconciled_df = unwritten_df.union(self._journal.loaded_pairs(self._appends))
        in_doubt_df = (
            self._appends.join(reconciled_df, FILE_TABLE_KEYS, "left_anti")
            .select("run_id")
            .distinct()
        )
        open_run_ids = {
            run_id for (run_id,) in collect_metadata(in_doubt_df, "stopped runs")
        }
        for run_id in set(self._run_ids) - open_run_ids:
            self._journal.close_stopped_run(run_id)
