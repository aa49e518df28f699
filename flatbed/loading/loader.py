"""Route, validate, append and log any number of landed files in one run."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame

from flatbed import storage
from flatbed.errors import format_error, is_data_error
from flatbed.functions.sql_text import case, is_one_of, literal
from flatbed.functions.value_types import TEXT_TYPE
from flatbed.loading.narrowing import bisect_failures
from flatbed.loading.recovery import InterruptedRuns, reconcile_row_counts
from flatbed.loading.staging import StagingArea
from flatbed.loading.table_load import (
    NewColumn,
    TableLoad,
    find_files_over_column_limit,
    plan_table_loads,
    table_rows,
)
from flatbed.operators.routing import (
    FILE_TABLE_KEYS,
    Route,
    targets_any_route,
    route,
    disambiguate_route_names,
)
from flatbed.operators.validation import (
    SOURCE_FILE,
    TOO_MANY_COLUMNS,
    Catalog,
    inspect_files,
)
from flatbed.session import create_local_dataframe, run_concurrently
from flatbed.sinks.base import Table, Warehouse
from flatbed.sinks.journal import ADDED_COLUMN, ERROR, LOAD, Journal, Run
from flatbed.sources.base import FileSource
from flatbed.sources.landing import LandingFolder

logger = logging.getLogger(__name__)

#: Pass this to :meth:`Loader.run` instead of a file name to replay failed files.
REPLAY_ERRORS = "REPLAY_ERRORS"


@dataclass(frozen=True)
class LoadReport:
    """The results of a load. Each table is keyed by the name of the first route that targets it."""

    #: Per file and route: ``file_name``, ``table_name``, ``status``, ``row_count`` and ``error``.
    #: The status is ``loaded``, ``failed``, ``missing``, ``skipped`` or ``unrouted``.
    outcomes: DataFrame
    #: Per table, the columns added by this run, including those of a newly created table.
    new_columns: Mapping[str, Sequence[NewColumn]]
    #: Per table, any warehouse error not caused by a file's data. It fails all the table's files.
    table_errors: Mapping[str, Exception]

    def checked(self) -> LoadReport:
        """Raise the first table-level error, or return this report if there is none."""
        for error in self.table_errors.values():
            raise error
        return self


@dataclass
class _WriteResults:
    """The results of the appends, by table."""

    new_columns: dict[str, list[NewColumn]] = field(default_factory=dict)
    table_errors: dict[str, Exception] = field(default_factory=dict)
    #: A (file, table, error message) tuple for each file whose rows were rejected by its table.
    refusals: list[tuple[str, str, str]] = field(default_factory=list)


class Loader:
    """Loads files into their routes' target tables. Each file loads atomically per route.

    The number of Spark jobs scales with the number of tables, not files. Only one loader at a time
    may write to a warehouse and its journal.
    """

    def __init__(
        self,
        routes: Sequence[Route],
        warehouse: Warehouse,
        journal: Journal,
        clock: Callable[[], datetime] = lambda: datetime.now(timezone.utc),
    ):
        self.routes = disambiguate_route_names(routes)
        self.journal = journal
        self._spark = journal.spark
        self._clock = clock

        routes_by_target: dict[str, list[Route]] = {}
        for feed_route in self.routes:
            routes_by_target.setdefault(feed_route.target, []).append(feed_route)
        #: Each table's routes, keyed by the name of its first route.
        self.routes_by_table = {
            group[0].name: group for group in routes_by_target.values()
        }
        #: Each route's target table, keyed by route name.
        self.tables: dict[str, Table] = {}
        target_by_route = {}
        for first, *others in routes_by_target.values():
            table = warehouse.table(
                first.table_name, first.database_name, first.schema_name
            )
            for feed_route in (first, *others):
                (
                    self.tables[feed_route.name],
                    target_by_route[literal(feed_route.name)],
                ) = table, literal(first.name)
        self._target = case("table_name", target_by_route, "STRING(NULL)")

    def run(
        self, folder: LandingFolder, argument: str, force: bool = False
    ) -> LoadReport:
        """Load a file or subfolder by name, path or URI.

        Pass ``REPLAY_ERRORS`` to replay failed files instead, from the folder or any other source.
        """
        if argument == REPLAY_ERRORS:
            return self.replay(folder)
        listing = folder.listing(name := folder.name_of(argument))
        if not name or not listing.is_empty():
            return self.load(listing, force=force)
        return self.load(
            listing,
            create_local_dataframe(self._spark, [(name,)], "file_name string"),
            force,
        )

    @storage.scratch_scope()
    def replay(self, source: LandingFolder | FileSource) -> LoadReport:
        """Drain the failure queue, retrying each file once. Files that fail again are requeued.

        Messages are acknowledged last, so none are lost if the run is interrupted.
        """
        messages = storage.stage(self.journal.queue(), "messages")
        file_names = messages.select("file_name").distinct()
        report = self.load(source.named(file_names), file_names)
        self.journal.acknowledge(messages)
        return report

    @storage.scratch_scope()
    def load(
        self, source: FileSource, only: DataFrame | None = None, force: bool = False
    ) -> LoadReport:
        """Load all files in ``source``, or those whose ``file_name`` is in ``only``.

        Unless ``force`` is set, a file is skipped for any route that has already loaded it, so
        rerunning an interrupted load resumes it.
        """
        routes = [replace(feed_route, root=source.root) for feed_route in self.routes]
        catalog = {name: table.columns() for name, table in self.tables.items()}
        limits = {name: table.limits() for name, table in self.tables.items()}
        skip_loaded = not force and self.journal.has_events()
        plan = self._plan(source, routes, only, skip_loaded)
        pending_files = None
        if skip_loaded or only is not None:
            plan = storage.stage(plan, "plan")
            pending_files = plan.filter("status IS NULL").select("file_name")

        staging = StagingArea(self._spark, routes, source, pending_files)
        validation_df = plan.join(
            inspect_files(staging.feed(), catalog, limits), FILE_TABLE_KEYS, "left"
        )
        validation_df = _look_up(
            validation_df,
            staging.transform_failures(),
            FILE_TABLE_KEYS,
            "error",
            "early_error",
        )
        run_ids = [] if force else self.journal.stopped_runs()
        if interrupted := run_ids and InterruptedRuns(self.journal, run_ids):
            validation_df = interrupted.with_unlogged_rows(
                validation_df, plan, self.tables, self._target
            )
        else:
            validation_df = validation_df.selectExpr(
                "*", "false AS has_rows", "false AS has_all_rows"
            )
        max_new_columns = {
            name: max(
                limits[name].columns - len(catalog[name].keys() - {SOURCE_FILE}), 0
            )
            for name in self.routes_by_table
        }
        run, load_plans = self._open_run(
            _resolve_file_statuses(validation_df, catalog), max_new_columns
        )

        def log_defect_details() -> None:
            name_bytes = sum(
                load_plan.failed_name_bytes for load_plan in load_plans.values()
            )
            defects = staging.faults(
                run.verdicts.filter("error IS NOT NULL"), name_bytes, catalog, limits
            )
            self.journal.keep_details(
                defects.selectExpr(f"{self._now()} AS logged_at", "*")
            )

        writes = _WriteResults()
        has_failures = any(load_plan.failed_files for load_plan in load_plans.values())
        jobs = [log_defect_details] * has_failures + [
            partial(self._write_table, name, load_plan, staging, run.verdicts, writes)
            for name, load_plan in load_plans.items()
            if load_plan.row_count
        ]
        run_concurrently(self._spark, lambda job: job(), jobs)
        outcomes = _build_outcomes(run.verdicts, writes)
        report = LoadReport(outcomes, writes.new_columns, writes.table_errors)

        events = _build_audit_events(report, catalog)
        if interrupted:
            recovered_events = interrupted.unlogged_columns(catalog, self._target)
            events = events.unionByName(recovered_events, allowMissingColumns=True)
        # Enqueue before logging: a failure that is logged but not queued would never be replayed.
        if has_failures or writes.table_errors or writes.refusals:
            failures = report.outcomes.filter("error IS NOT NULL")
            self.journal.enqueue(
                failures.selectExpr("file_name", f"{self._now()} AS sent_at")
            )
        self.journal.log(events.selectExpr("*", f"{self._now()} AS logged_at"))
        # Leave the run open after a table error: a write that raised may still have been committed.
        if not writes.table_errors:
            run.close()
        if interrupted:
            interrupted.close_reconciled(run.verdicts)
        return report

    def verify(self) -> DataFrame:
        """Scan all tables for files whose ``table_rows`` differ from their ``logged_rows``."""
        tables = {name: self.tables[name] for name in self.routes_by_table}
        row_counts = reconcile_row_counts(tables, self.journal, self._target)
        return row_counts.filter("logged_rows <> table_rows").withColumnRenamed(
            "target", "table_name"
        )

    def _plan(
        self,
        source: FileSource,
        routes: Sequence[Route],
        only: DataFrame | None,
        skip_loaded: bool,
    ) -> DataFrame:
        """Return one row per file and route. A null ``status`` marks a file that needs reading."""
        files = source.files().selectExpr("*", "true AS landed")
        loaded_pairs = (
            self.journal.loaded_pairs(files if only is None else only)
            if skip_loaded
            else None
        )
        if only is not None:
            files = only.select("file_name").distinct().join(files, "file_name", "left")
        pairs = route(files, routes, keep_unrouted=True)
        return _look_up(
            pairs, loaded_pairs, FILE_TABLE_KEYS, "true", "done"
        ).selectExpr(
            *FILE_TABLE_KEYS,
            f"{self._target} AS target",
            "landed_at",
            """CASE WHEN table_name IS NULL THEN 'unrouted'
                    WHEN done IS NOT NULL THEN 'skipped'
                    WHEN landed IS NULL THEN 'missing' END AS status""",
        )

    def _open_run(
        self, status_df: DataFrame, max_new_columns: Mapping[str, int]
    ) -> tuple[Run, dict[str, TableLoad]]:
        """Open a run and record file statuses, failing files that exceed a table's column limit."""
        run = self.journal.open_run(status_df)
        if (load_plans := plan_table_loads(run.verdicts, max_new_columns)) is not None:
            return run, load_plans
        run.close()
        over_limit_df = find_files_over_column_limit(run.verdicts, max_new_columns)
        flagged_df = _look_up(
            run.verdicts,
            over_limit_df,
            FILE_TABLE_KEYS,
            f"'{TOO_MANY_COLUMNS}'",
            "late_error",
        )
        return self._open_run(_apply_late_errors(flagged_df), max_new_columns)

    def _write_table(
        self,
        name: str,
        load_plan: TableLoad,
        staging: StagingArea,
        status_df: DataFrame,
        writes: _WriteResults,
    ) -> None:
        """Evolve a table's schema and append to it. On a data error, isolate the failing files."""
        table = self.tables[name]
        routes = self.routes_by_table[name]
        valid_files = status_df.filter(f"appends AND target = {literal(name)}")

        def build_route_rows(feed_route: Route, files: DataFrame) -> DataFrame:
            feed = staging.feed(feed_route)
            route_files = files.filter(targets_any_route([feed_route]))
            return table_rows(
                feed.blocks, feed.routes[0].rules, route_files, load_plan, columns
            )

        def try_insert(condition: str) -> Exception | None:
            route_dfs = [
                build_route_rows(feed_route, valid_files.filter(condition))
                for feed_route in routes
            ]
            try:
                return table.insert(reduce(DataFrame.union, route_dfs))
            except Exception as error:
                if not is_data_error(error):
                    raise
                return error

        new_columns = [
            replace(
                column,
                sql_type=staging.declared_type(routes, column.name) or column.sql_type,
            )
            for column in load_plan.new_columns
        ]
        try:
            new_column_types = {column.name: column.sql_type for column in new_columns}
            columns = table.evolve(new_column_types | {SOURCE_FILE: TEXT_TYPE})
            writes.new_columns[name] = new_columns
            for file_name, error in bisect_failures(valid_files, try_insert).items():
                writes.refusals.append(
                    (file_name, name, format_error("write_failed", error))
                )
        except Exception as error:
            logger.exception("writing to %s failed", name)
            writes.table_errors[name] = error

    def _now(self) -> str:
        return f"TIMESTAMP_NTZ '{self._clock().astimezone(timezone.utc):%Y-%m-%d %H:%M:%S}'"


def _look_up(
    df: DataFrame,
    lookup_df: DataFrame | None,
    join_keys: list[str],
    value_sql: str,
    alias: str,
) -> DataFrame:
    """Add ``value_sql`` from the single matching ``lookup_df`` row as ``alias``, or null if none."""
    if lookup_df is None:
        return df.selectExpr("*", f"NULL AS {alias}")
    return df.join(
        lookup_df.selectExpr(*join_keys, f"{value_sql} AS {alias}"), join_keys, "left"
    )


def _resolve_file_statuses(validation_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Derive each file's ``status``, ``error`` and ``appends`` flag from its validation results."""
    existing_tables = [table for table, columns in catalog.items() if columns]
    return validation_df.selectExpr(
        "*",
        """CASE WHEN status = 'missing' THEN 'missing_file'
                WHEN status IS NULL THEN coalesce(
                    early_error,
                    get(defects, 0),
                    IF(has_rows AND NOT has_all_rows, 'partly_loaded', NULL))
           END AS error""",
        "status IS NULL AND error IS NULL AS sound",
    ).selectExpr(
        *FILE_TABLE_KEYS,
        "target",
        "landed_at",
        "coalesce(status, IF(sound, 'loaded', 'failed')) AS status",
        "IF(sound, coalesce(row_count, 0), NULL) AS row_count",
        "error",
        "sound AND coalesce(row_count, 0) > 0 AND NOT has_rows AS appends",
        "has_rows",
        f"{is_one_of('table_name', existing_tables)} AS table_existed",
        "new_columns",
        "discarded",
        "fills",
    )


def _apply_late_errors(status_df: DataFrame) -> DataFrame:
    """Mark files as failed if they were due to be appended but have a ``late_error``."""
    is_failed = "appends AND late_error IS NOT NULL"
    overrides = {
        "status": "'failed'",
        "row_count": "NULL",
        "error": "late_error",
        "appends": "false",
    }
    return status_df.selectExpr(
        *[
            (
                f"IF({is_failed}, {overrides[name]}, {name}) AS {name}"
                if name in overrides
                else name
            )
            for name in status_df.columns
            if name != "late_error"
        ]
    )


def _build_outcomes(status_df: DataFrame, writes: _WriteResults) -> DataFrame:
    spark = status_df.sparkSession
    if writes.refusals:
        rejected_df = create_local_dataframe(
            spark, writes.refusals, "file_name string, target string, why string"
        )
        flagged_df = _look_up(
            status_df, rejected_df, ["file_name", "target"], "why", "late_error"
        )
        status_df = _apply_late_errors(flagged_df)
    error_messages = {
        literal(name): literal(format_error("write_failed", error))
        for name, error in writes.table_errors.items()
    }
    flagged_df = status_df.selectExpr(
        "*", f"{case('target', error_messages, 'NULL')} AS late_error"
    )
    return _apply_late_errors(flagged_df).select(
        *FILE_TABLE_KEYS, "status", "row_count", "error"
    )


def _build_audit_events(report: LoadReport, catalog: Catalog) -> DataFrame:
    """Build one event per loaded or failed file, and one per column added to an existing table."""
    file_events = report.outcomes.filter(
        "status = 'loaded' OR error IS NOT NULL"
    ).selectExpr(
        f"IF(error IS NULL, '{LOAD}', '{ERROR}') AS msg_type",
        *FILE_TABLE_KEYS,
        "row_count",
        "error",
    )
    column_events = create_local_dataframe(
        file_events.sparkSession,
        [
            (ADDED_COLUMN, column.first_file, column.route, column.name)
            for table, columns in report.new_columns.items()
            if catalog[table]
            for column in columns
        ],
        "msg_type string, file_name string, table_name string, column_name string",
    )
    return file_events.unionByName(column_events.coalesce(1), allowMissingColumns=True)
