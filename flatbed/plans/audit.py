"""Reports on loader metadata: the audit log, the failed-file queue and landed files.

The log has at-least-once semantics, so most reports deduplicate identical events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatbed.functions.sql_text import literal
from flatbed.functions.times import truncate_time_sql
from flatbed.operators.grouping import aggregate
from flatbed.operators.routing import FILE_TABLE_KEYS, route
from flatbed.session import create_local_dataframe
from flatbed.sinks.journal import ADDED_COLUMN, IS_ERROR, IS_LOAD
from flatbed.sources.archive import Archive

_WHITESPACE_PATTERN = literal("[ \t\r\n]+")


def pending_failed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return queued files not yet loaded into a target table, with error count and last error."""
    archive = Archive(spark, data_dir)
    queued_files = aggregate(
        archive.table("failed_queue"),
        ["file_name"],
        "count(DISTINCT message_id) AS messages",
        "min(sent_at) AS first_queued_at",
        "max(sent_at) AS last_queued_at",
    )
    load_history = aggregate(
        archive.table("audit_events").filter(f"{IS_LOAD} OR {IS_ERROR}").distinct(),
        FILE_TABLE_KEYS,
        f"bool_or({IS_LOAD}) AS loaded",
        f"count_if({IS_ERROR}) AS errors",
        f"max(struct(logged_at, error)) FILTER (WHERE {IS_ERROR}) AS latest",
    )
    return (
        route(queued_files, archive.routes)
        .join(load_history, FILE_TABLE_KEYS, "left")
        .filter("loaded IS NOT TRUE")
        .selectExpr(
            *FILE_TABLE_KEYS,
            "messages",
            "first_queued_at",
            "last_queued_at",
            "coalesce(errors, 0) AS errors",
            "latest.error AS last_error",
        )
    )


def reconcile_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landed file and route as loaded, queued, lost, untried or unrouted.

    A file is lost if it failed but isn't queued, so a replay would never pick it up.
    """
    archive = Archive(spark, data_dir)
    queued_files = aggregate(
        archive.table("failed_queue"), ["file_name"], "count(*) > 0 AS queued"
    )
    load_history = aggregate(
        archive.table("audit_events"),
        FILE_TABLE_KEYS,
        f"min(logged_at) FILTER (WHERE {IS_LOAD}) AS loaded_at",
        f"bool_or({IS_ERROR}) AS failed",
    )
    files = archive.files().join(queued_files, "file_name", "left")
    return (
        route(files, archive.routes, keep_unrouted=True)
        .join(load_history, FILE_TABLE_KEYS, "left")
        .selectExpr(
            *FILE_TABLE_KEYS,
            """CASE WHEN table_name IS NULL THEN 'unrouted'
                    WHEN loaded_at IS NOT NULL THEN 'loaded'
                    WHEN queued THEN 'queued'
                    WHEN failed THEN 'lost'
                    ELSE 'untried' END AS state""",
            "loaded_at",
            f"timestampdiff(MINUTE, {truncate_time_sql('landed_at', 'MINUTE')}, loaded_at) AS wait_minutes",
        )
    )


def find_double_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files appended to a table more than once and count the resulting duplicate rows."""
    events = Archive(spark, data_dir).table("audit_events")
    loads = events.filter(IS_LOAD).selectExpr(
        *FILE_TABLE_KEYS, "logged_at", "coalesce(row_count, 0) AS rows"
    )
    return aggregate(
        loads.distinct(),
        FILE_TABLE_KEYS,
        "count(*) AS loads",
        "min(logged_at) AS first_loaded_at",
        "max(logged_at) AS last_loaded_at",
        "sum(rows) - max(struct(logged_at, rows)).rows AS surplus_rows",
    ).filter("loads > 1")


def audit_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loads, errors and added columns by table and day, with table and grand totals."""
    events = Archive(spark, data_dir).table("audit_events").distinct()
    dated_events = events.selectExpr("*", "to_date(logged_at) AS day")
    # An all-null row guarantees a grand total for an empty log without affecting any metric.
    placeholder_row = create_local_dataframe(spark, [(None,)], "table_name string")
    agg_exprs = [
        "CASE grouping_id() WHEN 0 THEN 'table_day' WHEN 1 THEN 'table' ELSE 'all' END AS level",
        f"count_if({IS_LOAD}) AS loads",
        f"count_if({IS_ERROR}) AS errors",
        f"count_if(msg_type = '{ADDED_COLUMN}') AS added_columns",
        f"coalesce(sum(IF({IS_LOAD}, row_count, 0)), 0) AS rows_loaded",
        "count(DISTINCT file_name) AS files",
    ]
    return (
        dated_events.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("table_name", "day")
        .agg(*map(F.expr, agg_exprs))
        .filter("files > 0 OR level = 'all'")
        .selectExpr(
            "level",
            "* EXCEPT (level)",
            "try_divide(errors, loads + errors) AS error_rate",
        )
    )


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failure causes by grouping error messages with file names and numbers masked."""
    return aggregate(
        get_errors_with_signatures(Archive(spark, data_dir).table("audit_events")),
        ["signature"],
        "count(*) AS events",
        "count(DISTINCT file_name) AS file_count",
        "count(DISTINCT table_name) AS table_count",
        "min(logged_at) AS first_seen_at",
        "max(logged_at) AS last_seen_at",
    )


def get_errors_with_signatures(audit_events: DataFrame) -> DataFrame:
    """Return distinct error events with a normalized ``signature`` for grouping by cause."""
    masked_error = "regexp_replace(replace(error, file_name, '<file>'), '[0-9]+', '#')"
    signature = (
        f"lower(trim(regexp_replace({masked_error}, {_WHITESPACE_PATTERN}, ' ')))"
    )
    errors = audit_events.filter(IS_ERROR).distinct()
    return errors.selectExpr("*", f"coalesce({signature}, '') AS signature")


def failure_recovery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attempts and time to a successful load for each file's runs of consecutive failures.

    Events are pre-aggregated by minute, so a window partition has at most one row per minute of
    the log, regardless of how often the file was retried.
    """
    per_minute = aggregate(
        Archive(spark, data_dir)
        .table("audit_events")
        .filter(f"{IS_LOAD} OR {IS_ERROR}"),
        [*FILE_TABLE_KEYS, "logged_at"],
        f"bool_or({IS_ERROR}) AS failed",
        f"bool_or({IS_LOAD}) AS loaded",
    )
    next_load_time = """min(IF(loaded, logged_at, NULL)) OVER (
        PARTITION BY file_name, table_name ORDER BY logged_at DESC ROWS UNBOUNDED PRECEDING)"""
    incidents = aggregate(
        per_minute.selectExpr("*", f"{next_load_time} AS recovered_at").filter(
            "failed"
        ),
        [*FILE_TABLE_KEYS, "recovered_at"],
        "min(logged_at) AS failed_at",
        "count(*) AS attempts",
    )
    return incidents.selectExpr(
        *FILE_TABLE_KEYS,
        "failed_at",
        "attempts",
        "recovered_at",
        "timestampdiff(MINUTE, failed_at, recovered_at) AS minutes_to_recover",
    )
