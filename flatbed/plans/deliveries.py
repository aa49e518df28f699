"""Feed delivery monitoring: outages, duplicate files, volume and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatbed import storage
from flatbed.functions.times import time_bucket_sql
from flatbed.operators.events import (
    compute_arrival_lags,
    parse_email_events,
    explode_reading_events,
    site_events,
)
from flatbed.operators.feed_rows import IS_BLANK
from flatbed.operators.grouping import aggregate
from flatbed.operators.routing import route
from flatbed.operators.skew import lookup_join, with_group_totals, with_row_number
from flatbed.sinks.journal import IS_LOAD
from flatbed.sources.archive import Archive

BASELINE_DAYS = 14
FORECAST_DAYS = 7


def find_feed_outages(spark: SparkSession, data_dir: str, hours: int = 6) -> DataFrame:
    """Find gaps longer than ``hours`` in each table's file arrivals, including ongoing ones.

    No such gap fits inside a time bucket of ``hours``, so only the first and last arrival per
    bucket are kept. Each table's window partition then has a few rows per day, not one per file.
    """
    archive = Archive(spark, data_dir)
    buckets = aggregate(
        route(archive.files(), archive.routes),
        ["table_name", f"{time_bucket_sql('landed_at', hours * 3600)} AS span"],
        "min(landed_at) AS first",
        "max(landed_at) AS gap_start",
    )
    last_landed_at = archive.files().selectExpr("max(landed_at)").scalar()
    return (
        buckets.selectExpr(
            "*", "lead(first) OVER (PARTITION BY table_name ORDER BY span) AS next"
        )
        .withColumn("gap_end", F.coalesce("next", last_landed_at))
        .filter(f"gap_end > gap_start + INTERVAL {hours} HOURS")
        .selectExpr(
            "table_name",
            "gap_start",
            "gap_end",
            "timestampdiff(SECOND, gap_start, gap_end) AS gap_seconds",
            "next IS NULL AS ongoing",
        )
    )


def find_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier file's nonblank lines, in order, under a new name.

    Files are never collected into a single task. An order-independent sum of line hashes, which
    combines map-side, first rules out nearly all files. The remaining candidates are compared by
    a 180-bit sum of SHA-256 digests of each line and its position.
    """
    archive = Archive(spark, data_dir)
    lines = archive.table("feed_lines").filter(f"NOT {IS_BLANK}")
    checksums = aggregate(
        lines,
        ["file_name"],
        "count(*) AS line_count",
        f"{_exact_sum('xxhash64(body)')} AS hashes",
    )
    candidates = with_group_totals(
        checksums, ["line_count", "hashes"], "file_name", {"alike": ("sum", "1")}
    ).filter("alike > 1")
    candidates = candidates.select("file_name").join(archive.files(), "file_name")
    candidates = storage.stage(candidates, "alike")

    candidate_lines = lookup_join(
        lines, candidates, ["file_name"], F.col("line_no")
    ).dropna(subset="landed_at")
    digests = candidate_lines.selectExpr("* EXCEPT (body)", "sha2(body, 256) AS digest")
    numbered_digests = with_row_number(digests, "file_name", ["line_no"], "place")
    digest_sums = [
        _exact_sum(f"conv(substr(placed, {start}, 15), 16, 10)")
        for start in (1, 16, 31)
    ]
    fingerprints = aggregate(
        numbered_digests.selectExpr("*", "sha2(concat(digest, place), 256) AS placed"),
        ["file_name", "landed_at"],
        "count(*) AS line_count",
        f"concat_ws(',', {', '.join(digest_sums)}) AS content",
    )
    earliest_file_agg = {"original": ("min", "struct(landed_at, file_name)")}
    return (
        with_group_totals(
            fingerprints, ["line_count", "content"], "file_name", earliest_file_agg
        )
        .filter("file_name <> original.file_name")
        .selectExpr("file_name", "original.file_name AS original_file", "line_count")
    )


def load_volume_anomalies(
    spark: SparkSession, data_dir: str, factor: int = 3
) -> DataFrame:
    """Flag days when a table's volume is ``factor`` times above or below its trailing median."""
    trailing_volumes = f"""sort_array(collect_list(rows_loaded) OVER (PARTITION BY table_name ORDER BY day
        ROWS BETWEEN {BASELINE_DAYS} PRECEDING AND 1 PRECEDING))"""
    median = (
        f"before[{(BASELINE_DAYS - 1) // 2}] / 2 + before[{BASELINE_DAYS // 2}] / 2"
    )
    return (
        compute_daily_volumes(Archive(spark, data_dir).table("audit_events"))
        .selectExpr("*", f"{trailing_volumes} AS before")
        .filter(f"size(before) = {BASELINE_DAYS}")
        .selectExpr(
            "table_name",
            "day",
            "rows_loaded",
            f"{median} AS baseline",
            f"""CASE WHEN rows_loaded > {factor}D * baseline THEN 'high'
                     WHEN {factor}D * rows_loaded < baseline THEN 'low'
                     ELSE 'normal' END AS flag""",
        )
    )


def forecast_load_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's daily row counts per table from a linear trend and a weekend effect.

    Uses least squares. With two regressors, the normal equations have a closed-form solution in
    terms of covariances.
    """
    is_weekend = "INT(weekday(day) >= 5)"
    observations = compute_daily_volumes(
        Archive(spark, data_dir).table("audit_events")
    ).selectExpr(
        "*",
        "datediff(day, last_day) AS t",
        f"{is_weekend} AS w",
        "DOUBLE(rows_loaded) AS y",
    )
    determinant = "(var_pop(t) * var_pop(w) - pow(covar_pop(t, w), 2))"

    def coefficient_sql(regressor: str, other_regressor: str) -> str:
        direct_term = f"covar_pop({regressor}, y) * var_pop({other_regressor})"
        cross_term = f"covar_pop({other_regressor}, y) * covar_pop(t, w)"
        return f"try_divide({direct_term} - {cross_term}, {determinant})"

    models = aggregate(
        observations,
        ["table_name", "last_day"],
        "count(*) AS days",
        "struct(avg(t) AS t, avg(w) AS w, avg(y) AS y) AS mean",
        f"{coefficient_sql('t', 'w')} AS daily_trend",
        f"{coefficient_sql('w', 't')} AS weekend_effect",
    )
    return (
        models.filter(f"days >= {BASELINE_DAYS}")
        .selectExpr("*", f"explode(sequence(1, {FORECAST_DAYS})) AS t")
        .selectExpr(
            "table_name",
            "date_add(last_day, t) AS day",
            f"""mean.y + daily_trend * (t - mean.t) + weekend_effect * ({is_weekend} - mean.w)
                AS forecast_rows""",
            "daily_trend",
            "weekend_effect",
        )
    )


def compute_daily_volumes(audit_events: DataFrame) -> DataFrame:
    """Compute each table's daily ``rows_loaded`` from its first load to the log's ``last_day``.

    Days without loads are filled with zero.
    """
    loads = audit_events.filter(IS_LOAD)
    daily_loads = aggregate(
        loads.distinct(),
        ["table_name", "to_date(logged_at) AS busy_day"],
        "coalesce(sum(row_count), 0) AS rows",
    )
    day_before_next = (
        "date_sub(lead(busy_day) OVER (PARTITION BY table_name ORDER BY busy_day), 1)"
    )
    return (
        daily_loads.withColumn(
            "last_day", loads.selectExpr("to_date(max(logged_at))").scalar()
        )
        .selectExpr("*", f"coalesce({day_before_next}, last_day) AS quiet_until")
        .selectExpr("*", "explode(sequence(busy_day, quiet_until)) AS day")
        .selectExpr(
            "table_name",
            "day",
            "IF(day = busy_day, rows, 0) AS rows_loaded",
            "last_day",
        )
    )


def event_time_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parsed, missing and unusable (present but parsed to null) event times per feed."""
    archive = Archive(spark, data_dir)
    web_events = site_events(archive.table("analytics_events"))
    envelopes = archive.fields("reader_envelopes", "user_id", "events.openedAt")
    envelopes = envelopes.withColumn("events", F.array_compact("events"))
    email_events = parse_email_events(archive.table("email_events"))
    events = (
        web_events.selectExpr("feed", "keen.timestamp IS NULL AS missing", "event_time")
        .union(
            explode_reading_events(envelopes).selectExpr(
                "'an'", "openedAt IS NULL", "event_time"
            )
        )
        .union(email_events.selectExpr("'sendgrid'", "timestamp IS NULL", "event_time"))
    )
    outcome = "IF(missing, 'missing', IF(event_time IS NULL, 'unusable', 'parsed'))"
    return aggregate(
        events,
        ["feed", f"{outcome} AS outcome"],
        "count(*) AS events",
        "min(event_time) AS first_time",
        "max(event_time) AS last_time",
    )


def approx_arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate event arrival lag percentiles per feed and day, with at most 0.1% rank error."""
    lags = compute_arrival_lags(Archive(spark, data_dir).table("analytics_events"))
    daily_stats = aggregate(
        lags,
        ["feed", "to_date(arrived_at) AS day"],
        "count(lag_ms) AS events",
        "percentile_approx(lag_ms, array(0.5, 0.95, 0.99), 1000) AS p",
        "max(lag_ms) AS max_ms",
    )
    return daily_stats.filter("events > 0").selectExpr(
        "feed",
        "day",
        "events",
        "p[0] AS p50_ms",
        "p[1] AS p95_ms",
        "p[2] AS p99_ms",
        "max_ms",
    )


def _exact_sum(expr: str) -> str:
    return f"sum(CAST({expr} AS DECIMAL(28, 0)))"
