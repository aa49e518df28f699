"""Streaming jobs over parsed events and the audit log. Each stores its state under one ``folder``.

Lateness is unbounded, so deduplication and ad matching must retain every event. They use a Parquet
table partitioned by day instead of a state store: the state needn't fit on the executors, a batch
reads only the relevant day partitions, and duplicates are collapsed before the shuffle.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatbed import storage
from flatbed.functions.times import time_bucket_sql, truncate_time_sql
from flatbed.operators.events import compute_arrival_lags, site_events
from flatbed.operators.grouping import aggregate
from flatbed.operators.transforms import EPOCH_TIME, Transform
from flatbed.sinks.incremental import BatchTable, DailyTable
from flatbed.sinks.journal import ERROR, IS_ERROR, IS_LOAD, LOAD
from flatbed.streaming.jobs import StreamJob, merging_job

LATE_AFTER_MS = 3_600_000
MAX_AD_DELAY_SECONDS = 600

_COPIES_PER_SPLIT = 10_000
_AD_HISTORY_SCHEMA = """request_id string, event_time timestamp_ntz, shown boolean, slot string,
    price bigint, copies bigint, batch_no bigint"""
_AD_MATCHES_SCHEMA = """request_id string, requested_at timestamp_ntz, shown_at timestamp_ntz,
    delay_seconds bigint, slot string, price bigint"""


def append_normalized(
    events_df: DataFrame, transform: Transform, folder: str
) -> StreamJob:
    """Flatten a stream of nested events with a feed transform and append it to a table."""
    normalized_df = events_df.transform(transform)
    table_path = f"{folder}/table"
    writer = normalized_df.writeStream.format("parquet").option("path", table_path)
    reader = events_df.sparkSession.read.schema(normalized_df.schema)
    return StreamJob.in_folder(folder, writer, lambda: reader.parquet(table_path))


def dedupe_email_events(email_events_df: DataFrame, folder: str) -> StreamJob:
    """Deduplicate email events, appending the first occurrence of each to a table.

    Each batch is anti-joined against the output table, so retries are idempotent.
    """
    columns = ["event_id", "user_id", "message_id", "event", "timestamp"]
    events_df = email_events_df.select(columns).transform(EPOCH_TIME)
    table = DailyTable(
        events_df.sparkSession, f"{folder}/table", events_df.schema, "timestamp"
    )

    def append_new_events(batch_df: DataFrame, _batch_id: int) -> None:
        existing_df = table.read_around(batch_df)
        join_condition = reduce(
            and_, [batch_df[name].eqNullSafe(existing_df[name]) for name in columns]
        )
        table.append(
            batch_df.dropDuplicates().join(existing_df, join_condition, "left_anti")
        )

    return StreamJob.in_folder(
        folder, events_df.writeStream.foreachBatch(append_new_events), table.read
    )


def count_hourly_events(analytics_events_df: DataFrame, folder: str) -> StreamJob:
    """Maintain total and late event counts per feed and event-time hour.

    There is no watermark: the state is one row per feed and hour, small enough to never expire.
    """
    group_keys = ["feed", "hour_start"]
    hour_sql = f"{truncate_time_sql('happened_at', 'HOUR')} AS hour_start"
    totals_df = aggregate(
        compute_arrival_lags(analytics_events_df).selectExpr("*", hour_sql),
        group_keys,
        "count(happened_at) AS events",
        f"count_if(lag_ms > {LATE_AFTER_MS}) AS late_events",
    ).filter("events > 0")

    def get_latest_counts(df: DataFrame) -> DataFrame:
        return aggregate(
            df, group_keys, "max(events) AS events", "max(late_events) AS late_events"
        )

    return merging_job(totals_df, get_latest_counts, folder, output_mode="update")


def track_file_status(audit_events_df: DataFrame, folder: str) -> StreamJob:
    """Track the latest load or error by ``logged_at``, and the error count, per file and table."""
    statuses_df = audit_events_df.filter(f"{IS_LOAD} OR {IS_ERROR}").selectExpr(
        "file_name",
        "table_name",
        "msg_type AS status",
        "logged_at AS status_at",
        f"IF({IS_LOAD}, row_count, NULL) AS row_count",
        f"BIGINT({IS_ERROR}) AS errors",
    )

    def merge_statuses(df: DataFrame) -> DataFrame:
        return aggregate(
            df,
            ["file_name", "table_name"],
            f"max(struct(status_at, status = '{LOAD}' AS loaded, row_count)) AS latest",
            "sum(errors) AS errors",
        ).selectExpr(
            "file_name",
            "table_name",
            f"IF(latest.loaded, '{LOAD}', '{ERROR}') AS status",
            "latest.status_at",
            "latest.row_count",
            "errors",
        )

    return merging_job(statuses_df, merge_statuses, folder)


def match_ad_impressions(analytics_events_df: DataFrame, folder: str) -> StreamJob:
    """Join each ad request to its impressions in the next ten minutes, appending a row per match.

    The two events may arrive in either order. The batch that receives the second writes the match.
    """
    spark = analytics_events_df.sparkSession
    events_df = (
        site_events(analytics_events_df)
        .filter(
            "feed IN ('ad_requests', 'ads') AND ad.request_id <> '' AND event_time IS NOT NULL"
        )
        .selectExpr(
            "ad.request_id",
            "event_time",
            "feed = 'ads' AS shown",
            "IF(shown, NULL, coalesce(ad.slot, '')) AS slot",
            "IF(shown, ad.price, NULL) AS price",
        )
    )
    history_table = DailyTable(
        spark, f"{folder}/history", _AD_HISTORY_SCHEMA, "event_time"
    )
    matches_table = BatchTable(spark, f"{folder}/table", _AD_MATCHES_SCHEMA)

    @storage.scratch_scope()
    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = aggregate(
            batch_df, batch_df.columns, "count(*) AS copies", f"{batch_id}L AS batch_no"
        )
        new_df = storage.stage(counts_df, "ad-events")
        # Deduplicate the history, since a retried batch may have been appended twice.
        history_df = history_table.read_around(new_df, MAX_AD_DELAY_SECONDS).filter(
            f"batch_no < {batch_id}"
        )
        history_df = history_df.distinct()
        matches_df = _join_requests_to_impressions(
            new_df, new_df.unionByName(history_df)
        ).union(_join_requests_to_impressions(history_df, new_df))
        matches_table.add(_replicate_rows(matches_df), batch_id)
        history_table.append(new_df)

    return StreamJob.in_folder(
        folder, events_df.writeStream.foreachBatch(match_batch), matches_table.read
    )


def _join_requests_to_impressions(
    request_source_df: DataFrame, impression_source_df: DataFrame
) -> DataFrame:
    """Join on request ID and time bucket, so a hot key only pairs events that are close in time."""
    bucket_sql = time_bucket_sql("event_time", MAX_AD_DELAY_SECONDS)
    requests_df = request_source_df.filter("NOT shown").selectExpr(
        "request_id",
        f"explode(array({bucket_sql}, {bucket_sql} + 1)) AS span",
        "event_time AS requested_at",
        "slot",
        "copies AS requests",
    )
    impressions_df = impression_source_df.filter("shown").selectExpr(
        "request_id",
        f"{bucket_sql} AS span",
        "event_time AS shown_at",
        "price",
        "copies AS impressions",
    )
    return (
        requests_df.join(impressions_df, ["request_id", "span"])
        .selectExpr(
            "request_id",
            "requested_at",
            "shown_at",
            "timestampdiff(SECOND, requested_at, shown_at) AS delay_seconds",
            "slot",
            "price",
            "requests * impressions AS copies",
        )
        .filter(f"delay_seconds BETWEEN 0 AND {MAX_AD_DELAY_SECONDS}")
    )


def _replicate_rows(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, splitting large counts across partitions to avoid skew."""
    splits_df = df.selectExpr(
        "*", f"explode(sequence(0L, copies - 1, {_COPIES_PER_SPLIT})) AS done"
    )
    partition_key = F.expr("xxhash64(spark_partition_id(), done)")
    partitioned_df = splits_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, partition_key
    )
    explode_sql = (
        f"explode(sequence(1, least(copies - done, {_COPIES_PER_SPLIT}))) AS copy"
    )
    return partitioned_df.selectExpr("* EXCEPT (copies, done)", explode_sql).drop(
        "copy"
    )
