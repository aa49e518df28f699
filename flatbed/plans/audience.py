"""Cross-feed user analytics: sessionization, identity stitching, active users and A/B tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flatbed import storage
from flatbed.functions.sql_text import identifier, literal
from flatbed.functions.times import time_bucket_sql
from flatbed.operators.components import connected_components
from flatbed.operators.events import (
    parse_email_events,
    explode_reading_events,
    site_events,
)
from flatbed.operators.grouping import SKETCH_PRECISION, aggregate
from flatbed.operators.skew import with_group_totals
from flatbed.sources.archive import Archive


def ab_test_conversion(
    spark: SparkSession, data_dir: str, tests: Sequence[str] = ("headline", "paywall")
) -> DataFrame:
    """Compute purchase conversion per A/B test and variant, attributing users by first exposure."""
    events = site_events(Archive(spark, data_dir).table("analytics_events"))
    variant_exprs = [
        f"{literal(name)}, nullif(shown.{identifier(name)}, '')" for name in tests
    ]
    events = events.filter("user_id IS NOT NULL").withColumnRenamed(
        "active_ab_tests", "shown"
    )
    exposures = events.selectExpr(
        "user_id",
        "event_time",
        "action.type = 'purchase' AS purchased",
        f"stack({len(tests)}, {', '.join(variant_exprs)}) AS (test_name, variant)",
    )
    per_variant = aggregate(
        exposures.filter("variant IS NOT NULL OR purchased"),
        ["user_id", "test_name", "variant"],
        "min(event_time) AS first_seen_at",
        "max(event_time) FILTER (WHERE purchased) AS last_purchase_at",
    ).filter("first_seen_at IS NOT NULL")
    per_user = aggregate(
        per_variant,
        ["user_id", "test_name"],
        "min(struct(first_seen_at, variant)) FILTER (WHERE variant IS NOT NULL) AS first",
        "count(variant) > 1 AS mixed",
        "max(last_purchase_at) AS last_purchase_at",
    )
    return aggregate(
        per_user.filter("first IS NOT NULL"),
        ["test_name", "first.variant AS variant"],
        "count(*) AS users",
        "count_if(last_purchase_at >= first.first_seen_at) AS converted",
        "count_if(mixed) AS mixed_users",
    ).selectExpr("*", "converted / users AS conversion_rate")


def user_sessions(
    spark: SparkSession, data_dir: str, gap_seconds: int = 1800
) -> DataFrame:
    """Sessionize each user's site and reading events, splitting on gaps over ``gap_seconds``.

    Events in a time bucket of that length always share a session, so they are pre-aggregated
    map-side. Each user's window partition then has one row per bucket, regardless of event count.
    """
    archive = Archive(spark, data_dir)
    web_events = site_events(archive.table("analytics_events"))
    reading_events = explode_reading_events(archive.table("reader_envelopes"))
    events = web_events.selectExpr("user_id", "event_time", "true AS on_site").union(
        reading_events.selectExpr("user_id", "event_time", "false")
    )
    buckets = aggregate(
        events.filter("user_id IS NOT NULL"),
        ["user_id", f"{time_bucket_sql('event_time', gap_seconds)} AS span"],
        "min(event_time) AS first",
        "max(event_time) AS last",
        "count_if(on_site) AS on_site",
        "count_if(NOT on_site) AS in_app",
    ).filter("first IS NOT NULL")
    user_window = "OVER (PARTITION BY user_id ORDER BY span)"
    sessionized = buckets.selectExpr(
        "*",
        f"timestampdiff(SECOND, lag(last) {user_window}, first) > {gap_seconds} AS after_gap",
    ).selectExpr("*", f"count_if(after_gap) {user_window} AS session_no")
    return aggregate(
        sessionized,
        ["user_id", "session_no"],
        "min(first) AS session_start",
        "max(last) AS session_end",
        "sum(on_site) AS site_events",
        "sum(in_app) AS reader_events",
    ).drop("session_no")


def stitch_user_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users connected by shared devices, directly or transitively.

    Each user is linked to the device's minimum user ID rather than to every other user, so a
    public terminal adds only one edge per user.
    """
    archive = Archive(spark, data_dir)
    site_devices = archive.table("analytics_events").selectExpr(
        "user_id", "visitor.device_id AS device"
    )
    app_devices = archive.table("reader_envelopes").select("user_id", "device.deviceId")
    user_devices = (
        site_devices.union(app_devices)
        .filter("user_id IS NOT NULL")
        .fillna({"device": ""})
    )
    user_devices = storage.stage(user_devices.distinct(), "sightings")
    device_owners = with_group_totals(
        user_devices.filter("device <> ''"),
        ["device"],
        "user_id",
        {"owner": ("min", "user_id")},
    )
    users_without_device = user_devices.filter("device = ''").selectExpr(
        "user_id", "BIGINT(NULL)"
    )
    edges = storage.stage(
        device_owners.select("user_id", "owner").union(users_without_device), "links"
    )
    components = connected_components(edges.toDF("a", "b")).toDF("user_id", "component")

    # Count each device only for its owner, so summing over a group doesn't double-count.
    users = aggregate(edges, ["user_id"], "count_if(owner = user_id) AS devices")
    members = users.join(components, "user_id", "left").selectExpr(
        "user_id", "devices", "coalesce(component, user_id) AS component"
    )
    group_aggs = {
        "group_id": ("min", "user_id"),
        "group_users": ("sum", "1"),
        "group_devices": ("sum", "devices"),
    }
    return with_group_totals(members, ["component"], "user_id", group_aggs).select(
        "user_id", *group_aggs
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day distinct users across all feeds.

    Events are scanned once; weekly estimates merge the daily HyperLogLog sketches.
    """
    archive = Archive(spark, data_dir)
    events = (
        site_events(archive.table("analytics_events"))
        .select("user_id", "event_time")
        .union(
            explode_reading_events(archive.table("reader_envelopes")).select(
                "user_id", "event_time"
            )
        )
        .union(
            parse_email_events(archive.table("email_events")).select(
                "user_id", "event_time"
            )
        )
    )
    daily_sketches = aggregate(
        events.filter("user_id IS NOT NULL"),
        ["to_date(event_time) AS active_day"],
        "count(event_time) AS day_events",
        f"hll_sketch_agg(user_id, {SKETCH_PRECISION}) AS users",
    )
    return aggregate(
        daily_sketches.selectExpr("*", "explode(sequence(0, 6)) AS age"),
        ["date_add(active_day, age) AS day"],
        "sum(day_events) FILTER (WHERE age = 0) AS events",
        "max(hll_sketch_estimate(users)) FILTER (WHERE age = 0) AS daily_users",
        "hll_sketch_estimate(hll_union_agg(users)) AS weekly_users",
    ).filter("events > 0")
