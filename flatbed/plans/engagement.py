"""Engagement metrics for articles, videos, ads and email campaigns.

Distinct counts use two-stage aggregation with map-side combining, so skewed keys such as a popular
article or a shared account are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatbed.functions import links
from flatbed.operators.events import explode_reading_events, site_events
from flatbed.operators.grouping import aggregate, top_per_group
from flatbed.sources.archive import Archive

_PREVIEW_MARKER = "previews/"


def top_articles_daily(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` most-read articles per day in the reading app."""
    envelopes = Archive(spark, data_dir).table("reader_envelopes")
    reads = explode_reading_events(envelopes, "articleId", "activeSeconds")
    reads = reads.withColumn("article_id", links.article_id(F.col("articleId")))
    articles = aggregate(
        reads,
        ["to_date(event_time) AS day", "article_id"],
        "count_if(event_time IS NOT NULL AND article_id <> '') AS reads",
        "count(DISTINCT user_id) AS readers",
        "coalesce(sum(activeSeconds), 0) AS active_seconds",
    ).filter("reads > 0")
    ranked = top_per_group(
        articles, ["day"], "reads DESC, article_id", top_n, "read_rank"
    )
    return ranked.select(
        "day", "read_rank", "article_id", "reads", "readers", "active_seconds"
    )


def author_section_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reads by author and section, counting each event in full for each of its pairs."""
    events = (
        Archive(spark, data_dir)
        .fields("reader_envelopes", "user_id", "events.activeSeconds", "events.meta")
        .selectExpr("user_id", "explode(events) AS event")
        .filter("event IS NOT NULL")
        .selectExpr("user_id", "event.activeSeconds", "event.meta.*")
    )
    for name in ("author", "section"):
        explode_expr = (
            f"explode_outer(array_distinct(array_compact({name}s))) AS {name}"
        )
        events = events.selectExpr(f"* EXCEPT ({name}s)", explode_expr)
    return aggregate(
        events,
        ["author", "section"],
        "count(*) AS reads",
        "count(DISTINCT user_id) AS readers",
        "avg(activeSeconds) AS mean_active_seconds",
    )


def email_campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered, bounced, opened and clicked messages per campaign."""
    stages = {
        "delivered": "delivered",
        "bounced": "bounce",
        "opened": "open",
        "clicked": "click",
    }
    messages = aggregate(
        Archive(spark, data_dir).table("email_events").filter("message_id IS NOT NULL"),
        ["message_id"],
        "min(campaign) AS campaign",
        *[
            f"bool_or(lower(event) = '{event}') AS was_{stage}"
            for stage, event in stages.items()
        ],
    )
    return aggregate(
        messages,
        ["campaign"],
        "count(*) AS messages",
        *[f"count_if(was_{stage}) AS {stage}" for stage in stages],
        "try_divide(count_if(was_delivered AND was_opened), count_if(was_delivered)) AS open_rate",
    )


def ad_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate and revenue of ad requests by day and slot.

    Grouping both feeds by request id matches requests to impressions without a join.
    """
    events = site_events(Archive(spark, data_dir).table("analytics_events"))
    requests = aggregate(
        events.filter("feed IN ('ad_requests', 'ads') AND ad.request_id <> ''"),
        ["ad.request_id"],
        "bool_or(feed = 'ad_requests') AS requested",
        "min(event_time) FILTER (WHERE feed = 'ad_requests') AS requested_at",
        "min(ad.slot) FILTER (WHERE feed = 'ad_requests') AS slot",
        "bool_or(feed = 'ads') AS shown",
        "max(ad.price) FILTER (WHERE feed = 'ads') AS price",
    )
    return aggregate(
        requests.filter("requested"),
        ["to_date(requested_at) AS day", "coalesce(slot, '') AS slot"],
        "count(*) AS requests",
        "count_if(shown) AS filled",
        "count_if(shown) / count(*) AS fill_rate",
        "coalesce(sum(price), 0) AS revenue",
    )


def video_reach_across_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each video's in-app previews, page impressions, and total and overlapping users."""
    archive = Archive(spark, data_dir)
    link_suffix = (
        f"substr(link, instr(link, '{_PREVIEW_MARKER}') + {len(_PREVIEW_MARKER)})"
    )
    video_id = f"substring_index({link_suffix}, '?', 1)"
    previews = (
        archive.table("reader_envelopes")
        .selectExpr("user_id", "explode(events.articleId) AS link")
        .filter(f"contains(link, '{_PREVIEW_MARKER}')")
        .selectExpr(f"{video_id} AS video_id", "user_id", "true AS in_app")
    )
    impressions = (
        archive.table("analytics_events")
        .filter("feed = 'video_page_impressions'")
        .selectExpr("video.id", "user_id", "false")
    )
    viewers = aggregate(
        previews.union(impressions).filter("video_id <> ''"),
        ["video_id", "user_id"],
        "count_if(in_app) AS in_app",
        "count_if(NOT in_app) AS on_site",
    )
    return aggregate(
        viewers,
        ["video_id"],
        "sum(in_app) AS previews",
        "sum(on_site) AS impressions",
        "count(user_id) AS users",
        "count(user_id) FILTER (WHERE in_app > 0 AND on_site > 0) AS users_in_both",
    )
