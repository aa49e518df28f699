"""Tests for physical plan properties that determine how jobs scale on a large cluster."""

from __future__ import annotations

import re

import pytest

from flatbed import Archive, LandingFolder, storage
from flatbed.functions.value_types import TEXT_TYPE
from flatbed.loading.table_load import MAX_BROADCAST_BYTES, TableLoad, table_rows
from flatbed.operators.feed_rows import FeedRows
from flatbed.operators.validation import inspect_files
from flatbed.plans import discover_jobs, checks, deliveries, engagement, normalization
from flatbed.session import settings
from tests.support.compare import get_physical_plan


def get_jobs_in_modules(*modules: str) -> list:
    return [job for job in discover_jobs().values() if job.__module__.endswith(modules)]


@pytest.mark.parametrize(
    "job", get_jobs_in_modules(normalization.__name__) + [checks.route_files]
)
def test_transforms_and_routing_run_in_jvm_without_shuffle(spark, small_archive, job):
    plan = get_physical_plan(job(spark, small_archive))
    assert not re.search("Exchange|Python|Arrow|ExistingRDD", plan)


@pytest.mark.parametrize(
    "job", get_jobs_in_modules("audience", "audit", "deliveries", "engagement")
)
def test_reports_avoid_cross_joins_and_single_partition_stages(
    spark, small_archive, job
):
    plan = get_physical_plan(job(spark, small_archive))
    # A scalar subquery ends in a single task, but that task receives only one row per partition.
    main_plan = plan.partition("Subquery")[0]
    assert not re.search("Cartesian|NestedLoop|Python", plan)
    assert "SinglePartition" not in main_plan


def test_validation_decodes_once_and_aggregates_before_shuffle(spark, small_archive):
    plan = get_physical_plan(checks.validate_landed_files(spark, small_archive))
    downstream_plan, _upstream_plan = plan.split("MapInArrow")
    assert "HashAggregate" in downstream_plan.rpartition("Exchange")[2]


def test_scans_use_predicate_pushdown_and_nested_column_pruning(spark, small_archive):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        ads_plan = get_physical_plan(engagement.ad_fill_rates(spark, small_archive))
        articles_plan = get_physical_plan(
            engagement.top_articles_daily(spark, small_archive)
        )
    assert "In(feed, [ad_requests,ads])" in ads_plan
    assert not re.search("bids|visitor|created_at", ads_plan.partition("ReadSchema")[2])
    assert not re.search(
        "meta|scrollMarks|device", articles_plan.partition("ReadSchema")[2]
    )


@pytest.mark.parametrize(
    ("job", "wanted"),
    [
        (normalization.extract_article_id, {"eventId", "articleId"}),
        (normalization.extract_video_id, {"eventId", "articleId"}),
        (normalization.parse_iso_timestamp, {"eventId", "openedAt"}),
        (deliveries.event_time_quality, {"openedAt"}),
        (engagement.author_section_reads, {"activeSeconds", "meta"}),
    ],
)
def test_reading_event_scans_prune_unused_fields(spark, small_archive, job, wanted):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        schemas = " ".join(
            re.findall("ReadSchema: .*", get_physical_plan(job(spark, small_archive)))
        )
    field_pattern = "eventId|articleId|openedAt|activeSeconds|meta|scrollMarks"
    assert set(re.findall(field_pattern, schemas)) == wanted


def test_csv_parsing_runs_in_jvm(spark, small_archive):
    archive = Archive(spark, small_archive)
    feed = archive.feed_rows([route for route in archive.routes if not route.is_json])
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(feed.blocks))


def test_files_are_filtered_before_reading(spark, tmp_path):
    (tmp_path / "a.json").write_text("{}")
    listing = LandingFolder(spark, str(tmp_path)).listing()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(listing.scan(only=listing.files()))
    downstream_plan, upstream_plan = plan.split("MapInArrow")
    assert "SortMergeJoin" in upstream_plan and not re.search(
        "Exchange|Join", downstream_plan
    )


def test_large_file_uses_skew_join_above_broadcast_limit(spark, sample_archive):
    archive = Archive(spark, sample_archive)
    (route,) = [r for r in archive.routes if r.table_name == "ga"]
    blocks_df = storage.stage(
        archive.feed_rows([route]).blocks.repartition(8), "blocks"
    )
    validation_df = inspect_files(FeedRows(blocks_df, [route]), archive.catalog)
    valid_files_df = storage.stage(
        validation_df.filter("size(defects) = 0"), "verdicts"
    )
    load_plan = TableLoad(instruction_bytes=MAX_BROADCAST_BYTES + 1)
    skew_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, skew_conf):
        df = table_rows(
            blocks_df, route.rules, valid_files_df, load_plan, {"page__url": TEXT_TYPE}
        )
        assert (
            len(df.collect()) == valid_files_df.selectExpr("sum(row_count)").first()[0]
        )
    assert "SortMergeJoin(skew=true)" in get_physical_plan(df)
