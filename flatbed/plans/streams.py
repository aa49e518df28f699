"""Streaming jobs that process all available data in an archive and then stop.

Jobs that stream from a table resume from their checkpoint when rerun with the same ``folder``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatbed import storage
from flatbed.operators.transforms import READER
from flatbed.plans.loads import compute_table_totals, create_trial_loader
from flatbed.plans.tables import in_batches
from flatbed.sources.archive import Archive
from flatbed.sources.restore import restore_files
from flatbed.streaming import events, files
from flatbed.streaming.jobs import run_stream


def stream_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive's files through a landing folder and return totals per target table.

    Files arrive in two batches, split at the median landing time, with a stream restart in between.
    The second batch always includes the last file, even if all files share one landing time.
    """
    archive = Archive(spark, data_dir)
    loader = create_trial_loader(archive)
    folder = storage.create_scratch_folder(spark, "watched")
    median_time, last_file = (
        archive.files()
        .selectExpr(
            "STRING(percentile_approx(landed_at, 0.5))",
            "max((landed_at, file_name)).file_name",
        )
        .first()
    )
    landed_by_median = F.col("landed_at") <= F.lit(median_time).cast("timestamp_ntz")
    is_early = landed_by_median & (F.col("file_name") != last_file)
    for batch_df in (
        archive.files().filter(is_early),
        archive.files().filter(~is_early),
    ):
        landing = restore_files(
            batch_df, archive.table("feed_lines"), f"{folder}/landing"
        )
        files.load_arrivals(loader, landing, f"{folder}/watcher")
    return compute_table_totals(loader).selectExpr(
        "table_name",
        "loads AS loaded_files",
        "failures AS failed_files",
        "table_rows",
        "column_names",
    )


def stream_normalize_reader_events(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Normalize reader envelopes written to an inbox in batches, restarting the stream for each."""
    envelopes_df = Archive(spark, data_dir).table("reader_envelopes")
    inbox = storage.create_scratch_folder(spark, "inbox")
    stream_df = spark.readStream.schema(envelopes_df.schema).parquet(inbox)
    job = events.append_normalized(
        stream_df, READER, storage.create_scratch_folder(spark, "stream")
    )
    for batch_df in in_batches(envelopes_df, num_batches):
        batch_df.write.mode("append").parquet(inbox)
        run_stream(job.writer)
    return job.read().select(
        "envelope_id",
        "user_id",
        "eventid",
        "article_id",
        "video_id",
        "authors",
        "sections",
        "timestamp",
    )


def stream_schema_drift(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream raw feed lines and track fields that are missing from the warehouse schema."""
    archive = Archive(spark, data_dir)
    lines_df = archive.stream("feed_lines")
    job = files.watch_drift(
        lines_df, archive.routes, archive.catalog, _resolve_state_folder(spark, folder)
    )
    return job.catch_up()


def stream_dedupe_email_events(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream email events into a deduplicated table."""
    stream_df = Archive(spark, data_dir).stream("email_events")
    return events.dedupe_email_events(
        stream_df, _resolve_state_folder(spark, folder)
    ).catch_up()


def stream_hourly_event_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream analytics events and maintain total and late event counts per feed and hour."""
    stream_df = Archive(spark, data_dir).stream("analytics_events")
    return events.count_hourly_events(
        stream_df, _resolve_state_folder(spark, folder)
    ).catch_up()


def stream_file_status(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream the audit log and track each file's current load status."""
    stream_df = Archive(spark, data_dir).stream("audit_events")
    return events.track_file_status(
        stream_df, _resolve_state_folder(spark, folder)
    ).catch_up()


def stream_match_ad_impressions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream analytics events and match ad impressions to their requests."""
    stream_df = Archive(spark, data_dir).stream("analytics_events")
    return events.match_ad_impressions(
        stream_df, _resolve_state_folder(spark, folder)
    ).catch_up()


def _resolve_state_folder(spark: SparkSession, folder: str | None) -> str:
    return folder or storage.create_scratch_folder(spark, "stream")
