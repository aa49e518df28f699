"""Jobs that apply the feed transforms, or their individual steps, to the parsed event tables.

All of them run in the JVM without a shuffle. The single-step jobs let users preview a step's effect
on a feed before adding it to a transform chain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatbed.functions.arrays import array_to_json
from flatbed.operators import reshape, transforms
from flatbed.operators.evolution import conform_to_schema
from flatbed.operators.transforms import (
    ANALYTICS,
    EMAIL,
    READER,
    Transform,
    apply_transforms,
)
from flatbed.sources.archive import Archive


def normalize_analytics_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten analytics events into scalar columns, add the event time and fill null strings."""
    return _read_analytics_events(spark, data_dir).transform(ANALYTICS)


def normalize_reader_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten reader envelopes to one row per event, with article id, video id and event time."""
    return _read_envelopes(spark, data_dir).transform(READER)


def normalize_email_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten email events into scalar columns and convert epoch seconds to timestamps."""
    return _read_email_events(spark, data_dir).transform(EMAIL)


def transform_chain(
    spark: SparkSession,
    data_dir: str,
    chain: Sequence[str | Transform] = ("reader", "analytics"),
) -> DataFrame:
    """Apply a chain of transforms to the reader envelopes.

    The default chain produces loadable rows: its second transform serializes the arrays left by
    the first as strings.
    """
    return apply_transforms(_read_envelopes(spark, data_dir), chain)


def flatten_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten analytics events, naming each column by its full field path."""
    return reshape.flatten_paths(_read_analytics_events(spark, data_dir))


def explode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode reader envelopes to one row per event, prefixing event fields with ``events__``."""
    return reshape.flatten_paths(
        reshape.explode_array(_read_envelopes(spark, data_dir), READER.unnest)
    )


def flatten_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten reading events, naming each column by its leaf field name."""
    return reshape.flatten_leaves(
        reshape.explode_array(_read_envelopes(spark, data_dir), READER.unnest)
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten analytics events and drop the collector metadata and dummy A/B test columns."""
    columns_to_drop = transforms.COLLECTOR_TIME.consumes + ANALYTICS.dropped
    return reshape.drop_columns(flatten_paths(spark, data_dir), columns_to_drop)


def fill_null_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten email events and replace nulls in string columns with empty strings."""
    return reshape.fill_null_strings(
        reshape.flatten_paths(_read_email_events(spark, data_dir))
    )


def stringify_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten email events and serialize every array column as a string."""
    return reshape.stringify_arrays(
        reshape.flatten_paths(_read_email_events(spark, data_dir))
    )


def array_to_json_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each analytics event's tags, ad sizes and bids as JSON strings."""
    events = flatten_paths(spark, data_dir)
    array_fields = [events.schema[name] for name in ("tags", "ad__sizes", "ad__bids")]
    json_columns = [
        array_to_json(F.col(field.name), field.dataType).alias(field.name)
        for field in array_fields
    ]
    return events.select("event_id", *json_columns)


def extract_article_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading event's link and the article id extracted from it."""
    events = _read_event_field(spark, data_dir, "articleId").transform(
        transforms.ARTICLE_ID
    )
    return events.select("eventid", "articleid", "article_id")


def extract_video_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading event's link and the video id extracted from it."""
    events = _read_event_field(spark, data_dir, "articleId").transform(
        transforms.VIDEO_ID
    )
    return events.select("eventid", "articleid", "video_id")


def parse_iso_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading event's raw ``openedat`` value and the parsed timestamp."""
    events = _read_event_field(spark, data_dir, "openedAt").transform(
        transforms.OPENING_TIME
    )
    return events.select("eventid", "openedat", "timestamp")


def promote_event_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten analytics events and replace the collector columns with ``timestamp``."""
    return flatten_paths(spark, data_dir).transform(transforms.COLLECTOR_TIME)


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each email event's raw epoch seconds and the converted timestamp."""
    events = _read_email_events(spark, data_dir)
    raw_times = events.selectExpr("event_id", "timestamp AS epoch_seconds", "timestamp")
    return raw_times.transform(transforms.EPOCH_TIME)


def conform_to_target(
    spark: SparkSession, data_dir: str, table: str = "sendgrid"
) -> DataFrame:
    """Conform normalized email events to the target table's column names, order and types."""
    target_schema = Archive(spark, data_dir).catalog[table]
    lowercase_schema = {
        name.lower(): sql_type for name, sql_type in target_schema.items()
    }
    return conform_to_schema(normalize_email_events(spark, data_dir), lowercase_schema)


def _read_event_field(spark: SparkSession, data_dir: str, field_name: str) -> DataFrame:
    """Read each reading event's id and the given field, pruning all other fields."""
    archive = Archive(spark, data_dir)
    envelopes = archive.fields(
        "reader_envelopes", "events.eventId", f"events.{field_name}"
    )
    return reshape.flatten_leaves(reshape.explode_array(envelopes, READER.unnest))


def _read_analytics_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Archive(spark, data_dir).table("analytics_events")


def _read_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Archive(spark, data_dir).table("reader_envelopes")


def _read_email_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Archive(spark, data_dir).table("email_events")
