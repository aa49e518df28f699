"""Narrow views of the parsed event tables, shared by the reports.

Each view keeps its table's nested columns and adds ``event_time``, so that column pruning lets a
report read only the fields it uses.

Predicate pushdown duplicates timestamp parsing in any filter on the parsed value, so where
possible, reports drop events with a null timestamp after aggregating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatbed.functions import times


def site_events(analytics_events: DataFrame) -> DataFrame:
    event_time = times.parse_iso_millis_to_second(F.col("keen.timestamp"))
    return analytics_events.withColumn("event_time", event_time)


def explode_reading_events(reader_envelopes: DataFrame, *fields: str) -> DataFrame:
    """Explode ``events`` into rows with ``user_id``, ``openedAt`` and the given ``fields``.

    Spark reads every field of an exploded struct, so the required fields are selected first.
    """
    selected_cols = [
        F.col(f"events.{name}").alias(name) for name in ("openedAt", *fields)
    ]
    exploded_df = reader_envelopes.select(
        "user_id", F.inline(F.arrays_zip(*selected_cols))
    )
    return exploded_df.withColumn(
        "event_time", times.parse_iso_seconds(F.col("openedAt"))
    )


def parse_email_events(email_events: DataFrame) -> DataFrame:
    return email_events.withColumn(
        "event_time", times.parse_epoch_seconds(F.col("timestamp"))
    )


def compute_arrival_lags(analytics_events: DataFrame) -> DataFrame:
    """Return each event's ``feed``, ``happened_at``, ``arrived_at`` and arrival lag, ``lag_ms``."""
    return analytics_events.select(
        "feed",
        times.parse_iso_millis(F.col("keen.timestamp")).alias("happened_at"),
        times.parse_iso_millis(F.col("keen.created_at")).alias("arrived_at"),
    ).selectExpr("*", "timestampdiff(MILLISECOND, happened_at, arrived_at) AS lag_ms")
