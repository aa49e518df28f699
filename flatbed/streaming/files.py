"""Streaming jobs over raw feed input: incremental file ingestion and schema drift detection."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame

from flatbed import storage
from flatbed.functions.sql_text import is_one_of, literal
from flatbed.loading.loader import Loader
from flatbed.operators.blocks import SUMS, decode_blocks
from flatbed.operators.grouping import aggregate
from flatbed.operators.routing import FILE_TABLE_KEYS, Route, route
from flatbed.operators.transforms import BUILT_IN_TRANSFORMS
from flatbed.operators.validation import Catalog, is_new_column
from flatbed.sources.landing import LandingFolder, Listing
from flatbed.sources.manifest import MANIFEST_SCHEMA
from flatbed.streaming.jobs import StreamJob, merging_job, run_stream

# Process a backlog in batches of a few million files.
_MANIFEST_BYTES_PER_BATCH = 128 << 20


def load_arrivals(
    loader: Loader, folder: LandingFolder, state_path: str, interval: str | None = None
) -> None:
    """Load new files, polling indefinitely at ``interval`` or, if it is None, until caught up.

    The executors list the folder and append new files to an arrivals table under ``state_path``.
    A stream over that table loads them, so a batch does no listing and opens only its own files.
    Files are read without a fixed schema, so new fields are picked up as they appear. A retried
    batch skips anything it has already loaded.
    """
    spark = folder.spark
    arrivals_path = f"{state_path}/arrivals"

    @storage.scratch_scope()
    def register_new_files() -> None:
        known_files_df = spark.read.schema(MANIFEST_SCHEMA).parquet(
            storage.escape_glob(arrivals_path)
        )
        new_files_df = folder.listing().manifest.join(
            known_files_df, "file_name", "left_anti"
        )
        if not new_files_df.isEmpty():
            new_files_df.write.options(**storage.append_options()).parquet(
                arrivals_path, "append"
            )

    @storage.scratch_scope()
    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        loader.load(Listing(folder, storage.stage(batch_df, "listing")))

    storage.make_folder(spark, arrivals_path)
    writer = (
        spark.readStream.schema(MANIFEST_SCHEMA)
        .option("maxBytesPerTrigger", _MANIFEST_BYTES_PER_BATCH)
        .parquet(storage.escape_glob(arrivals_path))
        .writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", f"{state_path}/checkpoint")
    )
    while True:
        register_new_files()
        run_stream(writer)
        if interval is None:
            return
        sleep_seconds_sql = (
            f"unix_seconds(timestamp_seconds(0) + INTERVAL {literal(interval)})"
        )
        time.sleep(spark.sql(f"SELECT {sleep_seconds_sql}").first()[0])


def watch_drift(
    lines_df: DataFrame, routes: Sequence[Route], catalog: Catalog, folder: str
) -> StreamJob:
    """Track fields in a stream of raw lines that are missing from their target table's schema.

    Only covers feeds whose columns are named by full field paths. Fields that a built-in transform
    removes are ignored.
    """
    monitored_routes = [
        feed_route
        for feed_route in routes
        if feed_route.is_json
        and not feed_route.rules.unnest
        and feed_route.table_name in catalog
    ]
    ignored_columns = sorted(
        {name for rules in BUILT_IN_TRANSFORMS.values() for name in rules.removable}
    )
    blocks_df = decode_blocks(
        route(lines_df, monitored_routes), FILE_TABLE_KEYS, detail=SUMS
    )
    chunks_df = blocks_df.selectExpr(*FILE_TABLE_KEYS, "inline(chunks)")
    new_columns_df = chunks_df.filter(
        f"{is_new_column(catalog)} AND NOT {is_one_of('column_name', ignored_columns)}"
    )

    def merge_field_stats(fields_df: DataFrame) -> DataFrame:
        agg_exprs = (
            "sum(value_count) AS value_count",
            "min(example_file) AS example_file",
        )
        return aggregate(fields_df, ["table_name", "column_name"], *agg_exprs)

    drift_df = new_columns_df.selectExpr(
        "table_name",
        "column_name",
        "BIGINT(value_count) AS value_count",
        "file_name AS example_file",
    )
    return merging_job(drift_df, merge_field_stats, folder)
