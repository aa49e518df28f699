"""Restore source files from archived lines."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from flatbed import storage
from flatbed.session import ship_module_to_executors
from flatbed.sources.base import filter_by_files
from flatbed.sources.file_names import (
    encode_name,
    resolve_arrow_filesystem,
    segment_path,
)
from flatbed.sources.landing import LandingFolder

ship_module_to_executors(__name__)

LINES_PER_SEGMENT = 50_000


def restore_files(
    files_df: DataFrame,
    lines_df: DataFrame,
    root: str,
    lines_per_segment: int = LINES_PER_SEGMENT,
) -> LandingFolder:
    """Write each ``file_name`` in ``files_df`` under ``root``, with its lines in order.

    Tasks write the files directly because Spark's writers generate their own file names. Large
    files are split into segments to bound the work per task. ``root`` must be on storage shared
    by all executors. Existing files are not overwritten.
    """
    spark = lines_df.sparkSession
    root = storage.qualify_path(spark, root)
    storage.make_folder(spark, root)
    # Prepend a newline to lines that start with a BOM, which readers strip at the start of a file.
    body_sql = r"IF(startswith(body, '\uFEFF'), concat('\n', body), body) AS body"
    content_df = filter_by_files(lines_df, files_df).selectExpr(
        "file_name", f"line_no DIV {lines_per_segment} AS segment", "line_no", body_sql
    )
    placeholders_df = files_df.selectExpr("file_name", "0L AS segment")
    (
        content_df.unionByName(placeholders_df, allowMissingColumns=True)
        .repartition("file_name", "segment")
        .sortWithinPartitions("file_name", "segment", "line_no")
        .selectExpr(
            "file_name", "segment", r"BINARY(coalesce(concat(body, '\n'), '')) AS bytes"
        )
        .mapInArrow(partial(_write_segments, root), "unused boolean")
        .write.format("noop")
        .mode("append")
        .save()
    )
    return LandingFolder(spark, root, restored=True)


def _write_segments(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each segment to a temporary file and rename it, so task retries are idempotent."""
    file_system, base_path = resolve_arrow_filesystem(root)
    rows = (
        row
        for batch in batches
        for row in zip(
            *[column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
    )
    for (name, segment), lines in groupby(rows, key=lambda row: row[:2]):
        path = f"{base_path}/{segment_path(encode_name(name), segment)}"
        if file_system.get_file_info(path).is_file:
            continue
        folder = posixpath.dirname(path)
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        file_system.create_dir(folder)
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 16
        ) as output:
            for _, _, line in lines:
                output.write(line)
        file_system.move(temp_path, path)
    return iter(())
