"""Compact a table's many small files into a few large ones."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatbed import storage
from flatbed.session import get_input_bytes

TARGET_FILE_BYTES = 256 << 20


def compact(
    table: DataFrame,
    partition_by: Mapping[str, Column],
    folder: str,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write the Parquet scan ``table`` to a new partitioned ``folder`` and read it back.

    Each partition gets one file, or as many as its estimated size requires, written in parallel.
    The source files are not modified and ``folder`` must not exist, so an interruption loses no
    data: switch readers over once this function returns. As usual with Hive-style partitioning, an
    empty string partition value is read back as null.
    """
    # Hashing the file position distributes even duplicate rows and is stable across task retries.
    position_hash = F.expr("xxhash64(_metadata.file_path, _metadata.row_index)")
    df = table.withColumns({**partition_by, "_place": position_hash})
    df = df.withColumn("_partition", F.struct(*partition_by))
    salt, rows_per_file = F.lit(0), 0
    if (input_bytes := get_input_bytes(table)) > target_file_bytes:
        rows_per_file = max(1, table.count() * target_file_bytes // input_bytes)
        large_partitions_df = (
            df.groupBy("_partition")
            .agg(F.expr(f"ceil(count(*) / {rows_per_file}) AS _files"))
            .filter("_files > 1")
        )
        # Stage the short list of large partitions so that the optimizer knows its size.
        df = df.join(
            storage.stage(large_partitions_df, "large-partitions"), "_partition", "left"
        )
        salt = F.expr("pmod(_place, coalesce(_files, 1))")

    repartitioned_df = df.repartition("_partition", salt).drop(
        "_partition", "_place", "_files"
    )
    # Without a cap, a partition's salt buckets that share a task would form one oversized file.
    writer = repartitioned_df.write.option("maxRecordsPerFile", rows_per_file * 3 // 2)
    writer.partitionBy(*partition_by).parquet(folder)
    return table.sparkSession.read.schema(repartitioned_df.schema).parquet(
        storage.escape_glob(folder)
    )
