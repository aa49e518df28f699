"""The file source interface used by the loader, and helpers shared by its implementations."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatbed.operators.skew import lookup_join
from flatbed.session import get_input_bytes

# Spark's minimum split size. A much smaller amount of compressed lines already justifies a task.
_MIN_BYTES_PER_SPLIT = 4 << 20
_MIN_BYTES_PER_TASK = 512 << 10
_LINES_PER_RUN = 1024


class FileSource(Protocol):
    #: The base folder that file names are relative to, or an empty string.
    root: str

    def files(self) -> DataFrame:
        """Return ``file_name`` and ``landed_at`` for each landed file, including empty files."""

    def named(self, names_df: DataFrame) -> FileSource:
        """Return a source covering at least the landed files listed in ``names_df``.

        Its ``file_name`` values must be distinct.
        """

    def scan(self, condition: str = "true", only: DataFrame | None = None) -> DataFrame:
        """Read the lines of files whose ``file_name`` satisfies the SQL ``condition``.

        If ``only`` is given, the file must also be listed in it. Each line has ``file_name``,
        ``body``, and a ``line_no`` that increases within a file. A null body means the rest of the
        file could not be read.
        """

    def with_line_numbers(self, df: DataFrame) -> DataFrame:
        """Convert each row's ``line_no`` to the human-readable line number in its source file."""


def filter_by_files(
    df: DataFrame, files_df: DataFrame, salt_sql: str = f"line_no DIV {_LINES_PER_RUN}"
) -> DataFrame:
    """Keep rows whose ``file_name`` is in ``files_df``, salting any shuffle to split large files."""
    lookup_df = files_df.selectExpr("file_name", "true AS _wanted").distinct()
    return (
        lookup_join(df, lookup_df, ["file_name"], F.expr(salt_sql))
        .filter("_wanted")
        .drop("_wanted")
    )


def repartition_lines(lines_df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few input splits to parse on all available cores.

    Only small inputs are shuffled. Blocks of consecutive lines stay in the same partition, so
    per-file aggregations still benefit from map-side combining when a large file is split.
    """
    input_bytes = get_input_bytes(lines_df)
    num_cores = lines_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, input_bytes // _MIN_BYTES_PER_TASK + 1)
    if num_partitions < 2 * (input_bytes // _MIN_BYTES_PER_SPLIT + 1):
        return lines_df
    return lines_df.repartition(
        num_partitions, "file_name", F.expr(f"line_no DIV {_LINES_PER_RUN}")
    )
