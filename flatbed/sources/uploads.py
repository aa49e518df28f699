"""Read files that an upload service stores as raw bytes in a table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from flatbed.sources.base import filter_by_files
from flatbed.sources.lines import read_contents


class UploadSource:
    """A :class:`FileSource` over rows of ``file_name``, ``landed_at`` and ``content``.

    Content is decompressed if the file's extension is in ``packed``, which may include any that a
    landing folder supports. ``content`` is null for a file that is missing from storage.
    """

    root = ""

    def __init__(self, uploads_df: DataFrame, packed: Collection[str] = (".gz",)):
        self._table = uploads_df
        self._packed = tuple(packed)

    def files(self) -> DataFrame:
        return self._table.select("file_name", "landed_at")

    def named(self, names_df: DataFrame) -> UploadSource:
        return self

    def scan(self, condition: str = "true", only: DataFrame | None = None) -> DataFrame:
        selected_df = self._table.filter(condition)
        if only is not None:
            selected_df = filter_by_files(selected_df, only, "file_name")
        return read_contents(selected_df, self._packed)

    def with_line_numbers(self, df: DataFrame) -> DataFrame:
        return df
