"""Build a file manifest on the executors, since Spark's readers keep every path on the driver."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from flatbed import storage
from flatbed.session import ship_module_to_executors
from flatbed.sources.file_names import (
    SEGMENTS_SUFFIX,
    encode_name,
    resolve_arrow_filesystem,
)

ship_module_to_executors(__name__)

#: One row per file. ``pieces`` lists the segments that hold its content, usually just one.
MANIFEST_ARROW_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "landed_at": pa.timestamp("us"),
        "pieces": pa.list_(pa.struct({"path": pa.string(), "length": pa.int64()})),
    }
)
MANIFEST_SCHEMA = from_arrow_schema(MANIFEST_ARROW_SCHEMA, prefer_timestamp_ntz=True)

_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class FileLister:
    """Resolves each name to a single file or, for a folder, to all files under it."""

    root: str
    restored: bool
    #: Entries a task lists under one name before deferring the remaining folders to other tasks.
    entries_per_task: int

    def single_file(self, name: str) -> list[dict] | None:
        """Return the manifest rows for ``name`` without a Spark job, or None if it is a folder."""
        file_system, base_path = resolve_arrow_filesystem(self.root)
        entry = self._look_up(file_system, base_path, name)
        return (
            None
            if entry.type == FileType.Directory
            else list(self._walk(file_system, base_path, entry))
        )

    def list_all(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = resolve_arrow_filesystem(self.root)
        rows = (
            row
            for batch in batches
            for name in batch["file_name"].to_pylist()
            for row in self._walk(
                file_system, base_path, self._look_up(file_system, base_path, name)
            )
        )
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, MANIFEST_ARROW_SCHEMA)

    def _look_up(self, file_system: FileSystem, base_path: str, name: str) -> FileInfo:
        path = encode_name(name) if self.restored else name
        return file_system.get_file_info(f"{base_path}/{path}" if path else base_path)

    def _walk(
        self, file_system: FileSystem, base_path: str, start: FileInfo
    ) -> Iterator[dict]:
        """Yield a row per file at or under ``start``. Deferred folders get rows without pieces."""
        stack, entry_count = [(start, self.restored)], 0
        while stack:
            entry, may_have_segments = stack.pop()
            path = entry.path.removeprefix(base_path).lstrip("/")
            row = {"file_name": unquote(path) if self.restored else path}
            if entry.is_file:
                segments = _list_segments(file_system, entry, may_have_segments)
                yield row | {
                    "landed_at": (entry.mtime_ns or 0) // 1000,
                    "pieces": segments,
                }
            elif (
                entry.type == FileType.Directory
                and entry_count >= self.entries_per_task
            ):
                yield row
            elif entry.type == FileType.Directory:
                children = {
                    child.path: child
                    for child in _list_visible_entries(file_system, entry.path)
                }
                entry_count += len(children)
                stack += [
                    (child, self.restored and path + SEGMENTS_SUFFIX in children)
                    for path, child in children.items()
                    if not self._continues_a_file(path, children)
                ]

    def _continues_a_file(self, path: str, siblings: dict) -> bool:
        file_path = path.removesuffix(SEGMENTS_SUFFIX)
        return self.restored and file_path != path and file_path in siblings


def list_files(lister: FileLister, names_df: DataFrame) -> DataFrame:
    """Build the manifest for all ``file_name`` values. Each pass redistributes deferred folders."""
    manifest_dfs = []
    num_partitions = names_df.sparkSession.sparkContext.defaultParallelism
    while not manifest_dfs or not names_df.isEmpty():
        partitioned_df = names_df.select("file_name").repartition(num_partitions)
        listing_df = storage.stage(
            partitioned_df.mapInArrow(lister.list_all, MANIFEST_SCHEMA), "listing"
        )
        manifest_dfs.append(listing_df.where("pieces IS NOT NULL"))
        names_df = listing_df.where("pieces IS NULL")
    return reduce(DataFrame.union, manifest_dfs)


def _list_segments(
    file_system: FileSystem, entry: FileInfo, may_have_segments: bool
) -> list[dict]:
    segments = (
        _list_visible_entries(file_system, entry.path + SEGMENTS_SUFFIX)
        if may_have_segments
        else []
    )
    segments_by_index = {0: entry} | {int(info.base_name): info for info in segments}
    return [
        {"path": info.path, "length": info.size}
        for _, info in sorted(segments_by_index.items())
    ]


def _list_visible_entries(file_system: FileSystem, folder: str) -> list[FileInfo]:
    entries = file_system.get_file_info(FileSelector(folder, allow_not_found=True))
    return [entry for entry in entries if not entry.base_name.startswith(("_", "."))]
