"""Read file contents as lines on the executors, emitting a marker row for an unreadable file.

Spark's text reader would either fail the whole scan or silently skip such a file.
"""

from __future__ import annotations

import io
import math
from codecs import BOM_UTF8
from collections.abc import Collection, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from flatbed.session import ship_module_to_executors
from flatbed.sources.file_names import resolve_arrow_filesystem
from flatbed.sources.hadoop_blocks import open_lz4, open_snappy

ship_module_to_executors(__name__)

#: Maps file extensions to functions that open a decompressed stream. Other files are plain text.
CODECS = {
    ".gz": partial(pa.input_stream, compression="gzip"),
    ".deflate": partial(pa.input_stream, compression="gzip"),
    ".bz2": partial(pa.input_stream, compression="bz2"),
    ".zst": partial(pa.input_stream, compression="zstd"),
    ".snappy": open_snappy,
    ".lz4": open_lz4,
}

#: Line numbers in part ``n`` of a file start at ``n * LINES_PER_PART + 1``.
LINES_PER_PART = 1 << 36

# A task buffers one block and one batch at a time. Either may exceed its limit by one line.
_BLOCK_BYTES = 256 << 10
_BATCH_BYTES = 1 << 20
_LINES_SCHEMA = pa.schema(
    {"file_name": pa.string(), "line_no": pa.int64(), "body": pa.binary()}
)

#: File name, part number, and the part's content as blocks of complete lines.
_Part = tuple[str, int, Iterator[bytes]]


def read_parts(parts_df: DataFrame, root: str) -> DataFrame:
    """Read lines from files on the file system of ``root``. See :class:`FileSource` for the schema.

    Each part is an input split: a ``file_name``, a ``part`` number, the ``path`` and ``length`` of
    the stored file, and the ``start`` and ``size`` of a byte range. Ranges extend to the next line
    feed, so each line belongs to exactly one part. A compressed file must be a single part. A file
    whose length has changed is treated as unreadable.
    """

    def open_parts(rows: Iterable[dict]) -> Iterator[_Part]:
        file_system, _ = resolve_arrow_filesystem(root)
        for row in rows:
            yield row.pop("file_name"), row.pop("part"), _read_file_blocks(
                file_system, **row
            )

    return _read_lines(
        parts_df.select("file_name", "part", "path", "length", "start", "size"),
        open_parts,
    )


def read_contents(files_df: DataFrame, packed: Collection[str]) -> DataFrame:
    """Read lines from rows of ``file_name`` and ``content``, which is null for a missing file.

    Only files with an extension listed in ``packed`` are decompressed.
    """

    def open_parts(rows: Iterable[dict]) -> Iterator[_Part]:
        return (
            (row["file_name"], 0, _read_content_blocks(packed, **row)) for row in rows
        )

    return _read_lines(files_df.select("file_name", "content"), open_parts)


def _read_lines(df: DataFrame, open_parts) -> DataFrame:
    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            open_parts(row for batch in batches for row in batch.to_pylist())
        )

    lines_df = df.mapInArrow(
        read_partition, "file_name string, line_no bigint, body binary"
    )
    return lines_df.selectExpr("file_name", "line_no", "STRING(body) AS body")


def _to_record_batches(parts: Iterable[_Part]) -> Iterator[pa.RecordBatch]:
    file_names = []
    line_numbers = []
    bodies = []
    batch_bytes = 0
    for file_name, part_no, blocks in parts:
        line_no = part_no * LINES_PER_PART + 1
        for block in _iter_until_io_error(blocks):
            lines = [None] if block is None else block.splitlines()
            file_names += [file_name] * len(lines)
            line_numbers += range(line_no, line_no + len(lines))
            bodies += lines
            line_no += len(lines)
            batch_bytes += len(block or b"") + len(lines) * len(file_name)
            if batch_bytes >= _BATCH_BYTES:
                yield pa.record_batch(
                    [file_names, line_numbers, bodies], schema=_LINES_SCHEMA
                )
                file_names = []
                line_numbers = []
                bodies = []
                batch_bytes = 0
    if file_names:
        yield pa.record_batch([file_names, line_numbers, bodies], schema=_LINES_SCHEMA)


def _iter_until_io_error(blocks: Iterator[bytes]) -> Iterator[bytes | None]:
    try:
        yield from blocks
    except OSError:
        yield None


def _read_file_blocks(
    file_system: FileSystem, path: str, length: int, start: int, size: int
) -> Iterator[bytes]:
    with file_system.open_input_file(path) as raw_file:
        if raw_file.size() != length:
            raise OSError(f"{path} has changed since it was listed")
        if size >= length:
            yield from _read_decompressed_blocks(raw_file, path, CODECS)
            return
        raw_file.seek(start)
        reader = io.BufferedReader(raw_file, _BLOCK_BYTES // 4)
        if not start:
            yield from _read_line_blocks(reader, BOM_UTF8, size)
        elif (skipped := reader.readline(size)).endswith(b"\n"):
            yield from _read_line_blocks(reader, b"", size - len(skipped))


def _read_content_blocks(
    packed: Collection[str], file_name: str, content: bytes | None
) -> Iterator[bytes]:
    if content is None:
        raise OSError(f"{file_name} has no content")
    yield from _read_decompressed_blocks(pa.BufferReader(content), file_name, packed)


def _read_decompressed_blocks(
    raw_file: pa.NativeFile, name: str, packed: Collection[str]
) -> Iterator[bytes]:
    extension = raw_file.size() and next(filter(name.endswith, packed), None)
    reader = io.BufferedReader(CODECS[extension](raw_file) if extension else raw_file)
    yield from _read_line_blocks(reader, BOM_UTF8)


def _read_line_blocks(
    reader: io.BufferedReader, bom: bytes, size: float = math.inf
) -> Iterator[bytes]:
    """Yield blocks of lines that start at most ``size`` bytes ahead, minus any leading ``bom``."""
    while size >= 0 and (
        block := reader.read(min(size, _BLOCK_BYTES)) + reader.readline()
    ):
        yield block.removeprefix(bom)
        bom, size = b"", size - len(block)
