"""Tests for task memory usage when reading a landed file. The input is synthetic."""

from __future__ import annotations

import tracemalloc

from pyarrow.fs import LocalFileSystem

from flatbed.sources import lines


def test_reading_large_split_uses_bounded_memory(tmp_path):
    """Each split ends exactly where a line starts, and that line must be read exactly once."""
    split_size, num_lines = 16 << 20, 80_000
    (path := tmp_path / "file").write_bytes(
        b"".join(b"%0510d\r\n" % n for n in range(num_lines))
    )
    length = path.stat().st_size
    splits = (
        (
            "f",
            i,
            lines._read_file_blocks(
                LocalFileSystem(), str(path), length, start, split_size
            ),
        )
        for i, start in enumerate(range(0, length, split_size))
    )
    lines_read = 0
    # Warm up before tracing: Arrow lazily imports modules on the first batch in a process.
    list(lines._to_record_batches([("f", 0, iter([b"0"]))]))
    tracemalloc.start()
    try:
        for batch in lines._to_record_batches(splits):
            for body in batch["body"]:
                assert body.as_py() == b"%0510d" % lines_read
                lines_read += 1
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert lines_read == num_lines
    assert peak_bytes < split_size / 4
