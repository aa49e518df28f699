"""Tests for reading Spark-compressed files. All data, including corrupt input, is synthetic."""

from __future__ import annotations

import bz2
import gzip

import pytest

from flatbed import Route
from flatbed.session import create_local_dataframe
from flatbed.sources.uploads import UploadSource
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.sites import Site

CODEC_EXTENSIONS = {
    "gzip": ".gz",
    "deflate": ".deflate",
    "bzip2": ".bz2",
    "snappy": ".snappy",
    "lz4": ".lz4",
}


def compress_with_spark(spark, output_dir, lines: list[str], codec: str) -> bytes:
    df = create_local_dataframe(spark, list(zip(lines)), "value string")
    df.coalesce(1).write.text(str(output_dir), compression=codec)
    (path,) = output_dir.glob(f"part-*{CODEC_EXTENSIONS[codec]}")
    return path.read_bytes()


def make_uploads(spark, contents: dict[str, bytes], **options) -> UploadSource:
    uploads_df = create_local_dataframe(
        spark, list(contents.items()), "file_name string, content binary"
    )
    return UploadSource(uploads_df, **options)


@pytest.mark.parametrize("codec", CODEC_EXTENSIONS)
def test_scan_decompresses_valid_files_and_marks_corrupt_files_unreadable(
    spark, tmp_path, codec
):
    """The short lines span multiple compression blocks; the long line forms a multi-chunk block."""
    short_lines = [f"line {i} " * 20 for i in range(3000)]
    lines = [*short_lines, " ".join(short_lines), "", "é"]
    extension = CODEC_EXTENSIONS[codec]
    compressed = compress_with_spark(spark, tmp_path / "whole", lines, codec)
    contents = {
        "whole": compressed,
        "no lines": compress_with_spark(spark, tmp_path / "none", [], codec),
        "no bytes": b"",
        "cut off": compressed[: len(compressed) // 2],
        "garbled": compressed[:8] + b"\xff" * 64 + compressed[72:],
        "plain": b"not compressed at all",
    }
    files = {name + extension: content for name, content in contents.items()}

    scanned_rows = sorted(
        collect_rows(make_uploads(spark, files, packed=[extension]).scan())
    )

    assert [body for name, _, body in scanned_rows if name.startswith("whole")] == lines
    assert not [name for name, _, _ in scanned_rows if name.startswith("no ")]
    unreadable_files = {
        name.removesuffix(extension) for name, _, body in scanned_rows if body is None
    }
    assert unreadable_files == {"cut off", "garbled", "plain"}


def test_landing_directory_load_supports_every_codec(spark, tmp_path):
    site = Site(spark, tmp_path, Route("web", "web/"))
    for codec, extension in CODEC_EXTENSIONS.items():
        content = compress_with_spark(
            spark, tmp_path / codec, [f'{{"codec":"{codec}"}}'], codec
        )
        site.land(f"web/whole{extension}", content)
        site.land(f"web/cut{extension}", content[:-3])

    expected_loads = {
        f"web/whole{extension}": 1 for extension in CODEC_EXTENSIONS.values()
    }
    expected_failures = {
        f"web/cut{extension}": "unreadable_file"
        for extension in CODEC_EXTENSIONS.values()
    }
    assert site.load() == expected_loads | expected_failures
    assert site.values("web", "codec") == sorted(CODEC_EXTENSIONS)


def test_upload_source_decompresses_only_gzip_by_default(spark):
    contents = {
        "a.gz": gzip.compress(b"a"),
        "in/.gz": gzip.compress(b"b"),
        "c.bz2": b"c",
    }
    assert_same_rows(make_uploads(spark, contents).scan().select("body"), zip("abc"))
    bzip2_source = make_uploads(spark, {"d.bz2": bz2.compress(b"d")}, packed=[".bz2"])
    assert_same_rows(bzip2_source.scan().select("body"), [("d",)])
