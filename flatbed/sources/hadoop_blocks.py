"""Decompress Snappy and LZ4 files in the Hadoop block format, which Arrow can't read.

Hadoop and Spark write these files as a sequence of blocks. Each block starts with its uncompressed
size, followed by length-prefixed compressed chunks until that size is reached. Sizes are 4-byte
big-endian integers.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import pyarrow as pa

from flatbed.session import ship_module_to_executors

ship_module_to_executors(__name__)

# Header and end marker of a standard LZ4 frame with independent blocks of up to 4 MB.
_LZ4_HEADER = bytes.fromhex("04224d18 607073")
_LZ4_END = bytes(4)

# At best, a Snappy instruction expands 3 bytes into 64.
_MAX_SNAPPY_RATIO = 22


def open_snappy(stored: pa.NativeFile) -> io.RawIOBase:
    """Open a decompressed stream over a Snappy file. Reading a corrupt block raises ``OSError``."""
    return _ChunkReader(_chunks(stored, _decompress_snappy))


def open_lz4(stored: pa.NativeFile) -> io.RawIOBase:
    """Open a decompressed stream over an LZ4 file. See :func:`open_snappy`."""
    return _ChunkReader(_chunks(stored, _decompress_lz4))


class _ChunkReader(io.RawIOBase):
    def __init__(self, chunks: Iterator[bytes]):
        self._chunks = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        remaining = self._rest or memoryview(next(self._chunks, b""))
        size = min(len(buffer), len(remaining))
        buffer[:size], self._rest = remaining[:size], remaining[size:]
        return size


def _chunks(
    stored: pa.NativeFile, decompress: Callable[[bytes], bytes]
) -> Iterator[bytes]:
    file_size = stored.size()

    def read_exact(size: int) -> bytes:
        if stored.tell() + size > file_size:
            raise OSError("the file ends within a block")
        return stored.read(size)

    while stored.tell() < file_size:
        remaining_bytes = int.from_bytes(read_exact(4), "big")
        while remaining_bytes:
            chunk = decompress(read_exact(int.from_bytes(read_exact(4), "big")))
            if (remaining_bytes := remaining_bytes - len(chunk)) < 0:
                raise OSError("a block is longer than it says")
            yield chunk


def _decompress_snappy(chunk: bytes) -> bytes:
    """Decompress a chunk, decoding the uncompressed size Arrow needs from its varint prefix."""
    size = 0
    for i, byte in enumerate(chunk[:5]):
        size |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            break
    if size > _MAX_SNAPPY_RATIO * len(chunk):
        raise OSError("a chunk states an impossible size")
    return pa.decompress(chunk, size, "snappy", asbytes=True)


def _decompress_lz4(chunk: bytes) -> bytes:
    """Decompress a chunk of unknown uncompressed size by wrapping it in a standard LZ4 frame."""
    frame = _LZ4_HEADER + len(chunk).to_bytes(4, "little") + chunk + _LZ4_END
    return pa.CompressedInputStream(pa.BufferReader(frame), "lz4").read()
