"""Map file names to landing folder paths and resolve those paths on executors."""

from __future__ import annotations

import re
from urllib.parse import quote

import pyarrow.fs

from flatbed.session import ship_module_to_executors

ship_module_to_executors(__name__)

#: Suffix of the folder that holds the additional numbered segments of a large restored file.
SEGMENTS_SUFFIX = ".segments"

# Characters that could hide a file, allow path traversal, or mimic a compression or segment suffix.
_UNSAFE_NAME_PATTERN = re.compile(r"(?<![^/])[_./]|/$|\.(?!(?:json|csv)$)")


def encode_name(name: str) -> str:
    """Percent-encode any ``name`` as a relative path that Spark lists and reads as plain text."""
    return _UNSAFE_NAME_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", quote(name, safe="/ +")
    )


def segment_path(path: str, segment: int) -> str:
    return f"{path}{SEGMENTS_SUFFIX}/{segment}" if segment else path


def resolve_arrow_filesystem(root: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop path."""
    return pyarrow.fs.FileSystem.from_uri(
        quote(root, safe="/:@").replace("s3a://", "s3://", 1)
    )
