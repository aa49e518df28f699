"""List and read feed files in a landing folder."""

from __future__ import annotations

import posixpath
import re
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from flatbed import storage
from flatbed.functions.sql_text import literal
from flatbed.operators.grouping import aggregate
from flatbed.session import create_local_dataframe
from flatbed.sources.file_names import SEGMENTS_SUFFIX
from flatbed.sources.lines import CODECS, LINES_PER_PART, read_parts
from flatbed.sources.manifest import MANIFEST_SCHEMA, FileLister, list_files

_ABSOLUTE_PATH_PATTERN = re.compile(r"/|[A-Za-z][A-Za-z0-9+.-]*:/")
_SEGMENT_PATTERN = literal(re.escape(SEGMENTS_SUFFIX) + r"/-?[0-9]+\z")
_IS_COMPRESSED = " OR ".join(
    f"endswith(piece.path, '{extension}')" for extension in CODECS
)

# Opening a file costs about as much as reading this many bytes.
_FILE_OPEN_COST_BYTES = 32 << 10
_MIN_PART_BYTES = 1 << 20
_MAX_PART_BYTES = 16 << 20
_PARTS_PER_TASK = 8


@dataclass(frozen=True)
class LandingFolder:
    """Plain or compressed files under ``root``, each named by its relative path.

    Following Spark's convention, files and folders that start with ``_`` or ``.`` are hidden, so a
    producer can upload under a hidden name and then rename. Tasks list and read the folder through
    PyArrow's file systems.
    """

    spark: SparkSession
    root: str
    #: Whether the folder was restored from an archive. If so, paths are percent-encoded names and
    #: large files have additional segments in a separate folder.
    restored: bool = False
    #: Number of entries a task lists before deferring the remaining subfolders to other tasks.
    entries_per_task: int = 20_000

    def __post_init__(self):
        object.__setattr__(
            self, "root", storage.qualify_path(self.spark, str(self.root)).rstrip("/")
        )

    def listing(self, name: str = "") -> Listing:
        """List the current files, optionally limited to one file or subfolder."""
        if (rows := self._lister.single_file(name)) is None:
            return self.named(
                create_local_dataframe(self.spark, [(name,)], "file_name string")
            )
        read_cost = sum(
            piece["length"] + _FILE_OPEN_COST_BYTES
            for row in rows
            for piece in row["pieces"]
        )
        manifest_df = create_local_dataframe(
            self.spark, [tuple(row.values()) for row in rows], MANIFEST_SCHEMA
        )
        return Listing(self, manifest_df, (read_cost, _MAX_PART_BYTES + 1))

    def named(self, names_df: DataFrame) -> Listing:
        """List only the files for the given ``file_name`` values, which must be distinct."""
        return Listing(self, list_files(self._lister, names_df))

    def name_of(self, location: str) -> str:
        """Resolve the name, full path or URI of a file or subfolder to its relative name."""
        if not _ABSOLUTE_PATH_PATTERN.match(location):
            name = location if self.restored else posixpath.normpath(location)
            if self.restored or name.partition("/")[0] not in (".", ".."):
                return name
            location = f"{self.root}/{name}"
        elif not location.startswith("/") and not storage.exists(self.spark, location):
            location = unquote(location)
        path = f"{storage.qualify_path(self.spark, location)}/"
        if not path.startswith(f"{self.root}/"):
            raise ValueError(f"{location!r} isn't in the landing folder {self.root!r}")
        relative_path = path.removeprefix(self.root).strip("/")
        return unquote(relative_path) if self.restored else relative_path

    def file_name_at(self, uri_sql: str) -> str:
        """Build SQL that extracts the file name from ``uri_sql``, a URI from Spark's readers."""
        prefix = storage.uri_without_scheme(self.spark, self.root).rstrip("/") + "/"
        path_sql = _percent_decode_sql(
            f"substr({uri_sql}, instr({uri_sql}, {literal(prefix)}) + {len(prefix)})"
        )
        return (
            _percent_decode_sql(f"regexp_replace({path_sql}, {_SEGMENT_PATTERN}, '')")
            if self.restored
            else path_sql
        )

    @property
    def _lister(self) -> FileLister:
        return FileLister(self.root, self.restored, self.entries_per_task)


class Listing:
    """A :class:`FileSource` over a point-in-time listing of a landing folder.

    Filters are applied to the ``manifest``, so only matching files are opened and no content is
    shuffled. Files that arrive later are picked up by the next listing.
    """

    def __init__(
        self, folder: LandingFolder, manifest_df: DataFrame, costs: tuple | None = None
    ):
        self.root = folder.root
        self.manifest = manifest_df
        self._cores = folder.spark.sparkContext.defaultParallelism
        self._known_costs = costs

    def files(self) -> DataFrame:
        return self.manifest.select("file_name", "landed_at")

    def is_empty(self) -> bool:
        return not self._costs[0]

    def named(self, names_df: DataFrame) -> Listing:
        return self

    def scan(self, condition: str = "true", only: DataFrame | None = None) -> DataFrame:
        selected_df = self.manifest.filter(condition)
        if only is not None:
            selected_df = selected_df.join(only, "file_name", "left_semi")
        size_sql = (
            f"IF({_IS_COMPRESSED}, greatest(piece.length, 1), {self._part_bytes})"
        )
        ranges_sql = f"""transform(sequence(0, greatest(piece.length - 1, 0), {size_sql}),
            start -> struct(piece.path AS path, piece.length AS length, start, {size_sql} AS size))"""
        parts_df = selected_df.selectExpr(
            "file_name",
            f"posexplode(flatten(transform(pieces, piece -> {ranges_sql}))) AS (part, at)",
        ).select("file_name", "part", "at.*")
        num_parts = self._costs[0] // self._part_bytes + 1
        num_partitions = max(min(num_parts, self._cores), num_parts // _PARTS_PER_TASK)
        return read_parts(parts_df.repartition(num_partitions), self.root)

    def with_line_numbers(self, df: DataFrame) -> DataFrame:
        """Convert per-part line numbers to per-file ones, rescanning only files that need it."""
        if self._costs[1] <= self._part_bytes:
            return df
        df = storage.stage(df, "lines")
        part_sql = f"line_no DIV {LINES_PER_PART}"
        if (later_parts_df := df.filter(f"{part_sql} > 0")).isEmpty():
            return df
        lines_df = self.scan(only=later_parts_df)
        offsets_df = aggregate(
            lines_df, ["file_name", f"{part_sql} AS part"], "count(*) AS n"
        ).selectExpr(
            "* EXCEPT (n)",
            "sum(n) OVER (PARTITION BY file_name ORDER BY part) - n AS before",
        )
        line_no_sql = f"line_no % {LINES_PER_PART} + IF(part = 0, 0, before) AS line_no"
        joined_df = df.selectExpr("*", f"{part_sql} AS part").join(
            offsets_df, ["file_name", "part"], "left"
        )
        return joined_df.selectExpr("* EXCEPT (line_no)", line_no_sql).select(
            df.columns
        )

    @cached_property
    def _costs(self) -> tuple[int, int]:
        """The total read cost in bytes, and the part size needed to avoid splitting any file."""
        unsplit_size_sql = f"IF(size(pieces) > 1, {_MAX_PART_BYTES + 1}, length)"
        agg_exprs = (
            f"sum(length + {_FILE_OPEN_COST_BYTES}) AS total",
            f"max({unsplit_size_sql}) AS whole",
        )
        pieces_df = self.manifest.selectExpr("pieces", "inline(pieces)")
        return self._known_costs or pieces_df.selectExpr(*agg_exprs).fillna(0).first()

    @property
    def _part_bytes(self) -> int:
        return min(max(self._costs[0] // self._cores, _MIN_PART_BYTES), _MAX_PART_BYTES)


def _percent_decode_sql(expr: str) -> str:
    """Build SQL that percent-decodes ``expr``, preserving literal plus signs."""
    return f"url_decode(replace({expr}, '+', '%2B'))"
