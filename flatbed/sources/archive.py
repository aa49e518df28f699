"""A folder of Parquet tables that holds feeds, their routes and the loader's state.

Each job in :mod:`flatbed.plans` reads only the tables it needs from an archive. A table called
``name`` is stored as the file or folder ``name.parquet``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from flatbed import storage
from flatbed.operators.feed_rows import FeedRows
from flatbed.operators.reshape import narrowed
from flatbed.operators.routing import Route
from flatbed.operators.validation import Catalog
from flatbed.session import collect_metadata
from flatbed.sources.base import filter_by_files, repartition_lines

#: Tables with a fixed schema. Schemas of parsed event tables are inferred from their files.
SCHEMAS = {
    "feed_routes": "table_name string, dir string, database_name string, schema_name string,"
    " file_format string, transforms array<string>",
    "warehouse_columns": "table_name string, column_name string, ordinal int, sql_type string",
    "landed_files": "file_name string, landed_at timestamp_ntz",
    "feed_lines": "file_name string, line_no bigint, body string",
    "failed_queue": "message_id bigint, file_name string, sent_at timestamp_ntz",
    "audit_events": "msg_type string, logged_at timestamp_ntz, row_count bigint, error string,"
    " column_name string, file_name string, table_name string",
    "raw_uploads": "file_name string, landed_at timestamp_ntz, content binary",
    "handled_messages": "message_id bigint, file_name string",
    "failure_details": "logged_at timestamp_ntz, file_name string, table_name string,"
    " reason string, column_name string, line_no bigint, bad_lines bigint, message string",
}

#: Approximate micro-batch size when streaming a backlog. Limits reprocessing after a restart.
BYTES_PER_BATCH = 256 << 30


class Archive:
    """A reader for an archive folder. Can replace a landing folder as the source of a load."""

    root = ""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(storage.escape_glob(self.path(name)))

    def fields(self, name: str, *paths: str) -> DataFrame:
        """Read a table with its schema pruned to the dotted ``paths``, which may traverse arrays.

        Spark doesn't prune the nested fields of arrays that are exploded or used in a predicate.
        """
        schema = narrowed(
            self.table(name).schema, [tuple(path.split(".")) for path in paths]
        )
        return self.spark.read.schema(schema).parquet(
            storage.escape_glob(self.path(name))
        )

    def stream(self, name: str, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
        """Read a table as a stream of its existing and newly added files."""
        reader = self.spark.readStream.schema(self.table(name).schema)
        # Use a glob so the path can also be a single file, which the file stream source would reject.
        pattern = f"{storage.escape_glob(self.folder)}/{{{name}}}.parquet"
        return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(pattern)

    @cached_property
    def routes(self) -> list[Route]:
        rows = collect_metadata(self.table("feed_routes"), "routes")
        return sorted(
            (Route(**row.asDict()) for row in rows), key=lambda route: route.table_name
        )

    @property
    def json_routes(self) -> list[Route]:
        return [route for route in self.routes if route.is_json]

    @cached_property
    def catalog(self) -> Catalog:
        """The warehouse table schemas recorded in the archive, with columns in ordinal order."""
        rows = collect_metadata(self.table("warehouse_columns"), "warehouse columns")
        catalog: dict[str, dict[str, str]] = {}
        for row in sorted(rows, key=lambda row: (row.ordinal, row.column_name)):
            catalog.setdefault(row.table_name, {})[row.column_name] = row.sql_type
        return catalog

    def files(self) -> DataFrame:
        return self.table("landed_files")

    def lines(self) -> DataFrame:
        """Return all archived lines, including those from files not listed in :meth:`files`."""
        return repartition_lines(self.table("feed_lines"))

    def landed(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to rows whose ``file_name`` is listed in :meth:`files`."""
        return df.join(self.files(), "file_name", "left_semi")

    def feed_rows(
        self, routes: list[Route] | None = None, landed_only: bool = False, **options
    ) -> FeedRows:
        """Parse and transform the feed lines for ``routes``, or for all routes by default.

        Jobs that aggregate per file should apply :meth:`landed` after aggregating, which avoids the
        extra file name scan that ``landed_only`` requires. ``options`` are passed to
        :meth:`FeedRows.parse`.
        """
        lines_df = self.lines()
        if landed_only:
            # Materialize the few unlisted names so Spark knows their size and won't shuffle lines.
            names_df = self.table("feed_lines").select("file_name").distinct()
            unlisted_df = storage.stage(
                names_df.join(self.files(), "file_name", "left_anti"), "unlisted"
            )
            lines_df = lines_df.join(unlisted_df, "file_name", "left_anti")
        return FeedRows.parse(
            lines_df, self.routes if routes is None else routes, **options
        )

    def named(self, names_df: DataFrame) -> Archive:
        return self

    def scan(self, condition: str = "true", only: DataFrame | None = None) -> DataFrame:
        lines_df = self.lines().filter(condition)
        return lines_df if only is None else filter_by_files(lines_df, only)

    def with_line_numbers(self, df: DataFrame) -> DataFrame:
        return df
