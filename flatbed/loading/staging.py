"""The first phase of a load: parse each line once and stage the rows for validation.

Validation and the appends both read the staged rows, so the data written is exactly the data that
was validated, even if a landed file is overwritten during the load.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatbed import storage
from flatbed.loading.custom import CustomLoad
from flatbed.loading.table_load import BLOCK_WRITE_OPTIONS, can_broadcast
from flatbed.operators.faults import explain_defects
from flatbed.operators.feed_rows import (
    FeedRows,
    build_group_blocks,
    group_routes_by_parsing,
)
from flatbed.operators.routing import (
    Route,
    targets_any_route,
    is_routed,
    route_within_groups,
)
from flatbed.operators.validation import Catalog, TableLimits
from flatbed.session import run_concurrently
from flatbed.sources.base import FileSource, filter_by_files

# Blocks are partitioned by a bitmask of their matching routes, so each route can prune partitions.
# Beyond this many routes, bits are reused and routes that share one are separated by a read filter.
_ROUTE_BITS = 63


class StagingArea:
    """Stages the transformed rows of all source files, or only those ``wanted``, in scratch space.

    JSON routes share one scan, CSV routes share another, and each custom route has its own. A file
    that several routes transform in the same way is parsed and stored once.
    """

    def __init__(
        self,
        spark: SparkSession,
        routes: Sequence[Route],
        source: FileSource,
        wanted: DataFrame | None,
    ):
        self._source, self._wanted = source, wanted
        self._by_route: dict[str, FeedRows] = {}
        self._custom: dict[str, CustomLoad] = {}
        routes_by_scan: dict[tuple, list[Route]] = {}
        for route in routes:
            routes_by_scan.setdefault(
                (route.is_json, route.is_custom and route.name), []
            ).append(route)
        self._feeds = run_concurrently(
            spark, self._stage, list(routes_by_scan.values()) or [[]]
        )

    def feed(self, only: Route | None = None) -> FeedRows:
        """Return the staged rows for all routes, or for the route given as ``only``."""
        if only is not None:
            return self._by_route[only.name]
        blocks = reduce(DataFrame.unionByName, [feed.blocks for feed in self._feeds])
        return FeedRows(
            blocks, [route for feed in self._feeds for route in feed.routes]
        )

    def transform_failures(self) -> DataFrame | None:
        """Return the files that failed on a custom route, each with its route and ``error``."""
        failures = [load.failures() for load in self._custom.values()]
        return reduce(DataFrame.union, failures) if failures else None

    def declared_type(self, routes: Sequence[Route], column: str) -> str | None:
        """Return a column's type in the transform output, if all routes are custom and agree on it."""
        if not all(route.is_custom for route in routes):
            return None
        types = set().union(
            *[self._custom[route.name].declared_types[column] for route in routes]
        )
        return types.pop() if len(types) == 1 else None

    def faults(
        self,
        files: DataFrame,
        name_bytes: int,
        catalog: Catalog,
        limits: Mapping[str, TableLimits],
    ) -> DataFrame:
        """Run :func:`explain_defects` for ``files``, broadcasting their names if ``name_bytes`` allows."""
        feed = self.feed()
        file_names = files.select("file_name")
        if can_broadcast(name_bytes):
            blocks = feed.blocks.join(
                file_names.hint("broadcast"), "file_name", "left_semi"
            )
        else:
            blocks = filter_by_files(feed.blocks, file_names, "row_lines")
        filtered_feed = FeedRows(blocks, feed.routes)
        pre_transform_defects = [load.faults() for load in self._custom.values()]
        defects = reduce(
            DataFrame.union,
            pre_transform_defects,
            explain_defects(filtered_feed, catalog, limits),
        )
        return self._source.with_line_numbers(defects)

    def _stage(self, routes: list[Route]) -> FeedRows:
        lines = self._source.scan(is_routed(routes), self._wanted)
        if any(route.is_custom for route in routes):
            (custom_route,) = routes
            self._custom[custom_route.name] = CustomLoad(custom_route, lines)
            return self._by_route.setdefault(
                custom_route.name, self._custom[custom_route.name].feed()
            )

        groups = group_routes_by_parsing(routes)
        conditions = {
            route.name: f"{targets_any_route(group[:1])} AND {is_routed([route])}"
            for group in groups
            for route in group
        }
        bits = {
            name: f"{1 << index % _ROUTE_BITS}L"
            for index, name in enumerate(conditions)
        }
        bitmask_sql = " | ".join(
            [
                "0L",
                *[f"IF({conditions[name]}, {bits[name]}, 0L)" for name in conditions],
            ]
        )
        blocks = build_group_blocks(lines, groups, numbered=True)
        options = BLOCK_WRITE_OPTIONS if any(route.is_json for route in routes) else {}
        tagged_blocks = blocks.selectExpr("*", f"{bitmask_sql} AS routes")
        staged_blocks = storage.stage(
            tagged_blocks, "staging", options, partition_by=["routes"]
        )
        for route in routes:
            matching_blocks = staged_blocks.filter(
                f"(routes & {bits[route.name]}) <> 0 AND {conditions[route.name]}"
            )
            route_blocks = matching_blocks.withColumn("table_name", F.lit(route.name))
            self._by_route[route.name] = FeedRows(route_blocks, [route])
        return FeedRows(
            route_within_groups(staged_blocks.drop("routes"), groups), routes
        )
