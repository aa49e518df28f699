"""Snapshot a live deployment as an archive for the jobs in :mod:`flatbed.plans` to read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flatbed.loading.loader import Loader
from flatbed.operators.routing import Route
from flatbed.operators.skew import with_row_number
from flatbed.operators.transforms import BUILT_IN_TRANSFORMS
from flatbed.operators.validation import INTERNAL_COLUMNS
from flatbed.session import create_local_dataframe
from flatbed.sources.archive import SCHEMAS, Archive
from flatbed.sources.landing import Listing


def write_snapshot(loader: Loader, listing: Listing, folder: str) -> Archive:
    """Write the landed files, routes, table schemas, log and queue as tables in a new ``folder``.

    Archives reference transforms by name, so routes with chained or user-defined ones are excluded.
    """
    spark = loader.journal.spark
    transform_names = {rules: name for name, rules in BUILT_IN_TRANSFORMS.items()}
    routes = [
        route
        for route in loader.routes
        if not route.is_custom
        and all(rules in transform_names for rules in route.transforms)
    ]

    def serialize_route(route: Route) -> tuple:
        location = route.name, route.dir, route.database_name, route.schema_name
        return (
            *location,
            route.file_format,
            [transform_names[rules] for rules in route.transforms],
        )

    catalog = {route.name: loader.tables[route.name].columns() for route in routes}
    columns = [
        (table, name, ordinal, sql_type)
        for table, schema in catalog.items()
        for ordinal, (name, sql_type) in enumerate(schema.items(), 1)
        if name not in INTERNAL_COLUMNS
    ]
    body_sql = "coalesce(body, raise_error('unreadable file: ' || file_name)) AS body"
    lines = listing.scan().selectExpr("file_name", "line_no AS position", body_sql)
    tables: dict[str, DataFrame] = {
        "feed_routes": create_local_dataframe(
            spark, list(map(serialize_route, routes)), SCHEMAS["feed_routes"]
        ),
        "warehouse_columns": create_local_dataframe(
            spark, columns, SCHEMAS["warehouse_columns"]
        ),
        "landed_files": listing.files(),
        "feed_lines": with_row_number(lines, "file_name", ["position"], "line_no").drop(
            "position"
        ),
        "audit_events": loader.journal.events(),
        "failed_queue": loader.journal.queue(),
    }
    archive = Archive(spark, folder)
    for name, df in tables.items():
        df.write.parquet(archive.path(name))
    return archive
