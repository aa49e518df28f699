"""An isolated test environment with its own landing folder, warehouse and journal."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import SparkSession

from flatbed import CatalogWarehouse, Journal, LandingFolder, Loader, LoadReport, Route
from flatbed.sinks.base import Warehouse
from tests.support.compare import collect_rows


class Site:
    def __init__(
        self,
        spark: SparkSession,
        folder: Path,
        *routes: Route,
        warehouse: Warehouse | None = None,
    ):
        self.root = folder / "landing"
        self.root.mkdir()
        self.landing = LandingFolder(spark, str(self.root))
        self.journal = Journal(spark, str(folder / "journal"))
        self.loader = Loader(
            routes, warehouse or CatalogWarehouse.scratch(spark), self.journal
        )
        self.tables = self.loader.tables

    def land(self, file_name: str, content: str | bytes) -> None:
        path = self.root / file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)

    def load(self, **options) -> dict:
        return outcomes(self.loader.load(self.landing.listing(), **options))

    def values(self, table: str, column: str) -> list:
        column_values = [
            value for (value,) in collect_rows(self.tables[table].read().select(column))
        ]
        return sorted(column_values, key=lambda value: (value is None, value))


def outcomes(report: LoadReport) -> dict:
    """Map each file name to its loaded row count, falling back to its error, then its status."""
    return {
        file_name: row_count if row_count is not None else error or status
        for file_name, _, status, row_count, error in collect_rows(report.outcomes)
    }
