"""Flatbed loads JSON and CSV event feeds into flat warehouse tables with schema evolution."""

from flatbed.loading.custom import fail_where
from flatbed.loading.loader import REPLAY_ERRORS, Loader, LoadReport
from flatbed.operators.routing import Route
from flatbed.operators.transforms import (
    ANALYTICS,
    EMAIL,
    READER,
    Derived,
    FeedRules,
    apply_transforms,
)
from flatbed.sinks.catalog import CatalogWarehouse
from flatbed.sinks.jdbc import JdbcWarehouse
from flatbed.sinks.journal import Journal
from flatbed.sources.archive import Archive
from flatbed.sources.landing import LandingFolder

__all__ = [
    "ANALYTICS",
    "EMAIL",
    "READER",
    "REPLAY_ERRORS",
    "Archive",
    "CatalogWarehouse",
    "Derived",
    "FeedRules",
    "JdbcWarehouse",
    "Journal",
    "LandingFolder",
    "LoadReport",
    "Loader",
    "Route",
    "apply_transforms",
    "fail_where",
]
