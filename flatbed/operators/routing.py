"""Route files to their target tables."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from flatbed.functions.sql_text import case, is_one_of, literal
from flatbed.operators.transforms import PASSTHROUGH, FeedRules, Transform, resolve

FILE_FORMATS = ("json", "csv")

#: The unit of loading, logging and retrying: one file for one route, identified by its ``name``.
FILE_TABLE_KEYS = ["file_name", "table_name"]


@dataclass(frozen=True)
class Route:
    """Sends every file whose name contains ``dir`` through ``transforms`` into a table.

    This is a literal substring match: ``api/an`` also matches ``api/analytics``. End ``dir`` with
    a slash to prevent that. ``dir`` may start with a suffix of the landing directory's path, or be
    the URI of that directory or one of its ancestors.
    """

    table_name: str
    dir: str
    file_format: str = "json"
    transforms: Sequence[str | Transform] = ()
    database_name: str = "prod"
    schema_name: str = "etl"
    #: Shown as ``table_name`` in outcomes and the audit log. See :func:`disambiguate_route_names`.
    name: str | None = None
    #: Whether custom transforms run per file rather than on all files that share a schema.
    file_by_file: bool = False
    #: The landing directory that file names are relative to. Set at load time.
    root: str = ""

    def __post_init__(self):
        if self.file_format not in FILE_FORMATS:
            raise ValueError(
                f"unknown file format {self.file_format!r} for {self.table_name!r}"
            )
        object.__setattr__(self, "transforms", tuple(map(resolve, self.transforms)))
        object.__setattr__(self, "name", self.name or self.table_name)

    @property
    def target(self) -> str:
        """The fully qualified table name."""
        return f"{self.database_name}.{self.schema_name}.{self.table_name}"

    @property
    def is_json(self) -> bool:
        return self.file_format == "json"

    @property
    def rules(self) -> FeedRules:
        """The rules for raw lines: a JSON route's leading ``FeedRules``, else ``PASSTHROUGH``."""
        return self.transforms[0] if self._starts_with_rules else PASSTHROUGH

    @property
    def functions(self) -> Sequence[Transform]:
        """The transforms applied after the :attr:`rules`. They require a parsed DataFrame."""
        return self.transforms[1:] if self._starts_with_rules else self.transforms

    @property
    def is_custom(self) -> bool:
        return bool(self.functions)

    @property
    def _starts_with_rules(self) -> bool:
        return (
            self.is_json
            and bool(self.transforms)
            and isinstance(self.transforms[0], FeedRules)
        )


def disambiguate_route_names(routes: Iterable[Route]) -> list[Route]:
    """Rename each route that duplicates an earlier route's name to ``database.schema.table:dir``.

    The audit log identifies routes by name, so add new routes at the end or name them explicitly.
    """
    routes_by_name: dict[str, Route] = {}
    for r in routes:
        name = f"{r.target}:{r.dir}" if r.name in routes_by_name else r.name
        if name in routes_by_name:
            raise ValueError(f"two routes have the same name, {name!r}")
        routes_by_name[name] = replace(r, name=name)
    return list(routes_by_name.values())


def route(
    df: DataFrame, routes: Sequence[Route], keep_unrouted: bool = False
) -> DataFrame:
    """Emit each row once per route that matches its ``file_name``, adding ``table_name``.

    Routes are configuration, so they are inlined in the expression and no join is needed. With
    ``keep_unrouted``, unmatched files are kept with a null ``table_name``.
    """
    tables_sql = _matching_tables_sql(routes)
    if keep_unrouted:
        return df.selectExpr(
            "*", f"explode_outer(array_compact({tables_sql})) AS table_name"
        )
    return _explode_tables(df, tables_sql)


def route_to_groups(df: DataFrame, groups: Sequence[Sequence[Route]]) -> DataFrame:
    """Like :func:`route`, but emit each row once per matching group, named for its first route."""
    match_exprs = [
        f"IF({is_routed(group)}, {literal(group[0].name)}, NULL)" for group in groups
    ]
    return _explode_tables(df, f"array({', '.join(match_exprs) or 'STRING(NULL)'})")


def route_within_groups(df: DataFrame, groups: Sequence[Sequence[Route]]) -> DataFrame:
    """Fan out each row assigned to a group to the routes in that group that match its file."""
    if all(len(group) == 1 for group in groups):
        return df
    tables_by_group = {
        literal(group[0].name): _matching_tables_sql(group) for group in groups
    }
    grouped_df = df.withColumnRenamed("table_name", "route_group")
    return _explode_tables(
        grouped_df, case("route_group", tables_by_group, "NULL")
    ).select(df.columns)


def single_matching_table_sql(routes: Sequence[Route]) -> str:
    """Build SQL for the table that ``file_name`` routes to; null unless exactly one route matches."""
    tables_sql = f"array_compact({_matching_tables_sql(routes)})"
    return f"IF(size({tables_sql}) = 1, {tables_sql}[0], NULL)"


def is_routed(routes: Iterable[Route]) -> str:
    """SQL predicate: any of the routes matches ``file_name``. Supports Parquet filter pushdown."""
    return f"({' OR '.join(map(_route_matches_sql, routes)) or 'false'})"


def targets_any_route(routes: Iterable[Route]) -> str:
    """SQL predicate: ``table_name`` is the name of one of the routes."""
    return is_one_of("table_name", [r.name for r in routes])


def _explode_tables(df: DataFrame, tables_sql: str) -> DataFrame:
    return df.selectExpr("*", f"explode({tables_sql}) AS table_name").filter(
        "table_name IS NOT NULL"
    )


def _matching_tables_sql(routes: Sequence[Route]) -> str:
    match_exprs = [
        f"IF({_route_matches_sql(r)}, {literal(r.name)}, NULL)" for r in routes
    ]
    return f"array({', '.join(match_exprs) or 'STRING(NULL)'})"


def _route_matches_sql(each: Route) -> str:
    conditions = [f"contains(file_name, {literal(each.dir)})"]
    if each.root:
        root, route_dir = (
            re.sub("^file:/+", "/", path) for path in (f"{each.root}/", each.dir)
        )
        if root.startswith(route_dir):
            return "true"
        prefixes = [
            route_dir[i:]
            for i in range(1, len(route_dir) + 1)
            if root.endswith(route_dir[:i])
        ]
        conditions += [
            f"startswith(file_name, {literal(prefix)})" for prefix in prefixes
        ]
    return f"({' OR '.join(conditions)})"
