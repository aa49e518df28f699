"""DuckDB SQL statements for the reports that can be expressed in SQL."""

from __future__ import annotations

from importlib import resources


def read_sql_statement(report: str) -> str:
    return (
        resources.files(__package__)
        .joinpath(f"sql/{report}.sql")
        .read_text(encoding="utf-8")
    )
