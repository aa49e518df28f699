"""Isolate the files that cause a job to fail when its error doesn't identify them."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

_FILE_HASH_SQL = "xxhash64(file_name)"


def bisect_failures(
    files: DataFrame,
    try_process: Callable[[str], Exception | None],
    map_fn: Callable[[Callable, list], Iterable] = map,
) -> dict[str, Exception]:
    """Process all ``files``, bisecting each failing group until the failing files are isolated.

    ``try_process`` takes a SQL condition on ``file_name`` and returns None if the matching files
    need no retry, or the error otherwise. The result maps each isolated file to its error.
    """
    failures = {}

    def process_or_split(condition: str) -> list[str]:
        if (error := try_process(condition)) is None:
            return []
        bounds = f"min({_FILE_HASH_SQL})", f"max({_FILE_HASH_SQL})", "min(file_name)"
        low, high, file_name = files.filter(condition).selectExpr(*bounds).first()
        if low == high:
            failures[file_name] = error
            return []
        middle = (low + high) // 2
        return [
            f"{_FILE_HASH_SQL} BETWEEN {a}L AND {b}L"
            for a, b in [(low, middle), (middle + 1, high)]
        ]

    conditions = ["true"]
    while conditions:
        conditions = [
            half for halves in map_fn(process_or_split, conditions) for half in halves
        ]
    return failures
