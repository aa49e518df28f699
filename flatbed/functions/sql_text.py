"""SQL quoting for untrusted identifiers and values from feed data."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_NEEDS_ESCAPING = re.compile(r"'|\$\{|[^ -~]")


def literal(text: str) -> str:
    """Quote ``text`` as a SQL string expression.

    Text that needs escaping is hex-encoded, so quotes and Spark's ``${...}`` variable substitution
    have no effect.
    """
    if _NEEDS_ESCAPING.search(text):
        return f"CAST(X'{text.encode().hex()}' AS STRING)"
    return f"r'{text}'"


def is_one_of(expression: str, values: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate, or ``false`` if ``values`` is empty."""
    in_list = ", ".join(literal(value) for value in values)
    return f"{expression} IN ({in_list})" if in_list else "false"


def case(expression: str, results: Mapping[object, str], otherwise: str) -> str:
    """Build a SQL ``CASE`` on ``expression``, or return ``otherwise`` if there are no branches."""
    branches = " ".join(
        f"WHEN {value} THEN {result}" for value, result in results.items()
    )
    return (
        f"(CASE {expression} {branches} ELSE {otherwise} END)"
        if branches
        else otherwise
    )


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a top-level column by name, even if the name contains dots or backticks."""
    return F.col(identifier(name))


def make_unique_name(name: str, existing_names: Iterable[str]) -> str:
    """Append underscores to ``name`` until it is not in ``existing_names``, ignoring case."""
    lowercase_names = {existing.lower() for existing in existing_names}
    while name.lower() in lowercase_names:
        name += "_"
    return name
