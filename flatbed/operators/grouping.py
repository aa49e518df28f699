"""Grouping and aggregation helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: For distinct-count sketches: 2^14 registers give a standard error of 0.8%.
SKETCH_PRECISION = 14


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute ``agg_exprs``, all given as SQL expressions."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, agg_exprs))


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: str, limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows per group by SQL ``order_by``, ranked from 1 in ``rank_col``.

    Spark also applies the limit map-side, so large groups are truncated before the shuffle.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order_by}) AS {rank_col}"
    return df.selectExpr("*", rank_expr).filter(f"{rank_col} <= {limit}")
