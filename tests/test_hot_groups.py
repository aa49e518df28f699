"""Check that skew-aware operators, which split large groups, match their standard equivalents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from flatbed.operators.components import connected_components
from flatbed.operators.skew import (
    BROADCAST_SETTING,
    lookup_join,
    with_group_totals,
    with_previous_row,
    with_row_number,
)
from flatbed.session import create_local_dataframe, settings
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.support.model import find_connected_components

ORDERED_WINDOW_SQL = "OVER (PARTITION BY feed ORDER BY id)"


@pytest.fixture
def rows(spark):
    """Yield a skewed DataFrame, with AQE coalescing disabled so the hot key spans partitions."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark.range(1000).selectExpr("IF(id % 5 = 0, id % 7, 3) AS feed", "id")


def test_with_row_number_matches_window_row_number(rows):
    expected = rows.selectExpr("*", f"row_number() {ORDERED_WINDOW_SQL}")
    assert_same_rows(
        with_row_number(rows, "feed", ["id"], "number"), collect_rows(expected)
    )


def test_with_previous_row_matches_window_lag(rows):
    result = with_previous_row(rows, "feed", ["id"]).select("feed", "id", "previous.id")
    assert_same_rows(
        result, collect_rows(rows.selectExpr("*", f"lag(id) {ORDERED_WINDOW_SQL}"))
    )


def test_with_group_totals_matches_window_sum(rows):
    result = with_group_totals(rows, ["feed"], "id", {"total": ("sum", "id")})
    assert_same_rows(
        result, collect_rows(rows.selectExpr("*", "sum(id) OVER (PARTITION BY feed)"))
    )


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_lookup_join_handles_skewed_and_null_keys(spark, limit):
    skewed_df = spark.range(3000).selectExpr(
        "IF(id % 2 = 0, 7, nullif(id % 50, 1)) AS key", "id _salt"
    )
    lookup_df = create_local_dataframe(
        spark, [(7, "hot"), (None, "none"), (3, "cold")], "key bigint, tag string"
    )
    tags_by_key = dict(collect_rows(lookup_df))

    with settings(spark, {BROADCAST_SETTING: str(limit)}):
        result = lookup_join(skewed_df, lookup_df, ["key"], F.col("_salt"))

    assert ("SortMergeJoin" in get_physical_plan(result)) == (limit == 0)
    assert_same_rows(
        result,
        [(key, id_, tags_by_key.get(key)) for key, id_ in collect_rows(skewed_df)],
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(40_000).selectExpr("IF(id % 2 = 0, 0, id) AS key", "id")
    lookup_df = spark.range(100).selectExpr("id AS key", "id AS tag")
    with settings(
        spark, {BROADCAST_SETTING: "0", "spark.sql.adaptive.enabled": "false"}
    ):
        result = lookup_join(skewed_df, lookup_df, ["key"], F.col("id"))
        partition_stats = collect_rows(
            result.groupBy(F.spark_partition_id()).agg(F.count("*"), F.max("tag"))
        )
    assert max(row_count for _, row_count, _ in partition_stats) < 10_000


@pytest.mark.parametrize("batch_rows", [1, 10_000])
def test_connected_components_handles_chains_stars_and_self_loops(spark, batch_rows):
    nodes = random.Random(3).sample(range(-(2**61), 2**61), 500)
    chain_edges = zip(nodes[:200], nodes[1:201])
    star_edges = [(nodes[300], leaf) for leaf in nodes[301:450]]
    edges = [
        *chain_edges,
        *star_edges,
        *zip(nodes[450:475], nodes[475:]),
        (nodes[0], nodes[0]),
    ]

    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        result = connected_components(
            create_local_dataframe(spark, edges, "a bigint, b bigint")
        )

    nodes_by_component: dict[int, list] = {}
    for node, component in collect_rows(result):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, find_connected_components(edges))
    )
