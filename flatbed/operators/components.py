"""Connected components of a graph with 64-bit node ids, computed by iterative contraction."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatbed import storage
from flatbed.operators.skew import lookup_join
from flatbed.session import ship_module_to_executors

ship_module_to_executors(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with its ``component``, a member node's id.

    Nodes with only self-loops are omitted. Each iteration ranks the nodes by a reseeded hash and
    merges every node into the lowest-ranked node reachable within a batch of edges, which is at
    least as good as its lowest-ranked neighbour. This shrinks both chains and clusters by a
    constant factor, so the iteration count is logarithmic in the largest component's size (Lacki,
    Mirrokni and Wlodarczyk, "Connected Components at Scale via Local Contractions", 2018).
    """
    edges = _normalize_edges(edges)
    mappings = []
    while not mappings or not edges.isEmpty():
        mapping_df = _choose_representatives(edges, seed=len(mappings))
        mappings.append(mapping_df)
        edges = _normalize_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "a", mapping_df, "b"), "b", mapping_df, "a"
            )
        )

    components_df = mappings.pop()
    for mapping_df in reversed(mappings):
        components_df = storage.stage(
            _relabel_nodes(mapping_df, "component", components_df, "node"), "components"
        )
    return components_df


def compute_component_labels(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's component, given the edges ``src``-``dst``."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_df = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return storage.stage(canonical_df.distinct(), "edges")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    ranked_df = edges.selectExpr(
        "a", "b", f"xxhash64(a, {seed}) AS x", f"xxhash64(b, {seed}) AS y"
    )
    candidates_df = ranked_df.mapInArrow(
        partial(map, _find_local_representatives), "node bigint, candidate bigint"
    )
    representative = F.expr(
        f"min_by(candidate, xxhash64(candidate, {seed})) AS component"
    )
    return storage.stage(candidates_df.groupBy("node").agg(representative), "merges")


def _find_local_representatives(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints, ranks = np.concatenate(
        [column.to_numpy() for column in edges.columns]
    ).reshape(2, -1)
    nodes, first_indices, inverse_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    rank_order = np.argsort(ranks[first_indices])
    roots = compute_component_labels(
        len(nodes), *np.argsort(rank_order)[inverse_indices].reshape(2, -1)
    )
    return pa.record_batch(
        {"node": nodes[rank_order], "candidate": nodes[rank_order][roots]}
    )


def _relabel_nodes(
    df: DataFrame, node_col: str, components_df: DataFrame, salt_col: str
) -> DataFrame:
    """Replace each node id in ``node_col`` with its component id, if it has one."""
    joined_df = lookup_join(
        df, components_df.toDF(node_col, "_new"), [node_col], F.col(salt_col)
    )
    return joined_df.withColumn(node_col, F.coalesce("_new", node_col)).drop("_new")
