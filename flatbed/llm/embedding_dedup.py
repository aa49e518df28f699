"""Near-duplicate embedding detection using p-stable LSH and exact cosine verification.

Candidate pairs are never shuffled. Each task compares the vectors in a bucket with a matrix
multiplication and returns link counts and a spanning forest. Three optimizations handle skewed
buckets without changing the result:

- Identical vectors are deduplicated first, retaining their duplicate count.
- Vectors within half the threshold angle of a skewed bucket's centre form a *clique*. The triangle
  inequality guarantees they are all linked, so their links are counted without comparing them.
- Buckets still too large for one task are split into blocks, and each pair of blocks (a *tile*)
  is compared in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatbed import storage
from flatbed.functions.sql_text import column
from flatbed.llm.kernels import iter_sorted_groups, with_results
from flatbed.llm.stable_hashing import PStableLSH, group_by_dimension
from flatbed.operators.components import connected_components, compute_component_labels
from flatbed.operators.skew import lookup_join

MIN_COSINE = 0.95
BLOCK_ROWS = 1024

# How many of the largest buckets to search for cliques, and the approximate sample size per bucket.
# These only affect performance: vectors outside any clique are still compared block by block.
_MAX_CLIQUES = 256
_CENTRE_SAMPLE_SIZE = 24

_IS_VALID_VECTOR = """
    exists(vector, x -> x <> 0) AND forall(vector, x -> coalesce(abs(x) < double('inf'), false))
"""


def group_similar_vectors(
    df: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = 0.995,
    *,
    id_column: str = "vec_id",
    vector: str = "embedding",
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input vector.

    Two vectors of the same dimension are linked if they share an LSH bucket and their cosine
    similarity, in double precision, is at least ``min_cosine``. A pair exactly at the threshold
    shares a bucket with probability ``recall``. ``n_links`` counts the other directly linked rows,
    ``component_id`` is the smallest id in the connected component, and ``kept`` flags the rows
    with that id.

    Null, empty and zero vectors have no links, nor do vectors with null or non-finite elements.
    Duplicate input rows are preserved and linked to each other.
    """
    keyed_df = _with_digests(
        df.select(column(id_column), column(vector)).toDF("vec_id", "vector")
    )
    digests = storage.stage(keyed_df.drop("vector"), "vector-digests")
    lsh = PStableLSH.tuned(digests.count(), min_cosine, recall, seed)
    points = _with_cliques(_deduplicate_vectors(keyed_df, lsh), min_cosine, block_rows)

    links = _assign_tiles(points, block_rows).mapInArrow(
        partial(_compare_tiles, min_cosine), "node bigint, root bigint, links bigint"
    )
    links = storage.stage(links.union(_links_within_cliques(points)), "vector-links")

    joined_df = lookup_join(
        digests, _summarize_links(points, links), ["digest"], F.col("vec_id")
    )
    return joined_df.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(component_id, vec_id) <=> vec_id AS kept",
    )


def _with_digests(df: DataFrame) -> DataFrame:
    """Add ``digest``, a 128-bit hash of the vector, or null if the vector is invalid."""
    if dict(df.dtypes)["vector"] != "array<float>":
        df = df.withColumn("vector", F.col("vector").cast("array<double>"))
    hashes_sql = ", ".join(
        f"lpad(hex(xxhash64({salt}, vector)), 16, '0')" for salt in range(2)
    )
    return df.withColumn(
        "digest", F.expr(f"IF({_IS_VALID_VECTOR}, unhex(concat({hashes_sql})), NULL)")
    )


def _deduplicate_vectors(keyed_df: DataFrame, lsh: PStableLSH) -> DataFrame:
    """Return one row per distinct valid vector, materialized so that ``node`` ids are stable."""
    distinct_df = (
        keyed_df.filter(_IS_VALID_VECTOR)
        .groupBy("digest", "vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    hashed_df = with_results(
        distinct_df, F.col("vector"), lsh.buckets, "buckets array<bigint>"
    )
    return storage.stage(hashed_df, "points")


def _with_cliques(points: DataFrame, min_cosine: float, block_rows: int) -> DataFrame:
    """Add ``clique``, the id of the vector's dense cluster, or null if it is not in one."""
    first_table = points.selectExpr("buckets[0] AS bucket", "digest", "vector")
    skewed_buckets = (
        first_table.groupBy("bucket").count().filter(F.col("count") > block_rows // 2)
    )
    largest_buckets = skewed_buckets.orderBy(F.desc("count"), "bucket").limit(
        _MAX_CLIQUES
    )
    samples = (
        first_table.join(F.broadcast(largest_buckets), "bucket")
        .filter(f"pmod(xxhash64(digest), count) < {_CENTRE_SAMPLE_SIZE}")
        .groupBy("bucket", "count")
        .agg(F.collect_list("vector").alias("vectors"))
        .toArrow()
        .sort_by([("count", "descending"), ("bucket", "ascending")])
    )
    centres = [
        np.median(matrix / norms[:, None], axis=0)
        for vectors in samples["vectors"]
        for _, matrix, norms in group_by_dimension(vectors.values)
    ]
    if not centres:
        return points.withColumn("clique", F.lit(None).cast("int"))
    kernel = partial(_assign_cliques, centres, sqrt((1 + min_cosine) / 2) + 1e-12)
    return storage.stage(
        with_results(points, F.col("vector"), kernel, "clique int"), "cliques"
    )


def _assign_cliques(centres: list, min_cosine: float, vectors: pa.ListArray) -> list:
    cliques = np.full(len(vectors), None)
    for rows, matrix, norms in group_by_dimension(vectors):
        for index, centre in reversed(list(enumerate(centres))):
            if len(centre) == matrix.shape[1]:
                cliques[
                    rows[matrix @ centre > min_cosine * np.linalg.norm(centre) * norms]
                ] = index
    return [cliques]


def _links_within_cliques(points: DataFrame) -> DataFrame:
    members = points.filter("clique IS NOT NULL").select("node", "clique", "copies")
    cliques = members.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("n")
    )
    return members.join(F.broadcast(cliques), "clique").selectExpr(
        "node", "root", "n - copies"
    )


def _assign_tiles(points: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each vector, per hash table, to every tile that includes its block.

    Most buckets fit in one block, which is compared with itself. In larger buckets, members of the
    largest clique get dedicated blocks that do not need to be compared with each other.
    """
    entries = points.selectExpr("*", "posexplode(buckets) AS (table, bucket)")
    sizes = entries.groupBy("bucket", "clique").count()
    clique_size_sql = "IF(clique IS NULL, 0, count)"
    layouts = sizes.groupBy("bucket").agg(
        F.expr(f"max_by(clique, {clique_size_sql}) AS core"),
        F.expr(f"ceil(max({clique_size_sql}) / {block_rows}) AS core_blocks"),
        F.expr(
            f"ceil((sum(count) - max({clique_size_sql})) / {block_rows}) AS other_blocks"
        ),
        F.sum("count").alias("size"),
    )
    layouts = storage.stage(layouts.filter(F.col("size") > block_rows), "large-buckets")

    hash_sql = "xxhash64(node, bucket)"
    block_sql = f"IF(clique = core, other_blocks + pmod({hash_sql}, core_blocks), pmod({hash_sql}, others))"
    num_partners_sql = (
        "IF(clique = core, other_blocks, others + coalesce(core_blocks, 0))"
    )
    return (
        lookup_join(entries, layouts, ["bucket"], F.col("node"))
        .withColumn("others", F.expr("coalesce(other_blocks, 1)"))
        .filter("others > 0")
        .selectExpr(
            "*",
            f"{block_sql} AS block",
            f"explode(sequence(0L, {num_partners_sql} - 1)) AS partner",
        )
        .selectExpr(
            "bucket",
            "shiftleft(least(block, partner), 32) | greatest(block, partner) AS tile",
            "block <= partner AS is_row",
            "block >= partner AS is_column",
            "slice(buckets, 1, table) AS earlier",
            "coalesce(clique, -1 - node) AS clique",
            "node",
            "copies",
            "vector",
        )
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile")
    )


def _compare_tiles(min_cosine: float, batches: Iterator[pa.RecordBatch]) -> Iterator:
    for tile in iter_sorted_groups(batches, ["bucket", "tile"]):
        if len(tile) > 1:
            yield from _compare_tile(min_cosine, tile)


def _compare_tile(min_cosine: float, tile: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield the link count and component root of each linked node in the tile.

    A pair is counted only in the first hash table where it collides. Pairs within the same clique
    are skipped.
    """
    is_row, is_column, nodes, cliques, copies = (
        tile[name].to_numpy(zero_copy_only=False)
        for name in ("is_row", "is_column", "node", "clique", "copies")
    )
    for indices, matrix, norms in group_by_dimension(tile["vector"]):
        rows = np.flatnonzero(is_row[indices])
        columns = np.flatnonzero(is_column[indices])
        cosines = (
            matrix[rows] @ matrix[columns].T / np.outer(norms[rows], norms[columns])
        )
        a, b = np.nonzero(cosines >= min_cosine)
        a, b = indices[rows[a]], indices[columns[b]]
        should_count = (cliques[a] != cliques[b]) & ((a < b) | ~is_column[a])
        a, b = a[should_count], b[should_count]
        if not len(a):
            continue
        for buckets in tile["earlier"].flatten().to_numpy().reshape(len(tile), -1).T:
            is_new_pair = buckets[a] != buckets[b]
            a, b = a[is_new_pair], b[is_new_pair]
        links = np.bincount(np.r_[a, b], copies[np.r_[b, a]], len(tile)).astype(
            np.int64
        )
        roots = nodes[compute_component_labels(len(tile), a, b)]
        yield pa.record_batch({"node": nodes, "root": roots, "links": links}).filter(
            links > 0
        )


def _summarize_links(points: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``digest``, ``n_links`` and ``component_id`` for each distinct vector with links."""
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(links.selectExpr("node AS a", "root AS b"))
    linked_df = (
        points.join(link_counts, "node", "left")
        .join(components, "node", "left")
        .selectExpr(
            "digest",
            "first_id",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(component, node) AS component",
        )
    )
    linked_df = storage.stage(linked_df.filter("n_links > 0"), "linked-points")
    component_ids = linked_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labelled_df = lookup_join(linked_df, component_ids, ["component"], F.col("digest"))
    return storage.stage(
        labelled_df.select("digest", "n_links", "component_id"), "vector-groups"
    )
