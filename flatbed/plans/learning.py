"""Jobs that use load history to suggest tables for unrouted files and cluster load errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flatbed import storage
from flatbed.functions.sql_text import literal
from flatbed.operators.blocks import SUMS, decode_blocks
from flatbed.operators.components import connected_components
from flatbed.operators.grouping import aggregate
from flatbed.operators.routing import FILE_TABLE_KEYS, single_matching_table_sql
from flatbed.operators.skew import with_group_totals
from flatbed.plans.audit import get_errors_with_signatures
from flatbed.sources.archive import Archive

# Smoothing: the assumed probability that a feed sends a field absent from its training files.
_UNSEEN_FIELD_RATE = 0.001
# Files that landed on these days of the month are held out as the test set.
_HELD_OUT_DAYS = (5, 10, 15, 20, 25, 30)

_WORD_PATTERN = literal(r"[\p{L}_]{2,}")
# With 24 bands of two hashes, signatures with Jaccard similarity 0.5 collide 99.9% of the time.
_MINHASH_BANDS = 24


def learn_file_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a target table for every file with records, using only its field names.

    The model is naive Bayes over field presence, trained on files with exactly one route.
    Files from some landing days are held out of training and given the role ``test``.
    """
    archive = Archive(spark, data_dir)
    blocks = decode_blocks(archive.lines(), ["file_name"], detail=SUMS).filter(
        "records > 0"
    )
    # Add a sentinel field that no feed can send, so the join pairs every file with every table.
    fields = blocks.selectExpr(
        "file_name", "explode(array_append(chunks.column_name, 'ANY')) AS field"
    )
    files = archive.files().selectExpr(
        "file_name",
        f"{single_matching_table_sql(archive.routes)} AS known_table",
        f"""CASE WHEN known_table IS NULL THEN 'unlabelled'
                 WHEN day(landed_at) IN {_HELD_OUT_DAYS} THEN 'test'
                 ELSE 'train' END AS role""",
    )
    features = storage.stage(fields.distinct().join(files, "file_name"), "file-fields")
    weights = storage.stage(
        _compute_field_weights(features.filter("role = 'train'")), "field-weights"
    )
    scores = aggregate(
        features.join(weights, "field", "left"),
        ["file_name", "role", "known_table", "candidate"],
        "sum(weight) AS score",
    )
    return aggregate(
        scores,
        ["file_name", "role", "known_table"],
        "max(struct(score, candidate)).candidate AS suggested_table",
    )


def _compute_field_weights(train_df: DataFrame) -> DataFrame:
    """Compute the log-likelihood contribution of each ``field`` for each ``candidate`` table.

    Fields never seen in a table contribute zero, so the model is no larger than the table schemas.
    Weights are scaled by 1e6 and stored as integers, so sums don't depend on the order of addition.
    """
    counts = aggregate(
        train_df, ["known_table AS candidate", "field"], "count(*) AS files"
    )
    rates = counts.selectExpr(
        "*",
        f"""{_UNSEEN_FIELD_RATE} + {1 - 2 * _UNSEEN_FIELD_RATE}
            * files / max(files) OVER (PARTITION BY candidate) AS rate""",
    )
    intercept = "sum(IF(field = 'ANY', 0, ln(1 - rate))) OVER (PARTITION BY candidate)"
    weight = (
        f"IF(field = 'ANY', {intercept}, ln(rate / (1 - rate) / {_UNSEEN_FIELD_RATE}))"
    )
    return rates.selectExpr("candidate", "field", f"BIGINT(1e6 * {weight}) AS weight")


def cluster_error_messages(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.5
) -> DataFrame:
    """Cluster failed files by error cause so they can be repaired and replayed together.

    Error signatures are linked when their words have a Jaccard similarity of at least
    ``min_similarity``. Clusters are the connected components, so their number needn't be known.
    Returns one row per cluster, file and table; ``cause`` is the cluster's most frequent signature.
    """
    errors = get_errors_with_signatures(Archive(spark, data_dir).table("audit_events"))
    file_errors = aggregate(
        errors,
        [*FILE_TABLE_KEYS, "signature"],
        "count(*) AS errors",
        "max(logged_at) AS last_seen_at",
    )
    file_errors = storage.stage(file_errors, "errors")
    signatures = aggregate(
        file_errors,
        ["signature", "xxhash64(signature) AS node"],
        "sum(errors) AS errors",
    )
    signatures = storage.stage(signatures, "signatures")

    components = connected_components(
        _find_similar_signatures(signatures, min_similarity)
    )
    members = signatures.join(components, "node", "left").selectExpr(
        "signature", "errors", "coalesce(component, node) AS component"
    )
    agg_specs = {
        "top": ("max", "struct(errors, signature)"),
        "cluster_errors": ("sum", "errors"),
    }
    clusters = with_group_totals(
        members, ["component"], "signature", agg_specs
    ).selectExpr("signature", "top.signature AS cause", "cluster_errors")
    return aggregate(
        file_errors.join(storage.stage(clusters, "clusters"), "signature"),
        ["xxhash64(cause) AS cluster_id", "cause", "cluster_errors", *FILE_TABLE_KEYS],
        "sum(errors) AS errors",
        "max(last_seen_at) AS last_seen_at",
    )


def _find_similar_signatures(signatures: DataFrame, min_similarity: float) -> DataFrame:
    """Return edges between signatures with similar word sets, using MinHash LSH.

    Bucket members are compared with a single pivot rather than pairwise, so the cost is linear in
    the number of signatures. Pivots are chosen independently for each band.
    """

    def min_hash_sql(seed: int) -> str:
        return f"array_min(transform(words, word -> xxhash64(word, band, {seed})))"

    words = f"array_distinct(regexp_extract_all(replace(signature, '<file>'), {_WORD_PATTERN}, 0))"
    buckets = (
        signatures.selectExpr("node", f"{words} AS words")
        .filter("size(words) > 0")
        .selectExpr("*", f"explode(sequence(1, {_MINHASH_BANDS})) AS band")
        .selectExpr(
            "*", f"xxhash64(band, {min_hash_sql(0)}, {min_hash_sql(1)}) AS bucket"
        )
    )
    pivot_agg = {"pivot": ("min", "struct(xxhash64(node, band) AS draw, node, words)")}
    similarity = "size(array_intersect(words, pivot.words)) / size(array_union(words, pivot.words))"
    return (
        with_group_totals(buckets, ["bucket"], "node", pivot_agg)
        .filter(f"{similarity} >= {min_similarity}D")
        .selectExpr("node AS a", "pivot.node AS b")
    )
