"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flatbed import storage
from flatbed.functions.sql_text import column, make_unique_name
from flatbed.llm.hamming_balls import link_fingerprints
from flatbed.llm.kernels import sanitize_text, with_results
from flatbed.llm.ragged import lengths_to_offsets, ranges, raw_bytes, segment_reduce
from flatbed.llm.words import split_words
from flatbed.operators.components import connected_components
from flatbed.operators.skew import lookup_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHINGLE_SEED = 42


def with_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text: str = "text"
) -> DataFrame:
    """Add a bigint ``fingerprint`` column: the strict bitwise majority of the shingle hashes.

    ASCII letters are lowercased. Shingles are space-joined word n-grams and are not deduplicated.
    A text with fewer than ``shingle_words`` words forms a single shingle. Null texts and texts
    with no words get fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    kernel = partial(_compute_fingerprints, shingle_words)
    return with_results(docs, sanitize_text(text), kernel, "fingerprint bigint")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``; the
    search is exact. ``component_id`` is the smallest id in the document's connected component.
    Null ids sort last, and duplicate rows are preserved.
    """
    grouped_df = _with_representatives(
        docs, shingle_words, max_distance, id_column, text
    )
    return grouped_df.selectExpr(
        "doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate each group to exactly one row with the smallest id, preserving all columns."""
    join_keys = [id_column, make_unique_name("_digest", docs.columns)]
    keep_flag = make_unique_name("_leads", docs.columns)
    duplicates_df = (
        _with_representatives(docs, shingle_words, max_distance, id_column, text)
        .groupBy("doc_id", "digest")
        .agg(
            F.bool_or(F.col("leader") == _dedup_sort_key()).alias("leads"),
            F.count("*").alias("n"),
        )
        .filter("NOT leads OR n > 1")
    )
    duplicates_df = storage.stage(duplicates_df.drop("n"), "duplicates").toDF(
        *join_keys, keep_flag
    )

    hashed_df = docs.withColumn(join_keys[1], F.xxhash64(sanitize_text(text)))
    flagged_df = lookup_join(
        hashed_df, duplicates_df, join_keys, F.struct(*map(column, join_keys))
    )
    deduped_df = flagged_df.filter(F.col(keep_flag).isNull())
    if not duplicates_df.filter(keep_flag).isEmpty():
        deduped_df = deduped_df.union(
            flagged_df.filter(keep_flag).dropDuplicates(join_keys)
        )
    return deduped_df.drop(join_keys[1], keep_flag)


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, id_column: str, text: str
) -> DataFrame:
    """Return each row's id, text digest, fingerprint and group representative (``leader``).

    The representative is the group's first row by sort key. Fingerprints are deduplicated before
    the similarity search, so exact duplicates add no search cost.
    """
    texts_df = docs.select(column(id_column), sanitize_text(text)).toDF(
        "doc_id", "text"
    )
    hashed_df = with_fingerprints(texts_df, shingle_words)
    hashed_df = hashed_df.selectExpr(
        "doc_id", "xxhash64(text) AS digest", "fingerprint"
    )
    hashed_df = storage.stage(hashed_df, "fingerprints")

    distinct_df = hashed_df.groupBy("fingerprint").agg(
        F.min(_dedup_sort_key()).alias("first"), F.count("*").alias("copies")
    )
    distinct_df = storage.stage(distinct_df, "distinct-fingerprints")
    edges_df = link_fingerprints(distinct_df.select("fingerprint"), max_distance)
    components_df = connected_components(edges_df).toDF("fingerprint", "component")

    duplicates_df = (
        distinct_df.join(components_df, "fingerprint", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        )
    )
    duplicates_df = storage.stage(duplicates_df, "shared-fingerprints")
    representatives_df = duplicates_df.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    mapping_df = lookup_join(
        duplicates_df, representatives_df, ["component"], F.col("fingerprint")
    )
    mapping_df = storage.stage(mapping_df.select("fingerprint", "leader"), "leaders")
    joined_df = lookup_join(
        hashed_df, mapping_df, ["fingerprint"], F.struct("doc_id", "digest")
    )
    return joined_df.withColumn("leader", F.coalesce("leader", _dedup_sort_key()))


def _dedup_sort_key() -> Column:
    return F.struct(F.isnull("doc_id").alias("anonymous"), "doc_id", "digest")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    words = split_words(pc.ascii_lower(texts.cast(pa.string())))
    word_bytes, offsets = raw_bytes(
        pc.binary_join_element_wise(words.vocabulary, "", " ").take(words.ids)
    )
    counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0
    )
    starts = ranges(words.bounds[:-1], counts)
    ends = np.minimum(starts + shingle_words, np.repeat(words.bounds[1:], counts))

    data = word_bytes.tobytes()
    byte_ranges = zip(offsets[starts].data, (offsets[ends] - 1).data)
    hashes = np.fromiter(
        (xxh64_intdigest(data[start:end], SHINGLE_SEED) for start, end in byte_ranges),
        "<u8",
    )

    byte_lanes = np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8).T)
    bounds = lengths_to_offsets(counts)
    bit_counts = [
        segment_reduce(np.add, lane >> bit & 1, bounds)
        for lane in byte_lanes
        for bit in range(8)
    ]
    majority = 2 * np.stack(bit_counts, axis=1).astype(np.int64) > counts[:, None]
    return [np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()]
