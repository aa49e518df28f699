"""Size-limited, class-balanced sampling of labelled texts for model training."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatbed import storage
from flatbed.functions.sql_text import column
from flatbed.llm.kernels import sanitize_text

MAX_LABELS = 10_000

_MAX_TEXT_SIZE_DIVISOR = 16


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count (``rows``) and total text size (``text_bytes``) of a training sample.

    Texts are never truncated, so any text larger than 1/16 of ``text_bytes`` is skipped.
    """

    rows: int
    text_bytes: int


@dataclass(frozen=True)
class Sample:
    """Sampled texts and their ``labels``, encoded as indices into the sorted ``classes``.

    ``weights`` are inverse sampling rates that restore the source table's class distribution.
    """

    texts: pa.Array
    labels: np.ndarray
    classes: list
    weights: np.ndarray


def draw_balanced_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    limits: SampleLimits,
    id_column: str,
    text: str,
) -> Sample:
    """Sample roughly the same number of texts for each non-null label, selected by id hash.

    Ids are sampled from ``labels`` alone and then broadcast to avoid shuffling unsampled texts. The
    result is independent of either table's partitioning. Duplicate label rows are sampled once.
    """
    labelled_df = labels.select(
        column(id_column).alias("id"), column(label).alias("label")
    ).dropna()
    label_counts = labelled_df.groupBy("label").count().limit(MAX_LABELS + 1).toArrow()
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"{label} has more than {MAX_LABELS:,} different values")

    expected_rank = F.expr("(xxhash64(id) / pow(2, 64) + 0.5) * count")
    sampled_ids_df = (
        labelled_df.join(
            F.broadcast(docs.sparkSession.createDataFrame(label_counts)), "label"
        )
        .select("id", "label", expected_rank.alias("rank"))
        .filter(F.col("rank") <= limits.rows)
        .distinct()
        .orderBy("rank", "id", "label")
        .limit(limits.rows)
    )
    candidates_df = (
        docs.select(column(id_column).alias("id"), column(text).alias("text"))
        .join(F.broadcast(sampled_ids_df), "id")
        .withColumn("text", sanitize_text("text"))
    )
    collected = _collect_within_limits(candidates_df, limits)

    classes, class_ids, sample_counts = np.unique(
        collected["label"].to_numpy(), return_inverse=True, return_counts=True
    )
    source_counts = dict(
        zip(label_counts["label"].to_pylist(), label_counts["count"].to_pylist())
    )
    weights = (
        np.array([source_counts[value] for value in classes.tolist()]) / sample_counts
    )
    return Sample(
        collected["text"].combine_chunks(),
        class_ids,
        classes.tolist(),
        weights[class_ids],
    )


def _collect_within_limits(candidates_df: DataFrame, limits: SampleLimits) -> pa.Table:
    """Collect candidates in ascending ``rank`` order, up to the row and byte limits.

    The cutoff is computed from text sizes alone, so texts are never shuffled into a single task,
    regardless of their length or how many rows share a sampled id.
    """
    sized_df = candidates_df.selectExpr(
        "*", "octet_length(text) AS bytes", "xxhash64(text) AS digest"
    )
    sized_df = sized_df.filter(
        F.col("bytes") <= limits.text_bytes // _MAX_TEXT_SIZE_DIVISOR
    )
    staged_df = storage.stage(
        sized_df.withColumn("number", F.monotonically_increasing_id()), "sample"
    )

    sort_columns = ["rank", "id", "label", "digest", "number"]
    cumulative = Window.orderBy(*sort_columns).rowsBetween(Window.unboundedPreceding, 0)
    selected_df = (
        staged_df.select(*sort_columns, "bytes")
        .orderBy(*sort_columns)
        .limit(limits.rows)
        .withColumns(
            {
                "place": F.count("*").over(cumulative),
                "bytes": F.sum("bytes").over(cumulative),
            }
        )
        .filter(F.col("bytes") <= limits.text_bytes)
        .select("number", "place")
    )
    sample_df = staged_df.join(F.broadcast(selected_df), "number").select(
        "place", "label", "text"
    )
    return sample_df.toArrow().sort_by("place")
