"""Pack tokenized documents into fixed-length training sequences with little padding.

:func:`split_into_chunks` tokenizes and chunks documents, :func:`pack_chunks` assigns each chunk a
sequence and offset, and :func:`assemble_sequences` concatenates the token IDs. Token IDs are stored
as binary values of little-endian uint32, which are much cheaper in Spark than arrays.
"""

from __future__ import annotations

import struct
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatbed import storage
from flatbed.functions.sql_text import column
from flatbed.llm.kernels import sanitize_text, with_results
from flatbed.llm.packing_plan import Pattern, plan_sequences
from flatbed.llm.ragged import binary_array, lengths_to_offsets, list_array, ranges
from flatbed.llm.tokenizing import Tokenize
from flatbed.session import create_local_dataframe

WINDOW = 4096

# Same-length chunks are indexed in runs (salt buckets). The run table is broadcast, so cap its size.
_MAX_RUNS = 100_000
_MIN_RUN_CHUNKS = 256


def split_into_chunks(
    docs: DataFrame,
    tokenize: Tokenize,
    end_id: int,
    window: int = WINDOW,
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per chunk: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``token_ids``.

    ``end_id`` is appended to every document, so a null or empty text has one token. Only documents
    longer than the window are split, into full windows plus a remainder.
    """
    text_df = docs.select(column(id_column), column(text)).toDF("doc_id", "text")
    schema = "doc_tokens bigint, pieces array<binary>"
    chunked_df = with_results(
        text_df,
        sanitize_text("text"),
        partial(_tokenize_and_chunk, tokenize, end_id, window),
        schema,
    )
    return chunked_df.selectExpr(
        "doc_id", "doc_tokens", "posexplode(pieces)"
    ).selectExpr(
        "doc_id",
        f"pos * {window}L AS start",
        "octet_length(col) DIV 4 AS length",
        "doc_tokens",
        "col AS token_ids",
    )


def pack_chunks(chunks_df: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add a consecutive, zero-based ``sequence_id`` and the chunk's ``offset`` in that sequence.

    ``chunks_df`` must have ``doc_id``, ``start`` and a ``length`` between 1 and ``window``.
    Duplicate rows are placed separately. The packing plan is built from the length histogram and
    maps the n-th chunk of each length to a position, so chunks are shuffled once, to index them.
    """
    column_names = [
        name
        for name in chunks_df.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    positional_cols = [
        column(name).alias(f"c{index}") for index, name in enumerate(column_names)
    ]
    staged_df = chunks_df.select(
        "doc_id", "start", "length", F.struct(*positional_cols).alias("piece")
    )
    staged_df = storage.stage(staged_df, "pieces")

    lengths_df = staged_df.selectExpr(
        f"IF(length BETWEEN 1 AND {window}, length, 0) AS length"
    )
    histogram = dict(lengths_df.groupBy("length").count().collect())
    placements_df = create_local_dataframe(
        chunks_df.sparkSession,
        _compute_placements(plan_sequences(histogram, window)),
        "length bigint, first bigint, last bigint, sequence bigint, offset bigint, abreast bigint",
    )
    joined_df = _index_within_length(staged_df, histogram).join(
        F.broadcast(placements_df), "length"
    )
    return (
        joined_df.filter("number BETWEEN first AND last")
        .selectExpr(
            "piece.*",
            "sequence + (number - first) DIV abreast",
            "offset + (number - first) % abreast * length",
        )
        .toDF(*column_names, "sequence_id", "offset")
    )


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``token_ids`` and ``pieces`` (ordered chunks).

    Each sequence is padded to the window size unless its length is a power of two.
    """
    sorted_chunks = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, start, length, token_ids)))"
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(
        sorted_chunks.alias("all"), F.sum("length").alias("n")
    )
    padded_size_sql = f"CAST(4 * IF(n & (n - 1) = 0, n, {window}) AS INT)"
    concat_ids_sql = "aggregate(`all`.token_ids, X'', (ids, more) -> concat(ids, more))"
    return sequences_df.selectExpr(
        "sequence_id",
        f"rpad({concat_ids_sql}, {padded_size_sql}, X'{struct.pack('<I', pad_id).hex()}') AS token_ids",
        "transform(`all`, p -> struct(p.offset, p.doc_id, p.start, p.length)) AS pieces",
    )


def _compute_placements(patterns: Sequence[Pattern]) -> list[tuple]:
    """Map index ranges of same-length chunks to their target sequences and offsets."""
    placements = []
    placed_counts = Counter()
    sequence_id = 0
    for chunk_counts, repeats in patterns:
        offset = 0
        for length, chunks_per_sequence in chunk_counts.items():
            first_index = placed_counts[length]
            placed_counts[length] += chunks_per_sequence * repeats
            placements.append(
                (
                    length,
                    first_index,
                    placed_counts[length] - 1,
                    sequence_id,
                    offset,
                    chunks_per_sequence,
                )
            )
            offset += chunks_per_sequence * length
        sequence_id += repeats
    return placements


def _index_within_length(
    chunks_df: DataFrame, histogram: Mapping[int, int]
) -> DataFrame:
    """Add ``number``, a zero-based index per length. Frequent lengths are salted to avoid skew."""
    run_size = max(sum(histogram.values()) // _MAX_RUNS, _MIN_RUN_CHUNKS)
    run_counts = [
        (length, -(-count // run_size)) for length, count in histogram.items()
    ]
    run_counts = create_local_dataframe(
        chunks_df.sparkSession, run_counts, "length bigint, runs bigint"
    )
    salted_df = chunks_df.join(F.broadcast(run_counts), "length").withColumn(
        "run", F.expr("pmod(xxhash64(doc_id, start), runs)")
    )
    run_offset = F.expr(
        "sum(count) OVER (PARTITION BY length ORDER BY run) - count AS before"
    )
    run_offsets_df = (
        salted_df.groupBy("length", "run").count().select("length", "run", run_offset)
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "run").orderBy("doc_id", "start")
    )
    return salted_df.join(F.broadcast(run_offsets_df), ["length", "run"]).select(
        "length", "piece", (F.col("before") + row_number - 1).alias("number")
    )


def _tokenize_and_chunk(
    tokenize: Tokenize, end_id: int, window: int, texts: pa.Array
) -> list:
    ids, offsets = tokenize(texts)
    ids = np.insert(ids, offsets[1:], end_id)
    token_counts = np.diff(offsets) + 1
    chunk_counts = -(-token_counts // window)
    starts = np.repeat(
        lengths_to_offsets(token_counts)[:-1], chunk_counts
    ) + window * ranges(0, chunk_counts)
    chunks = binary_array(ids, 4 * np.r_[starts, len(ids)]).cast(pa.binary())
    return [token_counts, list_array(chunks, lengths_to_offsets(chunk_counts))]
