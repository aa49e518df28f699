"""Document-level quality rules and host-level blocking.

If most of a host's documents fail the rules, the rest are likely to be low quality too. Raw
failure rates are unreliable for hosts with few documents, so they are shrunk towards the corpus
rate using a beta prior estimated from all hosts (empirical Bayes smoothing).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatbed import storage
from flatbed.functions.sql_text import column
from flatbed.llm.kernels import sanitize_text, with_results
from flatbed.llm.ragged import factorize_pairs, raw_bytes, segment_reduce
from flatbed.llm.words import Words, split_words
from flatbed.operators.skew import lookup_join

SYMBOLS = b"#*$%&|<>"

_WHITESPACE = " \t\n\v\f\r"
_METRICS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"

# Minimum and maximum prior strength, as an equivalent number of documents per host.
_PRIOR_STRENGTH = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for failing a document and for blocking a host by its smoothed failure rate."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_host_failure_rate: float = 0.5


def evaluate_documents(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    host: str = "source",
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, quality metrics, and document and host results for each document.

    A document is ``kept`` unless it failed the rules (``base_failed``) or its host is blocked.
    Host matching is case-insensitive. Documents with a null or empty host are unrelated, so they
    are excluded from host statistics and evaluated on the rules alone. Duplicate rows are all
    counted.
    """
    normalized_host = F.nullif(F.lower(column(host).cast("string")), F.lit(""))
    input_df = docs.select(column(id_column), normalized_host, column(text)).toDF(
        "doc_id", "host", "text"
    )
    checked_df = storage.stage(
        check_rules(input_df, rules).drop("text"), "rule-results"
    )
    hosts = evaluate_hosts(checked_df, rules).select(
        "host", "host_failure_rate", "host_blocked"
    )
    return lookup_join(
        checked_df, hosts, ["host"], F.struct(*checked_df.columns)
    ).selectExpr(
        *checked_df.drop("host").columns,
        "NOT base_failed AND host_blocked IS NOT TRUE AS kept",
        "host",
        "host_failure_rate",
        "host_blocked IS TRUE AS host_blocked",
    )


def check_rules(docs: DataFrame, rules: QualityRules, text: str = "text") -> DataFrame:
    """Add ``base_failed`` and the following full-text metrics, which are all 0 for null text.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols``: the number of characters that appear in :data:`SYMBOLS`;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by a word n-gram that repeats in the text.
    """
    metrics_df = with_results(
        docs,
        sanitize_text(text),
        partial(_compute_metrics, rules.repeat_window),
        _METRICS_SCHEMA,
    )
    word_count = F.col("n_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    return metrics_df.withColumn(
        "base_failed", (word_count < rules.min_words) | is_repetitive
    )


def evaluate_hosts(checked_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return document and failure counts, smoothed failure rate and blocked flag per ``host``."""
    host_counts = (
        checked_df.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"), F.count_if("base_failed").alias("failures")
        )
    )
    host_counts = storage.stage(host_counts, "hosts")
    alpha, beta = estimate_beta_prior(host_counts)
    smoothed_rate = (F.col("failures") + alpha) / (F.col("documents") + alpha + beta)
    is_blocked = smoothed_rate > rules.max_host_failure_rate
    return host_counts.withColumns(
        {"host_failure_rate": smoothed_rate, "host_blocked": is_blocked}
    )


def estimate_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate alpha and beta from each host's ``documents`` and ``failures``.

    Uses Kleinman's method of moments for unequal group sizes: the prior variance is the variance
    of the rates in excess of binomial noise. Without overdispersion, the strongest prior is used.
    """
    num_hosts, num_docs, failures, squared_sizes, squared_rates = (
        host_counts.selectExpr(
            "count(*)",
            "sum(documents)",
            "sum(failures)",
            "sum(pow(documents, 2))",
            "sum(pow(failures, 2) / documents)",
        ).first()
    )
    if not num_hosts:
        return 1.0, 1.0

    mean, (min_strength, strength) = failures / num_docs, _PRIOR_STRENGTH
    effective_dof = num_docs - squared_sizes / num_docs - (num_hosts - 1)
    if 0 < mean < 1 and effective_dof > 0:
        chi_square = (squared_rates - num_docs * mean**2) / (mean * (1 - mean))
        if (correlation := (chi_square - (num_hosts - 1)) / effective_dof) > 0:
            strength = min(max(1 / correlation - 1, min_strength), strength)
    return mean * strength, (1 - mean) * strength


def _compute_metrics(window: int, texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    data, offsets = raw_bytes(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    return [
        words.counts,
        segment_reduce(np.add, lengths[words.ids], words.bounds),
        np.diff(np.searchsorted(np.flatnonzero(is_symbol[data]), offsets)),
        _count_duplicate_lines(texts),
        _count_repeated_words(words, window),
    ]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = Words.from_lists(pc.split_pattern(texts, "\n"))
    has_word = (
        pc.binary_length(pc.ascii_trim(lines.vocabulary, _WHITESPACE)).to_numpy() > 0
    )
    is_duplicate = has_word[lines.ids]
    is_duplicate[np.unique(lines.owners << 32 | lines.ids, return_index=True)[1]] = (
        False
    )
    return segment_reduce(np.add, is_duplicate, lines.bounds)


def _count_repeated_words(words: Words, window: int) -> np.ndarray:
    """Count the words in each text that are covered by a repeated n-gram of length ``window``.

    N-grams are compared exactly by prefix doubling: longer n-grams get ids from pairs of shorter
    ones. Word ids are scoped to their text, so an n-gram that crosses a text boundary is unique.
    """
    ngram_ids = factorize_pairs(words.owners, words.ids)
    length = 1
    while length < window:
        step = min(length, window - length)
        ngram_ids = factorize_pairs(ngram_ids[:-step], ngram_ids[step:])
        length = length + step
    starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    is_covered = np.zeros(len(words.ids), bool)
    for offset in range(window):
        is_covered[starts + offset] = True
    return segment_reduce(np.add, is_covered, words.bounds)
