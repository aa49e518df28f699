"""Test the array helpers shared by the operators."""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given
from hypothesis import strategies as st

from flatbed.llm.kernels import (
    MAX_BATCH_SIZE,
    iter_sorted_groups,
    sanitize_text,
    with_results,
)
from flatbed.llm.ragged import batch_slices
from flatbed.llm.sampling import SampleLimits, draw_balanced_sample
from flatbed.llm.words import TokenCache, split_terms, split_words, subword_hashes
from tests.llm.support import documents, with_conflicting_columns
from tests.support.compare import assert_same_rows

TEXTS = st.lists(st.text("aB é,\t\n\x0b\x1c\xa0😀", max_size=12), max_size=5)


def as_lists(words) -> list[list[str]]:
    flat_words = words.vocabulary.take(words.ids).to_pylist()
    return [flat_words[start:end] for start, end in pairwise(words.bounds)]


@given(TEXTS)
def test_word_and_term_splitting_matches_regex(texts):
    sliced = pa.array(["before", *texts])[1:]
    assert as_lists(split_words(sliced)) == [
        re.findall(r"[^ \t-\r]+", text) for text in texts
    ]
    terms = [re.findall("[abé]+", text.lower()) for text in texts]
    assert as_lists(split_terms(sliced, r"\PL+")) == terms


@given(st.lists(st.text("ab😀", min_size=1, max_size=6), max_size=6))
def test_subword_hashes_match_iff_ngrams_are_equal(words):
    hashes, bounds = subword_hashes(pa.array(words, pa.string()), range(2, 5, 2))
    ngrams = [
        [
            padded[i : i + n]
            for i in range(len(padded))
            for n in (2, 4)
            if i + n <= len(padded)
        ]
        for padded in (f"<{word}>" for word in words)
    ]
    assert np.diff(bounds).tolist() == list(map(len, ngrams))
    flat_ngrams = [ngram for word_ngrams in ngrams for ngram in word_ngrams]
    assert (
        len(set(flat_ngrams)) == len(set(hashes)) == len(set(zip(flat_ngrams, hashes)))
    )


def test_batch_slices_respect_size_limit_and_cover_all_rows():
    bounds = [
        (batch.start, batch.stop)
        for batch in batch_slices(np.array([2, 3, 0, 9, 1, 1]), 5)
    ]
    assert bounds == [(0, 3), (3, 4), (4, 6)]


def test_token_cache_resets_when_full():
    cache = TokenCache(lambda words: [word.encode() for word in words], capacity=2)
    for words in (["a", "b", "c"], ["c", "d"], ["a"]):
        assert cache.get(words) == [word.encode() for word in words]


def test_sorted_groups_are_merged_across_batches():
    batches = [
        pa.record_batch({"k": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [], [2, 3])
    ]
    assert [group["k"].to_pylist() for group in iter_sorted_groups(batches, ["k"])] == [
        [1],
        [2, 2],
        [3],
    ]


def test_with_results_overwrites_same_name_columns_and_preserves_others(spark):
    texts = [None, "ab", "x" * (MAX_BATCH_SIZE + 1), "abc"]
    invalid_utf8_df = spark.sql("SELECT 4L, CAST(X'61FF' AS STRING)")
    docs = with_conflicting_columns(
        documents(spark, texts).union(invalid_utf8_df), "SIZE"
    )

    result = with_results(
        docs,
        sanitize_text("text"),
        lambda batch: [pc.utf8_length(batch)],
        "size bigint",
    )

    assert [name.lower() for name in result.columns] == [
        name.lower() for name in docs.columns
    ]
    sizes = [0, 2, MAX_BATCH_SIZE + 1, 3, 2]
    assert_same_rows(
        result.selectExpr("doc_id", "size * _results.mine"), enumerate(sizes)
    )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs = spark.range(5000).selectExpr(
        "id",
        "repeat(string(id), 5) AS text",
        "IF(id % 7 = 0, NULL, id % 100 = 1) AS rare",
    )

    sample, repartitioned_sample, byte_limited_sample = (
        draw_balanced_sample(df, df, "rare", SampleLimits(80, text_bytes), "id", "text")
        for df, text_bytes in [
            (docs, 10_000),
            (docs.repartition(3), 10_000),
            (docs, 400),
        ]
    )

    assert sample.texts == repartitioned_sample.texts and len(sample.texts) == 80
    assert 0.3 < sample.labels.mean() < 0.7
    assert np.isclose(
        np.average(sample.labels, weights=sample.weights), 0.01, atol=0.001
    )
    assert 380 <= pc.sum(pc.binary_length(byte_limited_sample.texts)).as_py() <= 400


def test_sample_is_bounded_with_duplicate_ids(spark):
    docs = spark.range(30_000).selectExpr(
        "id % 3 AS id", "string(id % 9) AS text", "1 AS one"
    )

    sample, repartitioned_sample = (
        draw_balanced_sample(
            df, docs.distinct(), "one", SampleLimits(50, 10_000), "id", "text"
        )
        for df in (docs, docs.repartition(3))
    )

    assert sample.texts == repartitioned_sample.texts and len(sample.texts) == 50
