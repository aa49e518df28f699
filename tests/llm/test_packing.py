"""Test packing plans and verify packed sequences against the tokenizer's output."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flatbed.llm import jobs
from flatbed.llm.packing import assemble_sequences, split_into_chunks, pack_chunks
from flatbed.llm.packing_plan import integer_partitions, plan_sequences, solve_repeats
from flatbed.llm.tokenizing import FullTextTokenizer, CachedWordTokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table_rows,
    with_conflicting_columns,
)
from tests.support.compare import collect_rows


def test_integer_partitions_respect_max_parts():
    expected = [[2, 2, 1], [3, 1, 1], [3, 2, 0], [4, 1, 0], [5, 0, 0]]
    assert integer_partitions(5, 3).tolist() == expected


@pytest.mark.parametrize("seed", range(3))
def test_solve_repeats_satisfies_kkt_conditions(seed):
    demand = np.random.default_rng(seed).integers(0, 1000, 25).astype(float)
    combinations = integer_partitions(24, 3)
    weights = np.arange(25)
    matrix = np.stack(
        [weights * np.bincount(lengths, minlength=25) for lengths in combinations]
    )

    repeats = solve_repeats(combinations, demand)

    neg_gradient = matrix @ (weights * demand - repeats @ matrix)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 0.01
        and abs(neg_gradient[repeats > 0]).max() < 0.01
    )


@settings(max_examples=60)
@given(st.dictionaries(st.integers(1, 50), st.integers(0, 5) | st.integers(0, 10**12)))
def test_plan_assigns_each_chunk_exactly_once(histogram):
    assigned_counts = Counter()
    for chunk_counts, repeats in plan_sequences(histogram, 50, length_classes=16):
        assert repeats > 0 and 0 < sum(chunk_counts.elements()) <= 50
        assigned_counts.update(
            {length: count * repeats for length, count in chunk_counts.items()}
        )
    assert assigned_counts == Counter(histogram)


@pytest.mark.parametrize("typical", [12, 150, 700])
def test_plans_for_large_corpora_need_little_padding(typical):
    lengths = (
        np.random.default_rng(0).lognormal(np.log(typical), 1, 200_000).astype(int)
        % 4096
        + 1
    )
    histogram = {
        length: count * 10**5 for length, count in Counter(lengths.tolist()).items()
    }
    num_sequences = sum(pattern.repeats for pattern in plan_sequences(histogram, 4096))
    assert lengths.sum() * 10**5 / (4096 * num_sequences) > 0.99


def test_layout_covers_every_token_once_without_gaps(spark, corpus, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / jobs.PACKING_TOKENIZER))
    docs = table_rows(corpus, "documents")
    encodings = tokenizer.encode_batch(
        [doc["text"] or "" for doc in docs], add_special_tokens=False
    )
    ids_by_doc = {
        doc["doc_id"]: np.array([*encoding.ids, 2], "<u4")
        for doc, encoding in zip(docs, encodings)
    }

    chunks = collect_rows(jobs.packing_layout(spark, corpus))

    tokens_per_doc = Counter()
    tokens_per_sequence = Counter()
    for doc_id, start, length, checksum, doc_tokens, _, _ in sorted(chunks):
        assert (start, doc_tokens) == (tokens_per_doc[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == zlib.crc32(ids_by_doc[doc_id][start : start + length])
        tokens_per_doc[doc_id] += length
    for _, _, length, _, _, sequence_id, offset in sorted(
        chunks, key=lambda chunk: chunk[-1]
    ):
        assert offset == tokens_per_sequence[sequence_id]
        tokens_per_sequence[sequence_id] += length
    assert tokens_per_doc == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert (
        sorted(tokens_per_sequence) == list(range(len(tokens_per_sequence)))
        and max(tokens_per_sequence.values()) <= 4096
    )
    assert tokens_per_sequence.total() > 0.99 * 4096 * len(tokens_per_sequence)


def test_documents_round_trip_through_assembled_sequences(spark, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(n, n) for n in range(60)],
        *["the same length"] * 700,
    ]
    docs = with_conflicting_columns(documents(spark, texts), "length", "pieces")
    chunks = split_into_chunks(docs.union(docs), FullTextTokenizer(tokenizer), 7, 48)
    chunks = with_conflicting_columns(chunks, "Offset")

    sequences = assemble_sequences(pack_chunks(chunks, 48), pad_id=99_999, window=48)

    chunks_by_doc = defaultdict(list)
    for _, token_bytes, packed_chunks in collect_rows(sequences):
        ids, num_tokens = np.frombuffer(token_bytes, "<u4").tolist(), sum(
            chunk["length"] for chunk in packed_chunks
        )
        assert ids[num_tokens:] == [99_999] * (
            0 if num_tokens.bit_count() == 1 else 48 - num_tokens
        )
        for offset, doc_id, start, length in (
            chunk.values() for chunk in packed_chunks
        ):
            chunks_by_doc[doc_id].append((start, ids[offset : offset + length]))
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        expected = [
            (start, ids[start : start + 48]) for start in range(0, len(ids), 48)
        ]
        assert sorted(chunks_by_doc[doc_id]) == sorted(expected * 2)
    with pytest.raises(ValueError, match="word by word"):
        CachedWordTokenizer(tokenizer)


def test_cached_word_tokenizer_matches_full_text_tokenizer(tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / jobs.PACKING_TOKENIZER))
    word_tokenizer = CachedWordTokenizer(tokenizer)
    text_tokenizer = FullTextTokenizer(tokenizer)
    fragments = [
        *"aS.'! 1İΣ\u0301\xa0\u0958ß",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
    ]

    @settings(max_examples=500)
    @given(
        st.lists(
            st.text() | st.lists(st.sampled_from(fragments)).map("".join), min_size=1
        )
    )
    def assert_same_tokens(texts):
        for actual, expected in zip(
            word_tokenizer(pa.array(texts)), text_tokenizer(pa.array(texts))
        ):
            assert actual.tolist() == expected.tolist()

    assert_same_tokens()


@pytest.mark.parametrize("length", ["NULL", "0", "49"])
def test_rejects_invalid_chunk_lengths(spark, length):
    with pytest.raises(ValueError, match="between 1 and 48"):
        pack_chunks(spark.sql(f"SELECT 1 doc_id, 0 start, INT({length}) length"), 48)
