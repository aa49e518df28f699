"""Test byte-level BPE against tiktoken."""

from __future__ import annotations

from hashlib import sha256
from itertools import pairwise, product

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from flatbed.llm import jobs
from flatbed.llm.byte_bpe import Encoder, decode, encode, read_ranks
from flatbed.llm.perfect_hash import PerfectHash
from flatbed.llm.pre_tokens import SPLIT_PATTERN, PreTokenizer
from flatbed.session import create_local_dataframe
from tests.llm.support import documents, table_rows, with_conflicting_columns
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return read_ranks(tokenizer_dir / jobs.BYTE_BPE_RANKS)


@pytest.fixture(scope="module")
def encoder(ranks):
    return Encoder(ranks, SPLIT_PATTERN)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@given(st.sets(st.binary(max_size=3)), st.lists(st.binary(max_size=3)))
def test_hash_is_minimal_and_perfect(keys, lookup_keys):
    table = PerfectHash(keys)
    assert sorted(table.find(list(keys))) == list(range(len(keys)))
    assert (table.find(lookup_keys) >= 0).tolist() == [
        key in keys for key in lookup_keys
    ]


def pre_tokenize(pattern: str, texts: list[str]) -> list[list[str]]:
    tokens = PreTokenizer(pattern)(pa.array(["before ", *texts])[1:])
    flat_tokens = [
        token.decode() for token in tokens.vocabulary.take(tokens.ids).to_pylist()
    ]
    return [flat_tokens[start:end] for start, end in pairwise(tokens.bounds)]


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\w+\W?|\W"])
def test_pre_tokenizer_matches_regex_on_all_short_texts(pattern):
    texts = [
        "".join(chars)
        for size in range(6)
        for chars in product("s'é1 \n\xa0", repeat=size)
    ]
    for batch in (texts, [""], []):
        assert pre_tokenize(pattern, batch) == list(
            map(regex.compile(pattern).findall, batch)
        )


def test_whitespace_runs_are_not_split_early():
    whitespace_chars = regex.findall(r"\s", "".join(map(chr, range(0x110000))))
    texts = [f"a  {char}{char} b" for char in whitespace_chars]
    assert pre_tokenize(SPLIT_PATTERN, texts) == [
        ["a", text[1:-2], " b"] for text in texts
    ]


@given(
    st.lists(
        st.text() | st.text("ab's \n\t1.é") | st.text("a= ", min_size=30), min_size=1
    )
)
def test_token_ids_match_tiktoken_for_arbitrary_text(encoder, library, texts):
    assert encoder(pa.array(texts))[0].to_pylist() == list(
        map(library.encode_ordinary, texts)
    )


def test_token_ids_match_tiktoken_for_each_code_point(encoder, library):
    """Cover assigned and unassigned code points in the four planes with letters and numbers."""
    texts = [
        f" {chr(code_point)}'s"
        for code_point in (*range(0xD800), *range(0xE000, 0x40000))
    ]
    encoded = encoder(pa.array(texts))[0].to_pylist()
    assert [
        text
        for text, ids in zip(texts, encoded)
        if ids != library.encode_ordinary(text)
    ] == []


def test_round_trip_report_hashes_token_ids_and_decoded_bytes(spark, corpus, library):
    expected = []
    for doc in table_rows(corpus, "documents"):
        ids = library.encode_ordinary(text := doc["text"] or "")
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        ]
        expected.append((doc["doc_id"], len(ids), *digests))
    assert_same_rows(jobs.bpe_round_trip(spark, corpus), expected)


def test_handles_invalid_token_ids_and_conflicting_columns(spark, ranks):
    a_id, replacement = ranks[b"a"], "\ufffd".encode()
    cases = [
        (None, b""),
        ([], b""),
        ([a_id, None, -1, 10**9, a_id], b"a" + replacement * 3 + b"a"),
    ]
    df = create_local_dataframe(
        spark, [(ids,) for ids, _ in cases], "token_ids array<bigint>"
    )
    assert_same_rows(decode(df, ranks), cases)

    docs = with_conflicting_columns(documents(spark, ["a"]), "token_ids", "decoded")
    result = decode(encode(docs, ranks), ranks)
    assert_same_rows(result.select("token_ids", "decoded"), [([a_id], b"a")])
