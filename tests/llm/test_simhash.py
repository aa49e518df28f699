"""Test SimHash deduplication against brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from flatbed.llm import jobs
from flatbed.llm.hamming_balls import link_fingerprints
from flatbed.llm.simhash import drop_near_duplicates, group_near_duplicates
from flatbed.session import create_local_dataframe
from tests.llm.support import generate_text, table_rows, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.model import find_connected_components


def fingerprint(text: str | None) -> int:
    lowercased = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    words = re.findall(r"[^ \t-\r]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    bit_strings = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    majority_bits = [
        "01"[2 * column.count("1") > len(bit_strings)] for column in zip(*bit_strings)
    ]
    return int("".join(majority_bits) or "0", 2)


def group_within_radius(values: list[int], radius: int) -> list[list[int]]:
    """Return connected components of values within the Hamming radius, as lists of indexes."""
    bits = np.array([value % 2**64 for value in values], np.uint64)
    pairs = np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= radius).tolist()
    return sorted(map(sorted, find_connected_components(pairs)))


def to_signed_int64(values: list[int]) -> list[int]:
    return sorted({value - 2**64 * (value >> 63) for value in values})


def test_fingerprints_and_groups_match_brute_force(spark, corpus):
    docs = table_rows(corpus, "documents")
    values = [fingerprint(doc["text"]) for doc in docs]
    groups = group_within_radius(values, 4)
    expected = [
        (
            docs[member]["doc_id"],
            f"{values[member]:016x}",
            min(docs[n]["doc_id"] for n in group),
        )
        for group in groups
        for member in group
    ]
    assert any(len({values[member] for member in group}) > 1 for group in groups)
    assert_same_rows(jobs.simhash_groups(spark, corpus), expected)


@pytest.mark.parametrize(
    ("radius", "shard_variants"), [(1, 4000), (3, 1 << 21), (4, 30_000)]
)
def test_clustered_and_chained_fingerprint_groups_match_brute_force(
    spark, radius, shard_variants
):
    rng = random.Random(radius)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [flip_random_bits(2**64 - 1, rng.randint(0, 5)) for _ in range(300)] + [0]
    for _ in range(300):
        values.append(flip_random_bits(values[-1], radius + rng.randint(0, 1)))
    values = sorted({value - 2**64 * (value >> 63) for value in values})
    df = create_local_dataframe(spark, list(zip(values)), "fingerprint bigint")

    edges = collect_rows(link_fingerprints(df, radius, shard_variants))

    index_pairs = [
        tuple(map(values.index, edge)) for edge in [*edges, *zip(values, values)]
    ]
    assert sorted(
        map(sorted, find_connected_components(index_pairs))
    ) == group_within_radius(values, radius)


@pytest.mark.parametrize(
    ("radius", "shard_variants"),
    [
        (0, 20),
        (1, 200),
        (2, 2000),
        (3, 8000),
        (4, 8000),
        (4, 1 << 30),
        (5, 1 << 19),
        (6, 1 << 20),
    ],
)
def test_links_pairs_for_any_split_of_high_and_low_bit_flips(
    spark, radius, shard_variants
):
    rng, values = random.Random(radius), []
    for distance in range(radius + 2):
        for num_low_bits in [*range(distance + 1)] * 6:
            bits = rng.sample(range(32), num_low_bits) + rng.sample(
                range(32, 64), distance - num_low_bits
            )
            values += [
                value := rng.getrandbits(64),
                value ^ sum(1 << bit for bit in bits),
            ]
    values = to_signed_int64(values)
    df = create_local_dataframe(spark, list(zip(values)), "fingerprint bigint")

    edges = collect_rows(link_fingerprints(df, radius, shard_variants))

    index_pairs = [
        tuple(map(values.index, edge)) for edge in [*edges, *zip(values, values)]
    ]
    assert sorted(
        map(sorted, find_connected_components(index_pairs))
    ) == group_within_radius(values, radius)


def test_doubling_input_adds_at_most_two_shuffle_rows_per_fingerprint(
    spark, monkeypatch
):
    rng = random.Random(0)
    monkeypatch.setattr(
        "flatbed.llm.hamming_balls._link_shard",
        lambda shard, radius: pa.table({"a": [len(shard)], "b": [0]}),
    )

    def measure_replication_factor(count: int) -> float:
        values = to_signed_int64([rng.getrandbits(64) for _ in range(count)])
        df = create_local_dataframe(spark, list(zip(values)), "fingerprint bigint")
        return (
            sum(
                num_rows
                for num_rows, _ in collect_rows(link_fingerprints(df, 4, 16_000))
            )
            / count
        )

    baseline_factor = measure_replication_factor(2000)
    doubled_input_factor = measure_replication_factor(4000)

    assert baseline_factor <= 22
    assert doubled_input_factor <= baseline_factor + 2


def test_assigns_groups_to_null_empty_and_duplicate_rows(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    cases = [(3, text_a, 3), (3, text_a, 3), (None, text_a, 3), (None, text_b, None)]
    cases += [(3, None, 2), (2, "", 2), (7, " ", 2), (None, None, 2)]
    docs = create_local_dataframe(
        spark, [row[:2] for row in cases], "doc_id bigint, text string"
    )

    expected = [
        (doc_id, *to_signed_int64([fingerprint(text)]), group_id)
        for doc_id, text, group_id in cases
    ]
    assert_same_rows(group_near_duplicates(docs), expected)
    assert group_near_duplicates(docs.limit(0)).isEmpty()


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    long_text = generate_text(1, 3000)
    text_a = generate_text(2, 50)
    text_b = generate_text(3, 50)
    expected = [(1, long_text), (4, None), (6, text_a), (6, text_b), (None, "no id")]
    duplicates = [
        (2, long_text.upper()),
        (3, long_text + " end"),
        (None, long_text),
        (5, " "),
        *expected[2:],
    ]
    docs = create_local_dataframe(
        spark, duplicates + expected, "doc_id bigint, text string"
    )
    docs = with_conflicting_columns(docs, "fingerprint", "_digest", "_leads", "leader")

    deduplicated_df = drop_near_duplicates(docs)

    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)
