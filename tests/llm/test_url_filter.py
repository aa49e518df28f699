"""Tests for the Bloom filter cascade and for URL verdicts against brute-force rule matching."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from flatbed.llm.bloom_cascade import build_cascade, contains
from flatbed.llm.url_filter import MAX_CASCADE_BYTES, apply_url_rules
from flatbed.session import create_local_dataframe
from tests.llm.support import with_conflicting_columns
from tests.support.compare import assert_same_rows, get_physical_plan

RULES_SCHEMA = "host string, path string, verdict string"
PAGES_SCHEMA = "page_id bigint, url string"


def test_cascade_is_compact_and_exact_over_its_universe(spark):
    universe_df = spark.range(0, 20_000, 1, 2).selectExpr("string(id) AS key")
    levels = build_cascade(
        universe_df.filter("key % 100 = 0"), universe_df, MAX_CASCADE_BYTES
    )

    is_member = contains(levels, pa.array(map(str, range(20_000))))

    assert is_member.tolist() == [number % 100 == 0 for number in range(20_000)]
    assert len(levels) > 3 and sum(bits.nbytes for bits, _ in levels) < 3 * 200


@pytest.mark.parametrize("max_bytes", [MAX_CASCADE_BYTES, 0])
def test_longest_matching_rule_takes_precedence(spark, max_bytes):
    rng = random.Random(1)

    def random_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/", "/x", "/é"], k=rng.randrange(3)))

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(30)
    ]
    rules += [(*rules[0][:2], "allow"), (*rules[0][:2], "block")]
    urls = [random_host_and_path() for _ in range(400)]
    expected = []
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        expected.append(
            (page_id, host, path, *max(matching_rules, default=(None, "review"))[-2:])
        )
    rows = [
        (page_id, f"x://{host.upper()}{path}?q")
        for page_id, (host, path) in enumerate(urls)
    ]
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, rows * 2, PAGES_SCHEMA),
        "rule",
        "key",
        "n",
        "depth",
    )
    invalid_rules = [(None, "/", "block"), ("a", None, None), ("b", "", "maybe")]

    result = apply_url_rules(
        pages_df,
        create_local_dataframe(spark, rules + invalid_rules, RULES_SCHEMA),
        "review",
        max_cascade_bytes=max_bytes,
    )

    assert ("Join" in get_physical_plan(result)) == (max_bytes == 0)
    assert_same_rows(
        result.select("page_id", "host", "path", "rule", "verdict"), expected * 2
    )


def test_empty_rules_apply_default_verdict(spark):
    pages_df = create_local_dataframe(
        spark, [(1, "http://a.b/c"), (None, None)], PAGES_SCHEMA
    )
    result = apply_url_rules(
        pages_df, create_local_dataframe(spark, [], RULES_SCHEMA)
    ).drop("url")
    assert_same_rows(
        result, [(1, "a.b", "/c", None, "allow"), (None, "", "", None, "allow")]
    )
