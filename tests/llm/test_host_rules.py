"""Test host blocking rules. The underlying metrics are compared with SQL in test_jobs.py."""

from __future__ import annotations

import numpy as np
import pytest

from flatbed.llm.host_rules import estimate_beta_prior, evaluate_documents
from flatbed.operators.skew import BROADCAST_SETTING
from flatbed.session import create_local_dataframe, settings
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support.compare import assert_same_rows

COUNTS_SCHEMA = "documents bigint, failures bigint"


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_blocks_only_hosts_with_enough_failures(spark, broadcast_bytes):
    pass_fail_counts = {f"fine{n}": (19 - n % 3, 1 + n % 3) for n in range(30)} | {
        "hot": (900, 100),
        "spam": (3, 15),
        "SPAM": (2, 15),
        "unlucky": (1, 2),
        None: (1, 30),
        "": (1, 30),
    }
    rows = [
        (doc_id, host, generate_text(doc_id, 30) if doc_id < num_passing else None)
        for host, (num_passing, num_failing) in pass_fail_counts.items()
        for doc_id in range(num_passing + num_failing)
    ]
    docs = create_local_dataframe(
        spark, rows, "doc_id bigint, source string, text string"
    )

    with settings(spark, {BROADCAST_SETTING: str(broadcast_bytes)}):
        result = evaluate_documents(
            with_conflicting_columns(docs, "host", "kept", "n_words")
        )

    expected = [
        (
            doc_id,
            host.lower() if host else None,
            bool(text) and host not in ("spam", "SPAM"),
        )
        for doc_id, host, text in rows
    ]
    assert_same_rows(result.select("doc_id", "host", "kept"), expected)


def test_recovers_beta_prior_from_hosts_of_unequal_size(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 4000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    counts = create_local_dataframe(
        spark, list(zip(sizes.tolist(), failures.tolist())), COUNTS_SCHEMA
    )
    assert estimate_beta_prior(counts) == pytest.approx((2, 8), rel=0.15)


@pytest.mark.parametrize(
    "hosts", [[(10, 3)], [(1, 0), (1, 1)], [(5, 0), (9, 0)], [(4, 4), (2, 2)]]
)
def test_prior_mean_equals_pooled_failure_rate_without_overdispersion(spark, hosts):
    alpha, beta = estimate_beta_prior(
        create_local_dataframe(spark, hosts, COUNTS_SCHEMA)
    )
    total_documents, total_failures = map(sum, zip(*hosts))
    assert alpha / (alpha + beta) == pytest.approx(total_failures / total_documents)
