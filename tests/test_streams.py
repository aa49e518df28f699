"""Check that restarted streaming jobs produce the same output as a single run over all input."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from flatbed.plans import streams
from tests.support.archives import write_archive
from tests.support.compare import assert_same_rows, collect_rows

NUM_DELIVERIES = 3


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streams.stream_dedupe_email_events, "email_events"),
        (streams.stream_file_status, "audit_events"),
        (streams.stream_hourly_event_counts, "analytics_events"),
        (streams.stream_match_ad_impressions, "analytics_events"),
        (streams.stream_schema_drift, "feed_lines"),
    ],
)
def test_output_is_independent_of_order_batching_and_replays(
    spark, awkward_archive, tmp_path, job, table
):
    rows = pq.read_table(f"{awkward_archive}/{table}.parquet")
    shuffled_indices = random.Random(1).sample(range(len(rows)), len(rows))
    archive = write_archive(tmp_path, awkward_archive)
    state_dir = tmp_path / "state"
    input_dir = tmp_path / f"{table}.parquet"
    input_dir.unlink()
    input_dir.mkdir()

    for i in range(NUM_DELIVERIES):
        pq.write_table(
            rows.take(shuffled_indices[i::NUM_DELIVERIES]), input_dir / f"{i}.parquet"
        )
        result_df = job(spark, archive, str(state_dir))
        # Delete the commit file to replay the batch, simulating a crash just before the commit.
        for commit_file in state_dir.glob(f"checkpoint/commits/*{i}*"):
            commit_file.unlink()

    expected = collect_rows(job(spark, awkward_archive))
    assert expected
    assert_same_rows(result_df, expected)
