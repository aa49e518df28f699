"""Tests for route prediction accuracy on held-out files and clustering of labelled errors."""

from __future__ import annotations

from flatbed.plans import learning
from tests.support.archives import (
    EMAIL,
    SITE_PREFIX,
    START,
    build_line_rows,
    write_archive,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.model import parse_record

# Synthetic error message templates, grouped by root cause.
ERRORS = {
    "network": [
        "Connection to the warehouse timed out after {n} ms",
        "connection to warehouse timed out",
        "Retry {n}: the connection to the warehouse has timed out",
    ],
    "parsing": [
        "Malformed record in line {n} of {file}",
        "malformed JSON record in line {n}",
    ],
    "access": ["Access denied: {file}"],
    "silence": [""],
}


def test_every_file_with_a_record_is_assigned_a_dataset_split(spark, data_dir, model):
    parseable_files = {
        line["file_name"]
        for line in model.lines
        if parse_record(line["body"]) is not None
    }
    expected = []
    for name in parseable_files & model.landed.keys():
        if len(routed_files := model.routed(name)) == 1:
            split = "train" if model.landed[name].day % 5 else "test"
            expected.append((name, split, routed_files[0].table))
        else:
            expected.append((name, "unlabelled", None))
    result = learning.learn_file_routes(spark, data_dir).toArrow()

    assert_same_rows(result.drop_columns("suggested_table"), expected)
    training_labels = {table for _, split, table in expected if split == "train"}
    assert set(result["suggested_table"].to_pylist()) <= training_labels


def test_held_out_route_accuracy_is_at_least_95_percent(spark, sample_archive):
    held_out_df = learning.learn_file_routes(spark, sample_archive).filter(
        "role = 'test'"
    )
    matches = [
        is_match
        for (is_match,) in collect_rows(
            held_out_df.selectExpr("suggested_table = known_table")
        )
    ]
    assert len(matches) >= 20 and sum(matches) >= 0.95 * len(matches)


def test_route_prediction_ignores_file_names(spark, small_archive, tmp_path):
    files = {
        SITE_PREFIX + "a": ['{"page":1}'],
        EMAIL + "b": ['{"to":1}'],
        "inbox/ga": ['{"to":2,"x":1}'],
    }
    landed_files = [{"file_name": name, "landed_at": START} for name in files]
    lines = build_line_rows(files)
    archive = write_archive(
        tmp_path, small_archive, landed_files=landed_files, feed_lines=lines
    )
    result = learning.learn_file_routes(spark, archive).filter("role = 'unlabelled'")
    assert_same_rows(result, [("inbox/ga", "unlabelled", None, "sendgrid")])


def test_error_messages_cluster_by_root_cause(spark, small_archive, tmp_path):
    events = [
        {
            "msg_type": "error",
            "logged_at": START,
            "error": template.format(n=i, file=f"{cause}/{i}.json"),
            "file_name": f"{cause}/{i}.json",
            "table_name": cause,
        }
        for cause, templates in ERRORS.items()
        for i, template in enumerate(templates * 3)
    ]
    archive = write_archive(tmp_path, small_archive, audit_events=events)

    result = learning.cluster_error_messages(spark, archive).select(
        "cluster_id", "table_name"
    )

    cluster_ids, causes = zip(*set(collect_rows(result)))
    assert sorted(causes) == sorted(ERRORS) and len(set(cluster_ids)) == len(ERRORS)


def test_cluster_counts_sum_to_distinct_error_event_count(spark, data_dir, model):
    distinct_events = {tuple(event.values()) for event in model.table("audit_events")}
    result = learning.cluster_error_messages(spark, data_dir).select("errors")
    expected_count = sum(event[0] == "error" for event in distinct_events)
    assert sum(error_count for (error_count,) in collect_rows(result)) == expected_count
