"""Check parsed-event jobs with no SQL equivalent against brute-force results or error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from flatbed import Archive
from flatbed.operators.events import compute_arrival_lags
from flatbed.plans import audience, deliveries, normalization
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.model import (
    KEEN_COLUMNS,
    find_connected_components,
    to_column_name,
    iter_leaves,
    text_of,
)


def flatten_records(records: list[dict]) -> list[dict]:
    return [
        {to_column_name(path): value for path, value in iter_leaves(record)}
        for record in records
    ]


def assert_matches_records(df, records: list[dict]) -> None:
    assert all(record.keys() <= set(df.columns) for record in records)
    assert_same_rows(df, [map(record.get, df.columns) for record in records])


def test_flatten_explode_and_drop_preserve_other_values(spark, data_dir, model):
    events = flatten_records(model.table("analytics_events"))
    assert_matches_records(normalization.flatten_paths(spark, data_dir), events)

    dropped_columns = KEEN_COLUMNS | {"active_ab_tests__mock-test"}
    projected_rows = [
        {name: row[name] for name in row.keys() - dropped_columns} for row in events
    ]
    assert_matches_records(normalization.drop_columns(spark, data_dir), projected_rows)

    envelopes = model.table("reader_envelopes")
    exploded_rows = [
        envelope | {"events": event}
        for envelope in envelopes
        for event in envelope["events"] or []
    ]
    assert_matches_records(
        normalization.explode_events(spark, data_dir), flatten_records(exploded_rows)
    )


def test_fill_and_stringify_affect_only_their_target_types(spark, data_dir, model):
    events = flatten_records(model.table("email_events"))
    filled_df = normalization.fill_null_strings(spark, data_dir)
    string_defaults = {
        name: "" for name, data_type in filled_df.dtypes if data_type == "string"
    }
    assert_matches_records(filled_df, [string_defaults | row for row in events])

    array_columns = ("list_ids", "category")
    stringified_rows = [
        row | {name: text_of(row.get(name, [])) for name in array_columns}
        for row in events
    ]
    assert_matches_records(
        normalization.stringify_arrays(spark, data_dir), stringified_rows
    )


def test_timestamp_promotion_matches_full_normalization(spark, data_dir):
    promoted_df = normalization.promote_event_timestamp(spark, data_dir)
    normalized_df = normalization.normalize_analytics_events(spark, data_dir)
    normalized_df = normalized_df.select("event_id", "timestamp")
    assert KEEN_COLUMNS.isdisjoint(promoted_df.columns)
    assert_same_rows(
        promoted_df.select(normalized_df.columns), collect_rows(normalized_df)
    )


def test_conform_to_target_matches_catalog_schema(spark, data_dir):
    target_schema = Archive(spark, data_dir).catalog["sendgrid"]
    column_types = {name.lower(): sql_type for name, sql_type in target_schema.items()}
    events = normalization.normalize_email_events(spark, data_dir).toArrow().to_pylist()
    expected = [
        {
            name: float(value) if column_types[name] == "DOUBLE PRECISION" else value
            for name, value in row.items()
            if name in column_types and value is not None
        }
        for row in events
    ]
    result = normalization.conform_to_target(spark, data_dir)
    assert result.columns == list(column_types)
    assert_matches_records(result, expected)


def test_identity_stitching_links_users_transitively_by_device(spark, data_dir, model):
    events = flatten_records(
        model.table("analytics_events") + model.table("reader_envelopes")
    )
    edges = [
        (user, row.get("visitor__device_id") or row.get("device__deviceid") or user)
        for row in events
        if (user := row.get("user_id")) is not None
    ]
    expected = []
    for component in find_connected_components(edges):
        users = [node for node in component if isinstance(node, int)]
        expected += [
            (user, min(users), len(users), len(component) - len(users))
            for user in users
        ]
    assert_same_rows(audience.stitch_user_identities(spark, data_dir), expected)


def test_approx_active_users_are_within_five_percent(spark, data_dir):
    users_by_day = defaultdict(list)
    for job in (
        normalization.normalize_analytics_events,
        normalization.normalize_reader_events,
        normalization.normalize_email_events,
    ):
        for user, timestamp in collect_rows(
            job(spark, data_dir).select("user_id", "timestamp").dropna()
        ):
            users_by_day[timestamp.toordinal()].append(user)

    result = collect_rows(audience.approx_active_users(spark, data_dir))

    assert sorted(row[0].toordinal() for row in result) == sorted(users_by_day)
    for day, event_count, daily_users, weekly_users in result:
        trailing_week = [users_by_day[day.toordinal() - offset] for offset in range(7)]
        assert event_count == len(trailing_week[0])
        assert daily_users == pytest.approx(len(set(trailing_week[0])), rel=0.05)
        assert weekly_users == pytest.approx(len(set().union(*trailing_week)), rel=0.05)


def test_approx_lag_quantiles_are_within_rank_error_bounds(spark, data_dir):
    lags_by_feed_day = defaultdict(list)
    events_df = Archive(spark, data_dir).table("analytics_events")
    for feed, event_time, arrival_time, _ in collect_rows(
        compute_arrival_lags(events_df).dropna()
    ):
        lag = arrival_time - event_time
        lags_by_feed_day[feed, arrival_time.date()].append(
            round(lag.total_seconds() * 1000)
        )

    result = collect_rows(deliveries.approx_arrival_lag_quantiles(spark, data_dir))

    assert sorted(row[:2] for row in result) == sorted(lags_by_feed_day)
    for feed, day, count, *estimates, max_lag in result:
        lags = sorted(lags_by_feed_day[feed, day])
        tolerance = 0.005 * count + 1
        assert (count, max_lag) == (len(lags), lags[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = bisect_left(lags, estimate) + 1
            max_rank = bisect_right(lags, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
