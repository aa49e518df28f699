"""Compare the trial load jobs with the brute-force reference model."""

from __future__ import annotations

import re
import zlib
from datetime import datetime

import pytest
from pyspark.sql.types import DoubleType, StringType, StructField

from flatbed import Loader
from flatbed.plans import loads, streams
from tests.support.archives import SITE_PREFIX, START, write_archive
from tests.support.compare import assert_same_rows
from tests.support.model import (
    TEXT_TYPE,
    RoutedFile,
    is_blank,
    collect_column_values,
    text_of,
    infer_sql_type,
)


def outcome(file) -> tuple:
    if file.defects:
        return file.name, file.table, "failed", None
    return file.name, file.table, "loaded", len(file.rows)


def get_logged_loads(model) -> set[tuple]:
    events = model.table("audit_events")
    load_events = [event for event in events if event["msg_type"] == "load"]
    return {(event["file_name"], event["table_name"]) for event in load_events}


def cast_rows_to_schema(rows: list[dict], fields: list[StructField]) -> list[tuple]:
    def cast_value(value, data_type):
        casts = {StringType(): str, DoubleType(): float}
        return (
            casts[data_type](value)
            if value is not None and data_type in casts
            else value
        )

    return [
        tuple(cast_value(row.get(field.name), field.dataType) for field in fields)
        for row in rows
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (loads.load_analytics_feed, "ga"),
        (loads.load_reader_feed, "an"),
        (loads.load_email_feed, "sendgrid"),
        (loads.load_email_feed_jdbc, "sendgrid"),
        (loads.load_push_feed, "onesignal"),
        (loads.load_csv_feed, "subscribers"),
    ],
)
def test_loaded_feed_matches_rows_from_valid_files(spark, data_dir, model, job, table):
    result = job(spark, data_dir)
    assert_same_rows(
        result, cast_rows_to_schema(model.rows_after_load(table), result.schema.fields)
    )


def test_collections_load_into_separate_tables(spark, data_dir, model):
    result = loads.load_collection_feeds(spark, data_dir)
    expected = [
        (table, *row)
        for table in loads.COLLECTION_TABLES
        for row in cast_rows_to_schema(
            model.rows_after_load(table), result.schema.fields[1:]
        )
    ]
    assert_same_rows(result, expected)


def test_chain_with_custom_transform_loads_files_independently(spark, data_dir, model):
    expected = []
    for file in model.in_order("an"):
        active_seconds = [
            value
            for value in file.columns.get("activeseconds", [])
            if type(value) is int
        ]
        if (
            set(file.defects) - {"unsupported_type"}
            or max(active_seconds, default=0) > 530
        ):
            continue
        column_types = {
            name: infer_sql_type(values) for name, values in file.columns.items()
        }
        fill_values = {
            name: "[]" if all(isinstance(value, list) for value in values) else ""
            for name, values in file.columns.items()
            if column_types[name] == TEXT_TYPE
        }
        column_types |= model.catalog["an"]
        for row in file.rows:
            record = {
                name: text_of(v) if column_types[name] == TEXT_TYPE else v
                for name, (v,) in row.items()
            }
            event_date = record["timestamp"].date() if "timestamp" in record else None
            expected.append(
                fill_values
                | file.fills
                | record
                | {"file_name": file.name, "event_date": event_date}
            )

    result = loads.load_custom_route(spark, data_dir)

    assert_same_rows(result, cast_rows_to_schema(expected, result.schema.fields))


def test_routes_share_tables_only_within_a_database_schema(spark, data_dir, model):
    def route_matching_files(
        path_fragment: str, transform: str, catalog: dict
    ) -> list[RoutedFile]:
        return [
            RoutedFile(name, "ga", None, transform, model.bodies.get(name, []), catalog)
            for name in model.landed
            if path_fragment in f"newsroom/{name}"
        ]

    files_by_table = {("etl", table): model.in_order(table) for table in model.tables}
    files_by_table["etl", "ga"] += route_matching_files(
        "newsroom/feeds/raw/inbox", "analytics", model.catalog["ga"]
    )
    files_by_table["mart", "ga"] = route_matching_files("api/an", "reader", {}) + [
        file
        for path in ("api/ga", "kinesis/onesignal")
        for file in route_matching_files(path, "analytics", {})
    ]
    expected = []
    for (schema, table), routed_files in files_by_table.items():
        valid_files = [file for file in routed_files if not file.defects]
        column_types = {
            name: infer_sql_type(values)
            for name, values in collect_column_values(valid_files).items()
        }
        column_types |= model.catalog.get(table, {}) if schema == "etl" else {}
        counts = (
            len(valid_files),
            len(routed_files) - len(valid_files),
            sum(len(file.rows) for file in valid_files),
        )
        names_and_types = sorted(column_types), [
            column_types[name] for name in sorted(column_types)
        ]
        expected.append(("prod", schema, table, *counts, *names_and_types))
    assert_same_rows(loads.load_shared_tables(spark, data_dir), expected)


def decompress(file_name: str, content: bytes | None) -> bytes | None:
    if not file_name.endswith(".gz") or not content:
        return content
    decompressor = zlib.decompressobj(31)
    try:
        member_data = decompressor.decompress(content)
    except zlib.error:
        return None
    remaining_data = decompress(file_name, decompressor.unused_data)
    return (
        member_data + remaining_data
        if decompressor.eof and remaining_data is not None
        else None
    )


def test_uploads_are_decompressed_and_corrupt_files_fail_independently(
    spark, data_dir, model
):
    expected = []
    for name, _, content in (row.values() for row in model.table("raw_uploads")):
        content = decompress(name, content)
        if not model.routed(name):
            expected.append((name, None, "unrouted", None, None))
        for file in model.routed(name):
            try:
                lines = re.split("\r\n|\r|\n", content.decode("utf-8-sig"))
            except (AttributeError, UnicodeError):
                file.defects = ["malformed_line" if content else "unreadable_file"]
            else:
                file.lines = [line for line in lines if not is_blank(line)]
            expected.append((*outcome(file), next(iter(file.defects), None)))
    assert_same_rows(loads.load_raw_uploads(spark, data_dir), expected)


def test_load_reports_outcome_for_every_landed_file(spark, data_dir, model):
    unrouted_rows = [
        (name, None, "unrouted", None)
        for name in model.landed
        if not model.routed(name)
    ]
    expected = [*map(outcome, model.files), *unrouted_rows]
    assert_same_rows(loads.load_landed_files(spark, data_dir), expected)


def test_single_file_load_logs_row_count_and_new_columns(spark, data_dir, model):
    expected = []
    for file in model.routed(loads.BACKFILL_FILE):
        assert not file.defects
        new_columns = [name for name in file.columns if model.is_new(file.table, name)]
        expected += [(file.table, "missing_column", name, None) for name in new_columns]
        expected.append((file.table, "load", None, len(file.rows)))
    assert_same_rows(loads.load_one_file(spark, data_dir), expected)


def test_replay_processes_each_queued_file_once(spark, data_dir, model):
    completed_loads = get_logged_loads(model)
    expected = []
    for name in {message["file_name"] for message in model.table("failed_queue")}:
        if not model.routed(name):
            expected.append((name, None, "unrouted", None))
        for file in model.routed(name):
            if (name, file.table) in completed_loads:
                expected.append((name, file.table, "skipped", None))
            elif name not in model.landed:
                expected.append((name, file.table, "missing", None))
            else:
                expected.append(outcome(file))
    assert_same_rows(loads.replay_failed_files(spark, data_dir), expected)


def test_resume_skips_files_logged_as_loaded(spark, data_dir, model):
    completed_loads = get_logged_loads(model)
    expected = [
        (
            (file.name, file.table, "skipped", None)
            if (file.name, file.table) in completed_loads
            else outcome(file)
        )
        for file in model.files
    ]
    assert_same_rows(loads.resume_interrupted_load(spark, data_dir), expected)


def test_audit_log_records_loads_errors_and_added_columns(spark, data_dir, model):
    logged_at = datetime(2024, 11, 11, 6, 30)
    expected = [
        (
            ("error", logged_at, None, file.defects[0], None, file.name, file.table)
            if file.defects
            else ("load", logged_at, len(file.rows), None, None, file.name, file.table)
        )
        for file in model.files
    ]
    expected += [
        (
            "missing_column",
            logged_at,
            None,
            None,
            name,
            model.first_file(table, name),
            table,
        )
        for table in model.tables
        for name in model.types_after_load(table)
        if model.is_new(table, name)
    ]
    assert_same_rows(loads.write_audit_log(spark, data_dir), expected)


def test_invalid_files_are_sent_to_dead_letter_queue(spark, data_dir, model):
    expected = [
        (file.name, file.table, file.defects[0]) for file in model.files if file.defects
    ]
    assert_same_rows(loads.dead_letter_files(spark, data_dir), expected)


def test_schema_evolution_adds_columns_from_valid_files(spark, data_dir, model):
    expected = []
    for table in model.tables:
        rows = model.rows_after_load(table)
        for name, sql_type in model.types_after_load(table).items():
            origin = ("existing", None)
            if name not in model.catalog.get(table, {}):
                change_type = "added" if table in model.catalog else "created"
                origin = (change_type, model.first_file(table, name))
            expected.append(
                (table, name, sql_type, *origin, sum(name in row for row in rows))
            )
    assert_same_rows(loads.evolve_and_append(spark, data_dir), expected)


def test_streaming_load_matches_batch_load(spark, data_dir, model):
    expected = [
        (
            table,
            len(model.sound(table)),
            len(model.in_order(table)) - len(model.sound(table)),
            len(model.rows_after_load(table)),
            sorted(model.types_after_load(table)),
        )
        for table in model.tables
    ]
    assert_same_rows(streams.stream_load_files(spark, data_dir), expected)


def test_files_with_same_landing_time_are_split_into_two_micro_batches(
    spark, small_archive, tmp_path, monkeypatch
):
    landed_files = [
        {"file_name": f"{SITE_PREFIX}{i}", "landed_at": START} for i in range(3)
    ]
    batch_sizes = []
    monkeypatch.setattr(
        Loader, "load", lambda _, source: batch_sizes.append(source.files().count())
    )
    streams.stream_load_files(
        spark, write_archive(tmp_path, small_archive, landed_files=landed_files)
    )
    assert batch_sizes == [2, 1]
