"""Compare the schema drift reports with the brute-force reference model."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import pairwise, product

from flatbed.plans import drift, streams
from tests.support.archives import START
from tests.support.compare import assert_same_rows
from tests.support.model import (
    KEEN_COLUMNS,
    to_column_name,
    iter_leaves,
    collect_column_values,
    text_of,
    infer_sql_type,
)


def test_new_column_types_are_inferred_per_file(spark, data_dir, model):
    expected = [
        (file.name, file.table, name, infer_sql_type(values), len(values))
        for file in model.files
        for name, values in file.columns.items()
        if model.is_new(file.table, name)
    ]
    assert_same_rows(drift.detect_new_columns(spark, data_dir), expected)


def test_new_column_profiles_count_missing_values_as_transform_defaults(
    spark, data_dir, model
):
    value_counts = defaultdict(Counter)
    for file in model.files:
        for name in filter(lambda name: model.is_new(file.table, name), file.columns):
            for row in file.rows:
                string_values = (
                    map(text_of, row[name]) if name in row else [file.fills.get(name)]
                )
                value_counts[file.table, name].update(string_values)

    def sort_key(entry):
        return -entry[1], entry[0] is None, entry[0]

    expected = [
        (*column_key, rank, *entry)
        for column_key, counter in value_counts.items()
        for rank, entry in enumerate(sorted(counter.items(), key=sort_key)[:20], 1)
    ]
    assert_same_rows(drift.profile_new_columns(spark, data_dir), expected)


def test_schema_versions_are_numbered_by_first_appearance(spark, data_dir, model):
    expected = []
    for table in model.tables:
        landing_times_by_schema = defaultdict(list)
        for file in filter(lambda file: file.columns, model.in_order(table)):
            landing_times_by_schema[frozenset(file.columns)].append(file.landed_at)
        expected += [
            (table, version, sorted(columns), len(times), min(times), max(times))
            for version, (columns, times) in enumerate(
                landing_times_by_schema.items(), 1
            )
        ]
    assert_same_rows(drift.schema_versions(spark, data_dir), expected)


def test_detects_schema_changes_between_consecutive_files(spark, data_dir, model):
    expected = []
    for table in model.tables:
        for previous_file, file in pairwise(
            file for file in model.in_order(table) if file.columns
        ):
            for name in previous_file.columns.keys() | file.columns.keys():
                old_type, new_type = (
                    infer_sql_type(f.columns[name]) if name in f.columns else None
                    for f in (previous_file, file)
                )
                if old_type != new_type:
                    change = (
                        "added"
                        if not old_type
                        else "retyped" if new_type else "removed"
                    )
                    expected.append(
                        (
                            table,
                            file.name,
                            name,
                            previous_file.name,
                            change,
                            old_type,
                            new_type,
                        )
                    )
    assert_same_rows(drift.schema_changes_between_files(spark, data_dir), expected)


def test_columns_without_data_for_a_week_are_stale(spark, data_dir, model):
    expected = []
    for table in model.tables:
        for name, sql_type in model.catalog.get(table, {}).items():
            landing_times = [
                file.landed_at for file in model.in_order(table) if name in file.columns
            ]
            if not landing_times or max(landing_times) < max(
                model.landed.values()
            ) - timedelta(hours=168):
                expected.append(
                    (
                        table,
                        name,
                        sql_type,
                        len(landing_times),
                        max(landing_times, default=None),
                    )
                )
    assert_same_rows(drift.find_stale_columns(spark, data_dir), expected)


def test_widened_type_fits_existing_and_rejected_values(spark, data_dir, model):
    sample_values = {
        "BOOLEAN": True,
        "BIGINT": 2**62,
        "DOUBLE PRECISION": Decimal(1),
        "TIMESTAMP": START,
    }
    rejected_files = defaultdict(list)
    for file in model.files:
        for name in file.conflicts:
            rejected_files[file.table, name, file.catalog[name]].append(file)
    expected = []
    for (table, name, sql_type), files in rejected_files.items():
        widened_type = infer_sql_type(
            [sample_values[sql_type], *collect_column_values(files)[name]]
        )
        row_count = sum(len(file.rows) for file in files)
        expected.append((table, name, sql_type, widened_type, len(files), row_count))
    assert_same_rows(drift.suggest_column_types(spark, data_dir), expected)


def test_rename_suggestions_match_pairwise_jaccard_similarity(spark, data_dir, model):
    expected = []
    for table in filter(model.catalog.__contains__, model.tables):
        files = model.in_order(table)
        value_sets = {
            name: set(map(text_of, v)) - {"", "[]"}
            for name, v in collect_column_values(files).items()
        }
        catalog_columns = model.catalog[table].keys()
        for old, new in product(
            catalog_columns & value_sets, value_sets - catalog_columns
        ):
            overlap = len(value_sets[old] & value_sets[new])
            union_size = len(value_sets[old] | value_sets[new])
            columns_cooccur = any(
                old in file.columns and new in file.columns for file in files
            )
            if overlap and 2 * overlap >= union_size and not columns_cooccur:
                expected.append((table, old, new, overlap, overlap / union_size))
    assert_same_rows(drift.suggest_column_renames(spark, data_dir), expected)


def test_streaming_schema_drift_reports_all_unknown_fields(spark, data_dir, model):
    dropped_columns = KEEN_COLUMNS | {"active_ab_tests__mock-test", "smtp-id"}
    occurrences = defaultdict(list)
    for file in model.json_files:
        column_names = [
            to_column_name(path)
            for record in file.records
            for path, _ in iter_leaves(record)
        ]
        for name in column_names if file.transform != "reader" else []:
            if model.is_new(file.table, name) and name not in dropped_columns:
                occurrences[file.table, name].append(file.name)
    expected = [
        (*column_key, len(files), min(files))
        for column_key, files in occurrences.items()
    ]
    assert_same_rows(streams.stream_schema_drift(spark, data_dir), expected)
