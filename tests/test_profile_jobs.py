"""Check exact profiles against the brute-force model and estimates against their error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from flatbed.plans import profiles
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.model import (
    to_column_name,
    is_number,
    iter_leaves,
    parse_record,
    collect_column_values,
    text_of,
    infer_sql_type,
)


def count_raw_values(model) -> dict[tuple, Counter]:
    value_counts = defaultdict(Counter)
    for file in model.json_files:
        for record in file.records:
            for path, value in iter_leaves(record):
                value_counts[file.table, to_column_name(path)][text_of(value)] += 1
    return value_counts


def test_flatten_emits_one_row_per_leaf(spark, data_dir, model):
    json_types = {str: "string", bool: "boolean", list: "array"}
    expected = [
        (
            name,
            line_no,
            to_column_name(path),
            json_types.get(type(value), "number"),
            text_of(value),
        )
        for name, line_no, body in map(dict.values, model.lines)
        for path, value in iter_leaves(parse_record(body))
    ]
    assert_same_rows(profiles.flatten_json_records(spark, data_dir), expected)


def test_schema_inference_includes_array_elements(spark, data_dir, model):
    occurrences_by_field = defaultdict(list)

    def visit(file, path, value):
        if path and value is not None:
            occurrences_by_field[file.table, "/".join(path)].append((value, file.name))
        if isinstance(value, dict | list):
            members = (
                value.items()
                if isinstance(value, dict)
                else [("[]", item) for item in value]
            )
            for key, member in members:
                visit(file, (*path, key), member)

    def infer_field_type(values):
        complex_types = {frozenset([dict]): "struct", frozenset([list]): "array"}
        scalar_types = {
            "BOO": "boolean",
            "BIG": "bigint",
            "DEC": "decimal",
            "DOU": "double",
        }
        scalar_type = scalar_types.get(infer_sql_type(values)[:3], "string")
        return complex_types.get(frozenset(map(type, values)), scalar_type)

    for file in model.json_files:
        for record in file.records:
            visit(file, (), record)
    expected = []
    for field, occurrences in occurrences_by_field.items():
        values, files = zip(*occurrences)
        expected.append(
            (*field, infer_field_type(values), len(values), len(set(files)))
        )
    assert_same_rows(profiles.infer_feed_schemas(spark, data_dir), expected)


def test_column_profiles_are_exact(spark, data_dir, model):
    expected = []
    for table in model.tables:
        files = model.in_order(table)
        for name, values in collect_column_values(files).items():
            texts = list(map(text_of, values))
            numbers = [float(value) for value in values if is_number(value)]
            counts = len(texts), texts.count("") + texts.count("[]"), len(set(texts))
            min_max = min(numbers, default=None), max(numbers, default=None)
            row_count = sum(len(file.rows) for file in files)
            expected.append(
                (table, name, infer_sql_type(values), row_count, *counts, *min_max)
            )
    assert_same_rows(profiles.profile_feed_columns(spark, data_dir), expected)


def test_fill_rates_include_days_when_column_is_missing(spark, data_dir, model):
    expected = []
    for table in model.tables:
        rows_by_day = defaultdict(list)
        for file in filter(lambda file: file.rows, model.in_order(table)):
            rows_by_day[file.landed_at.date()] += file.rows
        for name in collect_column_values(model.in_order(table)):
            for day, rows in rows_by_day.items():
                filled = sum(
                    bool({*map(text_of, row.get(name, []))} - {"", "[]"})
                    for row in rows
                )
                expected.append(
                    (table, day, name, len(rows), filled, filled / len(rows))
                )
    assert_same_rows(profiles.column_fill_rates_daily(spark, data_dir), expected)


def test_cardinalities_are_within_five_percent(spark, data_dir, model):
    value_counts = count_raw_values(model)
    result = collect_rows(profiles.approx_column_cardinality(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(value_counts)
    for table, name, total, estimate in result:
        assert total == value_counts[table, name].total()
        assert estimate == pytest.approx(len(value_counts[table, name]), rel=0.05)


def test_includes_all_frequent_values_and_excludes_rare_values(spark, data_dir, model):
    value_counts = count_raw_values(model)
    result = collect_rows(profiles.approx_frequent_values(spark, data_dir))
    frequent_values = {
        (*column, text)
        for column, counts in value_counts.items()
        for text, count in counts.most_common(20)
        if 20 * count >= counts.total()
    }
    assert frequent_values <= {row[:3] for row in result}
    for table, name, text, estimate, total in result:
        assert total == value_counts[table, name].total()
        assert value_counts[table, name][text] >= 0.04 * total
        assert abs(estimate - value_counts[table, name][text]) <= 0.01 * total


def test_sampled_schema_includes_common_fields(spark, data_dir, model):
    record_counts = Counter()
    column_counts = Counter()
    line_counts = Counter()
    for file in model.json_files:
        record_counts[file.table] += len(file.records)
        for record in file.records:
            column_counts.update(
                {(file.table, to_column_name(path)) for path, _ in iter_leaves(record)}
            )
    for name, count in Counter(line["file_name"] for line in model.lines).items():
        line_counts.update({file.table: count for file in model.routed(name)})
    ratios = {
        column: count / record_counts[column[0]]
        for column, count in column_counts.items()
    }

    result = collect_rows(profiles.infer_schema_from_sample(spark, data_dir))

    assert {column for column, ratio in ratios.items() if ratio >= 0.05} <= {
        r[:2] for r in result
    }
    for table, name, estimate, table_lines in result:
        assert estimate == pytest.approx(ratios[table, name], abs=0.08)
        assert table_lines == line_counts[table]
