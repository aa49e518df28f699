"""Tests for reading landed files with a unified schema."""

from __future__ import annotations

import csv
import re
from collections import Counter

import pytest

from flatbed.errors import NameCollisionError
from flatbed.operators.reshape import flatten_paths
from flatbed.operators.validation import SOURCE_FILE
from flatbed.plans import scans
from flatbed.sources.files import read_csv, read_json
from tests.support.compare import assert_same_rows
from tests.support.model import to_column_name, iter_leaves, parse_record, text_of


def test_every_json_line_is_parsed_or_marked_corrupt(spark, data_dir, model):
    def normalize(value) -> str:
        """Normalize a value for comparison, parsing the JSON text stored in mixed-type fields."""
        text = str(value) if isinstance(value, float) else text_of(value)
        parsed = None if text.isalnum() else parse_record(f'{{"v":{text}}}')
        return text_of(parsed["v"]) if parsed else text

    expected, actual = Counter(), Counter()
    for file in model.in_order("sendgrid"):
        for line in file.lines:
            record = (
                {"_corrupt_record": line}
                if parse_record(line) is None
                else parse_record(line)
            )
            values = frozenset(
                (to_column_name(path), normalize(v)) for path, v in iter_leaves(record)
            )
            expected[file.name, values] += 1
    for row in scans.scan_json(spark, data_dir).toArrow().to_pylist():
        name = row.pop(SOURCE_FILE)
        values = frozenset(
            (re.sub("~[0-9]", "", k), normalize(v)) for (k,), v in iter_leaves(row)
        )
        actual[name, values] += 1
    assert actual == expected


def test_read_json_marks_invalid_records_and_preserves_numeric_precision(
    spark, tmp_path
):
    corrupt = ['{"a":1}{"a":2}', '[{"a":3},{"a":4}]', '{"a":5,"a":6}', "7"]
    valid = ['{"a":9007199254740993}', '{"a":0.5}']
    (tmp_path / "a.json").write_text("\n".join(corrupt + valid))
    expected = [(None, line) for line in corrupt] + [
        ("9007199254740993", None),
        ("0.5", None),
    ]
    assert_same_rows(read_json(spark, str(tmp_path)).drop(SOURCE_FILE), expected)


def test_csv_scan_preserves_all_fields(spark, data_dir, model):
    result_df = scans.scan_csv(spark, data_dir)
    num_columns = len(result_df.columns) - 1
    expected = [
        (
            file.name,
            *[field or None for field in fields],
            *[None] * (num_columns - len(fields)),
        )
        for file in model.in_order("subscribers")
        for fields in csv.reader(file.lines, escapechar="\\", doublequote=False)
    ]
    assert_same_rows(result_df, expected)


def test_preserves_values_of_keys_differing_only_in_case(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        '{"page":{"url":1,"URL":2},"Page":3}\n\n{"page":{"url":4}}'
    )
    with pytest.raises(NameCollisionError):
        read_json(spark, str(tmp_path))

    flat_df = flatten_paths(read_json(spark, str(tmp_path), rename_variants=True))

    case_variants_df = flat_df.select("page__url", "page__url~2", "page~2")
    assert_same_rows(case_variants_df, [(1, 2, 3), (4, None, None)])


def test_read_csv_forwards_options(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id;name\n1;Ann")
    people_df = read_csv(spark, str(tmp_path), header="true", sep=";")
    assert_same_rows(people_df.select("id", "name"), [("1", "Ann")])
