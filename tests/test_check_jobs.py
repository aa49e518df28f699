"""Tests comparing the landed-file validation jobs with the reference model."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import islice

from flatbed.plans import checks
from tests.support.compare import assert_same_rows
from tests.support.model import (
    REQUIRED_COLUMNS,
    TEXT_TYPE,
    is_blank,
    parse_record,
    collect_column_values,
    accepts_value,
    text_of,
)


def test_validation_reports_every_defect(spark, data_dir, model):
    expected = [
        (file.name, file.table, reason)
        for file in model.files
        for reason in file.defects
    ]
    assert_same_rows(checks.validate_landed_files(spark, data_dir), expected)


def group_lines_by_defect(file, line_numbers: list[int]) -> dict[tuple, list[int]]:
    """Return the affected line numbers for each defect, keyed by (reason, column)."""
    defect_lines = defaultdict(set)
    paths = defaultdict(set)
    rows = iter(file.rows)
    for line_no, line in zip(line_numbers, file.lines):
        single_line_file = replace(file, lines=[line], paths=defaultdict(set))
        if "malformed_line" in single_line_file.defects:
            defect_lines["malformed_line", None].add(line_no)
        for name, line_paths in single_line_file.paths.items():
            paths[name] |= line_paths
            if len(paths[name]) > 1:
                defect_lines["name_collision", name].add(line_no)
        for name, values in (
            cell
            for row in islice(rows, len(single_line_file.rows))
            for cell in row.items()
        ):
            requires_scalar = file.transform == "reader" and name not in (
                "authors",
                "sections",
            )
            for value in values:
                if requires_scalar and isinstance(value, list):
                    defect_lines["unsupported_type", name].add(line_no)
                if len(text_of(value).encode()) > 8192:
                    defect_lines["too_wide", name].add(line_no)
                if not accepts_value(file.catalog.get(name, TEXT_TYPE), value):
                    defect_lines["type_conflict", name].add(line_no)
    missing_columns = (
        REQUIRED_COLUMNS[file.transform] - set(paths)
        if "missing_field" in file.defects
        else ()
    )
    return defect_lines | {("missing_field", name): () for name in missing_columns}


def test_defect_explanations_include_column_and_line(spark, data_dir, model):
    line_numbers = defaultdict(list)
    for line in model.lines:
        if not is_blank(line["body"]):
            line_numbers[line["file_name"]].append(line["line_no"])
    expected = [
        (file.name, file.table, reason, name, min(lines, default=None))
        + (None if reason in ("name_collision", "missing_field") else len(lines),)
        for file in model.files
        if file.defects
        for (reason, name), lines in group_lines_by_defect(
            file, line_numbers[file.name]
        ).items()
    ]

    result = checks.explain_failed_files(spark, data_dir).toArrow()

    assert_same_rows(result.drop_columns("message"), expected)
    for row in result.to_pylist():
        assert all(
            str(row[key] or " ") in row["message"] for key in ("column_name", "line_no")
        )


def test_dry_run_reports_expected_audit_events(spark, data_dir, model):
    expected_loads = [
        (file.name, file.table, len(file.rows))
        for file in model.files
        if not file.defects
    ]
    expected_errors = [
        (file.name, file.table, file.defects[0], len(file.rows))
        for file in model.files
        if file.defects
    ]
    expected_new_columns = [
        (table, name, sql_type, model.first_file(table, name))
        for table in model.tables
        for name, sql_type in model.types_after_load(table).items()
        if model.is_new(table, name)
    ]
    assert_same_rows(checks.audit_loads(spark, data_dir), expected_loads)
    assert_same_rows(checks.audit_errors(spark, data_dir), expected_errors)
    assert_same_rows(checks.audit_new_columns(spark, data_dir), expected_new_columns)


def test_quarantine_routes_each_nonblank_line_to_one_output(
    spark, data_dir, model, tmp_path
):
    file_names = {file.name for file in model.json_files}
    lines = [
        tuple(line.values())
        for line in model.lines
        if line["file_name"] in file_names and not is_blank(line["body"])
    ]
    valid_lines = [line for line in lines if parse_record(line[2]) is not None]
    malformed_lines = [line for line in lines if parse_record(line[2]) is None]
    record_counts = Counter(name for name, _, _ in valid_lines)

    result = checks.quarantine_malformed_lines(spark, data_dir, f"{tmp_path}/out")

    assert_same_rows(
        result, [(*line, record_counts[line[0]]) for line in malformed_lines]
    )
    if valid_lines:
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/out/verdict=record"), valid_lines
        )


def test_name_collisions_list_their_paths(spark, data_dir, model):
    expected = [
        (file.name, file.table, name, sorted(map(".".join, paths)))
        for file in model.files
        if "name_collision" in file.defects
        for name, paths in file.paths.items()
        if len(paths) > 1
    ]
    assert_same_rows(checks.detect_name_collisions(spark, data_dir), expected)


def test_type_conflicts_are_counted_with_an_example(spark, data_dir, model):
    expected = [
        (
            file.name,
            file.table,
            name,
            file.catalog[name],
            len(values),
            min(map(text_of, values)),
        )
        for file in model.files
        for name, values in file.conflicts.items()
    ]
    assert_same_rows(checks.detect_type_conflicts(spark, data_dir), expected)


def test_widths_are_measured_in_bytes(spark, data_dir, model):
    widths_by_column = defaultdict(list)
    for file in model.files:
        for name, values in file.columns.items():
            for value in values:
                if isinstance(value, str | list):
                    widths_by_column[file.table, name].append(
                        (len(text_of(value).encode()), file.name)
                    )
    expected = []
    for column, widths in widths_by_column.items():
        too_wide_files = [name for width, name in widths if width > 8192]
        file_stats = len(set(too_wide_files)), min(too_wide_files, default=None)
        expected.append((*column, max(widths)[0], len(too_wide_files), *file_stats))
    assert_same_rows(checks.enforce_string_width(spark, data_dir), expected)


def test_samples_first_sorted_values_of_illegal_columns(spark, data_dir, model):
    expected = [
        (table, name, sample_no, text)
        for table in model.tables
        for name, values in collect_column_values(model.in_order(table)).items()
        if not re.fullmatch("[a-z_][a-z0-9_]*", name)
        for sample_no, text in enumerate(sorted(map(text_of, values))[:20], 1)
    ]
    assert_same_rows(checks.sample_illegal_columns(spark, data_dir), expected)
