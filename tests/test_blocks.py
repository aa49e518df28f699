"""Property-based tests comparing the line decoder with the reference model."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flatbed.functions import json_values
from flatbed.operators.blocks import LINES_PER_BLOCK, NOTHING, SUMS, decode_blocks
from flatbed.plans import checks, profiles
from flatbed.session import create_local_dataframe
from tests.support import model
from tests.support.archives import SITE_PREFIX, START, build_line_rows, write_archive
from tests.support.compare import assert_same_rows, collect_rows

KEYS = st.sampled_from(["a", "A", "b", "a__b", "", "é", "x.y"])
SCALARS = (
    st.none()
    | st.booleans()
    | st.integers(-(10**45), 10**45)
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(max_size=5)
)
VALUES = st.recursive(
    SCALARS,
    lambda children: st.lists(children, max_size=3) | st.dictionaries(KEYS, children),
    max_leaves=8,
)
LINES = st.builds(json.dumps, st.dictionaries(KEYS, VALUES), ensure_ascii=st.booleans())
JUNK_FRAGMENTS = st.sampled_from(
    ["", "}", "]", ",", '"', "{}", " ", "\\", "0", "NaN", ',"n":NaN']
)

# Synthetic records designed to trigger stack overflows, memory exhaustion or encoding errors.
DEEP_ARRAY = "[" * 50_000 + "]" * 50_000
PATHOLOGICAL_CASES = {
    "objects": ('{"a":' * 5000 + "1" + "}" * 5000, "__".join("a" * 5000), "1"),
    "arrays": ('{"a":[' + DEEP_ARRAY + "]}", "a", f'["{DEEP_ARRAY}"]'),
    "digits": ('{"a":-' + "9" * 10_000 + "}", "a", "-" + "9" * 10_000),
    "zero": ('{"a":0e200000}', "a", "0"),
    "large": ('{"a":[1.5e200000]}', "a", f'["15{"0" * 199_999}"]'),
    "small": ('{"a":1E-' + "0" * 5000 + "9000}", "a", f"0.{'0' * 8999}1"),
    "halves": ('{"\\udc00":"\\ud800"}', "\ufffd", "\ufffd"),
}


def serialize_leaves(record: dict | None, serialize) -> list | None:
    return record and [
        (path, serialize(value)) for path, value in model.iter_leaves(record)
    ]


def write_archive_from_lines(folder, template_dir: str, lines: dict[str, str]) -> str:
    files = {SITE_PREFIX + name: [line] for name, line in lines.items()}
    landed_files = [{"file_name": name, "landed_at": START} for name in files]
    return write_archive(
        folder,
        template_dir,
        feed_lines=build_line_rows(files),
        landed_files=landed_files,
    )


@settings(max_examples=400)
@given(LINES, st.integers(0, 60), JUNK_FRAGMENTS, st.booleans())
def test_parsed_leaves_match_reference_model(
    line, position, fragment, with_long_integer
):
    """An integer too long for ``json`` to parse exercises the parser's fallback path."""
    payload = (line[:position] + fragment + line[position + 1 :]).replace("%", "")
    line_template = '{"long":%s,"rest":' + payload + "}"
    number = "1" + "0" * 5000 * with_long_integer
    record = json_values.make_record_parser()((line_template % number).encode())
    expected = model.parse_record(line_template % f"{number}.0")
    assert serialize_leaves(record, json_values.text_of) == serialize_leaves(
        expected, model.text_of
    )


@given(LINES, st.integers(0, 40), JUNK_FRAGMENTS)
def test_corrupt_line_parsing_matches_reference_model(line, position, fragment):
    corrupt_line = line[:position] + fragment + line[position + 1 :]
    record = json_values.make_record_parser()(corrupt_line.encode())
    expected = model.parse_record(corrupt_line)
    assert serialize_leaves(record, json_values.text_of) == serialize_leaves(
        expected, model.text_of
    )


@settings(max_examples=10)
@given(st.lists(LINES, min_size=10, max_size=30))
def test_blocks_contain_each_leaf_exactly_once(spark, lines):
    lines = lines * (LINES_PER_BLOCK // 8)
    lines_df = create_local_dataframe(
        spark, [("f", line) for line in lines], "file string, body string"
    )
    blocks_df = decode_blocks(lines_df.coalesce(1), ["file"])
    chunks_df = blocks_df.selectExpr("inline(chunks)").select(
        "column_name", "texts", "value_count"
    )

    leaf_counts = Counter()
    for name, texts, value_count in collect_rows(chunks_df):
        assert value_count == len(texts) - texts.count(None)
        leaf_counts.update((name, text) for text in texts if text is not None)
    assert leaf_counts == Counter(
        (model.to_column_name(path), model.text_of(value))
        for line in lines
        for path, value in model.iter_leaves(model.parse_record(line))
    )

    def select_chunk_stats(df):
        return df.selectExpr("inline(chunks)").drop(
            "texts", "value_kinds", "surplus_rows"
        )

    stats_only_df = decode_blocks(
        lines_df.coalesce(1), ["file"], detail=lambda _, n: SUMS if n else NOTHING
    )
    assert_same_rows(
        select_chunk_stats(stats_only_df),
        collect_rows(select_chunk_stats(blocks_df).filter("column_name <> ''")),
    )
    assert stats_only_df.filter("size(flatten(chunks.texts)) > 0").isEmpty()


def test_flattens_deep_nesting_and_extreme_numbers_exactly(
    spark, small_archive, tmp_path
):
    archive = write_archive_from_lines(
        tmp_path,
        small_archive,
        {name: case[0] for name, case in PATHOLOGICAL_CASES.items()},
    )

    leaves_df = profiles.flatten_json_records(spark, archive)

    expected = [
        (SITE_PREFIX + name, *case[1:]) for name, case in PATHOLOGICAL_CASES.items()
    ]
    assert_same_rows(
        leaves_df.select("file_name", "column_name", "value_text"), expected
    )


def test_oversized_number_is_too_wide_but_not_malformed(spark, small_archive, tmp_path):
    lines = {name: case[0] for name, case in PATHOLOGICAL_CASES.items()} | {
        "vast": '{"a":1e999999999}'
    }
    archive = write_archive_from_lines(tmp_path, small_archive, lines)

    too_wide_files = [
        SITE_PREFIX + name for name in ("arrays", "digits", "large", "small", "vast")
    ]
    defects_df = checks.validate_landed_files(spark, archive)
    assert_same_rows(defects_df, [(name, "ga", "too_wide") for name in too_wide_files])
    assert checks.quarantine_malformed_lines(spark, archive).isEmpty()
    assert checks.detect_type_conflicts(spark, archive).isEmpty()
    widths_df = checks.enforce_string_width(spark, archive).filter("column_name = 'a'")
    assert_same_rows(
        widths_df.select("max_bytes"), [(len(PATHOLOGICAL_CASES["large"][2]),)]
    )
    with pytest.raises(
        Exception, match=f"1e999999999 is too long.*{SITE_PREFIX}vast.*-260000"
    ):
        profiles.flatten_json_records(spark, archive).collect()
