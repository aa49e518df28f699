"""Edge-case tests for column functions and reshape operators."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from flatbed import ANALYTICS, EMAIL, READER, apply_transforms
from flatbed.errors import MissingFieldError, NameCollisionError
from flatbed.functions import links, times
from flatbed.functions.arrays import array_to_json
from flatbed.functions.csv_lines import split_csv_sql
from flatbed.functions.sql_text import literal
from flatbed.operators import reshape
from flatbed.session import create_local_dataframe
from tests.support.compare import assert_same_rows, collect_rows


def assert_maps(spark, column_fn, cases: dict, input_type: str = "string") -> None:
    input_df = create_local_dataframe(spark, list(zip(cases)), f"input {input_type}")
    assert_same_rows(input_df.select("input", column_fn(F.col("input"))), cases.items())


def test_iso_parsing_requires_valid_timestamp_and_exact_format(spark):
    cases = {
        "2024-10-14T12:00:07.999Z": datetime(2024, 10, 14, 12, 0, 7),
        "2024-03-10T02:30:00.000Z": datetime(2024, 3, 10, 2, 30),
        "2024-02-29T00:00:00.000Z": datetime(2024, 2, 29),
        "2023-02-29T00:00:00.000Z": None,
        "2024-10-14T24:00:00.000Z": None,
        "2024-10-14T12:00:07Z": None,
        "2024-10-14T12:00:07.000+01:00": None,
        "2024-10-14T12:00:07.000Z\n": None,
        None: None,
    }
    assert_maps(spark, times.parse_iso_millis_to_second, cases)


def test_epoch_seconds_stay_distinct_across_dst_fall_back(spark):
    cases = {
        0: datetime(1970, 1, 1),
        1730611800: datetime(2024, 11, 3, 5, 30),
        1730615400: datetime(2024, 11, 3, 6, 30),
        1730615400000: None,
        -(2**63): None,
    }
    assert_maps(spark, times.parse_epoch_seconds, cases, "bigint")


def test_id_extraction_uses_first_match(spark):
    article_cases = {
        "articles/007/articles/8/": "007",
        "articles/9": "",
        "Articles/1/": "",
        None: None,
    }
    assert_maps(spark, links.article_id, article_cases)
    assert_maps(
        spark, links.video_id, {"previews/a?b=previews/c": "a?b=previews/c", "x": ""}
    )


def test_csv_split_preserves_field_text(spark):
    cases = {
        ' a ,"b,\\"c\\"",,NULL,""': [" a ", 'b,"c"', None, "NULL", None],
        "a\\b,": ["a\\b", None],
    }
    assert_maps(spark, lambda _input: F.expr(split_csv_sql("input")), cases)


@pytest.mark.parametrize(
    ("array", "text"),
    [
        ("array(1, NULL)", '["1","null"]'),
        ("CAST(NULL AS array<int>)", "[]"),
        ("array(3.0D, 1e21D, 1.5e-7D)", '["3","1000000000000000000000","0.00000015"]'),
        ("array('é/\"\\\\')", r'["é/\"\\"]'),
        ("array(array(300, 250))", '["[300,250]"]'),
        (
            "array(named_struct('z', 1, 'b', INT(NULL), 'a', 'x'))",
            r'["{\"a\":\"x\",\"z\":1}"]',
        ),
        ("STRING(NULL)", "[]"),
    ],
)
def test_array_to_json(spark, array, text):
    df = spark.sql(f"SELECT {array} AS a")
    assert collect_rows(df.select(array_to_json(df.a, df.schema["a"].dataType))) == [
        (text,)
    ]


def test_sql_literals_round_trip_special_characters(spark):
    strings = ("", "it's", "a\\", "\\'", "${env:HOME}", "é\n", '"; --', ":name", "?")
    assert collect_rows(spark.range(1).selectExpr(*map(literal, strings))) == [strings]


def test_flatten_handles_special_characters_and_reports_name_collisions(spark):
    nested_df = spark.sql(
        "SELECT named_struct('b.c', named_struct('D`', 1), 'id', 2) AS a, 3 AS ID"
    )
    flat_df = reshape.flatten_paths(nested_df)
    assert flat_df.columns == ["a__b.c__d`", "a__id", "id"] and collect_rows(
        flat_df
    ) == [(1, 2, 3)]
    with pytest.raises(NameCollisionError, match="'a.id' and 'ID'"):
        reshape.flatten_leaves(nested_df)


def test_collector_columns_are_retained_when_collector_timestamp_is_missing(spark):
    batch = spark.sql("SELECT named_struct('id', STRING(NULL)) AS keen, 5 AS timestamp")
    result = batch.transform(ANALYTICS)
    assert result.columns == ["keen__id", "timestamp"] and collect_rows(result) == [
        ("", 5)
    ]


@pytest.mark.parametrize("transform", [READER, EMAIL])
def test_missing_required_field_error_includes_field_name(spark, transform):
    with pytest.raises(MissingFieldError, match="events|timestamp"):
        spark.range(1).transform(transform)


def test_transforms_apply_in_order_and_empty_chain_is_noop(spark):
    batch = spark.sql("SELECT 60 AS timestamp")
    assert apply_transforms(batch, []) is batch
    transforms = [lambda df: df.selectExpr("timestamp * 60 AS timestamp"), "email"]
    assert collect_rows(apply_transforms(batch, transforms)) == [
        (datetime(1970, 1, 1, 1),)
    ]
