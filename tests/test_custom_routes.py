"""Tests for routes with chained transforms, user-defined transforms or custom feed rules."""

from __future__ import annotations

import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from flatbed import Derived, FeedRules, Route, fail_where
from flatbed.functions import value_types
from flatbed.operators.validation import SOURCE_FILE
from tests.support.compare import assert_same_rows
from tests.support.sites import Site, outcomes

TYPED_COLUMNS = {
    "tiny": ("TINYINT(n)", "SMALLINT", 7),
    "small": ("SMALLINT(n)", "INTEGER", 7),
    "medium": ("INT(n)", "INTEGER", 7),
    "single": ("FLOAT(n / 2)", "REAL", 3.5),
    "money": ("CAST(n AS DECIMAL(5, 2))", "DECIMAL(5,2)", Decimal("7.00")),
    "whole": ("CAST(n AS DECIMAL(5, 0))", "DECIMAL(5,0)", Decimal(7)),
    "day": ("date_from_unix_date(INT(n))", "DATE", date(1970, 1, 8)),
    "instant": (
        "timestamp_millis(n)",
        "TIMESTAMP",
        datetime(1970, 1, 1, 0, 0, 0, 7000),
    ),
}


def test_custom_column_types_are_declared_and_accept_later_appends(spark, tmp_path):
    def add_typed_columns(batch):
        return batch.withColumns(
            {name: F.expr(spec[0]) for name, spec in TYPED_COLUMNS.items()}
        )

    site = Site(spark, tmp_path, Route("t", "t/", transforms=[add_typed_columns]))
    site.land("t/1.json", '{"N":7}')
    site.land("t/bad.json", '{"n":7}\n{"n":7}{"n":7}')
    assert site.load() == {"t/1.json": 1, "t/bad.json": "malformed_line"}
    site.land("t/2.json", '{"n":7}')

    assert site.load()["t/2.json"] == 1
    expected_types = {name: spec[1] for name, spec in TYPED_COLUMNS.items()}
    assert expected_types.items() <= site.tables["t"].columns().items()
    expected_row = [spec[2] for spec in TYPED_COLUMNS.values()]
    assert_same_rows(
        site.tables["t"].read().select(*TYPED_COLUMNS), [expected_row, expected_row]
    )


def test_routes_succeed_or_fail_independently(spark, tmp_path):
    site = Site(
        spark,
        tmp_path,
        Route("plain", "plain/", transforms=["reader"]),
        Route("chained", "chained/", transforms=["reader", "analytics"]),
        Route("untouched", "untouched/"),
        Route("raising", "raising/", transforms=[lambda batch: batch.select("events")]),
        Route(
            "named",
            "named/",
            "csv",
            [lambda batch: batch.withColumnRenamed("_c1", "name")],
        ),
    )
    envelope = (
        '{"events":[{"articleId":"articles/5/","openedAt":"x","marks":[25,50]},null]}'
    )
    for table in ("plain", "chained", "untouched", "raising"):
        site.land(f"{table}/1.json", envelope)
    site.land("untouched/flat.json", '{"id":1}')
    site.land("named/1.csv", '1,"Doe, J"\n2,Roe,surplus')

    result = site.load()

    assert result.pop("raising/1.json").startswith(
        "transform_failed: MissingFieldError"
    )
    assert result == {
        "plain/1.json": "unsupported_type",
        "chained/1.json": 2,
        "untouched/1.json": "unsupported_type",
        "untouched/flat.json": 1,
        "named/1.csv": 2,
    }
    chained_df = site.tables["chained"].read().select("article_id", "marks")
    assert_same_rows(chained_df, [("5", '["25","50"]'), ("", "[]")])
    assert site.values("named", "name") == ["Doe, J", "Roe"]

    site.land("untouched/alone.json", '{"id":2}')
    report = site.loader.run(site.landing, "untouched/alone.json").checked()
    assert outcomes(report) == {"untouched/alone.json": 1}


def refuse_zero_by_raising(batch):
    return batch.withColumn("n", F.expr("IF(n = 0, raise_error('zero'), n)"))


def refuse_zero_in_one_pass(batch):
    return fail_where(batch, F.col("n") == 0, "zero").filter("n > 0")


@pytest.mark.parametrize("transform", [refuse_zero_by_raising, refuse_zero_in_one_pass])
def test_transform_error_fails_only_offending_files(spark, tmp_path, transform):
    site = Site(spark, tmp_path, Route("t", "t/", transforms=[transform]))
    values = [i % 20 for i in range(199)] + [2.5]
    for i, value in enumerate(values):
        site.land(f"t/{i}.json", f'{{"n":{value}}}')

    result = site.load()

    for i, value in enumerate(values):
        outcome = result[f"t/{i}.json"]
        assert (
            outcome == 1
            if value
            else re.match("transform_failed: (?s:.*)zero", outcome)
        )
    assert site.values("t", "n") == sorted(filter(None, values))


@pytest.mark.parametrize("leading", [["analytics"], []])
def test_transform_receives_per_file_schema(spark, tmp_path, leading):
    seen_schemas = set()

    def capture_schema(batch):
        seen_schemas.add(batch.drop(SOURCE_FILE).schema.simpleString())
        return batch

    site = Site(
        spark, tmp_path, Route("t", "t/", transforms=[*leading, capture_schema])
    )
    site.tables["t"].evolve({"n": "BIGINT", "text": value_types.TEXT_TYPE})
    cases = {
        '{"n":1}': 1,
        '{"n":"x"}': "type_conflict",
        '{"text":9007199254740993}': 1,
        '{"text":1.5}': 1,
        '{"a":1}\n{"A":2}': "name_collision",
        '{"a":1,"A":2}': "name_collision",
    }
    for i, content in enumerate(cases):
        site.land(f"t/{i}.json", content)

    assert site.load() == {
        f"t/{i}.json": outcome for i, outcome in enumerate(cases.values())
    }
    assert site.values("t", "text") == ["1.5", "9007199254740993", None]
    expected_fields = ["n:bigint", "n:string", "text:bigint", "text:double"]
    assert seen_schemas == {f"struct<{field}>" for field in expected_fields}
    expected_errors = [
        ("t/1.json", "n", None),
        ("t/4.json", "a", 2),
        ("t/5.json", "a", 1),
    ]
    assert_same_rows(
        site.journal.details().select("file_name", "column_name", "line_no"),
        expected_errors,
    )


def test_analysis_error_fails_files_sharing_a_schema_without_bisection(spark, tmp_path):
    calls = []

    def select_price(batch):
        calls.append(batch)
        return batch.selectExpr(SOURCE_FILE, "item.price")

    site = Site(spark, tmp_path, Route("t", "t/", transforms=[select_price]))
    site.land("t/good.json", '{"item":{"price":3}}')
    for i in range(20):
        site.land(f"t/{i}.json", '{"item":{"cost":3}}')

    result = site.load()

    assert result.pop("t/good.json") == 1 and len(calls) == 3
    assert all("AnalysisException" in error for error in result.values())


def test_file_by_file_route_transforms_each_file_separately(spark, tmp_path):
    sum_transforms = [lambda df: df.selectExpr("sum(n) AS n")]
    site = Site(
        spark, tmp_path, Route("t", "t/", transforms=sum_transforms, file_by_file=True)
    )
    site.land("t/1.json", '{"n":1}\n{"n":2}')
    site.land("t/2.json", '{"n":5}')

    assert site.load() == {"t/1.json": 1, "t/2.json": 1}
    assert site.values("t", "n") == [3, 5]


def test_custom_rules_give_same_result_on_raw_lines_and_parsed_batches(spark, tmp_path):
    code_column = Derived("code", value_types.STRING, "sku", F.upper, consumes=("sku",))
    rules = FeedRules(
        unnest="items", derived=(code_column,), dropped=("card",), fills_text=True
    )
    site = Site(spark, tmp_path, Route("orders", "orders/", transforms=[rules]))
    site.land(
        "orders/1.json",
        '{"id":1,"pay":{"card":"x"},"items":[{"sku":"a","tags":[1]},{}]}',
    )

    assert site.load() == {"orders/1.json": 2}
    transformed_df = spark.read.json(str(site.root / "orders")).transform(rules)
    expected = [(1, '["1"]', "A"), (1, "[]", "")]
    assert_same_rows(transformed_df, expected)
    assert_same_rows(
        site.tables["orders"].read().select(transformed_df.columns), expected
    )
