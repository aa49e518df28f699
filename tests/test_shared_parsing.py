"""Tests for files matching multiple routes. All files, including invalid ones, are synthetic."""

from __future__ import annotations

import json

import pytest

from flatbed import Route, storage
from flatbed.functions.json_values import text_of
from flatbed.loading import staging
from flatbed.operators import feed_rows
from tests.support.compare import assert_same_rows
from tests.support.sites import Site


@pytest.mark.parametrize("route_bits", [63, 2])
def test_routes_with_same_transform_parse_and_stage_file_once(
    spark, tmp_path, monkeypatch, route_bits
):
    site = Site(
        spark,
        tmp_path,
        Route("web", "in/web/", transforms=["analytics"]),
        Route("every", "in/", transforms=["analytics"]),
        Route("app", "in/app/", transforms=["analytics"]),
        Route("plain", "in/app/"),
    )
    site.tables["web"].evolve({"id": "BIGINT"})
    site.land("in/web/a.json", '{"id":1,"tag":"x"}\n')
    site.land("in/web/b.json", '{"id":"two","tag":"y"}\n')
    site.land("in/app/c.json", '{"id":3,"tag":"z"}\n{"id":4}\n')
    decoded_counts = []
    staged_counts = []
    decode = feed_rows.decode_blocks
    stage = storage.stage

    def spy_decode(lines_df, *args, **kwargs):
        decoded_counts.append(lines_df.count())
        return decode(lines_df, *args, **kwargs)

    def spy_stage(df, purpose, *args, **kwargs):
        staged_df = stage(df, purpose, *args, **kwargs)
        if purpose == "staging":
            staged_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(feed_rows, "decode_blocks", spy_decode)
    monkeypatch.setattr(storage, "stage", spy_stage)
    monkeypatch.setattr(staging, "_ROUTE_BITS", route_bits, raising=False)
    report = site.loader.load(site.landing.listing()).checked()

    assert_same_rows(
        report.outcomes.drop("status"),
        [
            ("in/web/a.json", "web", 1, None),
            ("in/web/a.json", "every", 1, None),
            ("in/web/b.json", "web", None, "type_conflict"),
            ("in/web/b.json", "every", 1, None),
            ("in/app/c.json", "every", 2, None),
            ("in/app/c.json", "app", 2, None),
            ("in/app/c.json", "plain", 2, None),
        ],
    )
    assert site.values("web", "tag") == ["x"]
    assert site.values("every", "tag") == ["", "x", "y", "z"]
    assert site.values("app", "tag") == ["", "z"]
    assert site.values("plain", "tag") == ["z", None]
    assert (decoded_counts, staged_counts) == ([4 + 2], [3 + 1])


@pytest.mark.parametrize("depth", [0, 1, 15, 16, 17, 100])
def test_array_elements_serialize_consistently_at_any_depth(depth):
    value, expected_json = 'é"', '"é\\""'
    for _ in range(depth):
        value = {"b": [value, None, True], "c": None, "a": 1}
        expected_json = f'{{"a":1,"b":[{expected_json},null,true]}}'
    assert json.loads(text_of([[value]])) == [f"[{expected_json}]"]
