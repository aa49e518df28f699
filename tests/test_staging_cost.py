"""Tests for the loader's decoding and staging optimizations. All records are synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from flatbed import Route
from flatbed.functions.json_values import Number, kind_of, text_of, texts_and_kinds
from flatbed.loading.staging import StagingArea
from tests.support.sites import Site

BOUNDARY_INTEGERS = [
    sign * limit + offset
    for limit in (0, 2**15, 2**31, 2**63, 10**38)
    for sign in (1, -1)
    for offset in (-1, 0, 1)
]
LEAF_STRATEGIES = [
    st.booleans(),
    st.sampled_from(BOUNDARY_INTEGERS),
    st.text(max_size=3),
    st.sampled_from(["1.50", "-0.0", "2e3"]).map(Number),
    st.lists(st.integers(), max_size=2),
]


@pytest.mark.parametrize("in_full", [False, True])
@given(
    st.one_of(
        [
            st.lists(st.none() | leaf)
            for leaf in (*LEAF_STRATEGIES, st.one_of(LEAF_STRATEGIES))
        ]
    )
)
@example([-(2**20), 1, None, 2**20])
@example([True, 1, 0, False])
def test_column_conversion_matches_per_value_conversion(in_full, values):
    non_null_values = [value for value in values if value is not None]
    texts, kinds = texts_and_kinds(values, set(map(type, non_null_values)), in_full)

    assert texts == [
        None if value is None else text_of(value, in_full) for value in values
    ]
    non_null_kinds = [
        kind for kind, value in zip(kinds, values, strict=True) if value is not None
    ]
    assert non_null_kinds == list(map(kind_of, non_null_values))


def test_json_blocks_are_staged_without_dictionary_encoding(spark, tmp_path):
    site = Site(spark, tmp_path, Route("web", "in/"))
    site.land("in/a.json", '{"id":1,"tag":"the same in every line"}\n' * 200)
    staged_df = (
        StagingArea(spark, site.loader.routes, site.landing.listing(), None)
        .feed()
        .blocks
    )

    (path,) = staged_df.inputFiles()
    columns = pq.read_metadata(path).row_group(0).to_dict()["columns"]
    assert not [
        column["path_in_schema"] for column in columns if column["has_dictionary_page"]
    ]
