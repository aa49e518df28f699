"""Check that each job with a reference SQL query returns the same columns, types and rows."""

from __future__ import annotations

import duckdb
import pytest

from flatbed import plans
from tests.support.archives import TABLES
from tests.support.compare import assert_same_rows, collect_rows

STATEMENTS = plans.load_sql_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, data_dir, name):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(STATEMENTS[name]).to_arrow_table()
    actual = plans.discover_jobs()[name](spark, data_dir).toArrow()

    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, collect_rows(expected))
