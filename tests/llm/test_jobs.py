"""Test the report jobs against reference SQL and on an empty corpus."""

from __future__ import annotations

import duckdb
import pytest

from flatbed.llm import jobs
from flatbed.llm.statements import read_sql_statement
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows

PER_ROW_JOBS = [
    jobs.language_predictions,
    jobs.url_verdicts,
    jobs.toxicity_scores,
    jobs.pii_report,
    jobs.bpe_round_trip,
    jobs.quality_grades,
]
CROSS_ROW_JOBS = [
    jobs.host_quality_rules,
    jobs.simhash_groups,
    jobs.embedding_groups,
    jobs.packing_layout,
]


@pytest.mark.parametrize("job", [jobs.host_quality_rules, jobs.url_verdicts])
def test_report_matches_reference_sql(spark, corpus, job):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{corpus}/{table}.parquet'"
            )
        expected = connection.sql(read_sql_statement(job.__name__)).to_arrow_table()

    actual = job(spark, corpus).toArrow()

    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, collect_rows(expected))


@pytest.mark.parametrize("job", PER_ROW_JOBS + CROSS_ROW_JOBS)
def test_empty_corpus_produces_empty_report(spark, empty_corpus, job):
    result = job(spark, empty_corpus)
    assert collect_rows(result) == []
    assert job in CROSS_ROW_JOBS or "Exchange" not in get_physical_plan(result)
