"""Test the ordinal quality classifier on held-out documents."""

from __future__ import annotations

import random

import numpy as np
import pytest

from flatbed.llm import jobs
from flatbed.llm.ordinal_quality import (
    drop_low_quality,
    grade_quality,
    train_quality_model,
)
from flatbed.session import create_local_dataframe
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    table_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows


def test_drops_low_quality_held_out_documents(spark, corpus):
    docs, labels = (
        jobs.read_table(spark, corpus, name) for name in ("documents", "labels")
    )
    model = train_quality_model(docs, labels.filter("doc_id < 600"), grade="quality")
    docs = with_conflicting_columns(docs, "kept", "_tail")

    filtered_df = drop_low_quality(docs, model, min_grade=1)

    retained_by_id = collect_by_id(filtered_df)
    held_out = [row for row in table_rows(corpus, "labels") if row["doc_id"] > 600]
    assert filtered_df.columns == docs.columns
    assert (
        np.mean([row["doc_id"] in retained_by_id for row in held_out if row["quality"]])
        >= 0.98
    )
    assert (
        np.mean(
            [row["doc_id"] in retained_by_id for row in held_out if not row["quality"]]
        )
        <= 0.1
    )


def test_report_grades_every_document(spark, corpus):
    result = collect_by_id(jobs.quality_grades(spark, corpus))
    assert len(result) == len(table_rows(corpus, "documents"))
    for row in result.values():
        assert 0 <= row["tail_probability"] <= min(row["expected_grade"] + 1e-9, 1)
        assert row["kept"] == (row["tail_probability"] >= 0.5)
    labels = [row for row in table_rows(corpus, "labels") if row["quality"] is not None]
    assert (
        np.mean([result[row["doc_id"]]["kept"] == row["quality"] for row in labels])
        >= 0.98
    )


def test_model_recovers_five_ordered_grades(spark):
    grades, rng = [1, 2, 3, 5, 8], random.Random(0)
    rows = []
    for doc_id in range(800):
        level = rng.randrange(5)
        words = [
            word + "###" * (rng.random() > level / 4)
            for word in generate_text(doc_id, 300).split()
        ]
        rows.append((doc_id, " ".join(words), grades[level]))
    docs = create_local_dataframe(spark, rows, "doc_id bigint, text string, grade int")

    model = train_quality_model(docs, docs.filter("doc_id < 600"))
    result = collect_by_id(
        grade_quality(docs.filter("doc_id >= 600"), model, min_grade=3)
    ).values()

    assert model.grades.tolist() == grades and (np.diff(model.thresholds) > 0).all()
    assert np.mean([abs(row["expected_grade"] - row["grade"]) for row in result]) < 0.25
    assert np.mean([row["kept"] == (row["grade"] >= 3) for row in result]) >= 0.95


@pytest.mark.parametrize(
    ("grade", "expected"), [("NULL", (None, None, True)), ("0", (0.0, 0.0, False))]
)
def test_training_with_zero_or_one_grade(spark, grade, expected):
    docs = documents(spark, ["a", "a", None]).selectExpr("*", f"INT({grade}) AS grade")
    result = grade_quality(docs, train_quality_model(docs, docs), min_grade=1)
    assert_same_rows(
        result.select("expected_grade", "tail_probability", "kept"), [expected] * 3
    )
