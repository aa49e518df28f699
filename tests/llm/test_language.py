"""Test language identification on held-out documents."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from flatbed.llm import jobs
from flatbed.llm.language import identify_language, train_language_model
from tests.llm.support import (
    collect_by_id,
    documents,
    table_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def trained(spark, corpus):
    return train_language_model(
        jobs.read_table(spark, corpus, "documents").filter("doc_id < 700")
    )


def test_predicts_language_of_held_out_documents(spark, corpus):
    result = collect_by_id(jobs.language_predictions(spark, corpus))
    correct = []
    for doc in table_rows(corpus, "documents"):
        row = result.pop(doc["doc_id"])
        assert row["held_out"] == (zlib.crc32(b"%d" % doc["doc_id"]) % 4 == 2)
        assert (row["lang_pred"] != "und") == any(map(str.isalpha, doc["text"] or ""))
        assert 0 <= row["score"] <= 1
        if row["held_out"] and doc["lang"]:
            correct.append(row["lang_pred"] == doc["lang"] and not row["rejected"])
    assert not result and np.mean(correct) >= 0.98


def test_single_word_scores_are_calibrated_and_low_confidence_is_rejected(
    spark, corpus, trained
):
    held_out = [doc for doc in table_rows(corpus, "documents") if doc["doc_id"] >= 700]
    cases = [
        (word, doc["lang"]) for doc in held_out for word in doc["text"].split()[5:15]
    ]
    result = collect_by_id(
        identify_language(documents(spark, [word for word, _ in cases]), trained)
    )

    correct = np.array(
        [result[doc_id]["lang_pred"] == lang for doc_id, (_, lang) in enumerate(cases)]
    )
    rejected = np.array([result[doc_id]["rejected"] for doc_id in range(len(cases))])
    assert np.mean([row["score"] for row in result.values()]) == pytest.approx(
        correct.mean(), 0.05
    )
    assert correct[~rejected].mean() > correct[rejected].mean() + 0.2


def test_rejects_unknown_scripts_and_scores_full_text(spark, corpus, trained):
    text_by_language = {
        doc["lang"]: doc["text"] for doc in table_rows(corpus, "documents")
    }
    mostly_french = text_by_language["en"] + f" {text_by_language['fr']}" * 500
    docs = documents(spark, ["Совсем другой язык и другие буквы. " * 50, mostly_french])

    result = collect_by_id(
        identify_language(with_conflicting_columns(docs, "score"), trained)
    )

    assert result[0]["rejected"] and result[0]["lang_pred"] in trained.languages
    assert not result[1]["rejected"] and result[1]["lang_pred"] == "fr"


@pytest.mark.parametrize(
    ("label", "expected"), [("NULL", ("und", 0.0)), ("'xx'", ("xx", 1.0))]
)
def test_training_with_zero_or_one_language(spark, label, expected):
    docs = documents(spark, ["word", "word", "123"]).selectExpr(
        "*", f"STRING({label}) AS lang"
    )
    result = identify_language(docs, train_language_model(docs)).select(
        "lang_pred", "score"
    )
    assert_same_rows(result, [expected, expected, ("und", 0.0)])
