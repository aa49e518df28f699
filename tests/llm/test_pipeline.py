"""Test the corpus pipeline stage by stage and end to end."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from flatbed import storage
from flatbed.llm import jobs
from flatbed.session import create_local_dataframe
from tests.llm.support import collect_by_id, table_rows, with_conflicting_columns
from tests.support.compare import collect_rows


def test_each_stage_handles_its_defect_and_retains_clean_documents(spark, corpus):
    texts = {doc["doc_id"]: doc["text"] for doc in table_rows(corpus, "documents")}
    labels = table_rows(corpus, "labels")
    clean_ids = [
        row["doc_id"] for row in labels if (row["quality"], row["toxic"]) == (1, 0)
    ]
    longest, second_longest, *_ = sorted(
        (texts[doc_id] for doc_id in clean_ids), key=len, reverse=True
    )
    # The injected defects and the email address are synthetic.
    injected_texts = {
        9001: " | ".join(longest.split()),
        9002: f"{second_longest} stupid idiot",
        9003: f"{longest} the end",
        9004: " ".join(reversed(second_longest.split())) + " ann@example.com",
    }
    docs = jobs.read_table(spark, corpus, "documents")
    injected_rows = [
        (doc_id, text, None, None, None) for doc_id, text in injected_texts.items()
    ]
    docs = docs.union(create_local_dataframe(spark, injected_rows * 2, docs.schema))
    docs = with_conflicting_columns(
        docs, "score", "kept", "fingerprint", "spans", "length"
    )
    input_dtypes = docs.dtypes
    ids_by_stage = [set(texts) | set(injected_texts)]

    for name, apply_stage in corpus_pipeline.STAGES[:-1]:
        docs = storage.stage(apply_stage(spark, docs, corpus), name)
        assert docs.dtypes == input_dtypes
        ids_by_stage.append(
            {doc_id for (doc_id,) in collect_rows(docs.select("doc_id"))}
        )

    for stage, ids in enumerate(ids_by_stage[:-1]):
        assert sorted(ids & set(injected_texts)) == sorted(injected_texts)[stage:]
    assert (
        np.mean([doc_id in ids_by_stage[2] for doc_id in clean_ids]) >= 0.98
        and ids_by_stage[4] == ids_by_stage[3]
    )
    redacted = collect_by_id(docs)[9004]
    assert redacted["text"].endswith(" [EMAIL]") and redacted["n_chars"] == len(
        redacted["text"]
    )
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, corpus)
    assert set(collect_by_id(packed_df.filter("start = 0"))) == ids_by_stage[4]


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    result = corpus_pipeline.run(spark, empty_corpus)
    assert "sequence_id" in result.columns and collect_rows(result) == []


def test_cli_writes_padded_sequences_and_refuses_to_overwrite(
    spark, small_archive, tmp_path
):
    argv = [small_archive, str(tmp_path / "sequences.parquet"), "--pad-id", "99999"]

    corpus_pipeline.main(argv)
    with pytest.raises(SystemExit):
        corpus_pipeline.main(argv)

    sequences = table_rows(str(tmp_path), "sequences")
    assert len(sequences) > 1
    for sequence in sequences:
        ids = np.frombuffer(sequence["token_ids"], "<u4")
        assert (ids != 99_999).sum() == sum(
            chunk["length"] for chunk in sequence["pieces"]
        )
        assert len(ids) <= 4096 and len(ids).bit_count() == 1
