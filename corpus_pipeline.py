"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the corpus directory with the labelled documents used to train the classifiers. Every
stage except the last preserves the input columns. Null text is treated as empty, and empty input
produces empty output.

Run as a script to write the sequences: ``spark-submit corpus_pipeline.py CORPUS OUTPUT``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatbed import storage
from flatbed.llm import jobs
from flatbed.llm.ordinal_quality import drop_low_quality
from flatbed.llm.packing import assemble_sequences, pack_chunks
from flatbed.llm.pii import redact_pii
from flatbed.llm.simhash import drop_near_duplicates
from flatbed.llm.toxicity import drop_toxic, train_toxicity_model


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose predicted probability of being low quality exceeds 0.5."""
    return drop_low_quality(
        docs, jobs.build_quality_model(spark, sf_dir), jobs.WELL_FORMED
    )


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which any text window is classified as toxic."""
    corpus, labels = (
        jobs.read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, train_toxicity_model(corpus, labels))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if the column is present."""
    masked_df = redact_pii(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ids and positions in the packed sequences."""
    return pack_chunks(jobs.build_tokenized_chunks(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate),
    ("pii", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing the output of each as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        docs = storage.stage(apply_stage(spark, docs, sf_dir), name)
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Turn a corpus into a Parquet table of padded training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="folder for the sequences, which must not exist yet"
    )
    parser.add_argument(
        "--pad-id", type=int, default=jobs.END_OF_DOCUMENT, help="padding token"
    )
    options = parser.parse_args(arguments)

    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    if storage.exists(spark, options.output):
        parser.error(f"{options.output} already exists")
    with storage.scratch_scope():
        assemble_sequences(run(spark, options.corpus), options.pad_id).write.parquet(
            options.output
        )


if __name__ == "__main__":
    main()
