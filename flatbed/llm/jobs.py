"""Report jobs, one per operator. Each takes a SparkSession and a corpus directory.

A corpus directory contains these Parquet tables:

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``;
- ``labels``: ``doc_id`` and 0/1 ``quality`` and ``toxic`` labels for a subset of the documents;
- ``pages``: ``page_id`` and ``url``;
- ``embeddings``: ``vec_id`` and ``embedding``.

Reports replace large outputs such as token ids with digests, so runs are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flatbed.llm import byte_bpe, ordinal_quality, packing, toxicity
from flatbed.llm.embedding_dedup import group_similar_vectors
from flatbed.llm.host_rules import evaluate_documents
from flatbed.llm.language import identify_language, train_language_model
from flatbed.llm.pii import with_pii_spans
from flatbed.llm.simhash import group_near_duplicates
from flatbed.llm.tokenizing import CachedWordTokenizer
from flatbed.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from flatbed.session import get_input_bytes, create_local_dataframe

#: URL filter rules as (host, path, verdict) tuples.
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

#: PII types counted in the report.
COUNTED_PII = ("email", "ip", "card", "phone")

#: Ordinal quality grades derived from the labels.
JUNK, WELL_FORMED, EXEMPLARY = range(3)

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
BYTE_BPE_RANKS = "byte_bpe_multi_50k.tiktoken"


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to each document and evaluate each source by its failure rate."""
    return evaluate_documents(_read_documents(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are within a Hamming distance of 4."""
    grouped_df = group_near_duplicates(_read_documents(spark, data_dir))
    return grouped_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents held out of training."""
    held_out = _in_fold(2, of=4)
    model = train_language_model(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    scored_df = identify_language(_read_documents(spark, data_dir), model)
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest matching URL rule. Unmatched pages are allowed."""
    rules = create_local_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    verdicts = apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings linked by a cosine similarity of at least 0.95."""
    return group_similar_vectors(read_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, with a third of the labels held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = toxicity.train_toxicity_model(docs, labels)
    scored_df = toxicity.score_toxicity(_read_documents(spark, data_dir), model)
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest for the common PII types."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return with_pii_spans(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in COUNTED_PII
        ],
        F.sha2(format_spans(filter_spans(*COUNTED_PII)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4096-token sequences and return the position of each chunk."""
    chunks = build_tokenized_chunks(_read_documents(spark, data_dir), tokenizer_dir)
    return packing.pack_chunks(chunks.drop("token_ids"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE and hash the token ids and decoded text."""
    ranks = byte_bpe.read_ranks(_tokenizer_path(tokenizer_dir, BYTE_BPE_RANKS))
    return byte_bpe.round_trip(_read_documents(spark, data_dir), ranks).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document and flag it as ``kept`` if it is more likely than not above ``JUNK``."""
    docs = _read_documents(spark, data_dir)
    grades = ordinal_quality.grade_quality(
        docs, build_quality_model(spark, data_dir), WELL_FORMED
    )
    return grades.select("doc_id", "expected_grade", "tail_probability", "kept")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_quality_model(
    spark: SparkSession, data_dir: str
) -> ordinal_quality.QualityModel:
    """Train a model on three label-derived grades: junk, well formed but toxic, and exemplary."""
    passing_grade_sql = f"IF(toxic = 1, {WELL_FORMED}, {EXEMPLARY})"
    grade_sql = (
        f"CASE quality WHEN 0 THEN {JUNK} WHEN 1 THEN {passing_grade_sql} END AS grade"
    )
    ratings = read_table(spark, data_dir, "labels").selectExpr("doc_id", grade_sql)
    return ordinal_quality.train_quality_model(
        read_table(spark, data_dir, "documents"), ratings
    )


def build_tokenized_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks for packing, with a checksum of each chunk's token ids."""
    tokenizer = Tokenizer.from_file(_tokenizer_path(tokenizer_dir, PACKING_TOKENIZER))
    chunks = packing.split_into_chunks(
        docs, CachedWordTokenizer(tokenizer), END_OF_DOCUMENT
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "token_ids"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning a small single-file corpus so it isn't one task."""
    docs = read_table(spark, data_dir, "documents")
    size_mb = get_input_bytes(docs) >> 20
    if 2 <= size_mb <= 128 and len(docs.inputFiles()) == 1:
        return docs.repartition(
            min(size_mb, spark.sparkContext.defaultParallelism), "doc_id"
        )
    return docs


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _in_fold(fold: int, of: int) -> Column:
    return F.expr(f"crc32(CAST(doc_id AS STRING)) % {of} <=> {fold}")
