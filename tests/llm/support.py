"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from flatbed.session import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "12 34 !?",
    "ÉCOLE İstanbul ΟΔΟΣ école e\u0301 \u0301x",
    "no\u00a0break\u2003space\x1cand\x85more\x00nul",
    "漢字かな交じり文 😀😀 🏳️‍🌈",
    "It's <|endoftext|> they'll  \n\n  go \r\n",
    "line\nline\n \n \nline\r\nline\r\n",
    "x" * 20_000,
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ba de ki lo mu ne pa ro si tu"
) -> str:
    """Generate a text of random pseudo-words determined by the seed."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_local_dataframe(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with the operators' own columns or require quoting."""
    conflicting_names = [*names, "_results", "_salt", "count", "a.b"]
    return df.selectExpr(
        "*", *[f"map('mine', 1) AS `{name}`" for name in conflicting_names]
    )


def table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[df.columns[0]]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
