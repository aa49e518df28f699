from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, generate_text

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "HTTP://WWW.Example.COM/en/x?next=http://a.net/es/",
    "https://deep.www.example.com/en/",
    "https://notexample.com/en/page",
    "https://example.com/EN/",
    "https://example.com/en",
    "https://example.com#/en/",
    "https://example.com:80/en/",
    "https://É.net/fr/\n",
    "ftp://net/es/",
    "https://a..net./es/",
]


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def corpus(tmp_path_factory, sample_archive) -> str:
    """Write the sample corpus plus synthetic edge-case rows and return its directory."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 40_000),
        "a b c d e f g h " * 3 + generate_text(1, 60),
    ]
    extra_rows = {
        "documents": [{"doc_id": -1 - i, "text": text} for i, text in enumerate(texts)],
        "pages": [
            {"page_id": -1 - i, "url": url} for i, url in enumerate(EDGE_CASE_URLS)
        ],
        "labels": [
            {"doc_id": -1, "quality": 0, "toxic": 0},
            {"doc_id": -2},
            {"doc_id": -99},
        ],
        "embeddings": [{"vec_id": -1}],
    }
    output_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in extra_rows.items():
        table = pq.read_table(f"{sample_archive}/{name}.parquet")
        extended = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(extended, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory, corpus) -> str:
    output_dir = tmp_path_factory.mktemp("empty-corpus")
    for table_path in Path(corpus).iterdir():
        pq.write_table(
            pq.read_schema(table_path).empty_table(), output_dir / table_path.name
        )
    return str(output_dir)
