from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings", "conversations")


@pytest.fixture(scope="session")
def empty_corpus(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for name in TABLES:
        schema = pq.read_schema(Path(sample_dir, f"{name}.parquet"))
        pq.write_table(schema.empty_table(), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)
