"""Fixtures for the sample corpus and reference tokenizers."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from logtally.llm.corpus import resolve_tokenizer_path
from logtally.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER


@pytest.fixture(scope="session")
def sample_docs(sample_dir):
    """Return the sample documents as dictionaries, sorted by ``doc_id``."""
    return (
        pq.read_table(Path(sample_dir) / "documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )


@pytest.fixture(scope="session")
def sample_texts(sample_docs):
    return [doc["text"] or "" for doc in sample_docs]


@pytest.fixture(scope="session", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def tokenizer_path(request):
    return resolve_tokenizer_path(request.param)
