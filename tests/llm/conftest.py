"""Fixtures for the training-data operators."""

from collections.abc import Callable

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cuadre.llm.queries import END_ID, WORD_TOKENIZER
from cuadre.llm.tokens import vocabulary_path


@pytest.fixture(scope="session")
def small_source(sample_tables: Callable[[str], str]) -> str:
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def small_texts(small_source: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{small_source}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def document_ids() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that tokenizes the whole text with `tokenizers` and appends `END_ID`."""
    tokenizer = Tokenizer.from_file(vocabulary_path(WORD_TOKENIZER))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]
