"""Shared tokenizer fixtures for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from shelfspark.llm.queries import resolve_tokenizer_file


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return resolve_tokenizer_file()


@pytest.fixture(scope="session")
def ids_of(vocabulary):
    """A reference encoder that calls the tokenizer library directly and appends the EOS id."""
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
