"""Tokenizer path fixtures shared by the corpus tests."""

from __future__ import annotations

import os

import pytest

from tillworks.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from tillworks.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


@pytest.fixture(scope="session")
def byte_tokenizer(tokenizer_dir):
    return resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)


@pytest.fixture(scope="session")
def word_tokenizer(tokenizer_dir):
    return resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
