"""Fixtures for the corpus operator tests."""

from __future__ import annotations

import os

import pytest

from funnelkit.llm.tokenizing import get_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    """Return the path to a public byte-level tokenizer."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of tokenizer files")
    return get_tokenizer_path()


@pytest.fixture(scope="session")
def piece_model_path(tokenizer_path: str) -> str:
    """Return the path to a public SentencePiece BPE model with byte fallback."""
    return get_tokenizer_path("piece_bpe_32k.model")
