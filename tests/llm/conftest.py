from __future__ import annotations

import pytest

from breedlens.llm.queries import PIECE_MODEL, WORD_VOCABULARY, get_tokenizer_path


@pytest.fixture(scope="session")
def piece_model() -> str:
    return get_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="session")
def word_vocabulary() -> str:
    return get_tokenizer_path(WORD_VOCABULARY)
