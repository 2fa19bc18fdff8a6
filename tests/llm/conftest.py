from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from lendscope.llm.tokens import get_vocabulary_path


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that converts a whole text to token ids using the tokenizer library directly."""
    tokenizer = Tokenizer.from_file(get_vocabulary_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
