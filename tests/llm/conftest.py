import os

import pytest
from tokenizers import Tokenizer

from tallyfit.llm.byte_bpe import DEFAULT_VOCABULARY, ByteBpe


@pytest.fixture(scope="session")
def bpe() -> ByteBpe:
    return ByteBpe.load()


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    """Load the reference Hugging Face tokenizer with the same vocabulary as ``bpe``."""
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
