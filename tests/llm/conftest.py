import os

import pytest
import tiktoken

from tickframe.llm.bpe import Vocabulary, read_vocabulary
from tickframe.llm.plans import VOCABULARY_FILE


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


@pytest.fixture(scope="session")
def vocabulary(tokenizer_dir: str) -> Vocabulary:
    return read_vocabulary(VOCABULARY_FILE, tokenizer_dir)


@pytest.fixture(scope="session")
def library_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
