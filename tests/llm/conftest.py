import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortfuse.llm.queries import PIECE_VOCABULARY, WORD_VOCABULARY, vocabulary_file
from cohortfuse.operators import skew


@pytest.fixture(scope="session")
def word_file() -> str:
    return vocabulary_file(WORD_VOCABULARY)


@pytest.fixture(scope="session")
def word_library(word_file) -> Tokenizer:
    return Tokenizer.from_file(word_file)


@pytest.fixture(scope="session")
def piece_file() -> str:
    return vocabulary_file(PIECE_VOCABULARY)


@pytest.fixture(scope="session")
def piece_library(piece_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=piece_file)


@pytest.fixture
def no_broadcasts(monkeypatch) -> None:
    """Force size-aware joins to use salting instead of broadcasting, as they do on large datasets."""
    monkeypatch.setattr(skew, "fits_broadcast", lambda *_: False)
