import pytest

from kerfwise.llm.queries import TOKENIZER_FILE
from kerfwise.llm.vocabulary import read_tokenizer


@pytest.fixture(scope="session")
def tokenizer(spark) -> str:
    return read_tokenizer(spark, TOKENIZER_FILE)
