"""Fixtures for small corpora and tokenizers."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cabcart.llm.queries import BYTE_TOKENIZER, END_ID
from cabcart.llm.tokens import TextEncoder
from tests.llm.corpora import CLASHING_COLUMNS


@pytest.fixture
def corpus(frame) -> Callable[..., DataFrame]:
    """Build documents from ids and texts, with extra columns to expose name collisions."""

    def build(rows) -> DataFrame:
        documents = frame("doc_id bigint, text string", list(rows))
        return documents.select(
            "*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS)
        )

    return build


@pytest.fixture(scope="session")
def encoder() -> TextEncoder:
    return TextEncoder.load(BYTE_TOKENIZER, end_id=END_ID)


@pytest.fixture(scope="session")
def plain_ids(encoder) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that calls ``tokenizers`` directly and appends ``END_ID``."""
    tokenizer = Tokenizer.from_str(encoder.definition)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]
