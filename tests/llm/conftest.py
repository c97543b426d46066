from __future__ import annotations

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from chipledger.llm.tokenizer import DEFAULT_FILE, load_encoder
from tests.llm.corpora import DOCUMENTS_SCHEMA
from tests.support.frames import create_df


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))


@pytest.fixture(scope="session")
def encoder(spark):
    return load_encoder(spark)


@pytest.fixture
def no_documents(spark):
    return create_df(spark, DOCUMENTS_SCHEMA, [])
