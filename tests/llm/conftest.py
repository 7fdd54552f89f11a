"""Vocabularies and odd documents. ``TOKENIZER_DIR`` names the folder of vocabulary files."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents
from wattledger.llm.plans import RANK_FILE, TOKENIZER_FILE
from wattledger.llm.recursive_bpe import RankFile
from wattledger.llm.segments import SPLIT_PATTERN
from wattledger.llm.tokenizer import TextEncoder


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder of vocabulary files", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def encoder(tokenizer_dir: Path) -> TextEncoder:
    return TextEncoder.from_file(tokenizer_dir / TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library_ids(tokenizer_dir: Path) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that tokenizes a whole text with the tokenizers library."""
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def rank_file(tokenizer_dir: Path) -> RankFile:
    return RankFile.from_file(tokenizer_dir / RANK_FILE)


@pytest.fixture(scope="session")
def tiktoken_ids(rank_file: RankFile) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that tokenizes a whole text with the tiktoken library."""
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=rank_file.ranks(),
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture
def odd_docs(strained_spark) -> DataFrame:
    return documents(strained_spark, EDGE_CASE_ROWS, clashing=True)


@pytest.fixture
def no_docs(spark) -> DataFrame:
    return documents(spark, [], clashing=True)
