"""Fixtures for the text operators: edge-case documents, the tokenizer and a fitted PII model."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from dockline.llm import pii
from dockline.llm.pii_examples import generate_synthetic_examples
from dockline.llm.tokenizer import load_vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, build_documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(harsh_spark):
    return with_conflicting_columns(build_documents(harsh_spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return build_documents(spark, [])


@pytest.fixture(scope="session")
def vocabulary(spark):
    return load_vocabulary(spark)


@pytest.fixture(scope="session")
def library_ids(vocabulary):
    """Return a function that encodes a full text into reference token IDs with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def pii_model(spark):
    return pii.fit_pii(generate_synthetic_examples(spark))
