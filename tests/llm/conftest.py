"""Corpus fixtures for the text operator tests."""

import os
from pathlib import Path

import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return corpora.write(
        tmp_path_factory.mktemp("odd_corpus"), **corpora.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return corpora.write(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["small_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
