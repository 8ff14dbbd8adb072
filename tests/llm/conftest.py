"""Shared corpus fixtures."""

from __future__ import annotations

import pytest

from tests.llm.support import EDGE_CASE_ROWS, make_documents_table, write_corpus


@pytest.fixture(scope="session")
def corpus(spark):
    """Factory that builds a documents DataFrame with three partitions."""
    return lambda rows: spark.createDataFrame(make_documents_table(rows)).repartition(3)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Input directory with a small corpus of edge cases."""
    labels = [
        (1, 0),
        (6, 1),
        (6, 1),
        (7, None),
        (9, 0),
        (10, 0),
        (10, 1),
        (13, 1),
        (None, 1),
        (999, 1),
    ]
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), EDGE_CASE_ROWS, labels)


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def corpus_dir(request) -> str:
    """Input directory, parametrized over the sample and edge-case corpora."""
    return request.getfixturevalue(request.param)
