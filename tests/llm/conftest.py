"""Shared fixtures for the corpus operator tests."""

import pytest

from shopwatch.llm import buckets, line_dedup, repeats
from shopwatch.session import SHUFFLE_PARTITIONS, overridden


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    with overridden(spark, {SHUFFLE_PARTITIONS: "3"}):
        yield


@pytest.fixture(params=["whole groups", "split groups"])
def either_size(request, monkeypatch):
    """Run a test twice: with default size thresholds and with low ones that split every group."""
    if request.param == "split groups":
        monkeypatch.setattr(buckets, "CROWD", 2)
        monkeypatch.setattr(repeats, "BLOCK_BYTES", 1000)
        monkeypatch.setattr(line_dedup, "NEIGHBOURS", 1)
        monkeypatch.setattr("shopwatch.llm.line_dedup._TEXT_PER_BUCKET", 4000)
        monkeypatch.setattr("shopwatch.llm.suffix_sieve._TEXT_PER_BUCKET", 4000)
        monkeypatch.setattr("shopwatch.llm.jaccard_join._POSTINGS_PER_BUCKET", 200)
