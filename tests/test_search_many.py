"""Searches for many queries at once, on rows made up for the tests."""

import re

import pytest
from pyspark.sql import functions as F

from wordloom.operators import search
from wordloom.operators.search import search_many


@pytest.mark.parametrize("share_bytes", [1 << 20, 100])
def test_scores_add_up_the_valid_matches(spark, monkeypatch, share_bytes):
    """Queries in one broadcast or in several give the same scores."""
    monkeypatch.setattr(search, "BROADCAST_MAX_BYTES", share_bytes)
    index = spark.createDataFrame(
        [("run", "a", 1.0), ("run", "b", 2.0), ("fast", "a", 0.5), ("fast", "a", 0.25), ("late", "a", 9.0)],
        "term string, doc string, value double",
    )
    queries = spark.createDataFrame(
        [(1, "run"), (1, "fast"), (2, "run"), (2, "run"), (3, "none"), (4, "late"), (5, "fast"), (5, "late")],
        "query bigint, term string",
    )
    found = search_many(index, queries, ["term"], F.col("value"), F.col("value") < 9)
    assert sorted(map(tuple, found.collect())) == [(1, "a", 1.75), (1, "b", 2.0), (2, "a", 2.0), (2, "b", 4.0), (5, "a", 0.75)]


def test_matches_are_not_shuffled(spark):
    """A thousand queries for a word of all documents: only the index rows are sent."""
    index = spark.range(500).selectExpr("'the' AS term", "id AS doc", "1.0D AS value")
    queries = spark.range(1000).selectExpr("id AS query", "'the' AS term")
    found = search_many(index, queries, ["term"], F.col("value"))
    assert found.count() == 500_000
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"(?<!Broadcast)Exchange hashpartitioning\((\w+)#", plan) == ["doc"]
