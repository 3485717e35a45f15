"""Estimates against exact answers computed from the same tables."""

import os

import pytest
from pyspark.sql import functions as F

from compare import data_root
from wordloom.plans import documents, files


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def test_document_frequency_estimate_within_five_percent(spark, folder):
    exact = documents.document_frequency(spark, folder).withColumnRenamed("df", "exact")
    est = documents.approx_document_frequency(spark, folder)
    joined = exact.join(est, "term", "full_outer")
    assert joined.filter(F.col("exact").isNull() | F.col("df").isNull()).count() == 0
    worst = joined.agg(F.max(F.abs(F.col("df") - F.col("exact")) / F.col("exact"))).first()[0]
    assert worst <= 0.05
    assert joined.filter(F.col("df") < 1).count() == 0


def test_vocabulary_size_estimate_within_three_percent(spark, folder):
    exact = files.vocabulary(spark, folder).count()
    est = files.approx_vocabulary_size(spark, folder).first().n_terms
    assert abs(est - exact) <= 0.03 * exact


def test_top_terms_bounds(spark, folder):
    vocab = {r.term: r.cf for r in files.vocabulary(spark, folder).collect()}
    total = sum(vocab.values())
    ranked = sorted(vocab.values(), reverse=True)
    c100 = ranked[min(99, len(ranked) - 1)]
    rows = files.approx_top_terms(spark, folder).orderBy("rank").collect()
    assert len(rows) == min(100, len(vocab))
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    chosen = {r.term for r in rows}
    slack = 0.001 * total
    assert all(t in chosen for t, cf in vocab.items() if cf > c100 + slack)
    assert not any(vocab[t] < c100 - slack for t in chosen)
    assert all(abs(r.cf_estimate - vocab[r.term]) <= slack for r in rows)
    keys = [(-r.cf_estimate, r.term) for r in rows]
    assert keys == sorted(keys)


def test_length_quantiles_within_one_percent_rank(spark, folder):
    lengths = sorted(r.n_tokens for r in files.doc_stats(spark, folder).collect())
    n = len(lengths)
    got = {r.q: r.value for r in files.approx_doc_length_quantiles(spark, folder).collect()}
    assert set(got) == {0.5, 0.9, 0.99, 1.0}
    assert got[1.0] == lengths[-1]
    for q in (0.5, 0.9, 0.99):
        ranks = [i for i, v in enumerate(lengths, 1) if v == got[q]]
        assert ranks, q
        assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
