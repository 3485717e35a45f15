"""Properties every result must have, checked on the smallest tables, plus a
brute-force check of the tokenizer on generated lines."""

import math
import os
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import data_root
from wordloom.functions.text import line_terms
from wordloom.operators import counting, search, weighting
from wordloom.operators.tokenize import tokenize_text
from wordloom.plans import documents


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text")


def test_counts_sum_to_tokens_and_pairs_are_unique(spark, docs):
    tokens = tokenize_text(docs)
    counts = counting.doc_word_count(tokens)
    total = counts.agg(F.sum("tf")).first()[0]
    assert total == tokens.count()
    assert counts.count() == counts.select("term", "doc").distinct().count()
    assert counts.filter(F.col("tf") < 1).count() == 0


def test_document_frequency_bounds_and_idf_floor(spark, docs):
    counts = counting.doc_word_count(tokenize_text(docs))
    n = counting.table_size(docs)
    n_docs = n.first().n_docs
    floor = weighting.idf(counting.document_frequency(counts), n, "floor")
    real = weighting.idf(counting.document_frequency(counts), n, "real")
    row = floor.agg(F.min("df"), F.max("df"), F.min("idf")).first()
    assert 1 <= row[0] and row[1] <= n_docs
    assert row[2] >= math.log10(2) - 1e-15
    both = floor.join(real.withColumnRenamed("idf", "idf_real"), ["term", "df"])
    assert both.filter(F.col("idf_real") < F.col("idf") - 1e-15).count() == 0


def test_scores_add_over_concatenated_queries(spark, folder):
    index = documents.tfidf(spark, folder).cache()
    left = {r.doc: r.score for r in search.search(spark, index, ["the", "des"]).collect()}
    right = {r.doc: r.score for r in search.search(spark, index, ["que", "The"]).collect()}
    both = {r.doc: r.score for r in search.search(spark, index, ["the", "des", "que", "The"]).collect()}
    assert set(both) == set(left) | set(right)
    for doc, score in both.items():
        assert score == pytest.approx(left.get(doc, 0.0) + right.get(doc, 0.0), rel=1e-12)
    index.unpersist()


def test_partitioning_does_not_change_results(spark, docs):
    def index_of(frame):
        counts = counting.doc_word_count(tokenize_text(frame))
        rows = weighting.index_from_counts(counts, counting.table_size(frame)).collect()
        return {(r.term, r.doc): r.tfidf for r in rows}

    one = index_of(docs.coalesce(1))
    many = index_of(docs.repartition(13))
    assert one.keys() == many.keys()
    assert all(math.isclose(one[k], many[k], rel_tol=1e-12) for k in one)


# --------------------------------------------------------------------------
# Brute-force tokenizer: classify characters, cut word runs from the runs
# between them, and trim whitespace only where a run touches a word.
# --------------------------------------------------------------------------

SPACE = " \t\x0b\x0c"


def _word_flags(line):
    flags = []
    for i, ch in enumerate(line):
        cat = unicodedata.category(ch)
        if cat.startswith("L") or cat == "Nd" or ch == "_":
            flags.append(True)
        elif cat == "Mn" and i > 0 and flags[i - 1] and line[i - 1] != "_":
            flags.append(True)
        else:
            flags.append(False)
    return flags


def brute_force_terms(line):
    flags = _word_flags(line)
    runs, start = [], 0
    for i in range(1, len(line) + 1):
        if i == len(line) or flags[i] != flags[start]:
            runs.append((line[start:i], flags[start]))
            start = i
    if not any(is_word for _, is_word in runs):
        return [line] if line else []
    pieces = []
    for k, (text, is_word) in enumerate(runs):
        if not is_word:
            if k > 0:
                text = text.lstrip(SPACE)
            if k < len(runs) - 1:
                text = text.rstrip(SPACE)
        if text:
            pieces.append(text.lower())
    return pieces


ALPHABET = "aZéßΣ中3²́_.,'-# \t\x0b\x0c"


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=20, max_size=60))
def test_tokenizer_matches_brute_force(spark, lines):
    frame = spark.createDataFrame(list(enumerate(lines)), "i int, line string")
    got = {r.i: r.t for r in frame.select("i", line_terms(F.col("line")).alias("t")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == brute_force_terms(line), repr(line)


@pytest.mark.parametrize("division", ["floor", "real"])
def test_window_and_join_forms_agree(spark, docs, division):
    weights = counting.term_frequency(counting.doc_word_count(tokenize_text(docs)))
    n = counting.table_size(docs)
    joined = {(r.term, r.doc): r.tfidf for r in weighting.index_from_weights(weights, n, division).collect()}
    windowed = {
        (r.term, r.doc): r.tfidf
        for r in weighting.index_from_weights_window(weights, n, division).collect()
    }
    assert joined.keys() == windowed.keys()
    assert all(math.isclose(joined[k], windowed[k], rel_tol=1e-12) for k in joined)


def test_stored_and_one_shot_searches_agree(spark, folder, scratch):
    root = os.path.join(scratch, "stored")
    stored = {r.doc: r.score for r in documents.search_stored_index(spark, folder, out=root).collect()}
    one_shot = {r.doc: r.score for r in documents.search_one_shot(spark, folder).collect()}
    assert stored.keys() == one_shot.keys()
    assert all(math.isclose(stored[d], one_shot[d], rel_tol=1e-12) for d in stored)


def test_count_export_loads_back_to_the_counts(spark, folder, scratch):
    from wordloom.sources import textfiles

    out = os.path.join(scratch, "counts")
    documents.weights_export(spark, folder, out).count()
    loaded = sorted(
        (r.term, int(r.doc), int(r.value)) for r in textfiles.read_matrix_text(spark, out).collect()
    )
    counts = sorted(tuple(r) for r in documents.doc_word_count(spark, folder).collect())
    assert loaded == counts
