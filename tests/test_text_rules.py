"""Tokenizer, weighting and search rules on a tiny corpus built by the tests."""

import math

import pytest
from pyspark.sql import functions as F

from wordloom.functions.text import line_terms
from wordloom.operators import counting, search, weighting
from wordloom.operators.tokenize import tokenize_text

TOKEN_CASES = [
    ("RUN run Run", ["run", "run", "run"]),
    ("Hello, world!", ["hello", ",", "world", "!"]),
    ("don't", ["don", "'", "t"]),
    ("3.14 foo_bar", ["3", ".", "14", "foo_bar"]),
    ("a - - b", ["a", "- -", "b"]),
    ("a,\t,b", ["a", ",\t,", "b"]),
    ("  lead", ["lead"]),
    ("  (x)", ["  (", "x", ")"]),
    ("end  ", ["end"]),
    ("end.  ", ["end", ".  "]),
    ("   ", ["   "]),
    ("", []),
    ("***", ["***"]),
    ("C# x", ["c", "#", "x"]),
    ("Été straße", ["été", "straße"]),
    ("中文 x²", ["中文", "x", "²"]),
    ("ΣΟΦΑΣ İzmer", ["σοφας", "i̇zmer"]),
    ("éte", ["éte"]),
]

CORPUS = [("a.txt", "Run run RUN fast\nrun, spark!"), ("b.txt", "spark is fast"), ("c.txt", "Spark")]

EXPECTED = {
    # term, doc: tf, wf, df, idf floor, tfidf floor, tfidf real
    ("!", "a.txt"): (1, 1.0, 1, 0.602060, 0.602060, 0.602060),
    (",", "a.txt"): (1, 1.0, 1, 0.602060, 0.602060, 0.602060),
    ("fast", "a.txt"): (1, 1.0, 2, 0.301030, 0.301030, 0.397940),
    ("fast", "b.txt"): (1, 1.0, 2, 0.301030, 0.301030, 0.397940),
    ("is", "b.txt"): (1, 1.0, 1, 0.602060, 0.602060, 0.602060),
    ("run", "a.txt"): (4, 1.602060, 1, 0.602060, 0.964536, 0.964536),
    ("spark", "a.txt"): (1, 1.0, 3, 0.301030, 0.301030, 0.301030),
    ("spark", "b.txt"): (1, 1.0, 3, 0.301030, 0.301030, 0.301030),
    ("spark", "c.txt"): (1, 1.0, 3, 0.301030, 0.301030, 0.301030),
}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(CORPUS, "doc_id string, text string")


def test_token_cases(spark):
    df = spark.createDataFrame(list(enumerate(c[0] for c in TOKEN_CASES)), "i int, line string")
    got = {r.i: r.t for r in df.select("i", line_terms(F.col("line")).alias("t")).collect()}
    for i, (line, terms) in enumerate(TOKEN_CASES):
        assert got[i] == terms, line


def _by_key(df, value):
    return {(r.term, r.doc): r[value] for r in df.collect()}


def test_weights_and_idf_modes(spark, docs):
    counts = counting.doc_word_count(tokenize_text(docs))
    n = counting.table_size(docs)
    tf = _by_key(counts, "tf")
    wf = _by_key(counting.term_frequency(counts), "wf")
    floor = _by_key(weighting.index_from_counts(counts, n, "floor"), "tfidf")
    real = _by_key(weighting.index_from_counts(counts, n, "real"), "tfidf")
    idf = {r.term: (r.df, r.idf) for r in weighting.idf(counting.document_frequency(counts), n).collect()}
    assert set(tf) == set(EXPECTED)
    for key, (e_tf, e_wf, e_df, e_idf, e_floor, e_real) in EXPECTED.items():
        assert tf[key] == e_tf
        assert wf[key] == pytest.approx(e_wf, abs=1e-6)
        assert idf[key[0]][0] == e_df
        assert idf[key[0]][1] == pytest.approx(e_idf, abs=1e-6)
        assert floor[key] == pytest.approx(e_floor, abs=1e-6)
        assert real[key] == pytest.approx(e_real, abs=1e-6)


def test_window_free_weighting_matches_definition(spark, docs):
    counts = counting.doc_word_count(tokenize_text(docs))
    index = weighting.index_from_counts(counts, counting.table_size(docs))
    for r in index.join(counts, ["term", "doc"]).join(
        counting.document_frequency(counts), "term"
    ).collect():
        expected = (1 + math.log10(r.tf)) * math.log10(1 + 3 // r.df)
        assert r.tfidf == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize(
    "words,expected",
    [
        (["run"], {"a.txt": 0.964536}),
        (["FAST", "spark"], {"a.txt": 0.602060, "b.txt": 0.602060, "c.txt": 0.301030}),
        (["spark", "spark"], {"a.txt": 0.602060, "b.txt": 0.602060, "c.txt": 0.602060}),
        (["run,is"], {"a.txt": 0.964536, "b.txt": 0.602060}),
        (["!"], {"a.txt": 0.602060}),
        (["spark!"], {}),
        (["run fast"], {}),
        (["absent"], {}),
    ],
)
def test_search_cases(spark, docs, words, expected):
    counts = counting.doc_word_count(tokenize_text(docs))
    index = weighting.index_from_counts(counts, counting.table_size(docs))
    got = {r.doc: r.score for r in search.search(spark, index, words).collect()}
    assert set(got) == set(expected)
    for doc, score in expected.items():
        assert got[doc] == pytest.approx(score, abs=1e-6)


@pytest.mark.parametrize("words", [[], [""], [",", ",,"], None])
def test_empty_query_fails_before_reading(spark, words):
    # No index is given at all: the query must be rejected before it is used.
    with pytest.raises(ValueError):
        search.search(spark, None, words)


def test_null_and_empty_text_count_as_documents(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "word")], "doc_id long, text string")
    assert counting.table_size(docs).first().n_docs == 3
    counts = counting.doc_word_count(tokenize_text(docs)).collect()
    assert [(r.term, r.doc, r.tf) for r in counts] == [("word", 3, 1)]
    index = weighting.index_from_counts(
        counting.doc_word_count(tokenize_text(docs)), counting.table_size(docs)
    ).first()
    assert index.tfidf == pytest.approx(math.log10(1 + 3))
