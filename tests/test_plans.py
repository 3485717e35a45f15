"""Plan shape: no Python in any job, filters reach the scans."""

import os

import pytest

from compare import data_root
from wordloom.operators.counting import doc_word_count
from wordloom.operators.phrases import phrase_occurrences
from wordloom.operators.search import search
from wordloom.operators.tokenize import tokenize_text
from wordloom.plans import documents, exports, files, requests
from wordloom.sources import corpus, textfiles
from wordloom.sources.stored_index import read_stored_index

LAZY_JOBS = [
    documents.doc_word_count, documents.tfidf, documents.search_one_shot, documents.corpus_stats,
    documents.document_keywords, documents.posting_lists, documents.approx_document_frequency,
    files.corpus_scan, files.vocabulary, files.doc_stats, files.live_search,
    files.approx_top_terms, exports.index_diff, exports.export_stats,
    requests.batch_search, requests.search_top_k, requests.query_word_stats,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, job):
    plan = _plan(job(spark, os.path.join(data_root(), "sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_stored_search_pushes_terms_into_the_scan(spark, scratch):
    folder = os.path.join(data_root(), "sf0.001")
    root = os.path.join(scratch, "stored")
    documents.build_index_table(spark, folder, root)
    plan = _plan(search(spark, read_stored_index(spark, root), ["The", "que"]))
    assert "PushedFilters: [In(term, [que,the])" in plan
    assert "BroadcastHashJoin" in plan


def test_documents_scan_reads_only_needed_columns(spark):
    plan = _plan(documents.doc_word_count(spark, os.path.join(data_root(), "sf0.001")))
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_phrases_are_found_where_the_lines_are(spark):
    lines = spark.createDataFrame([("a", "No no, no no river"), ("b", "no")], "doc string, line string")
    phrases = spark.createDataFrame([("x", ["no", "no"]), ("y", ["no", "no", "river"])], "phrase string, terms array<string>")
    found = phrase_occurrences(lines, phrases, ["doc"])
    assert sorted(map(tuple, found.collect())) == [("x", "a", 0), ("x", "a", 3), ("y", "a", 3)]
    assert "Exchange hashpartitioning" not in _plan(found)


def test_written_lines_are_numbered_where_they_are_read(spark, scratch):
    out = os.path.join(scratch, "lines")
    counts = spark.createDataFrame([("b", "1", 2), ("a", "10", 1), ("a", "1", 3)], "term string, doc string, value bigint")
    textfiles.write_matrix_text(spark, counts, out)
    lines = textfiles.read_numbered_lines(spark, out)
    assert sorted(map(tuple, lines.collect())) == [(1, "a#####1\t3"), (2, "a#####10\t1"), (3, "b#####1\t2")]
    assert "SortMergeJoin" not in _plan(lines)


def test_terms_are_counted_where_texts_are_gathered(spark):
    docs = spark.createDataFrame([(1, "a b a"), (1, "a"), (None, "c")], "doc_id bigint, text string")
    counts = doc_word_count(tokenize_text(corpus.gathered(docs, "doc_id")))
    assert _plan(counts).count("Exchange") == 1
    assert {tuple(r) for r in counts.collect()} == {("a", 1, 3), ("b", 1, 1), ("c", None, 1)}


def test_partitions_for_counting_follow_the_text(spark, monkeypatch):
    monkeypatch.setattr(corpus, "PARTITION_BYTES", 10)
    lines = spark.createDataFrame([(1, 8 * i, "to be to") for i in range(50)] + [(2, 0, "be")], "file_id bigint, byte_offset bigint, line string")
    entries = spark.createDataFrame([(1, "a"), (2, "a")], "file_id bigint, doc string")
    counts = files.counts_by(entries, lines, ["doc"])
    assert {tuple(r) for r in counts.collect()} == {("to", "a", 100), ("be", "a", 51)}
    assert counts.rdd.getNumPartitions() == 41


def test_exported_counts_are_sorted_in_parts_that_follow_the_text(spark, scratch, monkeypatch):
    monkeypatch.setattr(corpus, "PARTITION_BYTES", 10)
    rows = [(i, f"to be w{i}") for i in range(50)] + [(7, "to"), (None, "be"), (60, None), (61, "")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    out = os.path.join(scratch, "counts")
    found = {r.seq: r.line for r in documents.weights_export(spark, scratch, out).collect()}
    lines = {f"{term}#####{i}": 1 for i in range(50) for term in ("to", "be", f"w{i}")}
    lines["to#####7"] = 2
    assert [found[seq] for seq in sorted(found) if found[seq]] == [f"{key}\t{lines[key]}" for key in sorted(lines)]
    assert sorted(found) == list(range(1, len(lines) + 2))
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) > 30


def test_no_documents_export_no_counts(spark, scratch):
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    assert documents.weights_export(spark, scratch).collect() == []
