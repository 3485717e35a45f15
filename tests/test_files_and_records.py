"""Text files on disk, stored records and text exports."""

import os

import pytest
from pyspark.sql import functions as F

from wordloom.functions.records import parse_records
from wordloom.operators import counting
from wordloom.operators.tokenize import tokenize
from wordloom.sources import corpus, textfiles


def _write(root, rel, data: bytes):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


@pytest.fixture()
def file_corpus(scratch):
    first, second = os.path.join(scratch, "in"), os.path.join(scratch, "in2")
    _write(first, "a.txt", b"x\r\ny\rz\n")
    _write(second, "a.txt", b"w")
    _write(first, "empty.txt", b"")
    _write(first, "my file.txt", b"sp")
    _write(first, "bom.txt", b"\xef\xbb\xbfbom")
    _write(first, "bad.bin", b"a\xffb")
    _write(first, "_hid", b"hidden")
    _write(first, ".dot", b"hidden")
    _write(first, "sub/n.txt", b"nested")
    return [first, second]


def test_text_file_corpus(spark, file_corpus):
    lines = corpus.text_file_corpus(spark, file_corpus)
    got = sorted((r.doc, r.line) for r in lines.collect())
    assert got == sorted(
        [("a.txt", "x"), ("a.txt", "y"), ("a.txt", "z"), ("a.txt", "w"),
         ("my file.txt", "sp"), ("bom.txt", "bom"), ("bad.bin", "a�b")]
    )
    terms = sorted(r.term for r in tokenize(lines).filter(F.col("doc") == "bad.bin").collect())
    assert terms == sorted(["a", "�", "b"])
    assert corpus.text_file_size(spark, file_corpus).first().n_docs == 5


RECORDS = [
    ("run#####a.txt\t1.5", "ok", ("run", "a.txt", 1.5)),
    ("run#####a.txt\t1.0E-4", "ok", ("run", "a.txt", 0.0001)),
    ("######a.txt\t1.0", "ok", ("#", "a.txt", 1.0)),
    ("##########a.txt\t1.0", "ok", ("#####", "a.txt", 1.0)),
    ("c######doc\t3", "ok", ("c#", "doc", 3.0)),
    ("run#####my file.txt\t1.0", "ok", ("run", "my file.txt", 1.0)),
    ("run#####a=b.txt\t1.0", "ok", ("run", "a=b.txt", 1.0)),
    ("no delimiter", "no_tab", (None, None, None)),
    ("run#####a.txt 1.0", "no_tab", (None, None, None)),
    ("run a.txt\t1.0", "no_delimiter", (None, None, None)),
    ("run#####a.txt\tn/a", "bad_value", (None, None, None)),
]


def test_record_status_and_fields(spark):
    df = spark.createDataFrame([(r[0],) for r in RECORDS] + [("",)], "record string")
    got = {r.record: (r.status, (r.term, r.doc, r.value)) for r in parse_records(df).collect()}
    assert "" not in got
    for record, status, fields in RECORDS:
        assert got[record] == (status, fields), record


def test_strict_parse_fails_on_malformed(spark):
    df = spark.createDataFrame([("run#####a.txt\t1.0",), ("broken",)], "record string")
    with pytest.raises(Exception, match="malformed record"):
        parse_records(df, strict=True).count()


def test_export_order_round_trip_and_refusal(spark, scratch):
    rows = [("!!", "a", 1), ("!", "a", 2), ("z", "10", 3), ("z", "2", 4), ("z", "a", 5), ("é", "a", 6)]
    matrix = spark.createDataFrame(rows, "term string, doc string, value bigint").repartition(3)
    out = os.path.join(scratch, "counts")
    textfiles.write_matrix_text(spark, matrix, out)
    lines = [r.line for r in textfiles.read_numbered_lines(spark, out).orderBy("seq").collect()]
    assert [line.split("\t")[0] for line in lines] == [
        "!!#####a", "!#####a", "z#####10", "z#####2", "z#####a", "é#####a"
    ]
    back = textfiles.read_matrix_text(spark, out).collect()
    assert sorted((r.term, r.doc, int(r.value)) for r in back) == sorted(rows)
    with pytest.raises(Exception):
        textfiles.write_matrix_text(spark, matrix, out)


@pytest.mark.parametrize("name", ["#lead", "a#####b", "tab\there", "line\nbreak"])
def test_export_rejects_ambiguous_names(spark, scratch, name):
    matrix = spark.createDataFrame([("t", name, 1)], "term string, doc string, value bigint")
    with pytest.raises(Exception, match="cannot be stored"):
        textfiles.write_matrix_text(spark, matrix, os.path.join(scratch, "bad"))


def test_scores_export_prints_java_doubles(spark, scratch):
    scores = spark.createDataFrame(
        [("9", 1.0), ("10", 0.3010299956639812), ("b", 0.00025), ("a", 12345678.9)],
        "doc string, score double",
    )
    out = os.path.join(scratch, "scores")
    textfiles.write_scores_text(spark, scores, out)
    lines = [r.line for r in textfiles.read_numbered_lines(spark, out).orderBy("seq").collect()]
    assert lines == ["10\t0.3010299956639812", "9\t1.0", "a\t1.23456789E7", "b\t2.5E-4"]


def test_counts_from_lines_keep_repeats(spark):
    lines = spark.createDataFrame([("d", "a a"), ("d", "a")], "doc string, line string")
    counts = counting.doc_word_count(tokenize(lines)).collect()
    assert [(r.term, r.doc, r.tf) for r in counts] == [("a", "d", 3)]


def test_unique_rows_removes_only_exact_copies(spark):
    # Made-up rows: two exact copies, and two rows that share the key but differ.
    rows = spark.createDataFrame(
        [(1, 0, "a"), (1, 0, "a"), (2, 0, "b"), (2, 0, "c"), (3, 5, None), (3, 5, None)],
        "file_id bigint, byte_offset bigint, line string",
    )
    kept = corpus.unique_rows(rows, [F.col("file_id"), F.col("byte_offset")]).collect()
    assert sorted(tuple(r) for r in kept) == sorted(
        [(1, 0, "a"), (2, 0, "b"), (2, 0, "c"), (3, 5, None)], key=str
    )


def test_only_decimal_numbers_are_values(spark):
    from wordloom.functions.records import parse_records

    values = ["1", "2.5E-4", "NaN", "1.0d", "Infinity", ""]
    rows = spark.createDataFrame([(f"t#####d\t{v}",) for v in values], "record string")
    assert [r.status for r in parse_records(rows).collect()] == ["ok", "ok"] + ["bad_value"] * 4
