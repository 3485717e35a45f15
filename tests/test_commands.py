"""The four corpus commands over text folders written by the test."""

import math
import os

import pytest

from wordloom.plans import commands
from wordloom.sources import textfiles

CORPUS = {"a.txt": "Run run RUN fast\nrun, spark!", "b.txt": "spark is fast", "c.txt": "Spark"}


@pytest.fixture()
def folder(scratch):
    src = os.path.join(scratch, "input")
    os.makedirs(src)
    for name, text in CORPUS.items():
        with open(os.path.join(src, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    return src


def _lines(spark, path):
    return [r.line for r in textfiles.read_numbered_lines(spark, path).orderBy("seq").collect()]


def test_word_count_and_tf_exports(spark, folder, scratch):
    out = os.path.join(scratch, "wc")
    commands.word_count(spark, [folder], out)
    assert _lines(spark, out) == [
        "!#####a.txt\t1", ",#####a.txt\t1", "fast#####a.txt\t1", "fast#####b.txt\t1",
        "is#####b.txt\t1", "run#####a.txt\t4", "spark#####a.txt\t1", "spark#####b.txt\t1",
        "spark#####c.txt\t1",
    ]
    tf_out = os.path.join(scratch, "tf")
    commands.term_frequency(spark, [folder], tf_out)
    weights = {line.split("\t")[0]: float(line.split("\t")[1]) for line in _lines(spark, tf_out)}
    assert weights["run#####a.txt"] == pytest.approx(1 + math.log10(4), rel=1e-15)
    assert weights["is#####b.txt"] == 1.0
    with pytest.raises(FileExistsError):
        commands.word_count(spark, [folder], out)


def test_index_then_search(spark, folder, scratch):
    weights, index = os.path.join(scratch, "w"), os.path.join(scratch, "idx")
    commands.build_index(spark, [folder], weights, index)
    values = {
        (r.term, r.doc): r.value for r in textfiles.read_matrix_text(spark, index).collect()
    }
    assert values[("run", "a.txt")] == pytest.approx(0.964536, abs=1e-6)
    assert values[("fast", "b.txt")] == pytest.approx(0.301030, abs=1e-6)
    out = os.path.join(scratch, "hits")
    commands.search(spark, [index], out, ["FAST", "spark"])
    got = {r.doc: r.score for r in textfiles.read_scores_text(spark, out).collect()}
    assert got == pytest.approx({"a.txt": 0.602060, "b.txt": 0.602060, "c.txt": 0.301030}, abs=1e-6)
    with pytest.raises(ValueError):
        commands.search(spark, [index], os.path.join(scratch, "none"), [","])


def test_index_reuses_complete_weights(spark, folder, scratch):
    weights = os.path.join(scratch, "w")
    commands.term_frequency(spark, [folder], weights)
    before = sorted(os.listdir(weights))
    index = os.path.join(scratch, "idx")
    commands.build_index(spark, [folder], weights, index, division="real")
    assert sorted(os.listdir(weights)) == before
    values = {(r.term, r.doc): r.value for r in textfiles.read_matrix_text(spark, index).collect()}
    assert values[("fast", "a.txt")] == pytest.approx(0.397940, abs=1e-6)
    assert not [n for n in os.listdir(scratch) if ".staging-" in n]


def test_command_line_index_and_search(folder, scratch):
    import subprocess
    import sys

    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root)
    weights, index, out = (os.path.join(scratch, n) for n in ("w", "idx", "hits"))
    for args in (["index", folder, weights, index], ["search", index, out, "run,is"]):
        subprocess.run(
            [sys.executable, "-m", "wordloom", *args], check=True, env=env, cwd=scratch,
            capture_output=True, timeout=600,
        )
    lines = []
    for name in sorted(os.listdir(out)):
        if name.startswith("part-"):
            with open(os.path.join(out, name), encoding="utf-8") as fh:
                lines += fh.read().splitlines()
    got = {line.split("\t")[0]: float(line.split("\t")[1]) for line in lines}
    assert got == pytest.approx({"a.txt": 0.964536, "b.txt": 0.602060}, abs=1e-6)


def test_subfolder_named_like_a_partition_hides_no_file(spark, scratch):
    from wordloom.sources.corpus import text_file_corpus, text_file_documents

    folder = os.path.join(scratch, "in put+1")
    os.makedirs(os.path.join(folder, "lang=en"))
    for name in ("a b.txt", "c+d.txt", "empty.txt", "lang=en/nested.txt"):
        with open(os.path.join(folder, name), "w") as file:
            file.write("" if "empty" in name else "words\n")
    assert {r.doc for r in text_file_corpus(spark, folder).collect()} == {"a b.txt", "c+d.txt"}
    assert {r.doc for r in text_file_documents(spark, folder).collect()} == {"a b.txt", "c+d.txt", "empty.txt"}
