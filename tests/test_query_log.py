"""Jobs over the search log, on a few files and requests made up for the tests."""

import datetime as dt
import os

import pytest

from wordloom.operators import corrections, wildcards
from wordloom.plans import query_log

T0 = dt.datetime(2026, 10, 1, 23, 50)


def at(minutes, micros=0):
    return T0 + dt.timedelta(minutes=minutes, microseconds=micros)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("log"))
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    listed = [(1, "a", 0), (2, "b", 20), (3, "a", 40), (4, "c", 60), (5, "empty", 5)]
    write("corpus_files", [(i, "/c/main", name, False, T0, at(m)) for i, name, m in listed],
          "file_id bigint, input_root string, rel_path string, is_dir boolean, modified_at timestamp, listed_at timestamp")
    lines = [(1, 0, "no no no, e-mail"), (2, 0, "No\tno."), (3, 0, "no river"), (4, 0, "E - Mail river no no")]
    write("file_lines", lines, "file_id bigint, byte_offset bigint, line string")
    write("index_exports", [], "export_name string, part_file string, line_no bigint, record string")
    write("index_catalog", [], "export_name string, kind string, n_docs bigint, idf_division string, built_at timestamp")
    asked = [
        (1, 0, 0, "u", ["no"]), (2, 19, 0, "u", ["NO,no", "rievr"]), (3, 40, 0, "u", ["no"]), (4, 70, 0, "u", ["zz"]), (5, 70, 0, "u", ["no"]),
        (6, 100, 0, "u", ["no no", "e-mail"]), (7, 130, 0, "u", ["river"]), (8, 160, 1, "u", ["rivér"]), (9, -5, 0, None, ["no"]), (9, -5, 0, None, ["no"]),
    ]
    write("search_requests", [(i, at(m, us), at(m + 300), who, None, words) for i, m, us, who, words in asked],
          "request_id bigint, submitted_at timestamp, received_at timestamp, user_ref string, index_name string, words array<string>")
    return folder


def test_phrases_with_repeated_words(spark, folder):
    got = {(r.phrase, r.doc): r.tf for r in query_log.phrase_search(spark, folder).collect()}
    assert got == {("no no", "a"): 2, ("no no", "b"): 1, ("no no", "c"): 1, ("e - mail", "a"): 1, ("e - mail", "c"): 1}


def test_sessions_end_after_half_an_hour(spark, folder):
    got = {r.request_id: r for r in query_log.request_sessions(spark, folder).collect()}
    assert set(got) == set(range(1, 9))
    # 23:50, past midnight, and a pause of exactly 30 minutes stay together.
    assert {r.session_start for i, r in got.items() if i < 8} == {at(0)}
    assert {r.session_end for i, r in got.items() if i < 8} == {at(130)}
    assert got[8].session_start == at(160, 1)
    assert {i: r.retry_id for i, r in got.items() if r.failed} == {4: 7, 6: 7, 8: None}


def test_corrections(spark, folder):
    got = {r.term: (r.suggestion, r.df, r.n_requests) for r in query_log.query_corrections(spark, folder).collect()}
    assert got == {"rievr": ("river", 2, 1), "rivér": ("river", 2, 1)}


@pytest.mark.parametrize("term, near", [
    ("abcd", ["bcd", "acd", "abcde", "xabcd", "abxd", "bacd", "abdc"]), ("aab", ["ab", "aaab", "aba"]), ("é", ["e", "éa", "ß"]), ("日本", ["本日", "日"]),
])
def test_one_edit(spark, term, near):
    far = ["abcd", "abcdef", "cbad", "ab", "dabc", "bcda", "badc", "acbx", "aab", "bbb", "é", "日本", "日本語語", ""]
    known = sorted({*near, *(w for w in far if w != term)})
    want = [w for w in known if w in near or is_one_edit(term, w)]
    wanted = spark.createDataFrame([(term,)], "term string")
    got = corrections.one_edit_matches(wanted, spark.createDataFrame([(w,) for w in known], "candidate string")).collect()
    assert sorted(r.candidate for r in got) == want


def is_one_edit(a, b):
    letters = set(a + b)
    changed = {a[:i] + a[i + 1 :] for i in range(len(a))} | {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in letters}
    changed |= {a[:i] + c + a[i + 1 :] for i in range(len(a)) for c in letters} | {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    return b in changed - {a}


def test_patterns(spark):
    terms = ["abba", "aba", "ab", "a%b", "a_b", "axb", "a\\b", "a\nb", "", "été", "*"]
    patterns = ["ab*ba", "a%b", "a_*", "*", "a*b", "a\\*", "ét*", "zz*", "**a*"]
    got = wildcards.expand_patterns(
        spark.createDataFrame([(p,) for p in patterns], "pattern string"), spark.createDataFrame([(t,) for t in terms], "term string")
    )
    plans = got._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plans and "Cartesian" not in plans
    want = set()
    for p in patterns:
        for t in terms:
            if matches(p, t):
                want.add((p, t))
    assert {(r.pattern, r.term) for r in got.collect()} == want


def matches(pattern, term):
    if not pattern:
        return not term
    if pattern[0] == "*":
        return any(matches(pattern[1:], term[i:]) for i in range(len(term) + 1))
    return term[:1] == pattern[0] and matches(pattern[1:], term[1:])
