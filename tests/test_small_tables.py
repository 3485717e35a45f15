"""Jobs over tables of a few rows, with their results worked out by hand.

All files, exports and requests are made up for the tests.
"""

import datetime as dt
import math
import os

import pytest

from wordloom.plans import exports, files, requests
from wordloom.sources import fs

T0 = dt.datetime(2026, 10, 1)
EXPORT_ROWS = {
    "first": ["run#####x\t2.0", "run#####y\t1.0", "fast#####x\t0.5", "fast#####x\t0.5"],
    "second": ["run#####x\t2.0", "run#####y\t3.0", "new#####z\t1.0"],
    "broken": ["", "bad", "a#####b\t1"],
}


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def write_exports(spark, folder, exported):
    rows = [
        (name, "part-r-00000", i + 1, record)
        for name, records in exported.items()
        for i, record in enumerate(records)
    ]
    write(spark, folder, "index_exports", rows, "export_name string, part_file string, line_no bigint, record string")
    listed = [("first", "index", 2, "floor", T0), ("second", "index", 3, "floor", T0), ("lost", "counts", 1, None, T0)]
    write(spark, folder, "index_catalog", listed,
          "export_name string, kind string, n_docs bigint, idf_division string, built_at timestamp")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    listed = [
        (1, "/c/main", "a.txt", False), (2, "/c/extra", "a.txt", False), (3, "/c/main", "_hid", False),
        (4, "/c/main", "b.txt", False), (5, "/c/main", "sub", True), (6, "/c/main", "sub/x.txt", False),
        (7, "/c/main", "empty.txt", False), (8, "/c/updates", "b.txt", False), (9, "/c/updates", "new.txt", False),
    ]
    write(spark, folder, "corpus_files", [(*row, T0, T0) for row in listed],
          "file_id bigint, input_root string, rel_path string, is_dir boolean, modified_at timestamp, listed_at timestamp")
    lines = [
        (1, 0, "Run run"), (1, 8, "fast"), (1, 8, "fast"), (2, 0, "run"), (3, 0, "hidden"),
        (4, 0, "slow run"), (6, 0, "nested"), (8, 0, ""), (9, 0, "fast"),
    ]
    write(spark, folder, "file_lines", lines, "file_id bigint, byte_offset bigint, line string")
    write_exports(spark, folder, EXPORT_ROWS)
    asked = [
        (1, "u", "first", ["RUN", "fast"]), (1, "u", "first", ["RUN", "fast"]), (2, "v", "first", ["fast,run"]),
        (3, "u", None, ["slow", "slow"]), (4, "u", "live", ["zz"]), (5, "u", "nowhere", ["run"]), (6, "u", None, [""]),
    ]
    write(spark, folder, "search_requests", [(i, T0, T0, who, index, words) for i, who, index, words in asked],
          "request_id bigint, submitted_at timestamp, received_at timestamp, user_ref string, "
          "index_name string, words array<string>")
    return folder


SLOW = 2 * math.log10(1 + 3 // 1)


def test_index_differences(spark, folder):
    found = exports.index_diff(spark, folder, "first", "second").collect()
    assert sorted(tuple(r) for r in found) == [
        ("fast", "x", "removed", 1.0, None), ("new", "z", "added", None, 1.0), ("run", "y", "changed", 1.0, 3.0),
    ]


def test_a_corrected_export_leaves_no_old_record(spark, folder, scratch):
    table = os.path.join(scratch, "typed")
    exports.exports_to_table(spark, folder, table)
    write_exports(spark, scratch, {"first": ["bad"], "broken": ["c#####d\t1"]})
    found = exports.exports_to_table(spark, scratch, table, ["first", "broken"])
    assert {(r.export_name, r.term) for r in found.collect()} == {("broken", "c"), ("second", "run"), ("second", "new")}
    malformed = spark.read.parquet(table + "_quarantine").filter("status IS NOT NULL").collect()
    assert [(r.export_name, r.record) for r in malformed] == [("first", "bad")]
