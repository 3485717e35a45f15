"""Monthly index versions, refreshed result pages and exports written again, on small
listings, indexes and records made up for the tests."""

import datetime as dt
import os

import pytest

from wordloom.plans import exports
from wordloom.streaming import versions

FILES = "file_id bigint, input_root string, rel_path string, is_dir boolean, modified_at timestamp, listed_at timestamp"
LINES = "file_id bigint, byte_offset bigint, line string"


def entry(file_id, name, month, day=1, is_dir=False):
    at = dt.datetime(2026 + month // 13, (month - 1) % 12 + 1, day)
    return (file_id, "/c/main", name, is_dir, at, at)


def test_a_version_for_each_month_with_files(spark, scratch):
    landing, root, checkpoint = (os.path.join(scratch, n) for n in ("landing", "out", "checkpoint"))
    lines = spark.createDataFrame([(1, 0, "run"), (2, 0, "run fast"), (3, 0, "fast"), (5, 0, "new"), (6, 0, "late")], LINES)

    def arrive(*rows):
        spark.createDataFrame(list(rows), FILES).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(FILES).parquet(landing)
        query = versions.start_monthly_versions(stream, lines, root, checkpoint, {"availableNow": True})
        query.awaitTermination()
        return [(r.version, r.month.month, r.n_docs, r.n_rows) for r in versions.published_versions(spark, root).orderBy("version").collect()]

    assert arrive(entry(1, "a", 9), entry(2, "a", 9, 30)) == []
    first = (1, 9, 1, 2)
    # One batch may end several months; a month without files has no version.
    assert arrive(entry(3, "b", 10), entry(4, "empty", 10), entry(5, "c", 12)) == [first, (2, 10, 3, 3)]
    # A file listed in October that arrives now belongs to December.
    assert arrive(entry(6, "d", 10, 20)) == [first, (2, 10, 3, 3)]
    done = [first, (2, 10, 3, 3), (3, 12, 5, 5)]
    assert arrive(entry(7, "folder", 13, is_dir=True)) == done
    assert arrive(entry(8, "folder", 13, 2, is_dir=True)) == done
    assert {r.term for r in versions.read_index(spark, root, 1).collect()} == {"run", "fast"}
    assert {r.term for r in versions.read_index(spark, root).collect()} == {"run", "fast", "new", "late"}


def test_a_batch_that_runs_again_changes_nothing(spark, scratch):
    lines = spark.createDataFrame([(1, 0, "run"), (2, 0, "fast")], LINES)
    step = versions._step(lines, scratch)
    step(spark.createDataFrame([entry(1, "a", 9)], FILES), 0)
    second = spark.createDataFrame([entry(2, "b", 9, 5), entry(3, "folder", 10, is_dir=True)], FILES)
    found = []
    for _ in range(2):
        step(second, 1)
        found.append([tuple(r) for r in versions.published_versions(spark, scratch).collect()])
    assert found[0] == found[1] == [(1, dt.date(2026, 9, 1), 2, 2)]
    assert len([f for f in os.listdir(os.path.join(scratch, "index")) if f.startswith("v=")]) == 1


@pytest.fixture()
def archive(spark, scratch):
    rows = [
        ("n", "p0", 1, "c######a b.txt\t2"), ("n", "p0", 2, ""), ("n", "p0", 3, "é#####=x\t2.5"), ("n", "p1", 1, "t#####d\t02"),
        ("i", "p0", 1, "##########d\t2.5E-4"), ("i", "p0", 2, "t#####d\t1"), ("i", "p0", 3, "t d\t1.0"), ("i", "p0", 4, "t#####d\tn/a"),
        ("unlisted", "p0", 1, "t\x85 #####d\t1.3010299956639813"),
    ]
    spark.createDataFrame(rows, "export_name string, part_file string, line_no bigint, record string").write.parquet(f"{scratch}/index_exports.parquet")
    listed = [("n", "counts", 3), ("i", "index", 1), ("empty", "index", 0)]
    spark.createDataFrame(listed, "export_name string, kind string, n_docs bigint").write.parquet(f"{scratch}/index_catalog.parquet")
    return scratch


def test_exports_written_again(spark, archive):
    out = os.path.join(archive, "again")
    got = {(r.export_name, r.part_file, r.line_no): (r.status, r.written) for r in exports.export_round_trip(spark, archive, out).collect()}
    assert got == {
        ("n", "p0", 1): ("same", "c######a b.txt\t2"), ("n", "p0", 3): ("same", "é#####=x\t2.5"), ("n", "p1", 1): ("changed", "t#####d\t2"),
        ("i", "p0", 1): ("same", "##########d\t2.5E-4"), ("i", "p0", 2): ("changed", "t#####d\t1.0"),
        ("i", "p0", 3): ("malformed", None), ("i", "p0", 4): ("malformed", None),
        ("unlisted", "p0", 1): ("same", "t\x85 #####d\t1.3010299956639813"),
    }
    assert sorted(os.listdir(out)) == ["i", "n", "unlisted"]
    with pytest.raises(FileExistsError):
        exports.export_round_trip(spark, archive, out)


def test_a_list_of_indexes(spark, archive):
    found = exports.multi_index_search_job(spark, archive, "n,unlisted,empty", ["C#", "T\x85 ", "é,c#"])
    assert {r.doc: r.score for r in found.collect()} == {"a b.txt": 4.0, "=x": 2.5, "d": pytest.approx(1.3010299956639813)}
    with pytest.raises(LookupError, match="nowhere"):
        exports.multi_index_search_job(spark, archive, "n,nowhere", ["t"])
    with pytest.raises(Exception, match="malformed record"):
        exports.multi_index_search_job(spark, archive, "n,i", ["t"])
