"""Operational guarantees of the stored-output jobs."""

import os

import pytest

from compare import data_root
from wordloom.plans import exports


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_loading_a_malformed_export_fails(spark, folder):
    with pytest.raises(Exception, match="malformed record"):
        exports.weights_load(spark, folder, "index_archive").collect()


def test_index_from_weights_needs_the_catalog(spark, folder):
    with pytest.raises(Exception, match="not in the catalog"):
        exports.index_from_weights(spark, folder, "no_such_export").collect()


@pytest.mark.parametrize("words", [[], [""], [",,"]])
def test_empty_query_fails_before_reading(spark, words):
    missing = "/nonexistent/tables"
    with pytest.raises(ValueError):
        exports.search_job(spark, missing, words=words)
    with pytest.raises(ValueError):
        exports.term_lookup(spark, missing, words=words)


def test_search_job_refuses_existing_output(spark, folder, scratch):
    out = os.path.join(scratch, "scores")
    exports.search_job(spark, folder, out=out).collect()
    with pytest.raises(FileExistsError):
        exports.search_job(spark, folder, out=out)


def test_exports_table_replaces_partitions(spark, folder, scratch):
    table = os.path.join(scratch, "exports")
    once = exports.exports_to_table(spark, folder, table).count()
    again = exports.exports_to_table(spark, folder, table, names=["index_2026_10"]).count()
    assert once == again
    assert os.path.isdir(table + "_quarantine")
