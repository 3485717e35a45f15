"""Streaming jobs on small listings and logs written by the test (all rows are
made up for the test)."""

import datetime as dt
import os

import pytest

from wordloom.streaming import corpus as corpus_stream

FILES_SCHEMA = (
    "file_id bigint, input_root string, rel_path string, is_dir boolean, "
    "modified_at timestamp, listed_at timestamp"
)
LINES_SCHEMA = "file_id bigint, byte_offset bigint, line string"
LOG_SCHEMA = (
    "request_id bigint, submitted_at timestamp, received_at timestamp, "
    "user_ref string, index_name string, words array<string>"
)
T0 = dt.datetime(2026, 10, 1, 0, 0, 0)


def _land(spark, rows, schema, folder, name, stamp):
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path + ".tmp")
    part = [f for f in os.listdir(path + ".tmp") if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.rename(os.path.join(path + ".tmp", part), path + ".parquet")
    os.utime(path + ".parquet", (stamp, stamp))


def _entry(file_id, root, rel, minute):
    t = T0 + dt.timedelta(minutes=minute)
    return (file_id, root, rel, False, t, t)


def _run(start, stream_df, *args):
    query = start(stream_df, *args, trigger={"availableNow": True})
    query.awaitTermination()
    query.stop()


def test_word_count_resumes_without_losing_or_repeating(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
    lines = spark.createDataFrame(
        [(1, 0, "Run run"), (1, 8, "fast"), (1, 8, "fast"), (2, 0, "run"),
         (3, 0, "hidden words"), (4, 0, "spark")],
        LINES_SCHEMA,
    )
    def stream():
        return spark.readStream.schema(FILES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)

    _land(spark, [_entry(1, "/c/main", "a.txt", 1)], FILES_SCHEMA, landing, "s1", 1000)
    _run(corpus_stream.start_word_count, stream(), lines, out, ckpt)
    _land(spark, [_entry(2, "/c/extra", "a.txt", 2), _entry(3, "/c/main", "_hid", 3)],
          FILES_SCHEMA, landing, "s2", 2000)
    _land(spark, [_entry(4, "/c/main", "b.txt", 4)], FILES_SCHEMA, landing, "s3", 3000)
    _run(corpus_stream.start_word_count, stream(), lines, out, ckpt)
    _run(corpus_stream.start_word_count, stream(), lines, out, ckpt)
    got = sorted(tuple(r) for r in corpus_stream.current_counts(spark, out).collect())
    assert got == [("fast", "a.txt", 1), ("run", "a.txt", 3), ("spark", "b.txt", 1)]
    assert corpus_stream.received_size(spark, out).first().n_docs == 2


@pytest.mark.parametrize("first", [(1, "/c/main", "_hid", 1), (1, "/c/main", "empty.txt", 1)])
def test_index_build_goes_on_after_a_batch_without_terms(spark, scratch, first):
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
    lines = spark.createDataFrame([(2, 0, "spark")], LINES_SCHEMA)

    def stream():
        return spark.readStream.schema(FILES_SCHEMA).parquet(landing)

    _land(spark, [_entry(*first)], FILES_SCHEMA, landing, "s1", 1000)
    _run(corpus_stream.start_index_build, stream(), lines, out, ckpt)
    assert corpus_stream.current_index(spark, out).count() == 0
    _land(spark, [_entry(2, "/c/main", "a.txt", 2)], FILES_SCHEMA, landing, "s2", 2000)
    _run(corpus_stream.start_index_build, stream(), lines, out, ckpt)
    assert [(r.term, r.doc) for r in corpus_stream.current_index(spark, out).collect()] == [("spark", "a.txt")]
