"""Document operators against plain versions, on rows made up for the tests."""

import base64
import random

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
import plain
from wordloom.llm import (
    byte_bpe,
    decontamination,
    jaccard_join,
    language_id,
    line_dedup,
    ngram_model,
    perplexity,
    toxicity,
)
from wordloom.llm.components import connected_components
from wordloom.llm.tables import text_key
from wordloom.llm.words import runs, words

SCHEMA = "doc_id bigint, text string, lang string, score string, keep int"
ODD_TEXTS = [None, "", " \n\t ", "one", "\x1c\x85 \u2003x", "É é ß 日本語 \U0001f600", "a\n\n" * 40, "x" * 200_000]


def made_up(seed=1, n=160):
    """Texts with shared lines, near copies of several strengths and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7)))
    shared = [" ".join(word() for _ in range(14)) for _ in range(5)]
    texts = []
    for i in range(n):
        if i % 3 == 0 or not texts:
            text = "\n".join(" ".join(word() for _ in range(rng.randint(5, 30))) for _ in range(6))
        else:
            words = texts[rng.randrange(len(texts)) if i % 2 else 0].split(" ")
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = word()
            text = " ".join(words)
        if i % 4 == 0:
            text += "\n" + rng.choice(shared).upper() + " "
        texts.append(text)
    return list(enumerate([*texts, *ODD_TEXTS], start=1)), shared


@pytest.fixture(scope="module")
def rows():
    return made_up()


def frame(spark, docs):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "s", 1) for i, t in docs], SCHEMA)


def test_shared_lines(spark, rows):
    docs, _ = rows
    want = plain.line_removal(docs)
    source = frame(spark, docs)
    marked = line_dedup.with_bitmaps(source, line_dedup.line_bitmaps(source))
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in line_dedup.kept_digests(marked).collect()}
    assert got == {i: (n, d, plain.sha(t)) for i, (n, d, t) in want.items()}
    assert sum(d for _, d, _ in want.values()) > 20
    cut = line_dedup.drop_common_lines(source)
    assert cut.columns == source.columns
    assert {r.doc_id: r.text or "" for r in cut.collect()} == {i: t for i, (_, _, t) in want.items()}


def test_lines_settled_in_many_blocks(spark, rows, monkeypatch):
    docs, _ = rows
    monkeypatch.setattr(line_dedup, "BLOCK_LINES", 10)
    source = frame(spark, docs).repartition(7)
    marked = line_dedup.with_bitmaps(source, line_dedup.line_bitmaps(source))
    got = {r.doc_id: r.n_dropped for r in line_dedup.kept_digests(marked).collect()}
    assert got == {i: d for i, (_, d, _) in plain.line_removal(docs).items()}


@pytest.mark.parametrize("leaf, size, threshold", [(256, 4, 85), (12, 4, 85), (12, 5, 80)])
def test_near_duplicates(spark, rows, monkeypatch, leaf, size, threshold):
    """With a small ``leaf`` regions are split at pivots and compared in blocks."""
    docs, _ = rows
    monkeypatch.setattr(jaccard_join, "LEAF", leaf)
    monkeypatch.setattr(jaccard_join, "PIVOTS", 4)
    want = plain.near_duplicates(docs, size, threshold)
    got = jaccard_join.near_duplicate_classes(frame(spark, docs).repartition(5), size, threshold).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert len({c for _, c in want.values()}) < len(docs) - 20


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 90)], "a bigint, b bigint")
    got = {tuple(r) for r in connected_components(links).collect()}
    assert got == {(i, 0) for i in range(61)} | {(100, 90), (90, 90)}


def test_contamination(spark, rows):
    docs, shared = rows
    items = [(1, shared[0]), (2, shared[0] + " more"), (3, "one"), (4, None), (5, "..."), (6, " ".join(shared[1].split()[:5]))]
    want = plain.contamination(docs, items)
    got = decontamination.judge_contamination(
        frame(spark, docs), spark.createDataFrame(items, "item_id bigint, text string")
    ).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.items, r.contaminated) for r in got} == want
    assert any(c for *_, c in want.values())


def test_contamination_without_broadcast(spark, rows, monkeypatch):
    docs, shared = rows
    monkeypatch.setattr(decontamination, "BROADCAST_MAX_BYTES", 0)
    items = [(1, shared[0]), (2, shared[2])]
    got = decontamination.judge_contamination(
        frame(spark, docs), spark.createDataFrame(items, "item_id bigint, text string")
    ).collect()
    assert {r.doc_id: r.n_hit for r in got} == {i: h for i, (_, h, _, _) in plain.contamination(docs, items).items()}


def test_contamination_by_repeated_words(spark):
    """Texts and items of one word over and over, made up for the test."""
    docs = [(1, "no " * 20_000), (2, "no " * 20_000 + "yes"), (3, "no no yes " * 5_000), (4, "no " * 12)]
    items = [(1, "no " * 20_000), (2, "no " * 13 + "yes"), (3, "no no yes " * 3_000)]
    got = decontamination.judge_contamination(
        frame(spark, docs), spark.createDataFrame(items, "item_id bigint, text string")
    ).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.items) for r in got} == {
        1: (20_000, 20_000, ["1", "2"]), 2: (20_001, 20_001, ["1", "2"]), 3: (15_000, 15_000, ["3"]), 4: (12, 0, []),
    }


def test_passages_shared_without_links(spark, monkeypatch):
    """Many documents made of shared passages, none like another: splitting their
    region would not pay, so it is compared whole."""
    monkeypatch.setattr(jaccard_join, "LEAF", 40)
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    passages = [" ".join(word() for _ in range(12)) for _ in range(60)]
    docs = [(i, " ".join(rng.sample(passages, 5))) for i in range(150)] + [(900, None)]
    compared, compare = [], jaccard_join.compare_all
    monkeypatch.setattr(jaccard_join, "compare_all", lambda m, t: (compared.append(m), compare(m, t))[1])
    got = jaccard_join.near_duplicate_classes(frame(spark, docs), 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain.near_duplicates(docs, 4, 85)
    assert sum(m.count() for m in compared) <= 150


def test_quality_statistics(spark, rows):
    docs, _ = rows
    got = perplexity.judge_quality(frame(spark, docs)).collect()
    for r in got:
        have = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert have == plain.text_statistics(dict(docs)[r.doc_id])
        assert not (r.base_failed and r.kept)


@pytest.mark.parametrize("share, block", [(0.002, 400), (1e-6, 10**6)])
def test_perplexity_equals_plain_kneser_ney(spark, rows, monkeypatch, share, block):
    monkeypatch.setattr(ngram_model, "BLOCK_WORDS", block)
    docs, _ = rows
    rng = random.Random(2)
    # Made-up words of many shapes, some of them frequent.
    some = ["the", "of", "a|b", "C3", "x_1", "né", "###", "--", "\x01", "end."] + [f"w{i}{rng.choice('#.é_')}" for i in range(300)]
    docs = [*docs, *((1000 + i, " ".join(rng.choice(some[: rng.choice([10, 310])]) for _ in range(60))) for i in range(50))]
    half = {}
    for i, text in docs:
        (run,) = runs(pa.array([(text or "").encode()]))
        half[i] = bool(ngram_model.halves(words(run))[0])
    assert 20 < sum(half.values()) < len(docs) - 20
    want = plain.word_pair_perplexities(docs, half, share)
    source = frame(spark, docs).repartition(5)
    scores = ngram_model.log_perplexities(source, share)
    got = source.select("doc_id", text_key(F.col("text")).alias("text_key")).join(scores, "text_key").collect()
    assert {r.doc_id: r.log_perplexity for r in got} == pytest.approx(want, rel=1e-4)


def test_perplexity_tells_noise_from_text(spark):
    rng = random.Random(5)
    words = ["the", "river", "runs", "under", "an", "old", "stone", "bridge", "while", "birds", "sing"]
    texts = [" ".join(rng.choice(words) for _ in range(80)) for _ in range(200)]
    texts.append(" ".join("".join(rng.choice("qxzjkv#%") for _ in range(6)) for _ in range(80)))
    bad = {r.doc_id for r in perplexity.judge_quality(frame(spark, enumerate(texts))).collect() if not r.base_failed and not r.kept}
    assert bad == {200}


def test_perplexity_sees_word_order(spark):
    """Sentences are made up for the test, as is the text of their words in any order."""
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(60)]
    sentences = [" ".join(rng.sample(words, 8)) for _ in range(40)]
    texts = [" ".join(rng.sample(sentences, 12)) for _ in range(200)]
    mixed = texts[0].split()
    rng.shuffle(mixed)
    got = perplexity.judge_quality(frame(spark, enumerate([*texts, " ".join(mixed)]))).collect()
    scores = {r.doc_id: r.log_perplexity for r in got}
    assert scores.pop(200) > max(scores.values()) + 1


def test_perplexity_bands_leave_out_noise(spark):
    """Perplexities are made up: clean ones around 9, and noise four deviations above."""
    rng = random.Random(11)
    clean = [rng.gauss(9, 0.5) for _ in range(2000)]
    statistics = spark.createDataFrame([("en", x, False) for x in [*clean, *[11.0] * 60]], "lang string, log_perplexity double, base_failed boolean")
    (band,) = perplexity.perplexity_bands(statistics).collect()
    assert band.high < 11
    assert sum(not band.low <= x <= band.high for x in clean) <= 10


def test_byte_bpe_equals_tiktoken(spark, rows):
    docs, _ = rows
    path = byte_bpe.default_vocabulary()
    vocabulary = byte_bpe.read_vocabulary(path)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    encoding = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    docs = [*docs, (900, "don't  stop²½ <|endoftext|>\r\n\n  I'LL 12,345\x1f")]
    got = byte_bpe.decode_ids(byte_bpe.encode_texts(frame(spark, docs), vocabulary), vocabulary).collect()
    for r in got:
        text = dict(docs)[r.doc_id] or ""
        assert r.ids == encoding.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


def test_encoded_documents_decode_to_their_text(spark, rows):
    docs, _ = rows
    source = frame(spark, docs).withColumn("source", F.lit("s"))
    got = corpus_pipeline.encode_documents(spark, source, "").collect()
    assert len(got) == len(docs) and all(r.decodes_to_text for r in got)


def test_encoding_replaces_columns_with_its_names(spark):
    vocabulary = byte_bpe.read_vocabulary(byte_bpe.default_vocabulary())
    docs = spark.createDataFrame([("a b", "old", "old")], "text string, ids string, decoded string")
    got = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, vocabulary), vocabulary)
    assert sorted(got.columns) == ["decoded", "ids"] and bytes(got.first().decoded) == b"a b"


def test_language(spark):
    known = [("en", "the cat and the dog were there with them"), ("de", "der hund und die katze sind nicht hier")]
    profiles = language_id.language_profiles(spark.createDataFrame(known * 5 + [(None, "xx")], "lang string, text string"))
    docs = [(1, "the other and then this"), (2, "die anderen und der eine"), (3, None), (4, "12 !"), (5, "")]
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify_language(frame(spark, docs), profiles).collect()}
    assert [got[i][0] for i in range(1, 6)] == ["en", "de", "und", "und", "und"]
    assert all(0 <= score <= 1 for _, score in got.values())


def test_toxicity_finds_held_out_insults(spark):
    rng = random.Random(3)
    plain_words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(300)]
    texts = []
    for i in range(1200):
        words = [rng.choice(plain_words) for _ in range(40)]
        if i % 8 == 0:
            # Made-up insults with changing ends.
            words[5:5] = ["zworg" + rng.choice(["", "en", "ist"]), "quimpel", "zworgish"]
        texts.append(" ".join(words))
    docs = frame(spark, enumerate(texts))
    confirmed = spark.createDataFrame([(i,) for i in range(0, 800, 8)], "doc_id bigint")
    model = toxicity.fit_model(docs, confirmed, 1 / 8)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    caught = [scores[i] >= toxicity.THRESHOLD for i in range(800, 1200, 8)]
    wrong = [scores[i] >= toxicity.THRESHOLD for i in range(800, 1200) if i % 8]
    assert (sum(caught), sum(wrong)) == (50, 0), sorted(scores[i] for i in range(800, 1200, 8))
    assert {r.score for r in toxicity.score_toxicity(frame(spark, [(1, None)]), None).collect()} == {0.0}


def test_empty_tables(spark):
    none = frame(spark, [])
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert not line_dedup.drop_common_lines(none).collect()
    assert not jaccard_join.near_duplicate_classes(none).collect()
    assert not perplexity.judge_quality(none).collect()
    assert not decontamination.judge_contamination(none, items).collect()
    assert not language_id.identify_language(none, language_id.language_profiles(none)).collect()
    assert not byte_bpe.encode_texts(none, byte_bpe.read_vocabulary(byte_bpe.default_vocabulary())).collect()
