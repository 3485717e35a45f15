"""Manifest, fingerprints and spelling variants against plain versions, on made-up rows."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import xxhash

import plain
from wordloom.llm import merkle_manifest, simhash_join, spelling_variants


def tree(nodes):
    """Levels from the leaves to the root."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([plain.sha("".join(last[i : i + 3])) for i in range(0, len(last), 3)])
    return levels


def siblings(levels, i):
    """Per level: the siblings before and after node ``i``."""
    for level in levels[:-1]:
        first = i - i % 3
        yield level[first:i], level[i + 1 : first + 3]
        i //= 3


@pytest.mark.parametrize("block_levels", [1, 2, 7])
def test_manifest(spark, monkeypatch, block_levels):
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEVELS", block_levels)
    monkeypatch.setattr(merkle_manifest, "BLOCK", 3**block_levels)
    rng = random.Random(4)
    sources = {None: 1, "": 3, "a": 100, "é": 28, "z": 2, **{f"s{i}": 1 for i in range(8)}}
    names = [s for s, n in sources.items() for _ in range(n)]
    ids = rng.sample(range(-50, 1000), len(names))
    # Every fifth digest is made to differ from the one in the manifest.
    rows = [(s, i, plain.sha(str(i)), plain.sha(str(i) + "x" * (i % 5 == 0))) for s, i in zip(names, ids)]
    rng.shuffle(rows)
    own = {s: sorted(i for name, i, *_ in rows if name == s) for s in sources}
    trees = {s: tree([plain.sha(str(i)) for i in found]) for s, found in own.items()}
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    top = tree([trees[s][-1][0] for s in order])
    want = {}
    for s, i, leaf, found in rows:
        path = [*siblings(trees[s], own[s].index(i)), *siblings(top, order.index(s))]
        folded = found
        for before, after in path:
            folded = plain.sha("".join([*before, folded, *after]))
        proof = plain.sha("".join(x for before, after in path for x in (*before, *after)))
        want[i] = (leaf, trees[s][-1][0], top[-1][0], proof, folded, found == leaf)
    got = merkle_manifest.check_documents(spark.createDataFrame(rows, "source string, doc_id int, leaf string, found string")).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: tuple(r)[1:] for r in got} == want
    empty = spark.createDataFrame([], "source string, doc_id int, leaf string, found string")
    assert not merkle_manifest.check_documents(empty).collect()


def test_unchanged_documents_are_folded_too():
    """A digest in the log is damaged for the test: no document's path leads to the root."""
    leaves = [plain.sha(str(i)) for i in range(3)]
    log = merkle_manifest.append_log(leaves, 1)
    log[2] = plain.sha("damaged")
    block = {
        "tree": "a", "n": 3, "block": 0, "log": "".join(log), "ids": ["/0", "/1", "/2"], "above": None,
        "subroot": log[-1], "manifest_root": log[-1],
    }
    for _, _, _, root, _, folded in merkle_manifest._folded(pa.RecordBatch.from_pylist([block])):
        assert root == log[-1] == plain.sha("".join(leaves)) != folded


def test_record_digest(spark):
    rows = spark.createDataFrame([(1, None, "é\n"), (2, "", None)], "a int, b string, c string")
    got = [r[0] for r in rows.orderBy("a").select(merkle_manifest.record_digest("a", "b", "c")).collect()]
    assert got == [plain.sha("1:1-3:é\n"), plain.sha("1:20:-")]


@pytest.mark.parametrize("n_leaves", [1, 2, 3, 4, 9, 10, 27, 50, 81])
def test_places_in_the_log(n_leaves):
    leaves = [plain.sha(str(i)) for i in range(n_leaves)]
    levels = merkle_manifest.tree_levels(n_leaves)
    log = merkle_manifest.append_log(leaves, levels)
    for level, nodes in enumerate(tree(leaves)):
        for i, node in enumerate(nodes):
            assert log[merkle_manifest.log_place(level, i, n_leaves, levels)] == node


def plain_fingerprint(text):
    words = plain.split_words(plain.lower_ascii(text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def classes(fingerprints):
    parent = {d: d for d in fingerprints}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    for a in fingerprints:
        for b in fingerprints:
            if a < b and (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {d: root(d) for d in fingerprints}


@pytest.mark.parametrize("index_size", [2048, 8])
def test_fingerprint_classes(spark, monkeypatch, index_size):
    """With a small ``index_size`` groups continue in other indexes."""
    monkeypatch.setattr(simhash_join, "INDEX_SIZE", index_size)
    monkeypatch.setattr(simhash_join, "FANOUT", 4)
    rng = random.Random(6)
    texts = [None, "", " \n", "one", "ONE", "two words", "É x", "w " * 5000]
    base = ["".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(150)]
    for i in range(150):
        words = list(base) if i % 3 else rng.sample(base, 60)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"x{i}"
        texts.append("\t".join(words).upper() if i % 7 == 0 else " ".join(words))
    rows = [(i, t, "f", 1) for i, t in enumerate(texts, start=1)]
    want = {i: plain_fingerprint(t) for i, t, *_ in rows}
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string, component_id int").repartition(5)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_join.near_duplicate_classes(docs).collect()}
    expected = classes(want)
    assert got == {i: (f"{f:016x}", expected[i]) for i, f in want.items()}
    assert len(set(expected.values())) < 120
    assert not simhash_join.near_duplicate_classes(docs.limit(0)).collect()


def test_chains_of_fingerprints_across_indexes(spark, monkeypatch):
    """Fingerprints around a few centres, so that many groups are large."""
    monkeypatch.setattr(simhash_join, "INDEX_SIZE", 16)
    rng = random.Random(9)
    centres = [rng.getrandbits(64) for _ in range(3)]
    values = {0, 2**64 - 1}
    while len(values) < 400:
        x = rng.choice(centres)
        for _ in range(rng.randrange(7)):
            x ^= 1 << rng.randrange(64)
        values.add(x)
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    docs = dict(enumerate(values))
    monkeypatch.setattr(
        simhash_join, "fingerprints",
        lambda *_: spark.createDataFrame([(i, 0, signed(x)) for i, x in docs.items()], "doc_id bigint, text_key bigint, fingerprint bigint"),
    )
    got = {r.doc_id: r.component_id for r in simhash_join.near_duplicate_classes(spark.range(1)).collect()}
    assert got == classes(docs)


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None
    out = {}
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, words[w], len(near[w]), words[form[w]] if form[w] else None)
    return out


@pytest.mark.parametrize("block", [4096, 12])
def test_spelling_variants(spark, monkeypatch, block):
    """With a small ``block`` groups are cut and their blocks meet in pairs."""
    monkeypatch.setattr(spelling_variants, "BLOCK", block)
    rng = random.Random(12)
    counts = {}
    for _ in range(25):
        word = "".join(rng.choice("abé") for _ in range(rng.randint(5, 9)))
        for n in (4000, 300, 40, 5, 4):
            for _ in range(6):
                k = rng.randrange(len(word) + 1)
                other = rng.choice([word[:k] + word[k + 1 :], word[:k] + rng.choice("abéÿ") + word[k + rng.randrange(2) :]])
                counts.setdefault(other, n * rng.randint(1, 2))
            word = other
    rows = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants.group_variants(rows).collect()}
    want = plain_variants(counts)
    assert got == want
    assert sum(f is not None for f, *_ in want.values()) > 50
    assert any(root != form for form, root, *_ in want.values() if form)


def test_counted_words(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "COUNTED_WORDS", 3)
    texts = [None, "", "Éclair éclair ÉCLAIR×x", "WORDS-words words1words", "short", "words " * 100_000]
    want = Counter(
        w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", plain.lower_ascii(t or "")) if len(w) >= 5
    )
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.word: r.n for r in spelling_variants.count_words(frame, 5).collect()} == want
