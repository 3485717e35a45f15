"""Plain Python versions of the package's operators, for one machine and small
inputs. They follow the definitions word by word and share no code with it."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict


def sha(data) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def split_words(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0D]+", text or "")


def contamination(docs, items) -> dict:
    """doc_id -> (n_words, n_hit, items, contaminated)."""
    pattern = "[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = defaultdict(set)
    for item_id, text in items:
        words = re.findall(pattern, lower_ascii(text or ""))
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[i : i + size])].add(str(item_id))
    sizes = {len(w) for w in windows}
    out = {}
    for doc_id, text in docs:
        words = re.findall(pattern, lower_ascii(text or ""))
        hit, found = set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                ids = windows.get(tuple(words[i : i + size]))
                if ids:
                    hit.update(range(i, i + size))
                    found |= ids
        out[doc_id] = (len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words))
    return out


def near_duplicates(docs, size, threshold) -> dict:
    """doc_id -> (n_shingles, component_id)."""
    sets = {}
    for doc_id, text in docs:
        words = split_words(lower_ascii(text or ""))
        grams = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
        sets[doc_id] = grams
    parent = {d: d for d in sets}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    holders = defaultdict(list)
    for d, grams in sets.items():
        for g in grams:
            holders[g].append(d)
    shared = defaultdict(int)
    for found in holders.values():
        for i, a in enumerate(found):
            for b in found[:i]:
                shared[a, b] += 1
    for (a, b), n in shared.items():
        if 100 * n >= threshold * (len(sets[a]) + len(sets[b]) - n):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {d: (len(grams), root(d)) for d, grams in sets.items()}


def text_statistics(text: str | None) -> tuple:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    text = text or ""
    words = split_words(text)
    seen, again = set(), 0
    for line in text.split("\n"):
        again += bool(split_words(line)) and line in seen
        seen.add(line)
    places = defaultdict(list)
    for i in range(len(words) - 2):
        places[tuple(words[i : i + 3])].append(i)
    repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(3)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def _shape(word: str) -> tuple:
    return tuple(bool(re.search(p, word)) for p in ("[A-Za-z]", "[0-9]", r"[#*$%&|<>]", r"[.,;:!?'\"()\-]", "[^\x80-\U0010FFFF\\w#*$%&|<>.,;:!?'\"()\\-]|_", "[^\x00-\x7F]"))


def _discounts(counts) -> list:
    n = [max(sum(c == k for c in counts), 1) for k in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    return [0.0] + [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), 0.9 * k) for k in (1, 2, 3)]


def word_pair_perplexities(docs, half, share) -> dict:
    """doc_id -> mean negative log probability of the words after the first one. The
    documents for which ``half`` is true score the others, and the other way round."""
    words = {i: split_words(lower_ascii(t or "")) for i, t in docs}
    seen = Counter(w for own in words.values() for w in own)
    known = {w for w, n in seen.items() if n >= share * sum(seen.values()) and not re.search(r"[#*$%&|<>]", w)}
    alike = Counter(map(_shape, seen))
    token = lambda w: w if w in known else _shape(w)
    size = len(known) + 64
    scores = {}
    for scored in (False, True):
        pairs = Counter((token(a), token(b)) for i, own in words.items() if half[i] != scored for a, b in zip(own, own[1:]))
        after, before = defaultdict(list), Counter(b for _, b in pairs)
        for (a, _), n in pairs.items():
            after[a].append(n)
        high, low = _discounts(pairs.values()), _discounts(before.values())
        spare = sum(low[min(n, 3)] for n in before.values()) / size

        def chance(a, b):
            single = (before[b] - low[min(before[b], 3)] + spare) / sum(before.values()) if pairs else 1 / size
            n = pairs[a, b]
            left = sum(high[min(k, 3)] for k in after[a])
            return (n - high[min(n, 3)] + left * single) / sum(after[a]) if after[a] else single

        for i, own in words.items():
            if half[i] == scored and len(own) > 1:
                logs = [
                    math.log(chance(token(a), token(b))) - (0 if b in known else math.log(alike[_shape(b)]))
                    for a, b in zip(own, own[1:])
                ]
                scores[i] = -sum(logs) / len(logs)
    return scores


def line_removal(docs) -> dict:
    """doc_id -> (n_lines, n_dropped, kept text)."""
    key = lambda line: lower_ascii(line.strip("\x20\x09\x0A\x0B\x0C\x0D"))
    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [
            line for line in lines
            if len(key(line)) < 20 or len(holders[key(line)]) < 3 or max(holders[key(line)]) == doc_id
        ]
        out[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def url_verdict(url: str | None, rules) -> tuple:
    """(host, path, rule, verdict); rules are (action, host, path)."""
    m = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower_ascii(m[1]), m[2]) if m else ("", "")
    fits = [
        (len(h + p), h + p, action) for action, h, p in rules
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    best = max(fits, default=(0, None, "allow"))
    return host, path, best[1], best[2]
