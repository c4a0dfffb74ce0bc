"""Collocations, periodic runs and secrets against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import base64
import gzip
import random
import re
from collections import Counter, defaultdict
from urllib.parse import quote

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import bit_table, collocations, periodic_runs, secret_scan

SCHEMA = "doc_id long, text string, lang string, phrase string, runs int, secrets string"


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Few words in two languages, loops, repeated rows, null and empty texts, odd white space, a long text."""
    rng = random.Random(9)
    word = lambda: rng.choice(["a", "The", "the", "New", "new", "york", "York", "straße", "x", "of", "\x1cx", " "])
    sentence = lambda n: "".join(word() + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n", "\x0b"]) for _ in range(n))
    texts = [sentence(rng.randint(0, 60)) for _ in range(120)] + [None, "", "  ", ".,", sentence(20_000)]
    texts += ["new york city " * 15, "ha " * 40 + "end", "a b a b a b a b c " * 5]
    rows = [(i, t, (None, "und", "en")[i % 3], "clash", 1, "clash") for i, t in enumerate(texts)]
    return [*rows, rows[5], rows[-1]]


@pytest.fixture(scope="module")
def documents(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA).repartition(3).cache()


def best_phrases(corpus: list[tuple], best: int) -> list[tuple]:
    seen, total, rows = defaultdict(Counter), Counter(), []
    for _, text, lang, *_ in corpus:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            seen[lang or "und"].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, f in seen.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        found = []
        for p, a in phrases.items():
            longer = max((b for q, b in phrases.items() if len(q) > len(p) and p in (q[:2], q[1:])), default=0)
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if 100 * longer < 50 * a:
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        ranked = enumerate(sorted(found)[:best], 1)
        rows += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in ranked]
    return rows


@pytest.mark.parametrize("best", [2000, 7])
def test_collocations_match_counting_every_phrase(documents, corpus, best, monkeypatch):
    monkeypatch.setattr(collocations, "BUFFER_WORDS", 3000)
    found = collocations.collocations(documents, best).collect()
    assert sorted(map(tuple, found)) == sorted(best_phrases(corpus, best))


def test_dense_and_sparse_tiles_count_alike():
    rng = np.random.default_rng(2)
    left, right = np.append(rng.integers(0, 90, 300_000), rng.integers(0, 5000, 999)), np.append(rng.integers(0, 90, 300_000), rng.integers(0, 5000, 999))
    found = {(a, b): n for a, b, n in zip(*map(np.ndarray.tolist, collocations.pair_counts(left, right)))}
    assert found == Counter(zip(left.tolist(), right.tolist()))


def test_tasks_and_spark_hash_phrases_alike(spark):
    import xxhash

    words = ["new", "york", "straße"]
    hashes = np.array([xxhash.xxh64_intdigest(w.encode(), collocations.SEED) for w in words], np.uint64)
    own = spark.range(1).select(collocations.phrase_hash(F.lit("new york"), 2).alias("a"), collocations.phrase_hash(F.lit("york straße"), 2).alias("b"))
    assert list(own.first()) == collocations.rolled(hashes, 2).astype(np.int64).tolist()
    assert bit_table.marked(bit_table.build(own, "a", 16), collocations.rolled(hashes, 2)).tolist() == [True, False]


def runs_by_comparison(words: list) -> list[tuple]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i > start and i + period - start >= max(6, 4 * period):
                found.setdefault((start, i + period - start), period)
            i += i == start
    return sorted((*run, period) for run, period in found.items())


def test_runs_match_comparing_all_periods(documents, corpus):
    expected = {}
    for doc_id, text, *_ in corpus:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_by_comparison(words) if len(words) < 1000 else None
        expected[doc_id] = runs, words
    found = periodic_runs.periodic_runs(documents).collect()
    assert len(found) == len(corpus)
    for row in found:
        runs, words = expected[row.doc_id]
        own = [tuple(r) for r in row.runs]
        assert runs is None or own == runs
        gone = {i for start, length, period in own for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_in_random_loops():
    rng = random.Random(1)
    for _ in range(150):
        texts = []
        for _ in range(4):
            words = [rng.randrange(rng.choice([1, 2, 3, 30])) for _ in range(rng.randint(0, 50))]
            for _ in range(rng.randint(0, 3)):
                a, n = rng.randint(0, len(words)), rng.randint(1, 9)
                words = words[:a] + words[a : a + n] * rng.randint(1, 9) + words[a + n :]
            texts.append([b"%d" % w for w in words])
        for words, (runs, _) in zip(texts, periodic_runs.search_texts(texts)):
            assert [tuple(r.values()) for r in runs] == runs_by_comparison(words)


def test_one_word_repeated_at_length():
    text = [b"ha"] * 200_000 + [b"end"] + [b"ha"] * 100_000
    [(runs, collapsed)] = periodic_runs.search_texts([text])
    assert [tuple(r.values()) for r in runs] == [(0, 200_000, 1), (200_001, 100_000, 1)]
    assert collapsed == b"ha end ha"


# The passwords and keys below are made up for the test.
ASSIGNED = "password=hunter2hunter2XY"


def encoded(text: str | bytes) -> str:
    return base64.b64encode(text if isinstance(text, bytes) else text.encode()).decode()


def test_secrets_under_layers():
    wrapped = {
        quote(ASSIGNED, safe=""): 1,
        quote(quote(ASSIGNED, safe=""), safe=""): 1,
        "".join(f"\\u{ord(c):04x}" for c in ASSIGNED): 1,
        "".join(f"&#{ord(c)};" for c in ASSIGNED): 1,
        encoded(gzip.compress(ASSIGNED.encode())): 1,
        encoded(encoded(gzip.compress(ASSIGNED.encode()))): 2,
        quote(encoded(ASSIGNED + "?>~"), safe=""): 1,
    }
    for text, depth in wrapped.items():
        own = secret_scan.secrets_in(f"é {text} end")
        assert [(s[3], s[4]) for s in own if s[1] == 0] == [(depth, ASSIGNED)], text
        start, _, end = own[0][:3]
        assert 2 <= start < end <= 2 + len(text)
    [(start, _, end, _, _)] = secret_scan.secrets_in("a " + encoded("my " + ASSIGNED))
    assert (start, end) == (2 + 4, 2 + 38)


def test_secrets_as_they_stand():
    text = 'Token: "abcdefghijkl" secret = short, token:secret: abcdefghijklm AKIAABCDEFGHIJKLMN AKIA12 deadbeefdeadbeef0 deadbeef'
    kinds = [(s[1], s[4]) for s in secret_scan.secrets_in(text)]
    assert kinds == [(0, 'Token: "abcdefghijkl'), (1, "AKIAABCDEFGHIJKLMN"), (2, "deadbeefdeadbeef0")]
    assert secret_scan.secrets_in(None) == secret_scan.secrets_in("") == []


def test_decompression_bombs_stay_packed(monkeypatch):
    monkeypatch.setattr(secret_scan, "MAX_UNPACKED", 1000)
    packed = gzip.compress(ASSIGNED.encode() * 100)
    assert secret_scan.unpacked(packed) is None
    assert secret_scan.unpacked(gzip.compress(b"few")) == b"few"


def test_secrets_column(documents, corpus):
    found = documents.select("*", secret_scan.secrets_of(F.col("text")).alias("found"))
    assert found.count() == len(corpus) and found.where(F.size("found") > 0).count() == 0


def test_no_rows(documents):
    empty = documents.limit(0)
    assert collocations.collocations(empty).count() == periodic_runs.periodic_runs(empty).count() == 0
    assert empty.select(secret_scan.secrets_of(F.col("text"))).count() == 0
