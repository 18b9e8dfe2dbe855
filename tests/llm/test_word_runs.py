"""Runs of repeated words against a search of all periods."""

import hashlib
from fractions import Fraction

import numpy as np

from fxtide.llm import word_runs, words


def plain_runs(x, times=4, least=6):
    """(start, length, period) by trying each period, shortest first."""
    found = []
    for q in range(1, len(x) // times + 1):
        a = 0
        while a < len(x) - q:
            b = a
            while b < len(x) - q and x[b] == x[b + q]:
                b += 1
            length = b - a + q
            if b > a and length >= times * q and not any(s <= a and a + length <= s + n for s, n, p in found):
                found.append((a, length, q))
            a = b + 1
    return sorted((s, n, q) for s, n, q in found if n >= least)


def test_transform_multiplies_polynomials():
    rng = np.random.default_rng(0)
    a, b = rng.integers(0, 1000, (2, 3, 16)).astype(np.uint64)
    a[:, 8:] = b[:, 8:] = 0
    back = word_runs.transform(word_runs.transform(a) * word_runs.transform(b) % np.uint64(word_runs.PRIME))
    got = back[:, -np.arange(16) % 16] * np.uint64(pow(16, -1, word_runs.PRIME)) % np.uint64(word_runs.PRIME)
    assert got[:, :15].tolist() == [np.convolve(x, y).tolist() for x, y in zip(a[:, :8].astype(int), b[:, :8].astype(int))]


def test_runs_equal_a_search_of_all_periods():
    rng = np.random.default_rng(1)
    for k in range(600):
        x = rng.integers(0, [1, 2, 2, 3, 50][k % 5] + 1, int(rng.integers(0, 60)))
        for _ in range(k % 4):
            period, times = rng.integers(1, 12), rng.integers(2, 8)
            at = rng.integers(0, len(x) + 1)
            x = np.r_[x[:at], np.tile(rng.integers(0, 3, period), times)[:rng.integers(1, period * times + 1)], x[at:]]
        got = word_runs.find_runs(x, len(x))
        assert [tuple(r) for r in got.tolist() if r[1] >= 6] == plain_runs(x.tolist()), x.tolist()


def test_long_runs_and_equal_codes():
    x = np.r_[np.arange(100), np.tile(np.arange(700), 5), np.full(3000, 7), np.tile(np.r_[np.full(90, 1), 2], 9)]
    assert word_runs.find_runs(x, len(x)).tolist() == [list(r) for r in plain_runs(x.tolist())]


def test_report(spark, docs, monkeypatch):
    monkeypatch.setattr(words, "BLOCK_BYTES", 2000)
    texts = ["x a b c a b c a b c a b c a y", "so so so so so so", "so so so so so", "", None, "é é\té\né é é é b b b b b b b",
             " ".join(["one", "two"] * 40 + ["three"] * 9), "a\x1cb " * 7, *(r.text for r in docs.where("doc_id != 9").collect())]
    df = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, runs int").coalesce(1)
    got = {r.doc_id: r for r in word_runs.run_report(df.union(df.where("doc_id = 1"))).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for k, text in enumerate(texts):
        found = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(found)
        top = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
        kept = [w for i, w in enumerate(found) if not any(s + q <= i < s + n for s, n, q in runs)]
        want = (k, len(runs), *(top or [None] * 3), top and 1000 * top[1] // top[2],
                sha("".join(f"{s},{n},{q}\n" for s, n, q in runs)), sha(" ".join(kept)))
        assert tuple(got[k]) == want
    assert word_runs.run_report(df.limit(0)).count() == 0
