"""Word sequences against plain counting."""

import re
from collections import Counter

import numpy as np

from fxtide.llm import collocations
from fxtide.llm.common import bit_table


def plain(rows, support, longest, best, absorbed):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        often = [p for p, a in f.items() if len(p) > 1 and a >= support]
        gone = {p[i:i + k] for p in often for k in range(2, len(p)) for i in range(len(p) - k + 1)
                if 100 * f[p] >= absorbed * f[p[i:i + k]]}
        found = []
        for p in set(often) - gone:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, n, p.decode(), -a, left, right, totals[lang], -s)
                for n, (s, a, p, left, right) in enumerate(sorted(found)[:best], 1)}
    return out


def test_collocations_equal_plain_counts(spark, monkeypatch):
    from fxtide.llm import words

    monkeypatch.setattr(words, "BLOCK_BYTES", 3000)
    rng = np.random.default_rng(4)
    rows = []
    for k in range(300):
        text = [str(w) for w in rng.choice(["New", "york", "City", "a", "the", "é", "São", "x\x1cy"], 30)]
        text[3:3] = ["in", "the", "Big", "apple"] if k % 3 else ["Big\tapple", "pie,", "big;apple"]
        rows.append((["en", "fr", None, "und"][k % 4], " ".join(text) + "\nthe end. of it"))
    rows += [(None, None), ("en", ""), ("empty", " . "), ("en", "so so " * 2000), *rows[:20]]
    df = spark.createDataFrame([(x, t, 1, "h") for x, t in rows], "lang string, text string, n int, hash string").repartition(6)
    for best in (5, 2000):
        got = [tuple(r) for r in collocations.collocations(df, support=12, best=best).collect()]
        want = plain(rows, 12, 4, best, 80)
        assert len(got) == len(want) and set(got) == want and len(got) >= 15


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_a_sequence_too_rare_in_all_shards_together_is_no_candidate(spark, monkeypatch):
    marked = []

    def noting(df, *rest):
        marked.append(df.count())
        return bit_table(df, *rest)

    monkeypatch.setattr(collocations, "bit_table", noting)
    # "c d" reaches the support of 30; "a b" stands 10 times, enough for one shard alone.
    rows = [("en", "a b")] * 10 + [("en", "a. b")] * 30 + [("en", "c d")] * 30 + [("en", "")]
    found, _ = collocations.frequent_sequences(spark.createDataFrame(rows, "lang string, text string").coalesce(1), 30, 2)
    assert {(r.phrase, r.n) for r in found.collect()} == {("a", 40), ("b", 40), ("c", 30), ("d", 30), ("c d", 30)}
    assert marked == [4, 1]
