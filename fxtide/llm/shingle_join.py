"""Link texts whose sets of word n-grams are nearly equal (Jaccard join).

Sets are sorted in one global order, frequent n-grams last. Two sets that are
similar enough must share an n-gram among the first few of each, so only such
texts are compared. The comparison walks a trie of the sorted sets: sets
that begin alike share the overlap counted so far, and a subtree is left once
what remains of its sets can no longer reach the overlap that is needed.

Texts with equal sets stand for each other. Classes need no list of all
pairs: texts are first compared with one member of each group that shares an
n-gram. Where a group still has several classes, the texts outside one of them
are compared with a few of its members, then with more, which joins most of what
belongs together. Only then is a text compared with all those of other classes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtide.llm.common import bit_table, durable, gathered, hashed_counts, in_table, splitmix, text_columns
from fxtide.llm.components import connected_components

#: Sizes (powers of two) of the tables of n-gram frequencies and of compared texts.
FREQUENCY_BITS = 20
COMPARED_BITS = 23
#: Buckets (a power of two) of the outline by which unlike sets are told apart early.
OUTLINE = 256

#: Members of a class that the texts outside it are compared with, about, in one turn after the other.
MEMBERS = (4, 32, 256)
#: Pairs of ids that one task reads, about.
PAIRS = 1 << 16

_BYTE = splitmix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_POWERS = [np.ones(1, np.uint64)]


def _powers(n: int) -> np.ndarray:
    if len(_POWERS[0]) < n:
        _POWERS[0] = np.cumprod(np.r_[np.uint64(1), np.full(max(n, 4096), 0x9E3779B97F4A7C15, np.uint64)])
    return _POWERS[0]


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of ``words`` words,
    A-Z in lower case, words split at ASCII white space. A text with fewer
    words gives one hash of all of them; one without words gives none."""
    b = np.frombuffer(text.lower(), np.uint8)
    edge = np.flatnonzero(np.diff(np.r_[True, _SPACE[b], True].view(np.int8)))
    if not len(edge):
        return np.zeros(0, np.uint64)
    start, end = edge[::2], edge[1::2]
    word = ~_SPACE[b]
    length = end - start
    inside = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
    values = _BYTE[b[word]] * _powers(int(length.max()) + 1)[inside]
    h = splitmix(np.add.reduceat(values, np.cumsum(length) - length) + length.astype(np.uint64))
    take = min(words, len(h))
    out = np.full(len(h) - take + 1, take, np.uint64)
    for k in range(take):
        out = (out ^ h[k:len(h) - take + 1 + k]) * np.uint64(0x9FB21C651E98DF25)
        out ^= out >> np.uint64(29)
    return np.unique(splitmix(out))


def ordered_set(hashes: np.ndarray, level: np.ndarray) -> np.ndarray:
    """The set in global order: frequency level in the top byte, 56 bits of hash below."""
    at = (hashes & np.uint64((1 << FREQUENCY_BITS) - 1)).astype(np.int64)
    return np.unique(level[at].astype(np.uint64) << np.uint64(56) | hashes >> np.uint64(8))


def needed_overlap(n: int, m: int, percent: int) -> int:
    """Smallest intersection of sets of n and m with 100 * intersection >= percent * union."""
    return -(-percent * (n + m) // (100 + percent))


def similar_in_trie(probe: np.ndarray, sets: list[np.ndarray], percent: int, step: int = 64) -> np.ndarray:
    """Which of ``sets`` are similar enough to ``probe``; all are sorted.

    Sets are visited in lexical order, which is the order of a walk through
    their trie. ``counted[d]`` is the overlap of the first d elements on the
    current path; a set takes over what it shares with the one before.
    """
    found = np.zeros(len(sets), bool)
    order = sorted(range(len(sets)), key=lambda k: sets[k].astype(">u8").tobytes())
    counted, last = np.zeros(1, np.int64), np.zeros(0, np.uint64)
    for k in order:
        s = sets[k]
        if len(s) * 100 < len(probe) * percent or len(probe) * 100 < len(s) * percent:
            continue
        need = needed_overlap(len(probe), len(s), percent)
        most = min(len(s), len(last), len(counted) - 1)
        differ = np.flatnonzero(s[:most] != last[:most])
        depth = int(differ[0]) if len(differ) else most
        counted = counted[:depth + 1]
        while depth < len(s) and counted[-1] + len(s) - depth >= need:
            part = s[depth:depth + step]
            at = np.searchsorted(probe, part)
            hit = probe[np.minimum(at, len(probe) - 1)] == part
            counted = np.r_[counted, counted[-1] + np.cumsum(hit)]
            depth += len(part)
        found[k] = depth == len(s) and counted[-1] >= need
        last = s
    return found


def outline(ordered: np.ndarray) -> bytes:
    """How many elements of a set fall into each of :data:`OUTLINE` buckets.
    Sets differ by at least as many elements as their outlines do."""
    at = (ordered & np.uint64(OUTLINE - 1)).astype(np.int64)
    return np.minimum(np.bincount(at, minlength=OUTLINE), 255).astype(np.uint8).tobytes()


def _near_outlines(pairs: DataFrame, outlines: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose outlines leave room for enough overlap."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for k in range(0, len(batch), 1000):
                part = batch.slice(k, 1000)
                a, b = (np.frombuffer(b"".join(part[c].to_pylist()), np.uint8).reshape(-1, OUTLINE).astype(np.int16)
                        for c in ("a_outline", "b_outline"))
                both = part["a_n"].to_numpy() + part["b_n"].to_numpy()
                keep.append(np.abs(a - b).sum(1) <= both - 2 * -(-percent * both // (100 + percent)))
            yield batch.select(["a", "b"]).filter(pa.array(np.concatenate(keep) if keep else [], pa.bool_()))

    for side in "ab":
        pairs = pairs.join(outlines.select(F.col("doc_id").alias(side), F.col("n_shingles").alias(f"{side}_n"),
                                           F.col("outline").alias(f"{side}_outline")), side)
    return pairs.select("a", "b", "a_n", "b_n", "a_outline", "b_outline").mapInArrow(check, "a long, b long")


def _compare(pairs: DataFrame, outlines: DataFrame, docs: DataFrame, words: int, level, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts are similar enough."""
    pairs, _ = gathered(_near_outlines(pairs, outlines, percent), PAIRS)

    both = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    compared = docs.sparkSession.sparkContext.broadcast(bit_table(both, "id", COMPARED_BITS))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.filter(pa.array(in_table(compared.value, batch["doc_id"].to_numpy().view(np.uint64))))
            out = [ordered_set(shingles(t.as_buffer().to_pybytes(), words), level.value).tobytes() for t in rows["text"]]
            yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(out, pa.binary())], names=["doc_id", "grams"])

    grams = docs.where(F.col("doc_id").isNotNull()).mapInArrow(sets, "doc_id long, grams binary")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            b = batch["b"].to_numpy()
            keep = np.zeros(len(b), bool)
            edge = np.flatnonzero(np.r_[True, b[1:] != b[:-1], True]) if len(b) else np.zeros(1, int)
            for x, y in zip(edge[:-1].tolist(), edge[1:].tolist()):
                probe = np.frombuffer(batch["b_grams"][x].as_buffer(), np.uint64)
                members = [np.frombuffer(batch["a_grams"][k].as_buffer(), np.uint64) for k in range(x, y)]
                keep[x:y] = similar_in_trie(probe, members, percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    both = (pairs.join(grams.select(F.col("doc_id").alias("a"), F.col("grams").alias("a_grams")), "a")
            .join(grams.select(F.col("doc_id").alias("b"), F.col("grams").alias("b_grams")), "b"))
    return both.select("a", "b", "a_grams", "b_grams").mapInArrow(check, "a long, b long")


def similar_texts(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Per document the size of its n-gram set (``n_shingles``) and the
    smallest document id that links lead to (``component_id``).

    Documents link when 100 * intersection >= ``percent`` * union of their
    sets of ``words``-word n-grams. A null or empty text has an empty set and
    links with nothing; repeated rows are kept. Ids should be unique and not
    null: a row with a null id takes part only through texts equal to its own.
    """
    docs = text_columns(docs, id_col, text_col)
    spark = docs.sparkSession

    def hashes(batch: pa.RecordBatch) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint64), *(shingles(t.as_buffer().to_pybytes(), words) for t in batch["text"])])

    counts = hashed_counts(docs, hashes, FREQUENCY_BITS)
    # Rare n-grams fill all buckets about equally; what exceeds that by far belongs to a frequent one.
    usual = max(1.0, float(np.median(counts)))
    excess = np.maximum(0, (counts - usual) / np.sqrt(usual) - 2)
    level = spark.sparkContext.broadcast((4 * np.log2(1 + excess)).astype(np.uint8))

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, firsts, outlines = [], [], [], []
            for t in batch["text"]:
                s = ordered_set(shingles(t.as_buffer().to_pybytes(), words), level.value)
                sizes.append(len(s))
                prints.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                outlines.append(outline(s))
                firsts.append(s[:len(s) - -(-percent * len(s) // 100) + 1].view(np.int64) if len(s) else [])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                 pa.array(outlines, pa.binary()), pa.array(firsts, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "print", "outline", "first"])

    sets = durable(docs.mapInArrow(heads, "doc_id long, n_shingles long, print binary, outline binary, first array<long>"))
    equal = sets.where(F.col("print").isNotNull()).groupBy("print").agg(F.min("doc_id").alias("same_as"))
    named = durable(sets.drop("first", "outline").join(equal, "print", "left").drop("print"))
    outlines = sets.select("doc_id", "n_shingles", "outline").dropDuplicates(["doc_id"])
    rows = (sets.join(named.where(F.col("doc_id") == F.col("same_as")).select("doc_id").distinct(), "doc_id", "left_semi")
            .select("doc_id", F.col("n_shingles").alias("n"), F.posexplode("first").alias("at", "gram")))
    groups = rows.groupBy("gram").agg(F.min(F.struct("n", "doc_id")).alias("pivot"), F.count("*").alias("k")).where("k > 1")
    shared = durable(rows.join(groups.select("gram", F.col("pivot.doc_id").alias("pivot"), F.col("pivot.n").alias("pivot_n")),
                               "gram"))
    fits = F.least("n", "m") * 100 >= F.greatest("n", "m") * percent
    # At the first n-gram that two sets share, all of the overlap is still to come. A pair that passes there needs no other.
    room = F.least(F.col("n") - F.col("at"), F.col("m") - F.col("b_at")) * (100 + percent) >= (F.col("n") + F.col("m")) * percent
    pair = [F.least("doc_id", "b").alias("a"), F.greatest("doc_id", "b").alias("b")]
    tried, _ = gathered(shared.select("doc_id", "n", F.col("pivot").alias("b"), F.col("pivot_n").alias("m"))
                        .where(fits & (F.col("doc_id") != F.col("b"))).select(pair).distinct(), PAIRS)
    roots = connected_components(_compare(tried, outlines, docs, words, level, percent))

    for some in (*MEMBERS, None):
        member = (shared.select("gram", "doc_id", "n", "at").join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                  .select("gram", "doc_id", "n", "at", F.coalesce("root", "doc_id").alias("root")))
        mixed = member.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("size"))
        member = durable(member.join(mixed.where("low < high").drop("high"), "gram"))
        if member.isEmpty():
            break
        other = [F.col("doc_id").alias("b"), F.col("n").alias("m"), F.col("at").alias("b_at"), F.col("root").alias("other")]
        if some:  # the same texts in each group, as far as their share allows
            part = F.pmod(F.xxhash64("doc_id", F.lit(some)), F.lit(1 << 20)) * F.col("size") < some << 20
            others, apart = member.where((F.col("root") == F.col("low")) & part), F.col("root") != F.col("other")
        else:
            others, apart = member.where(F.col("root") != F.col("low")), F.col("root") < F.col("other")
        new, _ = gathered(member.join(others.select("gram", *other), "gram").where(apart & fits & room).select(pair).distinct()
                          .join(tried, ["a", "b"], "left_anti"), PAIRS)
        links = _compare(new, outlines, docs, words, level, percent)
        roots, tried = connected_components(roots.select("node", "root").union(links)), tried.union(new)
    return (named.join(roots.withColumnRenamed("node", "same_as"), "same_as", "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "same_as", "doc_id").alias("component_id")))
