"""Find passages that repeat themselves over and over.

A run is a stretch of words in which words q apart are equal, q being the
smallest such period, and which no neighbouring word continues. Runs are looked
for at dyadic scales. At scale s the words are cut into blocks of s; a run with
a period from s to 2s - 1 holds blocks that occur again one period later. The
sum of squared differences between a block and each place in the words after it
is a convolution, computed exactly with a number-theoretic transform, and it is
zero just where the block occurs. Blocks in a row that occur again at the same
distance are the seed of a run, which is then extended word by word.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtide.llm.common import splitmix, text_columns
from fxtide.llm.words import blocks, numbered_words

#: A prime with a root of unity for every power of two up to 2**23, and a generator of its residues.
PRIME, GENERATOR = 998_244_353, 3
#: Numbers that are transformed together, at most (one row is never divided).
TRANSFORMED = 1 << 20

_SPACE = b" \t\n\x0b\x0c\r"


@functools.lru_cache(64)
def _roots(n: int) -> np.ndarray:
    """Powers 0 to n / 2 - 1 of a primitive n-th root of unity."""
    out, step = np.ones(1, np.uint64), pow(GENERATOR, (PRIME - 1) // n, PRIME)
    while len(out) < n // 2:
        out = np.concatenate([out, out * np.uint64(pow(step, len(out), PRIME)) % np.uint64(PRIME)])
    return out


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row; rows have a power of two of residues."""
    m, n = rows.shape
    prime, done = np.uint64(PRIME), 1
    while done < n:
        half = n // done // 2
        a, b = np.moveaxis(rows.reshape(m, 2, half, done), 1, 0)
        rows = np.stack([(a + b) % prime, (a + prime - b) * _roots(2 * half)[:, None] % prime], 2).reshape(m, n)
        done *= 2
    return rows


def occurrences(codes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(block, distance) of all places from ``size`` to ``2 * size - 1`` after
    the start of a block of ``size`` codes where the block stands again.

    ``codes`` reach at least 3 * size beyond every start, and the square of
    the largest one times ``size`` is below :data:`PRIME`.
    """
    found, distance, step = [], [], max(1, TRANSFORMED // (2 * size))
    back = -np.arange(2 * size) % (2 * size)
    for k in range(0, len(starts), step):
        part = starts[k:k + step]
        window = codes[part[:, None] + np.arange(size, 3 * size)].astype(np.uint64)
        block = np.zeros_like(window)
        block[:, :size] = codes[part[:, None] + np.arange(size)]
        product = transform(block)[:, back] * transform(window) % np.uint64(PRIME)
        both = transform(product)[:, back[:size]] * np.uint64(pow(2 * size, -1, PRIME)) % np.uint64(PRIME)
        squares = np.cumsum(np.pad(window.astype(np.int64) ** 2, ((0, 0), (1, 0))), 1)
        there = squares[:, size:2 * size] - squares[:, :size]
        own = (block.astype(np.int64) ** 2).sum(1)
        row, at = np.nonzero(own[:, None] + there == 2 * both.astype(np.int64))
        found.append(part[row])
        distance.append(at + size)
    return np.concatenate([starts[:0], *found]), np.concatenate([starts[:0], *distance])


def find_runs(words: np.ndarray, longest: int, times: int = 4) -> np.ndarray:
    """Rows (start, length, period) of all runs in ``words`` (numbers, equal
    for equal words) that are at least ``times`` (3 or more) periods long, by
    start and period. No run is longer than ``longest``."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    again = np.full(n, n, np.int64)  # how far on the same word comes next
    same = words[order[1:]] == words[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    hashes, runs, size = splitmix(words.astype(np.uint64)), np.zeros((0, 3), np.int64), 1
    while times * size <= longest:
        starts = np.arange(0, n - size + 1, size)
        starts = starts[np.maximum.reduceat(again[:len(starts) * size], starts) < 2 * size] if len(starts) else starts
        # So few bits that sums of squares stay below the prime. Words that get the same code are told apart below.
        codes = np.pad((hashes >> np.uint64(64 - (29 - size.bit_length()) // 2)).astype(np.int64), (0, 3 * size))
        at, distance = occurrences(codes, starts, size)
        # Within a run with a shorter period blocks come again at its multiples, which is nothing new.
        by_start = runs[np.argsort(runs[:, 0], kind="stable")]
        reach = np.r_[0, np.maximum.accumulate(by_start[:, 0] + by_start[:, 1])]
        new = reach[np.searchsorted(by_start[:, 0], at, "right")] < at + distance + size
        at, distance = at[new], distance[new]
        rows = np.lexsort((at, distance))
        at, distance = at[rows], distance[rows]
        first = np.flatnonzero(np.r_[True, (np.diff(at) != size) | (np.diff(distance) != 0)])[:len(at)]
        count = np.diff(np.r_[first, len(at)])
        enough = count >= ((times - 1) * distance[first] - size + 1) // size
        found = [_extended(words, a, a + c * size, d, size, times)
                 for a, c, d in zip(at[first][enough].tolist(), count[enough].tolist(), distance[first][enough].tolist())]
        runs = np.concatenate([runs, *found])
        size *= 2
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _extended(words: np.ndarray, start: int, stop: int, period: int, size: int, times: int) -> np.ndarray:
    """The runs around a seed: less than a block is missing at either end."""
    start, stop = max(0, start - size), min(len(words) - period, stop + size)
    equal = words[start:stop] == words[start + period:stop + period]
    edge = np.flatnonzero(np.diff(equal, prepend=False, append=False))
    a, length = edge[::2] + start, edge[1::2] - edge[::2] + period
    return np.stack([a, length, np.full(len(a), period)], 1)[length >= times * period]


RUNS = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_RUN = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def repeated_passages(docs: DataFrame, least: int = 6, times: int = 4) -> DataFrame:
    """Per row of ``docs`` its ``runs`` of at least ``least`` words and
    ``times`` periods, by start and period, and ``collapsed``, the words joined
    by spaces with each run cut down to its first period.

    Words are split at ASCII white space and numbered from 0. A null or empty
    text has no runs and collapses to an empty one. Repeated rows are kept;
    other columns play no part.
    """
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((i.as_py(), t.as_buffer().to_pybytes()) for b in batches for i, t in zip(b["doc_id"], b["text"]))
        for block in blocks(rows):
            yield _block_runs(block, least, times)

    return text_columns(docs).mapInArrow(look, RUNS)


def _block_runs(block: list[tuple[int, bytes]], least: int, times: int) -> pa.RecordBatch:
    texts = [t for _, t in block]
    ids, text, _, _, _ = numbered_words(texts, _SPACE)
    n = np.bincount(text, minlength=len(texts))
    place = np.arange(len(ids)) + text
    line = -1 - np.arange(len(ids) + len(texts))  # between texts stands a number that comes once
    line[place] = ids
    runs = find_runs(line, int(n.max()), times)
    runs = runs[runs[:, 1] >= least]
    first = np.cumsum(n + 1) - n - 1
    of = np.searchsorted(first, runs[:, 0], "right") - 1
    runs[:, 0] -= first[of]
    edges = np.searchsorted(of, np.arange(len(texts) + 1))
    out, collapsed = [], []
    for k, data in enumerate(texts):
        own, words = runs[edges[k]:edges[k + 1]], data.split()
        if len(own):
            dropped = np.zeros(len(words) + 1, np.int64)
            np.add.at(dropped, own[:, 0] + own[:, 2], 1)
            np.add.at(dropped, own[:, 0] + own[:, 1], -1)
            words = [words[j] for j in np.flatnonzero(np.cumsum(dropped)[:-1] == 0).tolist()]
        collapsed.append(b" ".join(words))
        out.append([{"start": a, "length": b, "period": c} for a, b, c in own.tolist()])
    return pa.RecordBatch.from_arrays([pa.array([i for i, _ in block], pa.int64()), pa.array(out, _RUN),
                                       pa.array(collapsed, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"])


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` how many runs it has; start, length, period and
    thousandths of length / period of the run that repeats most often (of
    equal ones the first, with the smallest period; null without runs); and
    SHA-256 digests of all runs and of the collapsed text."""
    found = repeated_passages(docs)
    more = lambda best, r: F.when(best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best)
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.withColumn("top", F.aggregate("runs", none, more)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
