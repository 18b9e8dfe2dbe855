"""Score the quality of texts by pairwise preferences (Bradley-Terry).

A text's strength is a weighted sum of measures of its characters and words.
The weights are learned from all pairs of one good and one poor labelled text:
the chance that the good one is preferred is the logistic function of the
difference of strengths. The threshold between good and poor is the quantile
of all labelled strengths that the share of poor ones among them gives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtide.llm.common import durable, text_columns

#: Steps of strength in which texts are put together for the count of pairs, and their width.
STEPS = 256
STEP = 0.25

_GROUPS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "stops": b".,;:?'\"()-", "shout": b"!",
           "bars": b"|", "symbols": b"#$%&*+/<=>@[\\]^_`{}~", "lines": b"\n", "spaces": b" \t\r"}
_MEMBERS = np.zeros((len(_GROUPS), 256))
for _k, _chars in enumerate(_GROUPS.values()):
    _MEMBERS[_k, list(_chars)] = 1


def measures(text: str) -> np.ndarray:
    """Numbers that describe a text whatever its language; zeros if it has no words."""
    words = text.split()
    if not words:
        return np.zeros(len(_GROUPS) + 6)
    data = np.frombuffer(text.encode(), np.uint8)
    shares = _MEMBERS @ np.bincount(data, minlength=256) / len(data)
    n = len(words)
    repeats = sum(map(str.__eq__, words, words[1:])) / n
    distinct = len(set(words))
    longest = max(map(len, words))
    return np.r_[np.log1p(200 * shares), np.log1p(20 * repeats), np.log(distinct) / np.log(n + 1), distinct / n,
                 np.log1p(n) / 5, len(data) / n / 10, np.log1p(longest) / 3]


@dataclass
class Preference:
    """Learned weights; ``middle`` and ``spread`` bring measures to one scale."""

    middle: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; 0.5 and more is good."""
        strength = (rows - self.middle) / self.spread @ self.weights - self.threshold
        return 1 / (1 + np.exp(-np.clip(strength, -50, 50)))


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return np.array(batch["measures"].flatten()).reshape(batch.num_rows, -1)


def _total(known: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of what ``part`` gives for all rows (measures, good), added up
    by the tasks; its size doesn't depend on the number of rows."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_rows(b), np.array(b["good"])) for b in batches if b.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    return known.mapInArrow(add, "total binary").rdd.map(lambda r: np.frombuffer(r.total)).treeAggregate(0.0, np.add, np.add)


def _by_step(x: np.ndarray, good: np.ndarray, w: np.ndarray) -> np.ndarray:
    """For each label and step of strength: how many texts, the sum of their measures, and that of the products of these."""
    at = np.clip(np.floor(x @ w / STEP) + STEPS // 2, 0, STEPS - 1).astype(np.int64) + STEPS * good
    order = np.argsort(at, kind="stable")
    at, x = at[order], x[order]
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    every = np.c_[np.ones(len(x)), x, (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)]
    out = np.zeros((2 * STEPS, every.shape[1]))
    out[at[first]] = np.add.reduceat(every, first)
    return out.ravel()


def _strength_at(known: DataFrame, strength: Callable[[np.ndarray], np.ndarray], k: int, n: int) -> float:
    """The middle between the ``k``-th and the next of ``n`` strengths in order, exactly."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                yield pa.RecordBatch.from_pydict({"strength": strength(_rows(b))})

    strengths = durable(known.mapInArrow(run, "strength double"))
    # Only strengths close to that place are put in order.
    around = [max(0.0, k / n - 1e-3), min(1.0, k / n + 1e-3)]
    low, high = strengths.agg(F.percentile_approx("strength", around, 10_000)).first()[0]
    below = strengths.where(F.col("strength") < low).count()
    near = strengths.where(F.col("strength").between(low, high)).groupBy("strength").count().orderBy("strength").toArrow()
    places = np.searchsorted(below + np.cumsum(near["count"].to_numpy()), [k, k + 1])
    return float(near["strength"].to_numpy()[np.minimum(places, len(near) - 1)].mean())


def learn_preferences(known: DataFrame) -> Preference | None:
    """Fit to all rows of ``known`` (measures, good) by Newton's method on the
    logistic loss of the differences of all pairs; None without rows.

    Texts of nearly equal strength are put together for it, so that pairs need
    not be listed. If all labels are alike, every text scores on the side of
    that label."""
    sums = _total(known, lambda rows, good: np.r_[good.sum(), len(good), rows.sum(0), (rows * rows).sum(0)])
    if not np.ndim(sums):
        return None
    good, n, width = int(sums[0]), int(sums[1]), len(sums) // 2 - 1
    middle = sums[2:2 + width] / n
    spread = np.sqrt(np.maximum(sums[2 + width:] / n - middle**2, 0)) + 1e-6
    if good in (0, n):
        return Preference(middle, spread, np.zeros(width), -1.0 if good else 1.0)
    w = np.zeros(width)
    for _ in range(12):
        steps = _total(known, lambda rows, good, w=w: _by_step((rows - middle) / spread, good, w)).reshape(2, STEPS, -1)
        (n0, x0, xx0), (n1, x1, xx1) = ((s[:, 0], s[:, 1:1 + width], s[:, 1 + width:]) for s in (s[s[:, 0] > 0] for s in steps))
        m0, m1 = x0 @ w / n0, x1 @ w / n1
        p = 1 / (1 + np.exp(-np.clip(m1[:, None] - m0, -50, 50)))
        pairs, v = good * (n - good), p * (1 - p)
        # Within a step, chances change evenly with strength.
        off0, off1 = (xx.reshape(-1, width, width) @ w - m[:, None] * x for xx, m, x in ((xx0, m0, x0), (xx1, m1, x1)))
        slope = (((1 - p) @ n0) @ x1 - (n1 @ (1 - p)) @ x0 - (v @ n0) @ off1 - (n1 @ v) @ off0) / pairs - 1e-3 * w
        cross = x1.T @ v @ x0
        bend = (((v @ n0) @ xx1 + (n1 @ v) @ xx0).reshape(width, width) - cross - cross.T) / pairs + 1e-3 * np.eye(width)
        change = np.linalg.solve(bend, slope)
        w = w + change
        if np.abs(change).max() < 1e-4:
            break
    return Preference(middle, spread, w, _strength_at(known, lambda rows: (rows - middle) / spread @ w, n - good, n))


def labelled_sample(labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(doc_id, label) of at most ``rows`` labelled documents for each value,
    chosen by a hash of their ids; small enough to send to every task."""
    known = labels.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.col(label).alias("label"))
    parts = [known.where(F.col("label") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for v in (0, 1)]
    return F.broadcast(parts[0].union(parts[1]))


def label_counts(labels: DataFrame, label: str) -> tuple[int, int]:
    """How many documents all of ``labels`` mark with 0 and with 1."""
    return labels.where(F.col("doc_id").isNotNull()).agg(*(F.count(F.when(F.col(label) == v, 1)) for v in (0, 1))).first()


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality") -> DataFrame:
    """(doc_id, score) of every row of ``docs``, learned from ``labels``
    (doc_id, ``label`` 1 for good and 0 for poor).

    A null text reads as empty and is scored like one; repeated rows are kept.
    Without any labels every text scores 0.73, as if all were labelled good.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array([measures(t) for t in b["text"].to_pylist()],
                                                                     pa.list_(pa.float64()))], names=["doc_id", "measures"])

    measured = durable(text_columns(docs).mapInArrow(measure, "doc_id long, measures array<double>"))
    marks = labels.where(F.col(label).isin(0, 1)).select(F.col("doc_id").cast("long"), (F.col(label) == 1).alias("good"))
    model = learn_preferences(durable(measured.join(marks, "doc_id").select("measures", "good")))
    if model is None:
        return measured.select("doc_id", F.lit(1 / (1 + np.exp(-1.0))).alias("score"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(model.scores(_rows(b)))], names=["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double")
