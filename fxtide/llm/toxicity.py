"""Score the toxicity of texts by their nearest labelled examples.

Texts are vectors over all words of the examples, weighted by TF-IDF and by
how surely a word is more frequent in toxic examples than chance explains; the
text's length is one more term, so that a single toxic word in a long text
weighs little. The nearest examples by cosine vote with it.

The examples stand in blocks. For a common word a block keeps its greatest
weight, which bounds what the word can add to any cosine there; rarer words
have lists of the examples that hold them. Only blocks whose bound reaches the
cosines found so far are looked into, so the nearest examples are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtide.llm.common import durable, text_columns
from fxtide.llm.quality import label_counts, labelled_sample
from fxtide.llm.words import numbered_words

#: Labelled examples in the index, at most, for each label, and the longest text among them in characters.
EXAMPLES = 4_000
EXAMPLE_CHARS = 50_000
#: Odds against a word's being more frequent in toxic texts, before any example is seen.
ODDS = 1_000
NEIGHBOURS = 15
#: Examples that share bounds, and the share of all examples from which on a word is common.
BLOCK = 64
COMMON = 1 / 32
#: Texts that are compared together, at most.
TOGETHER = 256
#: Stands for a text's length among the hashes of words.
LENGTH = np.uint64(0)

# All of ASCII but letters, digits and the underscore.
_BETWEEN = bytes(c for c in range(128) if not (chr(c).isalnum() or chr(c) == "_"))


def word_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, hash of a word in lower case, times it stands there), by text;
    :data:`LENGTH` stands as often as the text has words, but at least once."""
    ids, text, known, _, _ = numbered_words([t.lower().encode() for t in texts], _BETWEEN)
    pairs, n = np.unique(text * max(1, len(known)) + ids, return_counts=True)
    hashes = pd.util.hash_array(np.array(known.to_pylist(), object), categorize=False)
    text_of, word = np.divmod(pairs, max(1, len(known)))
    text_of = np.r_[text_of, np.arange(len(texts))]
    order = np.argsort(text_of, kind="stable")
    lengths = np.maximum(1, np.bincount(text, minlength=len(texts)))
    return text_of[order], np.r_[hashes[word], np.full(len(texts), LENGTH)][order], np.r_[n, lengths][order]


def _unit(row: np.ndarray, weights: np.ndarray, rows: int) -> np.ndarray:
    """``weights`` with each row brought to length 1."""
    return (weights / np.sqrt(np.maximum(np.bincount(row, weights**2, rows), 1e-30))[row]).astype(np.float32)


@dataclass
class ExampleIndex:
    """Block-max inverted index. ``terms`` are sorted hashes and ``weight`` their weights; the arrays
    ``ids`` and ``toxic`` describe the examples in the order of their places."""

    terms: np.ndarray
    weight: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    column: np.ndarray  # of each common term in ``dense``, else -1
    dense: np.ndarray  # place x common term
    top: np.ndarray  # common term x block: the greatest weight there
    starts: np.ndarray  # of each term's list in ``places`` and ``listed``; common terms have none
    places: np.ndarray
    listed: np.ndarray

    @classmethod
    def build(cls, place: np.ndarray, term: np.ndarray, n: np.ndarray, terms: np.ndarray, weight: np.ndarray,
              ids: np.ndarray, toxic: np.ndarray) -> ExampleIndex:
        """From counts ``n`` of terms (numbers) in examples (numbers). Examples with the same telling word become neighbours."""
        w = _unit(place, (1 + np.log(n)) * weight[term], len(ids))
        telling = np.zeros(len(ids), np.int64)
        words = terms[term] != LENGTH
        order = np.argsort(w[words], kind="stable")
        telling[place[words][order]] = term[words][order]
        order = np.lexsort((ids, telling, toxic))
        place = np.argsort(order)[place]
        common = np.bincount(term, minlength=len(terms)) > max(BLOCK, COMMON * len(ids))
        column = np.where(common, np.cumsum(common) - 1, -1)
        dense = np.zeros((-(-len(ids) // BLOCK) * BLOCK, int(common.sum())), np.float32)
        hit = common[term]
        dense[place[hit], column[term[hit]]] = w[hit]
        top = dense.reshape(-1, BLOCK, dense.shape[1]).max(1, initial=0).T
        rare = np.flatnonzero(~hit)
        rare = rare[np.argsort(term[rare], kind="stable")]
        return cls(terms, weight, ids[order], toxic[order].astype(float), column, dense, np.ascontiguousarray(top),
                   np.searchsorted(term[rare], np.arange(len(terms) + 1)), place[rare], w[rare])

    def nearest(self, row: np.ndarray, hashes: np.ndarray, n: np.ndarray, rows: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines (rows x k, best first) of the nearest examples of
        some texts; of equally near ones those in first place. Without enough
        examples the last cosines are 0."""
        term = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = self.terms[term] == hashes
        row, term, n = row[known], term[known], n[known]
        w = _unit(row, (1 + np.log(n)) * self.weight[term], rows)
        size, common = len(self.dense), self.column[term] >= 0
        query = np.zeros((rows, self.dense.shape[1]), np.float32)
        query[row[common], self.column[term[common]]] = w[common]
        # Rarer words add up exactly, from their lists.
        long = (self.starts[term + 1] - self.starts[term])
        at = np.arange(long.sum()) - np.repeat(np.cumsum(long) - long, long) + np.repeat(self.starts[term], long)
        found = np.bincount(np.repeat(row * size, long) + self.places[at], np.repeat(w, long) * self.listed[at], rows * size)
        found = found.astype(np.float32).reshape(rows, -1, BLOCK)
        bound = found.max(2) + query @ self.top + 1e-5
        cosines = np.full(found.shape, -1, np.float32)
        least, best = np.full(rows, -1, np.float32), bound.argmax(1)
        for look in (np.arange(bound.shape[1]) == best[:, None], None):
            if look is None:
                look = (bound >= least[:, None]) & (np.arange(bound.shape[1]) != best[:, None])
            for b in np.flatnonzero(look.any(0)).tolist():
                asked = np.flatnonzero(look[:, b])
                cosines[asked, b] = found[asked, b] + query[asked] @ self.dense[b * BLOCK:(b + 1) * BLOCK].T
            cosines.reshape(rows, -1)[:, len(self.ids):] = -1
            least = np.partition(cosines[np.arange(rows), best], BLOCK - min(k, BLOCK), 1)[:, BLOCK - min(k, BLOCK)]
        near = cosines.reshape(rows, -1).round(6)
        k = min(k, near.shape[1])
        least = np.partition(near, -k, 1)[:, -k]
        places, values = np.zeros((rows, k), np.int64), np.zeros((rows, k))
        for r in range(rows):
            hit = np.flatnonzero(near[r] >= max(least[r], 0))
            hit = hit[np.lexsort((hit, -near[r, hit]))][:k]
            places[r, :len(hit)], values[r, :len(hit)] = hit, near[r, hit]
        return places, values

    def votes(self, texts: list[str], own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Cosine-weighted shares of toxic neighbours, and the ids of the three
        nearest examples; the example with the id ``own`` has no vote."""
        votes, ids = [np.zeros(0)], [np.zeros((0, 3), np.int64)]
        for k in range(0, len(texts), TOGETHER):
            part = texts[k:k + TOGETHER]
            at, w = self.nearest(*word_counts(part), len(part), NEIGHBOURS + (own is not None))
            if own is not None:
                w = np.where(self.ids[at] == own[k:k + TOGETHER, None], 0, w)
            votes.append(((w * self.toxic[at]).sum(1) + 1e-9) / (w.sum(1) + 4e-9))
            ids.append(self.ids[at[:, np.minimum(np.arange(3), at.shape[1] - 1)]])
        return np.concatenate(votes), np.concatenate(ids)


def dividing_vote(votes: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> float:
    """The vote that tells the examples apart with the least weight of errors, each judged by the others."""
    order = np.argsort(votes, kind="stable")
    votes, yes, no = np.r_[0.0, votes[order], 1.0], (toxic * weights)[order], (~toxic * weights)[order]
    errors = np.r_[0, np.cumsum(yes)] + np.r_[np.cumsum(no[::-1])[::-1], 0]
    errors = np.where(votes[1:] > votes[:-1], errors, np.inf)
    best = np.flatnonzero(errors <= errors.min() + 1e-9)
    k = best[len(best) // 2]
    return float(np.clip((votes[k] + votes[k + 1]) / 2, 0.02, 0.98))


def evidence(yes: np.ndarray, no: np.ndarray, toxic: int, clean: int) -> np.ndarray:
    """The chance that a word in ``yes`` of the toxic and ``no`` of the clean
    examples is more frequent in toxic texts: the likelihood ratio of its
    shares against equal ones, with :data:`ODDS` against it."""
    share, both = toxic / max(1, toxic + clean), yes + no
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = (np.where(yes > 0, yes * np.log(yes / (both * share)), 0)
                 + np.where(no > 0, no * np.log(no / (both * (1 - share))), 0))
    ratio = np.exp(np.clip(np.where(yes * clean > no * toxic, ratio, 0), 0, 50))
    return ratio / (ratio + ODDS)


def _batch(columns: dict[str, tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in columns.values()], names=list(columns))


def build_index(docs: DataFrame, examples: DataFrame) -> ExampleIndex | None:
    """The index of ``examples`` (doc_id, label, text), None if there are none.
    Document frequencies are counted over all ``docs``. Only hashes and numbers reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            text, word, n = word_counts(b["text"].to_pylist())
            yield _batch({"doc_id": (b["doc_id"].to_numpy()[text], pa.int64()), "toxic": (b["label"].to_numpy()[text] == 1, pa.bool_()),
                          "word": (word.view(np.int64), pa.int64()), "n": (n, pa.int32())})

    rows = examples.mapInArrow(count, "doc_id long, toxic boolean, word long, n int").toArrow()
    if not len(rows):
        return None
    ids, first, place = np.unique(rows["doc_id"].to_numpy(), return_index=True, return_inverse=True)
    terms, term = np.unique(rows["word"].to_numpy().view(np.uint64), return_inverse=True)
    toxic = rows["toxic"].to_numpy()
    known = docs.sparkSession.sparkContext.broadcast(terms)

    def frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known.value), np.int64)
        for b in batches:
            texts = b["text"].to_pylist()
            for k in range(0, len(texts), 2000):
                word = word_counts(texts[k:k + 2000])[1]
                at = np.minimum(np.searchsorted(known.value, word), len(total) - 1)
                total += np.bincount(at[known.value[at] == word], minlength=len(total))
        hit = np.flatnonzero(total)
        yield _batch({"term": (hit, pa.int32()), "n": (total[hit], pa.int64())})

    counted = docs.mapInArrow(frequency, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    known.destroy()
    frequencies = np.ones(len(terms))
    frequencies[counted["term"].to_numpy()] = counted["n"].to_numpy()
    yes = np.bincount(term, toxic, len(terms))
    sure = evidence(yes, np.bincount(term, minlength=len(terms)) - yes, int(toxic[first].sum()), int((~toxic[first]).sum()))
    n_docs = frequencies[terms == LENGTH][0]  # every text has a length
    weight = np.where(terms == LENGTH, 1.0, (np.log((n_docs + 1) / (frequencies + 1)) + 1) * sure)
    return ExampleIndex.build(place, term, rows["n"].to_numpy(), terms, weight, ids, toxic[first])


def score_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> DataFrame:
    """(doc_id, score, evidence) of every row of ``docs``: ``score`` from 0 to
    1, ``evidence`` the ids of the nearest labelled examples.

    A null text reads as empty, and an empty one is compared by its length
    alone. Document frequencies are counted over all of ``docs``; repeated
    rows are kept. Without labels every score is 0.25.
    """
    docs = text_columns(docs)
    examples = durable(docs.join(labelled_sample(labels, label, EXAMPLES), "doc_id").where(F.length("text") <= EXAMPLE_CHARS)
                       .dropDuplicates(["doc_id"]).select("doc_id", "label", "text"))
    index = build_index(docs, examples)
    if index is None:
        return docs.select("doc_id", F.lit(0.25).alias("score"), F.array().cast("array<long>").alias("evidence"))
    sent = docs.sparkSession.sparkContext.broadcast(index)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            votes, _ = sent.value.votes(b["text"].to_pylist(), b["doc_id"].to_numpy())
            yield _batch({"toxic": (b["label"].to_numpy() == 1, pa.bool_()), "vote": (votes, pa.float64())})

    judged = examples.repartition(32, "doc_id").mapInArrow(judge, "toxic boolean, vote double").toArrow()
    toxic, counts = judged["toxic"].to_numpy(), label_counts(labels, label)
    # The sample holds equally many of both labels at most: an error counts for as many texts as it stands for.
    each = [counts[v] / max(1, int((toxic == v).sum())) for v in (False, True)]
    middle = dividing_vote(judged["vote"].to_numpy(), toxic, np.where(toxic, each[1], each[0]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            votes, near = sent.value.votes(b["text"].to_pylist())
            scores = np.where(votes < middle, votes / middle / 2, 1 - (1 - votes) / (1 - middle) / 2)
            yield _batch({"doc_id": (b["doc_id"], pa.int64()), "score": (scores, pa.float64()),
                          "evidence": (list(near), pa.list_(pa.int64()))})

    return docs.mapInArrow(score, "doc_id long, score double, evidence array<long>")
