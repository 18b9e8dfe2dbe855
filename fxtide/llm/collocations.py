"""Find word sequences that belong together, by the partitioning method of
Savasere, Omiecinski and Navathe.

The documents of a language are dealt over a few shards. A sequence that stands
``support`` times in all shards stands at least ``support / shards`` times in
one of them, so each shard is mined completely at that lower support, from
pairs to longer sequences whose parts are already known to be frequent. What is
frequent in some shard is a candidate, unless the counts of all shards show that
it can't reach ``support``. The candidates are then counted exactly over all
documents.

Only hashes of sequences take part in mining. Equal hashes of different
sequences can add a candidate but never lose one, and counts are by words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxtide.llm.common import bit_table, durable, in_table, splitmix
from fxtide.llm.words import blocks, numbered_words

#: Each shard is mined by many tasks; more shards would lower the support and give more candidates.
SHARDS = 4
#: Bits (a power of two) of the table of candidates that tasks look sequences up in: 16 MB.
MARK_BITS = 27

_STOP = b"\xff"  # stands in no text in UTF-8
_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", _STOP * 10)


class _Words:
    """The words of some documents, and hashes of the sequences that they form."""

    def __init__(self, rows: list[tuple[str, bytes]]):
        texts = [t.lower().translate(_ENDS) for _, t in rows]
        self.ids, text, self.known, start, data = numbered_words(texts, _STOP + b" \t")
        self.langs, lang = np.unique(np.array([x for x, _ in rows], object), return_inverse=True)
        self.lang = lang[text]
        self.piece = np.cumsum(data == _STOP[0])[start]  # words of one piece have as many ends before them
        self.word = pd.util.hash_array(np.array(self.known.to_pylist(), object), categorize=False)[self.ids]
        self.seed = pd.util.hash_array(self.langs, categorize=False)[self.lang]

    def hashes(self, k: int) -> np.ndarray:
        """A hash of the k words that start at each place; the last places have none."""
        n = max(0, len(self.word) - k + 1)
        out = self.seed[:n] + np.uint64(k)
        for j in range(k):
            out = (out ^ self.word[j:j + n]) * np.uint64(0x9FB21C651E98DF25)
            out ^= out >> np.uint64(29)
        return splitmix(out)

    def whole(self, k: int) -> np.ndarray:
        """Whether the k words that start at each place stand in one piece."""
        n = max(0, len(self.piece) - k + 1)
        return self.piece[:n] == self.piece[k - 1:k - 1 + n]

    def counted(self, at: np.ndarray, k: int) -> pa.RecordBatch:
        """The different sequences of k words at the places ``at``, with their numbers."""
        same = self.lang[at]
        for j in range(k):
            same = np.unique(same * len(self.known) + self.ids[at + j], return_inverse=True)[1]
        _, first, n = np.unique(same, return_index=True, return_counts=True)
        at = at[first]
        words = [self.known.take(pa.array(self.ids[at + j])).cast(pa.string()) for j in range(k)]
        return pa.RecordBatch.from_arrays(
            [pa.array(self.langs[self.lang[at]], pa.string()), pc.binary_join_element_wise(*words, " "),
             pa.array(np.full(len(at), k, np.int32)), pa.array(n), pa.array(self.hashes(k)[at].view(np.int64))],
            names=["lang", "phrase", "words", "n", "hash"])


COUNTED = "lang string, phrase string, words int, n long, hash long"


def _scan(docs: DataFrame, look: Callable[[_Words], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """What ``look`` gives for the words of all ``docs`` (lang, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((lang.as_py(), text.as_buffer().to_pybytes()) for b in batches for lang, text in zip(b["lang"], b["text"]))
        for block in blocks(rows):
            yield from look(_Words(block))

    return docs.mapInArrow(run, schema)


def frequent_sequences(docs: DataFrame, support: int = 30, longest: int = 4) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, words, n) of all sequences of up to ``longest`` words
    that stand at least ``support`` times in the pieces of a language's texts,
    and (lang, n) with the number of all words of each language.

    ``docs`` has the columns lang and text, neither null.
    """
    context = docs.sparkSession.sparkContext
    local = -(-support // SHARDS)
    noted = -(-local // 2)  # shards keep counts from here on, so others are known to be lower
    words = durable(_scan(docs, lambda w: [w.counted(np.arange(len(w.ids)), 1)], COUNTED)
                    .groupBy("lang", "phrase", "words", "hash").agg(F.sum("n").alias("n")))
    frequent = words.where(F.col("n") >= support)
    marks = bit_table(frequent, "hash", MARK_BITS)

    for k in range(2, longest + 1):
        known = context.broadcast(marks)

        def mine(w: _Words) -> Iterator[pa.RecordBatch]:
            from pyspark import TaskContext

            part = in_table(known.value, w.hashes(k - 1))
            found, n = np.unique(w.hashes(k)[w.whole(k) & part[:-1] & part[1:]], return_counts=True)
            shard = np.full(len(n), TaskContext.get().partitionId() % SHARDS, np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(found.view(np.int64)), pa.array(n)],
                                             names=["shard", "hash", "n"])

        in_shards = (_scan(docs, mine, "shard int, hash long, n long").groupBy("shard", "hash").agg(F.sum("n").alias("n"))
                     .where(F.col("n") >= noted))
        most = F.sum("n") + (SHARDS - F.count("n")) * (noted - 1)
        mined = (in_shards.groupBy("hash").agg(F.max("n").alias("top"), most.alias("most"))
                 .where((F.col("top") >= local) & (F.col("most") >= support)))
        marks = marks | bit_table(mined, "hash", MARK_BITS)
        known.destroy()

    known = context.broadcast(marks)

    def count(w: _Words) -> Iterator[pa.RecordBatch]:
        for k in range(2, longest + 1):
            yield w.counted(np.flatnonzero(w.whole(k) & in_table(known.value, w.hashes(k))), k)

    counted = durable(_scan(docs, count, COUNTED).groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
                      .where(F.col("n") >= support))
    known.destroy()
    return counted.unionByName(frequent.drop("hash")), words.groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, support: int = 30, longest: int = 4, best: int = 2000, absorbed: int = 80) -> DataFrame:
    """The ``best`` sequences of 2 to ``longest`` words of each language whose
    words stand together more often than apart.

    Words are split at spaces and tabs, A-Z in lower case, and a sequence never
    crosses an end of a line or one of ``.,;:!?``. Cutting a sequence that
    stands ``a`` times in two parts that stand ``l`` and ``r`` times gives the
    score 2,000,000 * a / (l + r), rounded down; the worst cut counts. A
    sequence goes if a longer one that holds it stands at least ``absorbed``
    per cent as often. ``n`` is the number of all words of the language.

    A null text reads as empty and a null language as ``und``. Repeated rows
    count again; other columns play no part.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted, totals = frequent_sequences(docs, support, longest)
    long = counted.where("words > 1").withColumn("parts", F.split("phrase", " "))
    cuts = long.select("lang", "phrase", F.col("n").alias("a"), "parts", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("parts", F.lit(1), F.col("k")), " ").alias("left"),
                       F.array_join(F.slice("parts", F.col("k") + 1, F.lit(longest)), " ").alias("right"))
    for side, n in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counted.select("lang", F.col("phrase").alias(side), F.col("n").alias(n)), ["lang", side])
    worst = F.min(F.struct(F.expr("2000000BD * a div (cast(l as decimal(20, 0)) + r)").alias("score"), "k", "l", "r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(worst.alias("w")).select("lang", "phrase", "a", "w.l", "w.r", "w.score")

    inner = long.where("words > 2").select("lang", "parts", "words", "n", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("k"))
    inner = inner.select("lang", "parts", "k", "n", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("k") + 1)).alias("at"))
    longer = (inner.groupBy("lang", F.array_join(F.slice("parts", F.col("at"), F.col("k")), " ").alias("phrase"))
              .agg(F.max("n").alias("longer")))
    kept = (scored.join(longer, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | F.expr(f"100BD * longer < {int(absorbed)}BD * a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
