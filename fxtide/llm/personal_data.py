"""Find personal data by patterns, and learn from where it stands.

What the patterns find are seeds. The words around seeds make context
patterns; other identifier-like strings are instances without a kind. Contexts
and instances form a graph: a context is as good as the share of one kind among
its known instances, an instance as good as its contexts say. A
few rounds of scoring carry confidence along the graph, and instances in
contexts of high confidence are reported too.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtide.llm.common import durable, text_columns
from fxtide.llm.spans import covered, personal_spans, written

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
#: Different seeds that a context needs, and the confidence from which it discovers others.
SUPPORT = 5
CONFIDENCE = 0.9
#: The share of a context's instances that must be known, lest a few seeds speak for any string there.
KNOWN = 0.5

# Strings that may identify somebody: with a digit or an @, at least seven characters long.
_LOOSE = re.compile(r"[^\s\"'<>,;]*[0-9@][^\s\"'<>,;]*")
_SCAN = ("row long, doc_id long, base string, "
         "seen array<struct<kind: string, start: int, stop: int, context: string, instance: string>>")
_SEEN = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("context", pa.string()),
                            ("instance", pa.string())]))


def _context(text: str, start: int) -> str | None:
    """The two words before a place, in lower case, on the same line or not."""
    size = 80
    while True:
        words = text[max(0, start - size):start].rsplit(None, 2)
        if len(words) == 3 or size >= start:  # else the first word may be cut
            return " ".join(words[-2:]).lower() if len(words) > 1 else None
        size *= 8


def _seen(text: str, base: list) -> list[dict]:
    """Seeds and other instances with their contexts."""
    seen = [(k, a, b) for k, a, b in base]
    if any(c in text for c in "0123456789@"):
        taken = covered(text, base)
        for m in _LOOSE.finditer(text):
            a, b = m.span()
            if b - a >= 7 and 1 not in taken[a:b]:
                seen.append((None, a, b))
    return [{"kind": k, "start": a, "stop": b, "context": c,
             "instance": hashlib.blake2b(text[a:b].encode(), digest_size=16).hexdigest()}
            for k, a, b in seen if (c := _context(text, a))]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, ``base`` (spans of the patterns) and
    ``spans`` (those and the discovered ones), written as
    ``kind:start:end`` in code points.

    A null text reads as empty; texts without personal data have empty spans.
    Repeated rows are kept. Discovered spans never overlap base ones.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        row = TaskContext.get().partitionId() << 40
        for b in batches:
            base, seen = [], []
            for t in b["text"]:
                text = t.as_py()
                found = personal_spans(text)
                base.append(written(found, KINDS))
                seen.append(_seen(text, found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(row, row + len(b)), pa.int64()), b["doc_id"], pa.array(base), pa.array(seen, _SEEN)],
                names=["row", "doc_id", "base", "seen"])
            row += len(b)

    found = durable(text_columns(docs).mapInArrow(scan, _SCAN))
    seen = found.select("row", F.explode("seen").alias("s")).select("row", "s.*")
    # An instance counts once per context, however often copies of a text repeat it.
    graph = durable(seen.groupBy("context", "instance").agg(F.max("kind").alias("seed")))
    known = graph.where("seed is not null").select("instance", F.col("seed").alias("kind"), F.lit(1.0).alias("score")).distinct()
    for _ in range(ROUNDS):
        support = (graph.join(known, "instance").groupBy("context", "kind")
                   .agg(F.sum("score").alias("score"), F.count("seed").alias("seeds")))
        sizes = graph.groupBy("context").agg(F.count("*").alias("n"))
        every = support.groupBy("context").agg(F.sum("score").alias("known"))
        good = (support.where(F.col("seeds") >= SUPPORT).join(every, "context").join(sizes, "context")
                .where(F.col("known") >= KNOWN * F.col("n"))
                .select("context", "kind", (F.col("score") / F.col("known")).alias("score")).where(F.col("score") >= CONFIDENCE))
        learned = (graph.where("seed is null").join(good, "context").groupBy("instance", "kind")
                   .agg(F.avg("score").alias("score")))
        known = durable(known.where(F.col("score") == 1.0).union(learned))
    more = (seen.where("kind is null").drop("kind").join(good.select("context", "kind"), "context")
            .groupBy("row").agg(F.collect_set(F.concat_ws(":", "kind", "start", "stop")).alias("more")))

    def merge(base, extra):
        every = F.filter(F.concat(F.split(base, ","), F.coalesce(extra, F.array().cast("array<string>"))), lambda s: s != "")
        key = F.transform(every, lambda s: F.struct(F.split(s, ":")[1].cast("int").alias("start"),
                                                    F.array_position(F.array(*map(F.lit, KINDS)), F.split(s, ":")[0]), s.alias("s")))
        return F.array_join(F.transform(F.array_sort(key), lambda k: k["s"]), ",")

    return found.join(more, "row", "left").select("doc_id", "base", merge(F.col("base"), F.col("more")).alias("spans"))
