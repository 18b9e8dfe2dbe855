"""Find secrets and judge them by who else has them.

A key that stands in the files of many owners is an example that was copied
from documentation; one that a single owner has looks live. Candidates are
hashed, and the hashes are counted over the whole table by distinct
repositories and owners.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxtide.llm.common import durable
from fxtide.llm.spans import ASSIGN, covered, secret_spans, written

KINDS = ("assign", "access", "hex", "unnamed")
#: From so many owners on, a secret counts as a copied example; two are enough if it stands in so many repositories.
EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 5
#: Bits of entropy per character from which a long string without a name looks random.
RANDOM_BITS = 3.5

_UNNAMED = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_SCAN = ("row long, doc_id long, repository string, owner string, base string, "
         "seen array<struct<span: string, start: int, stop: int, hash: long>>")
_SEEN = pa.list_(pa.struct([("span", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("hash", pa.int64())]))


def looks_random(text: str) -> bool:
    """Letters and digits, mixed as in generated keys."""
    if not (any(c.isdigit() for c in text) and any(c.isalpha() for c in text)):
        return False
    return -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()) >= RANDOM_BITS


def _candidates(text: str) -> tuple[str, list[dict]]:
    base = secret_spans(text)
    taken = covered(text, base)
    more = [("unnamed", *m.span()) for m in _UNNAMED.finditer(text)
            if 1 not in taken[m.start():m.end()] and looks_random(m[0])]
    seen = []
    for kind, a, b in base + more:
        secret = ASSIGN.match(text, a)[2] if kind == "assign" else text[a:b]
        digest = hashlib.blake2b(secret.encode(), digest_size=8).digest()
        seen.append({"span": f"{kind}:{a}:{b}", "start": a, "stop": b, "hash": int.from_bytes(digest, "little", signed=True)})
    return written(base, KINDS), seen


def find_secrets(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """Per row of ``docs``: doc_id, ``base`` (spans of the patterns),
    ``spans`` (those, and random-looking strings that one owner alone has) and
    ``live`` (structs start, stop of the secrets that are no copied examples).
    Spans are written ``kind:start:end`` in code points.

    A null text reads as empty, and rows without a repository or owner count
    as one repository and owner together. Repeated rows are kept.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        row = TaskContext.get().partitionId() << 40
        for b in batches:
            found = [_candidates(t.as_py()) for t in b["text"]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(row, row + len(b)), pa.int64()), b["doc_id"], b["repository"], b["owner"],
                 pa.array([x for x, _ in found], pa.string()), pa.array([y for _, y in found], _SEEN)],
                names=["row", "doc_id", "repository", "owner", "base", "seen"])
            row += len(b)

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
                       F.coalesce(owner.cast("string"), F.lit("")).alias("owner"))
    found = durable(rows.mapInArrow(scan, _SCAN))
    seen = found.select("row", "repository", "owner", F.explode("seen").alias("s")).select("row", "repository", "owner", "s.*")
    places = seen.groupBy("hash", "owner", "repository").agg(F.lit(1).alias("one"))  # a copied secret shrinks to its places
    spread = (places.groupBy("hash", "owner").agg(F.count("*").alias("repositories")).groupBy("hash")
              .agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    judged = seen.join(spread, "hash").withColumn(
        "example", (F.col("owners") >= EXAMPLE_OWNERS) | ((F.col("owners") == 2) & (F.col("repositories") >= EXAMPLE_REPOSITORIES)))
    unnamed = F.col("span").startswith("unnamed")
    kept = judged.where(~unnamed | (F.col("owners") == 1))
    kind = F.array_position(F.array(*map(F.lit, KINDS)), F.split("span", ":")[0])
    per_row = kept.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", kind.alias("kind"), "span"))).alias("spans"),
        F.sort_array(F.collect_list(F.when(~F.col("example"), F.struct("start", "stop")))).alias("live"))
    none = F.array().cast("array<struct<start: int, stop: int>>")
    return found.join(per_row, "row", "left").select(
        "doc_id", "base", F.coalesce(F.array_join(F.transform("spans", lambda s: s["span"]), ","), F.lit("")).alias("spans"),
        F.coalesce("live", none).alias("live"))
