"""Exact top-k inner products with a bit-sliced index.

Components become integers. The index of a block of rows keeps one bitmap for
each of the highest bits of each component. A query adds them up with bitmap
arithmetic, weighted by its own bits, for all rows of the block at once. Walking
the slices of the sums from the most significant one down finds the k-th
largest; rows whose lower bits could still lift them above it are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxtide.llm.common import durable

#: Highest bits of each component that the index holds.
SLICES = 6
BLOCK_ROWS = 8192
QUERY_ROWS = 128

_ALL = np.uint64(2**64 - 1)


def build_slices(x: np.ndarray) -> tuple[np.ndarray, int]:
    """Bitmaps (component, slice, word) of the highest bits of ``x`` shifted
    to be positive, and the width of a component in bits."""
    width = max(SLICES, int(np.abs(x).max(initial=1)).bit_length() + 1)
    high = (x + (1 << width - 1)) >> width - SLICES
    rows = -(-len(x) // 64) * 64
    bits = np.zeros((x.shape[1], SLICES, rows), bool)
    for s in range(SLICES):
        bits[:, s, :len(x)] = (high >> s & 1).T
    return np.packbits(bits, axis=2, bitorder="little").view(np.uint64), width


def add_slices(slices: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Sums over components of |q| times the sliced value (its complement
    where q is negative), as bitmaps (slice, query, word), lowest first."""
    columns: list[list[np.ndarray]] = [[] for _ in range(64)]

    def carry(p: int) -> None:
        while len(columns[p]) > 2:  # a full adder: three bitmaps of one weight become two
            a, b, c = columns[p].pop(), columns[p].pop(), columns[p].pop()
            half = a ^ b
            columns[p].append(half ^ c)
            columns[p + 1].append(a & b | half & c)

    size = np.abs(q)
    for i in range(q.shape[1]):
        sign = np.where(q[:, i] < 0, _ALL, np.uint64(0))[:, None]
        for s in range(SLICES):
            value = slices[i, s][None, :] ^ sign
            for w in range(int(size[:, i].max(initial=0)).bit_length()):
                columns[s + w].append(np.where(size[:, i] >> w & 1, _ALL, np.uint64(0))[:, None] & value)
                carry(s + w)
    out, p, empty = [], 0, np.zeros((len(q), slices.shape[2]), np.uint64)
    while any(columns[p:]):
        carry(p)
        a, b = [*columns[p], empty, empty][:2]
        out.append(a ^ b)
        if len(columns[p]) == 2:
            columns[p + 1].append(a & b)
        columns[p], p = [], p + 1
    return np.array(out or [empty])


def may_be_among(sums: np.ndarray, valid: np.ndarray, k: int, slack: np.ndarray) -> np.ndarray:
    """Bitmaps (query, word) of the rows whose sum is at most ``slack`` below
    the k-th largest; all valid rows if there are no more than k."""
    above, equal = np.zeros_like(sums[0]), np.broadcast_to(valid, sums[0].shape).copy()
    kth = np.zeros(len(slack), object)
    for p in range(len(sums) - 1, -1, -1):
        ones = equal & sums[p]
        enough = np.bitwise_count(above | ones).sum(1, dtype=np.int64) >= k
        kth = kth + np.where(enough, 1 << p, 0)
        above = np.where(enough[:, None], above, above | ones)
        equal = np.where(enough[:, None], ones, equal & ~sums[p])
    least = np.maximum(kth - slack, 0)
    more, same = np.zeros_like(above), np.broadcast_to(valid, above.shape).copy()
    for p in range(len(sums) - 1, -1, -1):
        one = np.array([v >> p & 1 for v in least], bool)[:, None]
        more = np.where(one, more, more | same & sums[p])
        same = np.where(one, same & sums[p], same & ~sums[p])
    return more | same


def best_of_block(ids: np.ndarray, x: np.ndarray, slices: np.ndarray, width: int, query_ids: np.ndarray, q: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, row id, score) of each query's k best rows other than itself."""
    sums = add_slices(slices, q)
    valid = np.packbits(np.arange(slices.shape[2] * 64) < len(ids), bitorder="little").view(np.uint64)
    # The bits below the slices add less than the sum of |q| in units of the lowest slice.
    left = may_be_among(sums, valid, k + 1, np.abs(q).sum(1).astype(object))
    out: tuple[list, list, list] = ([], [], [])
    for n, query_id in enumerate(query_ids.tolist()):
        rows = np.flatnonzero(np.unpackbits(left[n].view(np.uint8), bitorder="little")[:len(ids)])
        rows = rows[ids[rows] != query_id]
        score = x[rows] @ q[n]
        best = np.lexsort((ids[rows], -score))[:k]
        for column, v in zip(out, (np.full(len(best), query_id), ids[rows][best], score[best])):
            column.append(v)
    return tuple(np.concatenate(c) if c else np.zeros(0, np.int64) for c in out)


def top_scores(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``vectors`` (vec_id,
    embedding) that ``is_query`` marks, the ``k`` other rows with the largest
    inner product of floor(``scale`` * component); ties go to the smaller id.

    Null and empty vectors and those with null or non-finite components take
    no part. Shorter vectors count as if filled up with zeros. Ids are unique
    and not null; a repeated row is a row of its own.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size("embedding") > 0)
    rows = durable(vectors.where(good & F.col("vec_id").isNotNull())
                   .select(F.col("vec_id").cast("long").alias("id"), whole.alias("x"), F.coalesce(is_query, F.lit(False)).alias("q")))
    n, queries, dim = rows.agg(F.count("*"), F.count_if("q"), F.coalesce(F.max(F.size("x")), F.lit(1))).first()
    blocks, query_blocks = max(1, -(-n // BLOCK_ROWS)), max(1, -(-queries // QUERY_ROWS))

    def matrix(x: pd.Series) -> np.ndarray:
        out = np.zeros((len(x), dim), np.int64)
        for k, v in enumerate(x):
            out[k, :len(v)] = v
        return out

    def index(group: pd.DataFrame) -> pd.DataFrame:
        x = matrix(group["x"])
        slices, width = build_slices(x)
        return pd.DataFrame({"block": group["block"].iloc[:1], "ids": [group["id"].to_numpy().tobytes()], "x": [x.tobytes()],
                             "slices": [slices.tobytes()], "width": [width]})

    def gather(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"query_ids": [group["id"].to_numpy().tobytes()], "query_x": [matrix(group["x"]).tobytes()]})

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias("block")

    indexed = (rows.select("id", "x", block(blocks)).groupBy("block")
               .applyInPandas(index, "block int, ids binary, x binary, slices binary, width int"))
    asked = (rows.where("q").select("id", "x", block(query_blocks)).groupBy("block")
             .applyInPandas(gather, "query_ids binary, query_x binary")
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for r in range(len(b)):
                ids, query_ids = (np.frombuffer(b[c][r].as_buffer(), np.int64) for c in ("ids", "query_ids"))
                x, q = (np.frombuffer(b[c][r].as_buffer(), np.int64).reshape(-1, dim) for c in ("x", "query_x"))
                slices = np.frombuffer(b["slices"][r].as_buffer(), np.uint64).reshape(dim, SLICES, -1)
                found = best_of_block(ids, x, slices, b["width"][r].as_py(), query_ids, q, k)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], names=["query_id", "vec_id", "score"])

    best = asked.join(indexed, "block").mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
