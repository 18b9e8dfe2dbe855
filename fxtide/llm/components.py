"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtide.llm.common import durable, gathered

#: Edges that one task connects by itself, about.
EDGES = 1 << 16


def _star(edges: DataFrame, small: bool) -> DataFrame:
    """One contraction step: a node hands its neighbours (small: those below
    it) the smallest node that it knows."""
    if small:
        near = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    else:
        near = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
    low = near.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    told = near.join(low, "u")
    if small:
        pairs = told.select(F.col("v").alias("a"), F.col("m").alias("b")).union(low.select("u", "m"))
    else:
        pairs = told.where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    return pairs.where(F.col("a") != F.col("b")).distinct()


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What one task's edges connect: each node with the smallest one it reaches through them."""
    parts = [(batch["a"].to_numpy(), batch["b"].to_numpy()) for batch in batches]
    if not parts:
        return
    ends = [np.concatenate(side) for side in zip(*parts)]
    nodes, at = np.unique(np.concatenate(ends), return_inverse=True)
    a, b = at[:len(ends[0])], at[len(ends[0]):]
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    below = root != np.arange(len(nodes))
    yield pa.RecordBatch.from_arrays([pa.array(nodes[below]), pa.array(nodes[root[below]])], names=["a", "b"])


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that has an edge; ``root`` is the smallest
    node of its component. ``edges`` has two long columns, in any order and
    with repeats; no edges give an empty table.

    Tasks of about :data:`EDGES` edges each first connect what they hold. Where
    there are several, large-star and small-star steps alternate until nothing
    changes; each round's edges are written to the shared checkpoint folder.
    """
    a, b = edges.columns
    pairs = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where(F.col("a") != F.col("b"))
    held, tasks = gathered(pairs, EDGES)
    now = durable(held.mapInArrow(_forest, "a long, b long"))

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before = state(now) if tasks > 1 else None
    while before:
        now = durable(_star(_star(now, small=False), small=True))
        after = state(now)
        before = after if after != before else None
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
