"""Link nearly equal vectors with product quantisation.

Unit vectors are dealt to coarse lists, and what is left of each after its
list's centre is coded in subspaces. A vector probes every list that can hold
a neighbour, which the distance to the border between two lists tells exactly.
Distances come from look-up tables over the codes; with each code's own error
as margin they lose no neighbour. What they leave over is compared exactly.

Equal vectors with equal labels are compared once. Vectors stand in blocks of
bounded size, in the order of their lists, so a large group of near copies
spreads over tasks. Tasks read the pairs of blocks that they compare from where
the blocks are stored; no vector is copied for the lists that it probes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxtide.llm.common import durable
from fxtide.llm.components import connected_components

#: Vectors that centres and codes are learned from, at most.
SAMPLE = 20_000
#: Vectors per coarse list over all labels, about, and lists at most.
LIST_ROWS = 20_000
MOST_LISTS = 4096
SUBSPACES = 8
CODEWORDS = 64
BLOCK_ROWS = 2048
#: Blocks that a task holds while others pass, at most, where there are many.
BLOCKS_HELD = 32


def _nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    d = (x * x).sum(1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(1)
    return d.argmin(1), np.maximum(d, 0)


def _means(x: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """k-means; centres without members stay where they are."""
    rng = np.random.default_rng(11)
    centres = x[rng.permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        at, _ = _nearest(x, centres)
        n = np.bincount(at, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, at, x)
        centres[n > 0] = total[n > 0] / n[n > 0, None]
    return centres


@dataclass
class Quantiser:
    centres: np.ndarray
    codebooks: list[np.ndarray]

    @classmethod
    def learn(cls, x: np.ndarray, lists: int) -> Quantiser:
        centres = _means(x, lists)
        rest = x - centres[_nearest(x, centres)[0]]
        return cls(centres, [_means(part, CODEWORDS) for part in np.array_split(rest, SUBSPACES, axis=1)])

    def encode(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of residuals, and how far each decoded residual is off."""
        codes, off = [], np.zeros(len(rest))
        for part, book in zip(np.array_split(rest, SUBSPACES, axis=1), self.codebooks):
            at, _ = _nearest(part, book)
            codes.append(at)
            off += ((part - book[at]) ** 2).sum(1)
        return np.stack(codes, 1), np.sqrt(off)

    def distances(self, rest: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Squared distances of residuals (rows) to coded ones (columns), by table look-up."""
        out = np.zeros((len(rest), len(codes)))
        for s, (part, book) in enumerate(zip(np.array_split(rest, SUBSPACES, axis=1), self.codebooks)):
            out += np.take(_nearest(part, book)[1], codes[:, s], axis=1)
        return out

    def probes(self, x: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """(row, list) of all lists that can hold a vector within ``radius``."""
        own, d = _nearest(x, self.centres)
        between = np.sqrt(_nearest(self.centres, self.centres)[1])[own]
        to_border = (d - d[np.arange(len(x)), own][:, None]) / (2 * np.maximum(between, 1e-12))
        return np.nonzero((to_border <= radius + 1e-9) | (np.arange(len(self.centres)) == own[:, None]))


def _units(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    return x / np.sqrt((x * x).sum(1))[:, None]


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows."""
    flat = pa.chunked_array([vectors]) if isinstance(vectors, pa.Array) else vectors
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in flat.chunks]).reshape(len(vectors), -1)


def _forest(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few edges that join what the links (rows x columns) join."""
    r, c = np.nonzero(linked)
    root = np.minimum.reduceat(right[c], np.flatnonzero(np.r_[True, r[1:] != r[:-1]])) if len(r) else right[:0]
    a, b = left.copy(), right.copy()
    a[np.unique(r)] = np.minimum(a[np.unique(r)], root)
    while len(r):
        before = a.sum() + b.sum()
        np.minimum.at(b, c, a[r])
        np.minimum.at(a, r, b[c])
        if a.sum() + b.sum() == before:
            break
    ids, roots = np.r_[left, right], np.r_[a, b]
    return ids[ids != roots], roots[ids != roots]


def near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding, label): ``n_links`` (other
    vectors with an equal label and at least this cosine) and
    ``component_id`` (smallest vec_id that links lead to).

    Null, empty and zero vectors, vectors with null or non-finite components
    and rows without a label link with nothing, as do vectors of unequal
    length. Repeated rows count as different vectors.
    """
    spark = vectors.sparkSession
    good = (F.col("label").isNotNull() & F.col("embedding").isNotNull()
            & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select(F.col("vec_id").cast("long"), "label", "embedding")
    # Equal vectors have equal digests, which are much shorter than the vectors.
    digest = F.md5(F.concat_ws(",", F.col("embedding").cast("array<string>")))
    usable = rows.where(good).withColumn("digest", digest)
    distinct = (usable.groupBy("label", "digest").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"),
                                                      F.first("embedding").alias("embedding")).where("id is not null"))
    classes = spark.createDataFrame([], "a long, b long, near long")
    for dim, n in usable.groupBy(F.size("embedding").alias("dim")).count().orderBy("dim").collect():
        of_dim = F.size("embedding") == dim
        some = usable.where(of_dim).select("embedding")
        sample = (some.sample(2 * SAMPLE / n, seed=11) if n > 2 * SAMPLE else some).limit(SAMPLE).toArrow()["embedding"]
        model = Quantiser.learn(_units(_matrix(sample)), int(min(MOST_LISTS, max(1, n // LIST_ROWS))))
        classes = classes.union(durable(_near_of_dim(distinct.where(of_dim), n, model, cosine)))
    roots = connected_components(classes.where("near is null").select("a", "b")).withColumnRenamed("node", "id")
    counts = classes.where("near is not null").groupBy(F.col("a").alias("id")).agg(F.sum("near").alias("near"))
    named = usable.groupBy("label", "digest").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).where("id is not null")
    per_vector = (named.join(roots, "id", "left").join(counts, "id", "left")
                  .select("label", "digest", F.coalesce("root", "id").alias("root"),
                          (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("near")))
    return (usable.select("vec_id", "label", "digest").join(per_vector, ["label", "digest"], "left")
            .select("vec_id", F.coalesce("near", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("root", "vec_id").alias("component_id"))
            .union(rows.where(~F.coalesce(good, F.lit(False))).select("vec_id", F.lit(0).cast("long"), "vec_id")))


def _blocks(distinct: DataFrame, n: int, model: Quantiser, radius: float) -> DataFrame:
    """The vectors in blocks of about :data:`BLOCK_ROWS`, one row each, by
    label and list. Labels with few vectors share a block. ``reach`` names the
    lists that can hold a neighbour of any vector in the block."""
    vector = distinct.schema["embedding"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                at, _ = _nearest(_units(_matrix(b["embedding"])), model.centres)
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(at, pa.int32())], names=[*b.schema.names, "list"])

    placed = durable(distinct.select("label", "id", "copies", "embedding")
                     .mapInArrow(place, f"label int, id long, copies long, embedding {vector}, list int")
                     .withColumn("labels", F.pmod(F.xxhash64("label"), F.lit(-(-n // BLOCK_ROWS)))))
    before = Window.partitionBy("labels").orderBy("list").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("labels", "list").agg(F.count("*").alias("size")).withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
    chance = F.pmod(F.xxhash64("id", "label"), F.lit(1 << 20)) / (1 << 20)

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("list", "ascending"), ("id", "ascending")])
        x = _matrix(rows["embedding"])
        columns = {c: [rows[c].to_pylist()] for c in ("label", "id", "copies", "list")}
        return pa.table({"labels": rows["labels"][:1], "block": rows["block"][:1], **columns, "vectors": [x.tobytes()],
                         "reach": [np.unique(model.probes(_units(x), radius)[1]).tolist()]})

    return durable(placed.join(sizes, ["labels", "list"])
                   .withColumn("block", F.floor((F.col("start") + chance * F.col("size")) / BLOCK_ROWS)).drop("start", "size")
                   .groupBy("labels", "block").applyInArrow(pack, "labels long, block long, label array<long>, id array<long>, copies array<long>,"
                                                                  " list array<long>, vectors binary, reach array<long>"))


def _near_of_dim(distinct: DataFrame, n: int, model: Quantiser, cosine: float) -> DataFrame:
    """Rows (a, b, null) for links that join classes, and (a, null, near) for
    how many vectors a block holds near ``a``."""
    radius = float(np.sqrt(max(0.0, 2 - 2 * cosine)))
    blocks = _blocks(distinct, n, model, radius)
    kind = np.float64 if "double" in distinct.schema["embedding"].dataType.simpleString() else np.float32

    def side(pair: dict, name: str) -> tuple[np.ndarray, ...]:
        found = pair[name]
        ids = np.array(found["id"])
        return _units(np.frombuffer(found["vectors"], kind).reshape(len(ids), -1)), ids, *(np.array(found[c]) for c in ("copies", "label", "list"))

    def links(x: np.ndarray, y: np.ndarray, lists: np.ndarray) -> np.ndarray:
        """Which vectors are near (x by y). ``lists`` are those of ``y``."""
        linked = np.zeros((len(x), len(y)), bool)
        row, probed = model.probes(x, radius)
        for at in np.unique(lists):
            asked, held = row[probed == at], np.flatnonzero(lists == at)
            codes, off = model.encode(y[held] - model.centres[at])
            r, c = np.nonzero(model.distances(x[asked] - model.centres[at], codes) <= (radius + off + 1e-6) ** 2)
            for k in range(0, len(r), 100_000):
                i, j = asked[r[k:k + 100_000]], held[c[k:k + 100_000]]
                linked[i, j] = np.einsum("nd,nd->n", x[i], y[j]) >= cosine
        return linked

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (b.slice(k, 1).to_pylist()[0] for b in batches for k in range(b.num_rows)):
            (x, a, a_copies, a_label, _), (y, b, b_copies, b_label, lists) = side(pair, "one"), side(pair, "other")
            linked = links(x, y, lists) & (a_label[:, None] == b_label)
            same = pair["one"]["block"] == pair["other"]["block"]
            if same:
                np.fill_diagonal(linked, False)
            u, v = _forest(linked, a, b)
            near = linked @ b_copies if same else np.r_[linked @ b_copies, a_copies @ linked]
            ids = a if same else np.r_[a, b]
            ids, near = ids[near > 0], near[near > 0]
            yield pa.RecordBatch.from_arrays([pa.array(np.r_[u, ids], pa.int64()),
                                              pa.array(np.r_[v, ids], pa.int64(), mask=np.arange(len(u) + len(ids)) >= len(u)),
                                              pa.array(np.r_[u, near], pa.int64(), mask=np.arange(len(u) + len(ids)) < len(u))],
                                             names=["a", "b", "near"])

    held = blocks.coalesce(max(16, -(-n // (BLOCK_ROWS * BLOCKS_HELD))))
    one, other = (held.select(F.struct("*").alias(name)) for name in ("one", "other"))
    meet = F.expr("one.labels = other.labels and one.block <= other.block and arrays_overlap(one.reach, other.list)")
    return one.join(other.hint("shuffle_replicate_nl"), meet).mapInArrow(compare, "a long, b long, near long")
