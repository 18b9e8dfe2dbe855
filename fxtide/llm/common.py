"""Shared pieces of the training-data jobs: reading tables, durable
intermediate results and fixed-size hashed counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fxtide.sinks.folders import checkpoint_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def durable(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that
    a lost executor costs no recomputation of what came before."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def gathered(df: DataFrame, rows: int) -> tuple[DataFrame, int]:
    """``df`` as :func:`durable` keeps it, read by tasks of about ``rows`` rows
    each, and how many these are. A small table that many partitions brought
    forth then costs the steps that follow few tasks and files."""
    seen = Observation()
    kept = durable(df.observe(seen, F.count(F.lit(1)).alias("n")))
    tasks = 1 + seen.get.get("n", 0) // rows
    return kept.coalesce(tasks), tasks


def splitmix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: Pieces that a table of hashed counts travels in, so that its sums spread over tasks.
_SLICES = 64


def hashed_counts(df: DataFrame, hashes: Callable[[pa.RecordBatch], np.ndarray], bits: int) -> np.ndarray:
    """How many of the hashes of ``df``'s rows fall into each of ``2**bits``
    buckets (the hash's low bits), over all rows.

    Every partition sends one table of counts; tables are summed in two
    levels, and only the final one, of fixed size, reaches the driver.
    """
    size, part = 1 << bits, (1 << bits) // _SLICES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        total = np.zeros(size, np.uint32)
        for b in batches:
            h = hashes(b)
            if len(h):
                np.add.at(total, (h & np.uint64(size - 1)).astype(np.int64), np.uint32(1))
        salt = TaskContext.get().partitionId() % 64
        used = [k for k in range(_SLICES) if total[k * part:(k + 1) * part].any()]
        yield pa.RecordBatch.from_pydict({
            "slice": pa.array(used, pa.int32()),
            "salt": pa.array([salt] * len(used), pa.int32()),
            "counts": pa.array([total[k * part:(k + 1) * part].tobytes() for k in used], pa.binary()),
        })

    def add(group: pa.Table) -> pa.Table:
        total = np.zeros(part, np.uint64)
        for c in group["counts"]:
            total += np.frombuffer(c.as_py(), np.uint32)
        return pa.table({
            "slice": group["slice"][:1], "salt": group["salt"][:1],
            "counts": pa.array([np.minimum(total, 2**32 - 1).astype(np.uint32).tobytes()], pa.binary()),
        })

    schema = "slice int, salt int, counts binary"
    sums = df.mapInArrow(count, schema).groupBy("slice", "salt").applyInArrow(add, schema)
    out = np.zeros(size, np.uint32)
    for r in sums.groupBy("slice").applyInArrow(add, schema).collect():
        out[r["slice"] * part:(r["slice"] + 1) * part] = np.frombuffer(r["counts"], np.uint32)
    return out


def bit_table(df: DataFrame, column: str, bits: int) -> np.ndarray:
    """A table of ``2**bits`` bits, one set for the low bits of each value of a
    long column. It is put together by Spark, and its size is fixed."""
    place = F.col(column).bitwiseAND((1 << bits) - 1)
    rows = df.select(F.shiftright(place, 6).alias("slot"), F.expr(f"shiftleft(1L, cast(`{column}` & 63 as int))").alias("bit"))
    found = rows.groupBy("slot").agg(F.bit_or("bit").alias("set")).toArrow()
    table = np.zeros(1 << bits - 6, np.int64)
    table[found["slot"].to_numpy()] = found["set"].to_numpy()
    return table.view(np.uint64)


def in_table(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether the bits of unsigned ``values`` are set. Values that share their low bits can't be told apart."""
    at = values & np.uint64(64 * len(table) - 1)
    return (table[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def text_columns(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text) of ``docs``; a null text reads as empty."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
