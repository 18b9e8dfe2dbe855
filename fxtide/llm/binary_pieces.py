"""Cut documents into pieces whose lengths are powers of two.

A document of n tokens gives one piece for each binary digit of n that is set,
and as many of the greatest length as fit in. Every piece is a training
sequence of its own: none holds parts of two documents and none needs padding.
Sequences of equal length share a bucket, from which batches are drawn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fxtide.llm.common import text_columns
from fxtide.llm.encoding import encoder

SEQUENCES = "doc_id long, start long, length long, doc_tokens long, bucket int, sequence_id long, ids binary"
#: Bytes of token ids that leave a task together, about.
BATCH_BYTES = 32 << 20


def binary_lengths(n: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, length) of the pieces of documents with ``n`` tokens each,
    in the order of the text: pieces of ``most`` tokens, then ever shorter ones."""
    digits = most.bit_length() - 1
    sizes = 1 << np.arange(digits, -1, -1)
    times = np.c_[n // most, (n % most)[:, None] >> np.arange(digits - 1, -1, -1) & 1]
    document = np.repeat(np.arange(len(n)), times.sum(1))
    return document, np.repeat(np.tile(sizes, len(n)), times.ravel())


def binary_sequences(docs: DataFrame, vocabulary: str, max_tokens: int = 2048, end_id: int = 1) -> DataFrame:
    """The token ids of ``docs``, each followed by ``end_id``, as sequences
    whose lengths are powers of two up to ``max_tokens``, itself one.

    ``ids`` holds little-endian unsigned 32-bit ids, ``start`` the document's
    ids before them, ``doc_tokens`` all of its ids. ``bucket`` is the binary
    logarithm of the length; the ids of a bucket's sequences lie in one range.
    A null or empty text is the one sequence ``[end_id]``. Repeated rows give
    sequences of their own, and other columns play no part.
    """
    if max_tokens < 1 or max_tokens & (max_tokens - 1):
        raise ValueError(f"not a power of two: {max_tokens}")
    end = np.array([end_id], "<u4").tobytes()

    def rows(doc_ids: list, texts: list[bytes], first: int) -> pa.RecordBatch:
        n = np.array([len(t) // 4 for t in texts], np.int64)
        document, length = binary_lengths(n, max_tokens)
        edges = np.r_[0, np.cumsum(length)]  # pieces follow each other as the texts do
        bucket = np.round(np.log2(length)).astype(np.int32)
        ids = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer((4 * edges).astype(np.int32)),
                                                              pa.py_buffer(b"".join(texts))])
        columns = [pa.array(doc_ids, pa.int64()).take(pa.array(document)),
                   pa.array(edges[:-1] - (np.cumsum(n) - n)[document]), pa.array(length), pa.array(n[document]),
                   pa.array(bucket), pa.array((bucket.astype(np.int64) << 58) + first + np.arange(len(length))), ids]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "doc_tokens", "bucket", "sequence_id", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, first = encoder(vocabulary).ids, TaskContext.get().partitionId() << 34
        for b in batches:
            doc_ids, texts, size = [], [], 0
            for doc_id, text in zip(b["doc_id"].to_pylist(), b["text"]):
                doc_ids.append(doc_id)
                texts.append(encode(text.as_py()) + end)
                size += len(texts[-1])
                if size >= BATCH_BYTES:
                    yield (out := rows(doc_ids, texts, first))
                    first, doc_ids, texts, size = first + len(out), [], [], 0
            if doc_ids:
                yield (out := rows(doc_ids, texts, first))
                first += len(out)

    return text_columns(docs).mapInArrow(cut, SEQUENCES)


def write_buckets(sequences: DataFrame, folder: str) -> None:
    """Write sequences to a new Parquet dataset with one folder for each
    bucket, so that a batch reads sequences of equal length only."""
    sequences.write.partitionBy("bucket").parquet(folder)
