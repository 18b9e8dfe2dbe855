"""Encode and decode texts, encoding passages that texts share only once.

A rolling hash cuts each text where its content says so, so equal passages
are cut alike wherever they stand. A chunk that several texts share is encoded
in one of them, its owner, and the others take over its ids; equal texts are
encoded as one. Texts that share nothing are encoded where they are read. Where chunks meet, the cut may lie inside a
word: there the text from the last white space before the cut to the first
one after it is encoded anew, and further if a side has no white space. The
vocabulary merges nothing across white space, so the joined ids agree
exactly with those of the whole text.
"""

from __future__ import annotations

import functools
import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtide.llm.common import bit_table, durable, in_table, splitmix, text_columns
from fxtide.llm.encoding import encoder

#: A cut follows about every 2**CUT_BITS-th byte.
CUT_BITS = 9
#: Size (a power of two) of the table that marks texts with shared chunks. Where it is full, more texts are shuffled than need be.
SHARING_BITS = 24
#: Results of texts without shared chunks that a task keeps at most, for copies that follow.
_KEPT_RESULTS = 50_000

_GEAR = splitmix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 13, 32]] = True


def chunk_spans(data: bytes) -> list[tuple[int, int]]:
    """Byte ranges of a text's reusable chunks, each from white space to
    white space, in order. The text between them belongs to no chunk."""
    if len(data) < 1 << CUT_BITS:
        return []
    b = np.frombuffer(data, np.uint8)
    h = _GEAR[b]
    for step in (1, 2, 4, 8):  # each h now covers twice as many bytes
        h[step:] += h[:-step] << np.uint32(step)
    cuts = np.flatnonzero(h >> np.uint32(32 - CUT_BITS) == 0) + 1
    spaces = np.flatnonzero(_SPACE[b])
    edges = np.unique(np.r_[0, cuts, len(b)])
    left = np.searchsorted(spaces, edges[:-1])
    right = np.searchsorted(spaces, edges[1:]) - 1
    good = left < right
    return list(zip(spaces[left[good]].tolist(), spaces[right[good]].tolist()))


_RESULT = "n_tokens long, ids_sha256 string, decoded_sha256 string"
#: What becomes of texts: finished ones with their result; ids lent to other texts (no text_key); and parts of
#: texts still open, each either ids or the chunk whose ids belong there.
_PARTS = {"text_key": pa.binary(), "part": pa.int32(), "chunk": pa.binary(), "ids": pa.binary(),
          "n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}


@functools.cache
def _digests(vocabulary: str):
    """A function from token ids to (count, digest of ids, digest of decoded
    text). The vocabulary has no decoder: decoding joins tokens by spaces."""
    tokenizer = encoder(vocabulary).tokenizer
    size = tokenizer.get_vocab_size(with_added_tokens=True)
    assert size <= 1 << 16 and tokenizer.decoder is None
    numbers = [str(k) for k in range(size)]
    tokens = [tokenizer.id_to_token(k) for k in range(size)]

    def digests(ids: np.ndarray) -> tuple[int, str, str]:
        at = ids.tolist()
        return (len(at), hashlib.sha256(" ".join(map(numbers.__getitem__, at)).encode()).hexdigest(),
                hashlib.sha256(" ".join(map(tokens.__getitem__, at)).encode()).hexdigest())

    return digests


def _key(piece: bytes) -> bytes:
    return hashlib.blake2b(piece, digest_size=16).digest()


def _short(ids: bytes) -> np.ndarray:
    """Token ids in two bytes each."""
    return np.frombuffer(ids, "<u4").astype("<u2")


def _table(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], names=list(types))


def _shared_chunks(docs: DataFrame) -> DataFrame:
    """Per text (``text_key``) its chunks that other texts have too, and
    whether it is the one that encodes them."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for t in batch["text"]:
                data = t.as_buffer().to_pybytes()
                key = _key(data)
                found.update((_key(data[a:b]), key) for a, b in chunk_spans(data))
            yield _table(list(found), {"chunk": pa.binary(), "text_key": pa.binary()})

    chunks = durable(docs.mapInArrow(cut, "chunk binary, text_key binary").distinct())
    owners = chunks.groupBy("chunk").agg(F.min("text_key").alias("owner"), F.count("*").alias("k")).where("k > 1")
    return (chunks.join(owners, "chunk").groupBy("text_key")
            .agg(F.collect_list(F.struct("chunk", (F.col("text_key") == F.col("owner")).alias("owned"))).alias("shared")))


def encode_round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document the number of its token ids, the SHA-256 of the ids in
    decimal joined by spaces, and that of the text decoded from them.

    A null text reads as empty: no ids, and the digests of an empty string.
    Repeated rows are kept.
    """
    docs = text_columns(docs)
    chunks = durable(_shared_chunks(docs))
    number = F.conv(F.hex(F.substring("text_key", 1, 7)), 16, 10).cast("long")
    marks = docs.sparkSession.sparkContext.broadcast(bit_table(chunks.select(number.alias("text")), "text", SHARING_BITS))

    def split(batch: pa.RecordBatch, sharing: bool) -> Iterator[tuple[int | None, bytes, bytes]]:
        """Id, key and bytes of the texts that may have shared chunks, or of the others."""
        texts = [t.as_buffer().to_pybytes() for t in batch["text"]]
        keys = [_key(t) for t in texts]
        marked = in_table(marks.value, np.array([int.from_bytes(k[:7], "big") for k in keys], np.uint64))
        return (row for row, m in zip(zip(batch["doc_id"].to_pylist(), keys, texts), marked) if m == sharing)

    def encode_alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, digests, known = encoder(vocabulary).ids, _digests(vocabulary), {}
        for batch in batches:
            rows = []
            for doc_id, key, data in split(batch, False):
                if key not in known:
                    if len(known) == _KEPT_RESULTS:
                        known.clear()
                    known[key] = digests(_short(ids(data.decode())))
                rows.append((doc_id, *known[key]))
            yield _table(rows, {"doc_id": pa.int64()} | {k: _PARTS[k] for k in ("n_tokens", "ids_sha256", "decoded_sha256")})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for _, key, data in split(batch, True):
                if key not in found:
                    found[key] = zlib.compress(data, 1)
            yield _table(list(found.items()), {"text_key": pa.binary(), "data": pa.binary()})

    texts = docs.mapInArrow(pack, "text_key binary, data binary").groupBy("text_key").agg(F.min("data").alias("data"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, digests = encoder(vocabulary).ids, _digests(vocabulary)
        for batch in batches:
            rows = []
            for key, packed, marks in zip(*(batch[c].to_pylist() for c in ("text_key", "data", "shared"))):
                data, at, own, parts = zlib.decompress(packed), 0, [], []
                shared = {m["chunk"]: m["owned"] for m in marks or []}
                for a, b in chunk_spans(data) if shared else []:
                    chunk = _key(data[a:b])
                    if chunk not in shared:
                        continue
                    own.append(ids(data[at:a].decode()))
                    at = b
                    if shared[chunk]:
                        own.append(ids(data[a:b].decode()))
                        rows.append((None, None, chunk, zlib.compress(_short(own[-1]).tobytes(), 1), None, None, None))
                    else:
                        parts += [(b"".join(own), None), (None, chunk)]
                        own = []
                own.append(ids(data[at:].decode()))
                rest = b"".join(own)
                if not parts:
                    rows.append((key, None, None, None, *digests(_short(rest))))
                    continue
                for n, (piece, chunk) in enumerate([*parts, (rest, None)]):
                    if piece != b"":
                        rows.append((key, n, chunk, None if piece is None else zlib.compress(_short(piece).tobytes(), 1),
                                     None, None, None))
            yield _table(rows, _PARTS)

    parts = durable(texts.join(chunks, "text_key", "left")
                    .mapInArrow(encode, "text_key binary, part int, chunk binary, ids binary, " + _RESULT))
    lent = parts.where(F.col("text_key").isNull()).select("chunk", "ids").dropDuplicates(["chunk"])
    still_open = parts.where(F.col("part").isNotNull())
    own = still_open.where(F.col("chunk").isNull()).select("text_key", "part", "ids")
    reused = still_open.where(F.col("chunk").isNotNull()).select("text_key", "part", "chunk").join(lent, "chunk")
    joined = (own.unionByName(reused.drop("chunk")).groupBy("text_key")
              .agg(F.sort_array(F.collect_list(F.struct("part", "ids"))).alias("parts"))
              .select("text_key", F.transform("parts", lambda p: p["ids"]).alias("parts")))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = _digests(vocabulary)
        for batch in batches:
            rows = [(key.as_py(), *digests(np.frombuffer(b"".join(map(zlib.decompress, ids.as_py())), "<u2")))
                    for key, ids in zip(batch["text_key"], batch["parts"])]
            yield _table(rows, {k: t for k, t in _PARTS.items() if k not in ("part", "chunk", "ids")})

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _table([row[:2] for row in split(batch, True)], {"doc_id": pa.int64(), "text_key": pa.binary()})

    result = ["text_key", "n_tokens", "ids_sha256", "decoded_sha256"]
    done = (parts.where(F.col("n_tokens").isNotNull()).select(result)
            .unionByName(joined.mapInArrow(finish, "text_key binary, " + _RESULT)))
    return (docs.mapInArrow(name, "doc_id long, text_key binary").join(done, "text_key").drop("text_key")
            .unionByName(docs.mapInArrow(encode_alone, "doc_id long, " + _RESULT)))
