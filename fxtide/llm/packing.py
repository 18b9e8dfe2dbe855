"""Pack token pieces of documents into training sequences of fixed size.

Pieces are dealt over shards by a hash. Each shard starts from best-fit
decreasing and then improves its underfull sequences by local search. What
lies in sequences that stay underfull is packed again over many shards at
once, so that shards cost next to no extra sequences.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtide.llm.common import durable, text_columns
from fxtide.llm.encoding import encoder

#: Pieces that one shard packs together, about.
SHARD_PIECES = 2000
#: Shards whose underfull sequences are packed again together.
REPACKED_SHARDS = 64

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, vocabulary: str, max_tokens: int = 4096, end_id: int = 1) -> DataFrame:
    """Each document's token ids plus ``end_id``, cut into pieces of
    ``max_tokens`` (only the last may be shorter).

    A null or empty text is the one piece ``[end_id]``. Repeated rows give
    repeated pieces; other columns of ``docs`` play no part.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).ids
        for b in batches:
            out: list[list] = [[], [], [], [], []]
            for doc_id, text in zip(b["doc_id"].to_pylist(), b["text"]):
                ids = encode(text.as_py()) + end
                for k, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                    part = ids[at:at + 4 * max_tokens]
                    for column, v in zip(out, (doc_id, k, at // 4, len(part) // 4, zlib.crc32(part))):
                        column.append(v)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(out, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return text_columns(docs).mapInArrow(cut, PIECES)


def best_fit(lengths: np.ndarray, size: int) -> np.ndarray:
    """The sequence of each piece: longest pieces first, each into the
    fullest sequence that has room for it."""
    place = np.zeros(len(lengths), np.int64)
    free: list[tuple[int, int]] = []
    opened = 0
    for k in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[k])
        at = bisect_left(free, (need, -1))
        if at < len(free):
            room, b = free.pop(at)
        else:
            room, b, opened = size, opened, opened + 1
        place[k] = b
        if room > need:
            insort(free, (room - need, b))
    return place


def improve(lengths: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
    """Local search between underfull sequences.

    The emptiest sequence gives its pieces away to fuller ones: a piece moves
    to where it fits, or changes places with one shorter piece, or with two
    (neighbours in length) that are shorter together. Every step raises the
    sum of squared fills, so the search ends; it stops when a whole pass
    empties no sequence.
    """
    place = place.copy()
    fill = np.bincount(place, lengths).astype(np.int64)
    emptied = True
    while emptied:
        emptied = False
        open_bins = np.flatnonzero((fill > 0) & (fill < size))
        for giver in open_bins[np.argsort(fill[open_bins], kind="stable")].tolist():
            stuck = False
            while fill[giver] and not stuck:
                stuck = True
                rows = np.flatnonzero((fill[place] < size) & (place != giver) & (fill[place] >= fill[giver]))
                bins = np.unique(place[rows])
                own = np.flatnonzero(place == giver)
                for a in own[np.argsort(-lengths[own], kind="stable")].tolist():
                    la = lengths[a]
                    room = size - fill[bins]
                    fits = np.flatnonzero(room >= la)
                    if len(fits):
                        to, back = bins[fits[np.argmin(room[fits])]], []
                    else:
                        gain = la - lengths[rows]
                        good = np.flatnonzero((gain > 0) & (gain <= size - fill[place[rows]]))
                        order = rows[np.lexsort((lengths[rows], place[rows]))]
                        both = lengths[order[:-1]] + lengths[order[1:]]
                        pair_gain = la - both
                        pairs = np.flatnonzero((place[order[:-1]] == place[order[1:]]) & (pair_gain > 0)
                                               & (pair_gain <= size - fill[place[order[:-1]]]))
                        one = gain[good].max() if len(good) else 0
                        two = pair_gain[pairs].max() if len(pairs) else 0
                        if not one and not two:
                            continue
                        if one >= two:
                            back = [rows[good[np.argmax(gain[good])]]]
                        else:
                            k = pairs[np.argmax(pair_gain[pairs])]
                            back = [order[k], order[k + 1]]
                        to = place[back[0]]
                    moved = la - lengths[back].sum() if back else la
                    place[a] = to
                    place[back] = giver
                    fill[to] += moved
                    fill[giver] -= moved
                    stuck = False
                    break
            emptied |= not fill[giver]
    return place


def _pack(group: pd.DataFrame, size: int) -> pd.DataFrame:
    """One shard: where each piece lies; ``full`` marks finished sequences."""
    group = group.sort_values(["doc_id", "piece", "length", "ids_crc32"], kind="stable")
    lengths = group["length"].to_numpy()
    place = improve(lengths, best_fit(lengths, size), size)
    order = np.argsort(place, kind="stable")
    before = np.cumsum(lengths[order]) - lengths[order]
    first = np.r_[True, place[order][1:] != place[order][:-1]]
    offset = np.empty(len(group), np.int64)
    offset[order] = before - np.maximum.accumulate(np.where(first, before, 0))
    shard = int(group["shard"].iloc[0])
    return group.assign(sequence_id=(shard << 32) + place, offset=offset,
                        full=np.bincount(place, lengths)[place] == size)


def pack_pieces(pieces: DataFrame, n_pieces: int, max_tokens: int = 4096) -> DataFrame:
    """Put every piece into a sequence of at most ``max_tokens`` tokens.

    ``pieces`` has the columns of :func:`token_pieces`; ``n_pieces`` is about
    their number and only sets the number of shards. Adds ``sequence_id`` and
    ``offset``; a sequence's pieces lie without gaps from offset 0. An empty
    table gives an empty one.
    """
    shards = max(1, -(-n_pieces // SHARD_PIECES))
    schema = PIECES + ", shard long, sequence_id long, offset long, full boolean"
    shard = F.pmod(F.xxhash64("doc_id", "piece", "length", "ids_crc32"), F.lit(shards))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        return _pack(group, max_tokens)

    first = durable(pieces.withColumn("shard", shard).groupBy("shard").applyInPandas(pack, schema))
    again = (first.where(~F.col("full")).drop("sequence_id", "offset", "full")
             .withColumn("shard", F.floor(F.col("shard") / REPACKED_SHARDS) + F.lit(1 << 30))
             .groupBy("shard").applyInPandas(pack, schema))
    return first.where("full").unionByName(again).drop("shard", "full")


def pack_documents(docs: DataFrame, vocabulary: str, max_tokens: int = 4096, end_id: int = 1) -> DataFrame:
    """Token pieces of ``docs`` with their places in packed sequences."""
    return pack_pieces(token_pieces(docs, vocabulary, max_tokens, end_id), docs.count(), max_tokens)
