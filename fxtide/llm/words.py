"""Numbers for the words of many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are numbered together, about; one text is never divided.
BLOCK_BYTES = 8 << 20


def blocks(rows: Iterable[tuple], size: int = BLOCK_BYTES) -> Iterator[list[tuple]]:
    """``rows`` in lists whose last columns (bytes) come to about ``size``."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += len(row[-1])
        if total >= size:
            yield held
            held, total = [], 0
    if held:
        yield held


def numbered_words(texts: list[bytes], between: bytes) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """All words of ``texts``, split at the bytes ``between``.

    Gives for each word its number (equal words have equal numbers), the number
    of its text and where it starts; the distinct words by number; and the
    bytes of all texts, one byte of ``between`` after each.
    """
    data = np.frombuffer(between[:1].join([*texts, b""]), np.uint8)
    gap = np.zeros(256, bool)
    gap[list(between)] = True
    inside = ~gap[data]
    edge = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    start, length = edge[::2], edge[1::2] - edge[::2]
    offsets = np.r_[0, np.cumsum(length)].astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    known = words.dictionary_encode()
    ends = np.cumsum([len(t) + 1 for t in texts])
    return known.indices.to_numpy(), np.searchsorted(ends, start, "right"), known.dictionary, start, data
