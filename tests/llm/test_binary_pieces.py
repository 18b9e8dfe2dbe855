"""Pieces with power-of-two lengths against the ids of whole documents."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fxtide.llm import binary_pieces
from fxtide.llm.encoding import vocabulary_path


def test_lengths_are_the_binary_digits():
    document, length = binary_pieces.binary_lengths(np.array([1, 21, 8, 0]), 8)
    assert list(zip(document.tolist(), length.tolist())) == [(0, 1), (1, 8), (1, 8), (1, 4), (1, 1), (2, 8)]


def test_sequences_hold_each_document_once(spark, docs, monkeypatch):
    monkeypatch.setattr(binary_pieces, "BATCH_BYTES", 4000)
    doubled = docs.union(docs.where("doc_id in (1, 6)")).coalesce(2)
    plain = Tokenizer.from_file(vocabulary_path(os.environ["TOKENIZER_DIR"]))
    want = {r.doc_id: [*plain.encode(r.text or "", add_special_tokens=False).ids, 1] for r in docs.collect()}
    rows = binary_pieces.binary_sequences(doubled, vocabulary_path(), 64).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    got = defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length == 1 << r.bucket <= 64 and r.doc_tokens == len(want[r.doc_id])
        assert ids == want[r.doc_id][r.start:r.start + r.length]
        got[r.doc_id].append((r.start, r.length))
    for k, ids in want.items():
        copies = 2 if k in (1, 6) else 1
        assert sum(n for _, n in got[k]) == copies * len(ids)
        assert len(set(got[k])) * copies == len(got[k])


def test_buckets_hold_equal_lengths(spark, docs, scratch):
    binary_pieces.write_buckets(binary_pieces.binary_sequences(docs, vocabulary_path(), 64), f"{scratch}/buckets")
    found = spark.read.parquet(f"{scratch}/buckets").select("bucket", "length").distinct().collect()
    assert len(found) > 3 and all(r.length == 1 << r.bucket for r in found)


def test_no_documents_and_wrong_lengths(docs):
    assert binary_pieces.binary_sequences(docs.limit(0), vocabulary_path()).count() == 0
    with pytest.raises(ValueError):
        binary_pieces.binary_sequences(docs, vocabulary_path(), 1000)
