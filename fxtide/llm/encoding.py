"""Token ids of whole texts with a lower-casing word-level BPE vocabulary.

The vocabulary never merges across white space, so the ids of a text are the
ids of its white-space separated words one after the other. Nor does it merge
letters with the punctuation after them, or tell upper case from lower. Each
Python worker keeps the ids of words that it has seen and runs BPE only on new
ones, without their case and last punctuation.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np

#: Words whose ids a worker keeps (about 200 bytes each); later new words are encoded each time.
KEPT_WORDS = 500_000
#: ``str.split`` also splits at these; the vocabulary's own rule does not.
_NOT_SPACE = ("\x1c", "\x1d", "\x1e", "\x1f")
#: Letters, and punctuation after them. An apostrophe can belong to letters that follow.
_LETTERS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def vocabulary_path(folder: str | None = None) -> str:
    """The word-level BPE file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """``ids(text)``: the text's token ids as bytes, little-endian unsigned
    32-bit. Without special tokens added, truncation or padding."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {"": b""}
        # The vocabulary spells each byte of a letter as a character of its own.
        self.spelled = {c: self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100) if chr(c).isalpha()}
        self.separator = self._plain("\x00")
        assert len(self.separator) == 4

    def _plain(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_new(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each word, from one call with a separator between words."""
        plain = [w for w in words if "\x00" not in w]
        found = {w: self._plain(w) for w in words if "\x00" in w}
        if plain:
            encoded = self.tokenizer.encode_batch_fast([" \x00 ".join(plain)], add_special_tokens=False)[0]
            ids = np.array(encoded.ids, "<u4")
            cuts = np.flatnonzero(ids == np.frombuffer(self.separator, "<u4")[0]).tolist()
            data = ids.tobytes()
            for w, a, b in zip(plain, [0, *(c + 1 for c in cuts)], [*cuts, len(ids)], strict=True):
                found[w] = data[4 * a:4 * b]
        return found

    def _unseen(self, words: set[str]) -> dict[str, bytes]:
        found, others, room = {}, [], len(self.known) < KEPT_WORDS
        for word in words:
            parts = _LETTERS.fullmatch(word)
            if not parts:
                others.append(word)
                continue
            letters, stops = parts[1].lower(), parts[2]
            ids = self.known.get(letters)
            if ids is None:
                ids = array("I", [t.id for t in self.tokenizer.model.tokenize(letters.translate(self.spelled))]).tobytes()
                if room:
                    self.known[letters] = ids
            if stops not in self.known:
                self.known[stops] = self._plain(stops)
            found[word] = ids + self.known[stops]
        found |= self._encode_new(others)
        if room:
            self.known |= found
        return found

    def ids(self, text: str) -> bytes:
        if any(c in text for c in _NOT_SPACE):
            return self._plain(text)
        words = text.split()
        parts = list(map(self.known.get, words))
        if None in parts:
            new = self._unseen({w for w, p in zip(words, parts) if p is None})
            parts = [new[w] if p is None else p for w, p in zip(words, parts)]
        return b"".join(parts)


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file, loaded once per worker."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
