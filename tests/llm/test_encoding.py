"""The word encoder against the library's own encoding of whole texts."""

import random

from fxtide.llm.encoding import WordEncoder, vocabulary_path


def test_words_have_the_ids_of_the_whole_text(monkeypatch):
    monkeypatch.setattr("fxtide.llm.encoding.KEPT_WORDS", 3000)
    parts = [*"abcXYZ019'’.,;!?-_*#<|>()\"éÉßÑñÿŸİıſKµªº×÷ çÇ中́  \t\n\x00\x1c\x85👍ǅŉ", "'s", "'LL", "<|endoftext|>",
             "<|ENDOFTEXT|>", "</w>", "it's", "Σας", "ΑΣ"]
    encoder, rng = WordEncoder(vocabulary_path()), random.Random(3)
    for _ in range(10_000):
        text = "".join(rng.choices(parts, k=rng.randrange(15)))
        assert encoder.ids(text) == encoder._plain(text), repr(text)
