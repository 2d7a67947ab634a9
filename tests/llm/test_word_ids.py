"""Word-level token ids against the tokenizers library; all texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from marquee.llm import word_ids
from marquee.llm.word_ids import WordTokenizer, tokenizer_file


@pytest.fixture(scope="module")
def pair():
    from tokenizers import Tokenizer

    ours = WordTokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    return ours.load(), Tokenizer.from_str(ours.definition)


def ids(found: bytes) -> list[int]:
    return np.frombuffer(found, "<u4").tolist()[:-1]


def test_marks_after_letters_that_end_in_a_combining_mark(pair):
    ours, library = pair
    for letter in "\u09df\u095c\u0130":  # the normal forms of the first two, and the third in lower case, end in such a mark
        for mark in (",", ".", "?!", ""):
            text = f"B{letter}LG{letter}{mark} next"
            assert ids(ours.encode(text)) == library.encode(text, add_special_tokens=False).ids, text


def test_random_unicode_texts(pair):
    ours, library = pair
    draw = random.Random(8)
    blocks = [(0x21, 0x7E), (0xC0, 0x17F), (0x370, 0x3FF), (0x900, 0x9FF), (0x300, 0x36F), (0x4E00, 0x4E80), (0x1F600, 0x1F640)]
    letter = lambda: chr(draw.randint(*draw.choice(blocks)))
    for _ in range(3000):
        text = " ".join("".join(letter() for _ in range(draw.randint(1, 6))) + draw.choice(["", ",", ".", "!?"]) for _ in range(5))
        assert ids(ours.encode(text)) == library.encode(text, add_special_tokens=False).ids, text


def test_few_words_are_remembered_whole(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(word_ids, "CACHE_WORDS", 20)
    monkeypatch.setattr(word_ids, "CACHE_PIECES", 100)
    definition = WordTokenizer.from_file(tokenizer_file("word_bpe_49k.json")).definition
    library = Tokenizer.from_str(definition)
    ours = word_ids.WordIds(library, (1).to_bytes(4, "little"))
    first = "the first words stay"
    ours.encode(first)
    for at in range(0, 40, 10):
        text = " ".join(f"Word{chr(97 + i)}{chr(97 + at % 26)}, the" for i in range(10))
        assert ids(ours.encode(text)) == library.encode(text, add_special_tokens=False).ids
        assert len(ours) <= 20 and set(first.encode().split()) <= set(ours)
    for at in range(26 * 26):  # enough new pieces to start afresh several times
        text = f"{chr(97 + at // 26)}x{chr(97 + at % 26)}q the"
        assert ids(ours.encode(text)) == library.encode(text, add_special_tokens=False).ids
    assert len(ours) <= 20 and len(ours.pieces) <= 100 and b"first" not in ours
