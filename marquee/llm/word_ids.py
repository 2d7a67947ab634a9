"""Token ids of whole texts from a word-level BPE tokenizer file.

The tokenizer drops white space and never lets a token cross it, so a text's ids
are the ids of its white-space separated words, one after the other.  Each Python
worker therefore asks the tokenizers library once per distinct word and keeps the
ids as little-endian unsigned 32-bit bytes; a text costs one lookup per word.
"""

from __future__ import annotations

import os
import re
import struct
import unicodedata
from dataclasses import dataclass

#: Distinct pieces of words that a worker remembers (about 100 MB) before it starts afresh.
CACHE_PIECES = 600_000
#: The first words that it remembers whole.  Frequent words are among them; the others are put together from their pieces.
CACHE_WORDS = 100_000
ID_BYTES = 4

_loaded: dict[int, "WordIds"] = {}

#: The tokenizer's own word pieces, for lower-case ASCII: contractions, letters, single digits, the rest.
ASCII_PIECES = re.compile(rb"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
SENTENCE_MARKS = b".,;:!?"
#: Letters whose composed lower-case form no context changes.
LATIN_LETTERS = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class WordTokenizer:
    """A tokenizer definition (the JSON text), small enough to travel with each task."""

    definition: str
    end_id: int = 1

    @classmethod
    def from_file(cls, path: str, end_id: int = 1) -> "WordTokenizer":
        with open(path, encoding="utf-8") as file:
            return cls(file.read(), end_id)

    def load(self) -> "WordIds":
        """The tokenizer of this worker process, kept between tasks."""
        key = hash((self.definition, self.end_id))
        if key not in _loaded:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
            from tokenizers import Tokenizer

            _loaded.clear()
            _loaded[key] = WordIds(Tokenizer.from_str(self.definition), self.end_id.to_bytes(ID_BYTES, "little"))
        return _loaded[key]


def word_pieces(word: bytes) -> list[bytes]:
    """Cut a word where the tokenizer always cuts it, so that few distinct pieces remain.

    ASCII words are cut and lower-cased as the tokenizer does.  Other words only lose
    the sentence marks after their last letter, unless the tokenizer's normal form ends that letter
    with a combining mark.  Words that may hold a special token stay whole.
    """
    if b"<|" in word:
        return [word]
    if word.isascii():
        return ASCII_PIECES.findall(word.lower())
    stem = word.rstrip(SENTENCE_MARKS)
    if len(stem) < len(word) and unicodedata.normalize("NFC", stem.decode("utf-8")).lower()[-1:].isalpha():
        return [stem, word[len(stem) :]]
    return [word]


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for U+0100 onwards.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class PieceIds(dict):
    """Ids of pieces of words, asked from the library when first seen."""

    def __init__(self, tokenizer) -> None:
        super().__init__()
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.characters = byte_characters()

    def _ids(self, piece: bytes) -> list[int]:
        text = piece.decode("utf-8")
        if b"<|" in piece or not piece.isascii() and not LATIN_LETTERS.fullmatch(text):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        if not piece.isascii():
            text = unicodedata.normalize("NFC", text).lower().encode("utf-8").decode("latin-1")
        # One piece of the tokenizer's own, so its merges apply directly.
        return [token.id for token in self.model.tokenize(text.translate(self.characters))]

    def __missing__(self, piece: bytes) -> bytes:
        if len(self) >= CACHE_PIECES:
            self.clear()
        ids = self._ids(piece)
        self[piece] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found


class WordIds(dict):
    """Ids of white-space separated words, put together from those of their pieces."""

    def __init__(self, tokenizer, end: bytes) -> None:
        super().__init__()
        self.pieces = PieceIds(tokenizer)
        self.end = end

    def __missing__(self, word: bytes) -> bytes:
        before = len(self.pieces)
        found = b"".join(map(self.pieces.__getitem__, word_pieces(word)))
        if len(self.pieces) < before:  # they were started afresh, for texts that may have other frequent words
            self.clear()
        if len(self) < CACHE_WORDS:
            self[word] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text (null: none) and the end id, as little-endian unsigned 32-bit bytes."""
        # bytes.split() cuts at ASCII white space only, as the tokenizer's lookups need.
        return b"".join(map(self.__getitem__, (text or "").encode("utf-8").split())) + self.end
