"""Byte-level BPE encoding and decoding by replaying the merges over many texts at once.

A text is cut into pieces by the vocabulary's split pattern.  The distinct new
pieces of a block of texts are laid end to end as one sequence of tokens, with an
index from each pair of neighbouring tokens to the positions where it stands.  The
merges then run over the whole sequence in rank order.  A merge visits just the
positions of its pair and updates the index for the two neighbours it touches.
Frequent pieces are merged once per worker and looked up afterwards.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import read_table

#: How texts are cut before any merge; no token crosses these borders.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space that no visible character follows.
LOOSE_SPACE = re.compile(r" (?:\s|\Z)").search
#: Distinct pieces, and parts between spaces, that a worker remembers (about 100 MB each) before it starts afresh.
CACHE_PIECES, CACHE_PARTS = 600_000, 500_000
#: Characters of text whose new pieces are merged together.
BLOCK_CHARS = 2_000_000

_loaded: dict[str, "ByteBpe"] = {}


@dataclass(frozen=True)
class BpeVocabulary:
    """A rank file's content: one base64 token and its rank per line."""

    ranks: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_file(cls, path: str) -> "BpeVocabulary":
        with open(path, "rb") as file:
            return cls(file.read())

    def load(self) -> "ByteBpe":
        """The codec of this worker process, kept between tasks."""
        key = hashlib.md5(self.ranks + self.pattern.encode()).hexdigest()
        if key not in _loaded:
            _loaded.clear()
            _loaded[key] = ByteBpe(self)
        return _loaded[key]


class ByteBpe:
    def __init__(self, vocabulary: BpeVocabulary) -> None:
        import regex

        lines = (line.split() for line in vocabulary.ranks.splitlines() if line)
        self.rank_of = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.token_of = {rank: token for token, rank in self.rank_of.items()}
        self.decimal_tokens = {b"%d" % rank: token for rank, token in self.token_of.items()}
        self.byte_ids = [self.rank_of[bytes([b])] for b in range(256)]
        #: Merged token of each pair, by both ids in one number (ids stay below 2**20).
        self.merges = {
            self.rank_of[token[:i]] << 20 | self.rank_of[token[i:]]: rank
            for token, rank in self.rank_of.items()
            for i in range(1, len(token))
            if token[:i] in self.rank_of and token[i:] in self.rank_of
        }
        self.cut = regex.compile(vocabulary.pattern).findall
        self.known: dict[str, bytes] = {}
        self.known_parts: dict[str, bytes] = {}

    def merge_all(self, pieces: list[bytes]) -> list[list[int]]:
        """Token ids of each piece after replaying all merges over all pieces together."""
        merge = self.merges.get
        tokens: list[int] = []  # ids; -1 between pieces, -2 where a merge has swallowed a token
        for piece in pieces:
            tokens.append(-1)
            tokens += map(self.byte_ids.__getitem__, piece)
        tokens.append(-1)
        after = list(range(1, len(tokens) + 1))
        before = list(range(-1, len(tokens) - 1))
        positions: dict[int, list[int]] = defaultdict(list)  # merged token -> left positions of its pairs
        for at, (left, right) in enumerate(zip(tokens, tokens[1:])):
            rank = merge(left << 20 | right)  # negative, so never found, at the ends of a piece
            if rank is not None:
                positions[rank].append(at)
        queue = list(positions)
        heapify(queue)
        while queue:
            rank = heappop(queue)
            found = positions.pop(rank)
            found.sort()  # leftmost first, as overlapping pairs need
            for at in found:
                left, right_at = tokens[at], after[at]
                if left < 0 or merge(left << 20 | tokens[right_at]) != rank:
                    continue
                tokens[at], tokens[right_at] = rank, -2
                after[at] = next_at = after[right_at]
                before[next_at] = at
                previous_at = before[at]
                new = merge(tokens[previous_at] << 20 | rank)
                if new is not None:
                    if new not in positions:
                        heappush(queue, new)
                    positions[new].append(previous_at)
                new = merge(rank << 20 | tokens[next_at])
                if new is not None:
                    if new not in positions:
                        heappush(queue, new)
                    positions[new].append(at)
        out: list[list[int]] = []
        for token in tokens[:-1]:
            if token == -1:
                out.append([])
            elif token >= 0:
                out[-1].append(token)
        return out

    def _learn_pieces(self, pieces: set[str]) -> None:
        if len(self.known) > CACHE_PIECES:
            self.known.clear()
        new = [piece for piece in pieces if piece not in self.known]
        for piece, ids in zip(new, self.merge_all([piece.encode("utf-8") for piece in new])):
            self.known[piece] = " ".join(map(str, ids)).encode()

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Token ids of each whole text (null: none), as decimal numbers joined by one space."""
        block: list[str] = []
        size = 0
        for text in texts:
            block.append(text or "")
            size += len(block[-1])
            if size >= BLOCK_CHARS:
                yield from self._encode_block(block)
                block, size = [], 0
        yield from self._encode_block(block)

    def _encode_block(self, block: list[str]) -> Iterator[bytes]:
        """The split pattern always cuts before a space that a visible character follows.

        A text whose spaces all are such is cut there first, and the ids of the parts
        between are looked up; other texts go through the pattern as a whole.
        """
        parts = [None if LOOSE_SPACE(text) else text.split(" ") for text in block]
        if len(self.known_parts) > CACHE_PARTS:
            self.known_parts.clear()
        new = {part for words in parts if words for part in words[1:] if part not in self.known_parts}
        cut_new = {part: self.cut(" " + part) for part in new}
        cut_texts = [self.cut(words[0] if words else text) for words, text in zip(parts, block)]
        self._learn_pieces({piece for pieces in (*cut_new.values(), *cut_texts) for piece in pieces})
        find = self.known.__getitem__
        self.known_parts.update((part, b" ".join(map(find, pieces))) for part, pieces in cut_new.items())
        find_part = self.known_parts.__getitem__
        for words, pieces in zip(parts, cut_texts):
            yield b" ".join((*map(find, pieces), *map(find_part, words[1:] if words else ())))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that decimal, space-separated token ids stand for."""
        return b"".join(map(self.decimal_tokens.__getitem__, ids.split()))


def encode_texts(docs: DataFrame, vocabulary: BpeVocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids array<int>)`` for every row; null and empty texts give an empty array."""

    def encode(batches: Iterator) -> Iterator:
        import pandas as pd

        codec = vocabulary.load()
        for batch in batches:
            ids = [[int(i) for i in line.split()] for line in codec.encode(batch["_text"])]
            yield pd.DataFrame({"doc_id": batch["_id"].astype("Int64"), "ids": pd.Series(ids, dtype=object)})

    return _keyed(docs, id_col, text_col).mapInPandas(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """``(doc_id, content binary)``: the bytes behind each row's ``ids``; null ids give no bytes."""

    def decode(batches: Iterator) -> Iterator:
        import pandas as pd

        token_of = vocabulary.load().token_of
        for batch in batches:
            content = [b"".join(token_of[int(i)] for i in ids) if ids is not None else b"" for ids in batch["ids"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "content": content})

    return encoded.select("doc_id", "ids").mapInPandas(decode, "doc_id long, content binary")


def round_trip_digests(docs: DataFrame, vocabulary: BpeVocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text and return digests of both, so that the ids need not leave the task."""

    def digests(batches: Iterator) -> Iterator:
        import pandas as pd

        codec = vocabulary.load()
        for batch in batches:
            rows = [
                (ids.count(b" ") + bool(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest())
                for ids in codec.encode(batch["_text"])
            ]
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", batch["_id"].astype("Int64"))
            yield out

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return _keyed(docs, id_col, text_col).mapInPandas(digests, schema)


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))


def byte_bpe_digests(spark, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Token ids of every text of ``documents`` and the text decoded from them, as SHA-256 digests."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return round_trip_digests(read_table(spark, folder, "documents"), BpeVocabulary.from_file(path))
