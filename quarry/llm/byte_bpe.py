"""Byte-level BPE encoding by prefix dynamic programming, and decoding.

For every prefix of a byte string exactly one token can come last in its encoding. The
encoder stores that token for each prefix, from left to right: of the tokens that end
the prefix, it is the one that may follow the last token of what stands before it. Two
tokens may stand side by side when merging would not have crossed the border between
them. Following the stored tokens from the end gives the encoding, appending bytes only
adds entries, and after an edit only the entries from the edit onwards change.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import batches as arrow
from quarry.session import ship_package

# How a text is split before merging: contractions, words, numbers, marks, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# New chunks after which a Python worker forgets those that it has not met since the last time.
REMEMBERED = 400_000
# Bytes by which the longest token with a given ending is looked up.
TAIL = 4


class PrefixEncoder:
    """Encoding state of one growing byte string: the last token of each prefix."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[int] = [-1]

    def append(self, more: bytes) -> PrefixEncoder:
        """Add bytes at the end; earlier entries stay as they are."""
        vocabulary, last = self.vocabulary, self.last
        self.data = data = self.data + more
        rank_of, reach_of, known = vocabulary.ranks.get, vocabulary.reach.get, vocabulary.joined.get
        for end in range(len(last), len(data) + 1):
            reach = reach_of(data[end - TAIL : end], TAIL - 1) if end >= TAIL else end
            for start in range(end - reach if end > reach else 0, end):
                token = rank_of(data[start:end])
                if token is None:
                    continue
                if start:
                    holds = known(last[start] << 32 | token)
                    if holds is None:
                        holds = vocabulary.joinable(last[start], token)
                    if not holds:
                        continue
                last.append(token)
                break
            else:
                raise ValueError("the vocabulary lacks a single byte")
        return self

    def edit(self, start: int, end: int, new: bytes) -> PrefixEncoder:
        """Replace ``data[start:end]``; only the prefixes that reach the edit are encoded again."""
        tail = new + self.data[end:]
        self.data = self.data[:start]
        del self.last[start + 1 :]
        return self.append(tail)

    def ids(self) -> list[int]:
        """The token ids of the whole string."""
        out, end, sizes = [], len(self.data), self.vocabulary.sizes
        while end:
            out.append(self.last[end])
            end -= sizes[self.last[end]]
        return out[::-1]


class Vocabulary:
    """Byte sequences by rank, and which tokens may stand side by side."""

    def __init__(self, path: str):
        import regex

        with open(path, "rb") as file:
            pairs = [line.split() for line in file if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.sizes = [len(token) for token in self.tokens]
        self.reach: dict[bytes, int] = {}
        for token in self.ranks:
            if len(token) >= TAIL:
                self.reach[token[-TAIL:]] = max(len(token), self.reach.get(token[-TAIL:], 0))
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.joined: dict[int, bool] = {}  # by both ranks in one number
        self.halves: list[tuple[int, int] | None] = [None] * len(self.tokens)
        for token, rank in sorted(self.ranks.items(), key=lambda item: item[1]):
            if len(token) > 1:
                self.halves[rank] = self._last_merge(token, rank)
        self.joined.clear()
        self.chunks: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _last_merge(self, token: bytes, rank: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None if merging never makes it."""
        for cut in range(1, len(token)):
            left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
            if left is not None and right is not None and left < rank and right < rank and self._border_holds(left, right, rank):
                return left, right
        return None

    def joinable(self, left: int, right: int) -> bool:
        """Whether the encoding of both tokens' bytes is just these two tokens."""
        if len(self.joined) > 2 * REMEMBERED:
            self.joined.clear()
        holds = self.joined[left << 32 | right] = self._border_holds(left, right, len(self.tokens))
        return holds

    def _border_holds(self, left: int, right: int, limit: int) -> bool:
        """Undo the merges beside the border, latest first, and look for an earlier merge across it.

        ``limit`` is the rank before which a merge across the border would have happened.
        Equal ranks merge from left to right, so a border merge also precedes an equal one
        on its right.
        """
        tokens, halves, ranks = self.tokens, self.halves, self.ranks
        while True:
            across = ranks.get(tokens[left] + tokens[right])
            if across is not None and across < limit:
                return False
            a, b = halves[left], halves[right]
            if a is None and b is None:
                return True
            if b is None or (a is not None and left > right):
                limit, left = left, a[1]
            elif a is None or right > left:
                limit, right = right + 1, b[0]
            else:  # the same token on both sides: the left one was merged first
                limit, right = right + 1, b[0]

    def encode_piece(self, piece: str) -> bytes:
        """Packed ids of one match of the split pattern."""
        data = piece.encode()
        whole = self.ranks.get(data)
        if whole is not None and self.halves[whole] is not None:
            return np.uint32(whole).tobytes()
        return np.array(PrefixEncoder(self).append(data).ids(), "<u4").tobytes()

    def _encode_chunk(self, chunk: str) -> bytes:
        out, pieces = [], self.pattern.findall(chunk)
        if len(pieces) == 1:  # remembered as a chunk, so not as a piece too
            return self.pieces.get(chunk) or self.encode_piece(chunk)
        for piece in pieces:
            known = self.chunks.get(piece) or self.pieces.get(piece)
            if known is None:
                known = self.pieces[piece] = self.encode_piece(piece)
            out.append(known)
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids of a text, without special tokens.

        A single space between two other characters always starts a new match of the
        split pattern, so texts are cut there and each distinct chunk is encoded once.
        """
        first, *rest = text.split(" ")
        chunks = [first, *[" " + chunk for chunk in rest]]
        known = self.chunks
        if len(known) > REMEMBERED:
            self.older, self.chunks = known, {}
            known = self.chunks
            self.pieces.clear()
        try:
            return b"".join(map(known.__getitem__, chunks))
        except KeyError:
            pass
        missing = {chunk for chunk in chunks if chunk not in known}
        if any(not (bare := chunk.removeprefix(" ")) or bare[0].isspace() or bare[-1].isspace() for chunk in missing):
            return self._encode_chunk(text)
        for chunk in missing:
            known[chunk] = self.older.get(chunk) or self._encode_chunk(chunk)
        return b"".join(map(known.__getitem__, chunks))


@lru_cache(maxsize=1)
def vocabulary(path: str) -> Vocabulary:
    """One vocabulary for each Python worker."""
    return Vocabulary(path)


def encode(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Token ids of every text: ``doc_id, ids array<int>``.

    Takes ``doc_id`` and ``text``; other columns are ignored. A null or empty text has no
    ids. Rows stay separate even if they share an id or have none.
    """
    ship_package(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = vocabulary(ranks_path)
        for batch in batches:
            rows = [np.frombuffer(codec.encode(text.as_py() or ""), "<i4") for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], arrow.lists(rows, pa.int32())], names=["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The bytes behind each row's ``ids``, as binary column ``decoded`` beside both columns.

    Null ids give null bytes. The bytes of ids from ``encode`` are valid UTF-8.
    """
    ship_package(encoded.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = vocabulary(ranks_path).tokens
        for batch in batches:
            column = batch["ids"]
            decoded = [b"".join(map(tokens.__getitem__, row.values.to_pylist())) if row.is_valid else None for row in column]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], column, pa.array(decoded, pa.binary())], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")
