"""Packing of token sequences by power-of-two decomposition.

A document of n tokens is cut into pieces whose lengths are powers of two: as many of
the full sequence length as fit, then one for each set bit of the rest, the longest
first. Each piece is a sequence of its own. No sequence crosses a document, none needs
padding, and sequences of one length form a bucket from which training batches are
drawn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"
# New words after which a Python worker forgets those that it has not met since the last time.
REMEMBERED_WORDS = 400_000
# Control characters that Python splits at but the tokenizer keeps.
SEPARATORS = re.compile("[\x1c-\x1f]")
# How the tokenizer splits a word before merging: contractions, letters, single digits, marks.
WORD_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
# Characters whose normal form and lower case are plain; İ has a lower case of two characters.
LATIN = re.compile("[\x00-\u012f\u0131-\u024f]+")


class WordTokenizer:
    """Token ids of texts by a tokenizer that drops white space and never joins across it.

    Words recur, so each distinct word is encoded once and remembered as packed ids. New words
    are lower-cased and split into letters, digits and marks here, as the tokenizer would do,
    and only parts not met before go to its merges, many at once.
    """

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        # Each part ends with the one token that closes a word.
        self.closing = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(self.tokenizer.get_vocab_size())])
        self.split = regex.compile(WORD_PARTS).findall
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids of the text."""
        if SEPARATORS.search(text):
            return self._encode_whole(text)
        words = text.split()
        known = self.words
        missing = {word for word in words if word not in known}
        if missing:
            if len(known) > REMEMBERED_WORDS:
                self.older, self.words, self.parts = known, {}, {}
                known, missing = self.words, set(words)
            self._learn(missing)
        return b"".join(map(known.__getitem__, words))

    def _encode_whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        """Encode new words from their parts; words with letters beyond the Latin ones go through the whole tokenizer."""
        split = {}
        for word in words:
            if word in self.older:
                self.words[word] = self.older[word]
            elif word.isascii() or LATIN.fullmatch(word):
                split[word] = self.split(word.lower())
            else:
                self.words[word] = self._encode_whole(word)
        new = list({part for parts in split.values() for part in parts if part not in self.parts})
        ids = np.array(self.merges.encode(" ".join(new), add_special_tokens=False).ids, "<u4")
        ends = (4 * (np.flatnonzero(self.closing[ids]) + 1)).tolist() if new else []
        packed = ids.tobytes()
        self.parts.update(zip(new, (packed[start:end] for start, end in zip([0, *ends], ends, strict=False)), strict=True))
        for word, parts in split.items():
            self.words[word] = b"".join(map(self.parts.__getitem__, parts))


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker."""
    return WordTokenizer(path)


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Power-of-two lengths, descending, that add up to ``tokens``; ``longest`` is one too."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in range(longest.bit_length() - 2, -1, -1) if rest >> b & 1]


def pack(documents: DataFrame, tokenizer_path: str, longest: int = 4096, end_id: int | None = 2) -> DataFrame:
    """Cut each document's token ids into power-of-two pieces, one sequence for each piece.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id, start,
    length, doc_tokens, ids, sequence_id, offset``, where ``ids`` holds little-endian
    unsigned 32-bit ids and ``offset`` is 0. A null or empty text has only the end id;
    without an end id it has no piece. Rows that share an id are packed separately, and a
    null id stays null.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    ship_package(documents.sparkSession)
    end = b"" if end_id is None else np.uint32(end_id).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())])
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = tokenizer.encode(text.as_py() or "") + end
                start, total = 0, len(ids) // 4
                for length in piece_lengths(total, longest):
                    rows.append((doc_id, start, length, total, ids[4 * start : 4 * (start + length)]))
                    start += length
                size += len(ids)
                if size > 16_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    pieces = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write packed sequences as Parquet with one folder for each length, ready for batching."""
    pieces.write.partitionBy("length").parquet(path)
