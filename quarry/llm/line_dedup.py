"""Removal of lines that repeat across documents.

Each line's key is hashed to 128 bits. The hash space is cut into equal ranges, one for
each shuffle partition, and each range is sorted by hash, document and position. Streaming
through a range shows the first document that holds a key; the key's lines elsewhere are
dropped. Only line numbers travel back, as one compressed keep bitmap for each document.

Before the exchange each batch of documents settles its own repeats: of the documents
that share a key there, only the smallest can keep it. A line that a third of all
documents hold so sends one row for each batch, not for each document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm import batches as arrow
from quarry.session import ship_package

WHITE_SPACE = " \t\n\x0b\x0c\r"
LINES = "slot int, hash binary, doc_id long, row long, line int, lines int"


def line_key(line: str) -> str:
    """The line without white space at its ends; A-Z are lower-cased afterwards, as bytes."""
    return line.strip(WHITE_SPACE)


def _hashed_lines(ranges: int, shortest: int):
    """Rows of the lines that may repeat; rows without a hash are already known to be dropped."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first: dict[bytes, int] = {}
            found = []
            for doc_id, row, text in zip(batch["doc_id"].to_pylist(), batch["row"].to_pylist(), batch["text"], strict=True):
                lines = (text.as_py() or "").split("\n")
                for number, line in enumerate(lines):
                    key = line_key(line)
                    if len(key) >= shortest:
                        digest = blake2b(key.encode().lower(), digest_size=16).digest()
                        found.append((digest, doc_id, row, number, len(lines)))
                        if first.setdefault(digest, doc_id) > doc_id:
                            first[digest] = doc_id
            rows = []
            for digest, doc_id, row, number, lines in found:
                if first[digest] == doc_id:
                    rows.append((int.from_bytes(digest[:4], "big") * ranges >> 32, digest, doc_id, row, number, lines))
                else:
                    rows.append((doc_id % ranges, None, doc_id, row, number, lines))
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            kinds = [pa.int32(), pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["slot", "hash", "doc_id", "row", "line", "lines"])

    return run


def _later_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by hash, document and line, those outside the first document of their hash."""
    hash_now, doc_now = None, None
    for batch in batches:
        keep = []
        for digest, doc_id in zip(batch["hash"].to_pylist(), batch["doc_id"].to_pylist(), strict=True):
            if digest is None:
                keep.append(True)
                continue
            if digest != hash_now:
                hash_now, doc_now = digest, doc_id
            keep.append(doc_id != doc_now)
        yield batch.select(["doc_id", "row", "line", "lines"]).filter(pa.array(keep, pa.bool_()))


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = []
        for dropped, lines in zip(batch["dropped"], batch["lines"].to_pylist(), strict=True):
            keep = np.ones(lines, bool)
            keep[dropped.values.to_numpy()] = False
            packed.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row"], pa.array(packed, pa.binary())], names=["doc_id", "row", "keep"])


def text_hash() -> Column:
    """A number that tells the texts of one document id apart."""
    return F.xxhash64(F.col("text").cast("string"))


def keep_bitmaps(documents: DataFrame, shortest: int = 10) -> DataFrame:
    """Which lines to keep, for each document that loses any: ``doc_id, row, keep``.

    ``keep`` is a zlib-compressed bitmap, one bit for each line, the first line in the
    highest bit. ``row`` is ``text_hash`` of the text, which tells rows apart that share an
    id. Such rows are one document: none loses lines to another. Lines end at ``\\n``. A key is the line without white space at its ends,
    with A-Z lower-cased; keys under ``shortest`` code points are left alone. A key held by
    several documents stays in the smallest ``doc_id`` only, with all its lines there.
    Documents without an id neither lose lines nor take part.
    """
    spark = documents.sparkSession
    ship_package(spark)
    ranges = arrow.partitions(spark)
    known = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), text_hash().alias("row"), F.col("text").cast("string"))
    hashed = known.mapInArrow(_hashed_lines(ranges, shortest), LINES)
    ordered = hashed.repartitionById(ranges, F.col("slot")).sortWithinPartitions("hash", "doc_id", "line")
    later = ordered.mapInArrow(_later_lines, "doc_id long, row long, line int, lines int")
    dropped = later.groupBy("doc_id", "row").agg(F.collect_set("line").alias("dropped"), F.max("lines").alias("lines"))
    return dropped.mapInArrow(_bitmaps, "doc_id long, row long, keep binary")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts, losses = [], [], []
        for text, keep in zip(batch["text"], batch["keep"].to_pylist(), strict=True):
            text = text.as_py() or ""
            if keep is None:
                counts.append(text.count("\n") + 1)
                losses.append(0)
            else:
                lines = text.split("\n")
                kept = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(lines))
                text = "\n".join([line for line, bit in zip(lines, kept.tolist(), strict=True) if bit])
                counts.append(len(lines))
                losses.append(len(lines) - int(kept.sum()))
            texts.append(text)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(losses, pa.int64())], names=["doc_id", "kept_text", "n_lines", "n_dropped"])


def drop_repeated_lines(documents: DataFrame, shortest: int = 10) -> DataFrame:
    """Every document without its repeated lines: ``doc_id, kept_text, n_lines, n_dropped``.

    The rule is that of ``keep_bitmaps``. A null or empty text is one empty line. Rows that
    share an id count as one document, each with its own lines. Other columns are ignored.
    """
    own = documents.select(F.col("doc_id").cast("long"), text_hash().alias("row"), F.col("text").cast("string"))
    return own.join(keep_bitmaps(documents, shortest), ["doc_id", "row"], "left").select("doc_id", "text", "keep").mapInArrow(_apply, "doc_id long, kept_text string, n_lines long, n_dropped long")
