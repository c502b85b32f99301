"""How much of a waiting inbox one micro-batch takes."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamReader

# Every micro-batch has a fixed cost, so a backlog of many small files is taken by size.
BATCH_BYTES = 1 << 30


def limited(reader: DataStreamReader, max_files: int | None = None) -> DataStreamReader:
    """Let a micro-batch take at most ``max_files`` files or, without that, ``BATCH_BYTES`` of them."""
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader.option("maxBytesPerTrigger", BATCH_BYTES)
