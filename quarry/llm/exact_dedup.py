"""Exact deduplication against a persistent index of text digests.

Two texts are equal when nothing but white space tells them apart. The index is a table with
one row for each text seen so far: the SHA-256 digest of the text without white space and the
id of the document that stays. It is bucketed and sorted by digest, so a delivery is compared
with it by a sort-merge anti-join that does not shuffle the index, and new texts are appended.

A text that is known keeps the document that brought it. Of equal new texts the longest
original stays, white space included, then the one with the smallest id. Running a delivery
again therefore gives the same answer and appends nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import partitions
from quarry.session import scratch_path

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text):
    """SHA-256 of a text without its white space, as bytes; a null text counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "").cast("binary"), 256))


class DigestIndex:
    """The texts seen so far, kept in ``folder``; one writer at a time.

    A new index gets ``buckets`` buckets, by default the session's number of shuffle
    partitions. An existing one keeps its own number.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self.spark = spark
        self.buckets = self._known_buckets(folder) or buckets or partitions(spark)
        path = f"{folder.rstrip('/')}/buckets-{self.buckets}"
        self.table = f"quarry_digests_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        # The catalog may have forgotten the table since the last session; the files have not.
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{path}'"
        )
        spark.catalog.refreshTable(self.table)

    def _known_buckets(self, folder: str) -> int | None:
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/buckets-*")
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        return int(found[0].getPath().getName().split("-")[1]) if found else None

    def rows(self) -> DataFrame:
        """The index itself: ``digest, keep_id``."""
        return self.spark.table(self.table)

    def add(self, documents: DataFrame) -> DataFrame:
        """Add a delivery ``(doc_id, text)`` and say for each of its rows which document stays.

        Returns ``doc_id, keep_id, group_size, kept, digest``: ``group_size`` counts the rows
        of the delivery with this text, and ``kept`` is true for the document that stays. Null
        texts count as empty. Rows that share their id and their text are one document, so
        they stay or go together; a null id comes after all others. Other columns are ignored.

        Only digests and ids are shuffled. Copies of one text are first counted in as many
        parts as there are partitions and meet their answer there, so that a text which a
        third of all documents share does not end up in one task.
        """
        part = F.pmod(F.xxhash64("doc_id"), F.lit(partitions(self.spark))).cast("int")
        path = scratch_path(self.spark, "digests")
        digested = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"), text_digest(F.col("text")).alias("digest"), part.alias("part"))
        digested.write.parquet(path)
        rows = self.spark.read.parquet(path)

        order = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id"))
        parts = rows.groupBy("digest", "part").agg(F.min(order).alias("best"), F.count("*").alias("copies"))
        texts = parts.groupBy("digest").agg(F.min("best").alias("best"), F.sum("copies").alias("group_size"))

        new = texts.join(self.rows().hint("merge"), "digest", "left_anti").select("digest", F.col("best.doc_id").alias("keep_id"))
        bucketed = new.repartition(self.buckets, "digest").write.mode("append").format("parquet")
        bucketed.bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table)

        answers = texts.select("digest", "group_size").join(self.rows().hint("merge"), "digest")
        answers = parts.select("digest", "part").join(answers, "digest")
        kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
        return rows.join(answers, ["digest", "part"]).select("doc_id", "keep_id", "group_size", kept, "digest")
