"""The corpus operators applied to the tables of a data folder.

Every function takes the session and the folder and reads whole tables. Tokenizer files
come from the folder named by the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import byte_bpe, exact_dedup, jaccard_join, line_dedup, neighbours, packing, suffix_dedup, toxicity
from quarry.session import scratch_path
from quarry.sources.tables import read_table

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document by the byte-level vocabulary, decoded again, as digests."""
    path = tokenizer_file(BYTE_RANKS)
    decoded = byte_bpe.decode(byte_bpe.encode(read_table(spark, folder, "documents"), path), path)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences of power-of-two lengths, with a checksum of each."""
    pieces = packing.pack(read_table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and the digest of what each document keeps once repeated lines are gone."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses to strings of 100 bytes that occur earlier in the corpus."""
    cut = suffix_dedup.cut_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near duplicates it belongs to."""
    return jaccard_join.near_duplicates(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probabilities of good quality and of toxicity, and whether it is toxic."""
    documents = read_table(spark, folder, "documents")
    chain = toxicity.fit(documents, read_table(spark, folder, "labels"), ["quality", "toxic"])
    return chain.score(documents).withColumn("toxic", (F.col("p_toxic") >= 0.5).cast("int"))


def documents_with_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays, by way of a new digest index."""
    index = exact_dedup.DigestIndex(spark, scratch_path(spark, "digest-index"))
    found = index.add(read_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
