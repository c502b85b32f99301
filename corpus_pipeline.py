"""From raw documents to training sequences, in five stages.

Toxic documents go first, then repeated lines, near duplicates and repeated strings; what is
left is packed. Each stage takes the documents that the one before kept, and all but the
last return the columns of ``documents``. Every row is a document of its own, also if it
shares its id with others or has none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import jaccard_join, line_dedup, packing, suffix_dedup, toxicity
from quarry.llm.queries import WORD_TOKENIZER, tokenizer_file
from quarry.session import scratch_path
from quarry.sources.tables import read_table


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row in ``row_``, in the order of the ids; rows without one come last.

    Ids that name one row each are the numbers themselves. Otherwise the numbered rows are
    written once, so that every later read sees the same numbers.
    """
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return docs.withColumn("row_", F.col("doc_id").cast("long"))
    path = scratch_path(spark, "corpus-rows")
    ordered = docs.orderBy(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"))
    ordered.withColumn("row_", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def _by_row(numbered: DataFrame) -> DataFrame:
    """The texts with their row numbers as ids, as the operators take them."""
    return numbered.select(F.col("row_").alias("doc_id"), "text")


def _without(numbered: DataFrame, surplus: DataFrame) -> DataFrame:
    """The documents whose row number is not a ``doc_id`` of ``surplus``."""
    return numbered.join(surplus.select(F.col("doc_id").alias("row_")), "row_", "left_anti").drop("row_")


def _with_text(numbered: DataFrame, changed: DataFrame) -> DataFrame:
    """The documents with the texts of ``changed (row_, text_)``; a text without a change stays."""
    text = F.coalesce("text_", "text")
    joined = numbered.join(changed, "row_", "left")
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return joined.select(*[new.get(name, F.col(name)).alias(name) for name in numbered.columns if name != "row_"])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that are more likely toxic than not."""
    chain = toxicity.fit(docs, read_table(spark, sf_dir, "labels"), ["quality", "toxic"])
    numbered = _numbered(spark, docs)
    return _without(numbered, chain.score(_by_row(numbered)).where("p_toxic >= 0.5")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out lines that an earlier document holds too."""
    numbered = _numbered(spark, docs)
    kept = line_dedup.drop_repeated_lines(_by_row(numbered))
    return _with_text(numbered, kept.where("n_dropped > 0").select(F.col("doc_id").alias("row_"), F.col("kept_text").alias("text_")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    numbered = _numbered(spark, docs)
    return _without(numbered, jaccard_join.near_duplicates(_by_row(numbered)).where("component_id <> doc_id")).select(docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 100 bytes that occur earlier, in whole characters."""
    numbered = _numbered(spark, docs)
    cut = suffix_dedup.cut_repeats(_by_row(numbered), whole_characters=True).where(F.size("spans") > 0)
    return _with_text(numbered, cut.select(F.col("doc_id").alias("row_"), F.col("kept").cast("string").alias("text_")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths, each from one document."""
    return packing.pack(docs, tokenizer_file(WORD_TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus-stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
