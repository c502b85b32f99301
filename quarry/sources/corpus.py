"""Readers for a corpus kept as plain files: one article for each file, one stop word for each line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_article_folder(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, body)`` for every file in the folder ``path``.

    The id is the file name without its ending, or null if that is no number. The body is
    the whole file as UTF-8, white space included; an empty file has an empty body. (Spark's
    DataFrame readers skip empty files, so those are added from the list of names.)
    """
    files = spark.read.format("binaryFile").load(path)
    file_name = F.substring_index("path", "/", -1).alias("name")
    full = files.select(F.col("_metadata.file_path").alias("path"), "content").select(file_name, F.make_valid_utf8(F.col("content").cast("string")).alias("body"))
    names = spark.createDataFrame([(name,) for name in files.inputFiles()], "path string").select(file_name)
    empty = names.join(full.select("name"), "name", "left_anti").select("name", F.lit("").alias("body"))
    doc_id = F.regexp_extract("name", r"^([0-9]+)(\.[^/]*)?\z", 1).try_cast("long")
    return full.unionByName(empty).select(doc_id.alias("doc_id"), "body")


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """The distinct lines of a stop-word file as ``word``, exactly as written."""
    return spark.read.text(path).select(F.col("value").alias("word")).distinct()
