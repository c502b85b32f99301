"""Batch word count over the feed lines, and the job that counts a folder of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.wordcount import word_count
from quarry.sources.tables import read_table


def read_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under ``path`` (subfolders included) as a ``line`` column."""
    return spark.read.option("recursiveFileLookup", "true").text(path).withColumnRenamed("value", "line")


def word_count_job(spark: SparkSession, input_path: str, output_path: str, keep_empty: bool = False) -> DataFrame:
    """Count the words of all files in ``input_path`` and write ``(word, count)`` as Parquet."""
    word_count(read_text_folder(spark, input_path), "line", keep_empty).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def word_count_query(spark, folder):
    """Word counts over all feed lines, empty tokens dropped."""
    return word_count(read_table(spark, folder, "feed_lines").select("line"))


def word_count_keep_empty_query(spark, folder):
    """Word counts with the classic splitter's empty tokens."""
    return word_count(read_table(spark, folder, "feed_lines").select("line"), keep_empty=True)


WORD_COUNT_SQL = """
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM feed_lines) WHERE word <> '' GROUP BY word
"""

# A line splits like a classic string splitter: trailing empty tokens are dropped, an empty
# line gives one empty token and a line of spaces gives none.
WORD_COUNT_KEEP_EMPTY_SQL = """
SELECT word, CAST(count(*) AS BIGINT) AS count FROM (
  SELECT unnest(string_split(rtrim(line, ' '), ' ')) AS word FROM feed_lines
  WHERE line = '' OR rtrim(line, ' ') <> '')
GROUP BY word
"""
