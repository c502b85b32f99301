"""Writers for plain-text outputs and readers that load them back.

Outputs are folders of part files written by the executors in parallel, so no
result passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_tsv(df: DataFrame, path: str, columns: list[str], mode: str = "overwrite") -> None:
    """Write ``columns`` as tab-separated lines with no header and no quoting."""
    line = F.concat_ws("\t", *[F.col(c).cast("string") for c in columns])
    df.select(line.alias("value")).write.mode(mode).text(path)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read tab-separated lines with an explicit schema; quotes are not special."""
    return spark.read.schema(schema).option("sep", "\t").option("quote", "").option("escape", "").csv(path)


def write_pair_lines(df: DataFrame, path: str, key_col: str, value_col: str, mode: str = "overwrite") -> None:
    """Write ``(key,value)`` text lines; doubles are printed in a form that reads back exactly."""
    value = F.col(value_col).cast("string")
    line = F.concat(F.lit("("), F.col(key_col).cast("string"), F.lit(","), value, F.lit(")"))
    df.select(line.alias("value")).write.mode(mode).text(path)


def read_pair_lines(spark: SparkSession, path: str, key_col: str = "node", value_col: str = "rank") -> DataFrame:
    """Read ``(key,value)`` lines back, splitting at the last comma (keys may hold commas)."""
    pattern = r"^\((.*),([^,]*)\)$"
    return spark.read.text(path).select(
        F.regexp_extract("value", pattern, 1).alias(key_col),
        F.regexp_extract("value", pattern, 2).cast("double").alias(value_col),
    )
