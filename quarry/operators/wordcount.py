"""Word count over text lines, splitting on single spaces and keeping case and punctuation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import split_on_spaces, split_on_spaces_keep_empty


def words(lines: DataFrame, line_col: str = "line", keep_empty: bool = False, keep: list[str] | None = None) -> DataFrame:
    """One row per word token of each line, in a ``word`` column, beside the ``keep`` columns."""
    splitter = split_on_spaces_keep_empty if keep_empty else split_on_spaces
    return lines.select(*(keep or []), F.explode(splitter(F.col(line_col))).alias("word"))


def word_count(lines: DataFrame, line_col: str = "line", keep_empty: bool = False) -> DataFrame:
    """Occurrences of each distinct word; counts combine map-side before the shuffle.

    By default empty tokens are dropped. ``keep_empty`` follows the classic splitter:
    leading and inner empty tokens count, trailing ones do not.
    """
    return words(lines, line_col, keep_empty).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
