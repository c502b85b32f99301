"""Word count against SQL, the two splitter behaviours, and the folder job."""

from __future__ import annotations

import os

import pytest
from rows import assert_same_rows, rows_of

from quarry.operators.wordcount import word_count
from quarry.plans import wordcount as plans


@pytest.mark.parametrize(
    "query,sql",
    [(plans.word_count_query, plans.WORD_COUNT_SQL), (plans.word_count_keep_empty_query, plans.WORD_COUNT_KEEP_EMPTY_SQL)],
    ids=["drop_empty", "keep_empty"],
)
@pytest.mark.parametrize("which", ["odd", "small"])
def test_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(query(spark, folder), folder, sql)


def test_splitters(spark):
    # Lines made up for the test, with odd spacing on purpose.
    lines = spark.createDataFrame([(" a  b  ",), ("",), ("   ",), ("A\tb a.",)], "line string")
    assert rows_of(word_count(lines)) == [("A\tb", 1), ("a", 1), ("a.", 1), ("b", 1)]
    assert rows_of(word_count(lines, keep_empty=True)) == [("", 3), ("A\tb", 1), ("a", 1), ("a.", 1), ("b", 1)]


def test_folder_job(spark, scratch):
    inbox = os.path.join(scratch, "in", "day1")
    os.makedirs(inbox)
    with open(os.path.join(inbox, "f1.txt"), "w") as fh:
        fh.write("a b a\n\nc\n")
    with open(os.path.join(scratch, "in", "f2.txt"), "w") as fh:
        fh.write("a c\n")
    out = plans.word_count_job(spark, os.path.join(scratch, "in"), os.path.join(scratch, "out"))
    assert rows_of(out) == [("a", 3), ("b", 1), ("c", 2)]


def test_line_ends_inside_a_line_are_not_its_end(spark):
    # Lines made up for the test: a carriage return and a Unicode line separator after a space.
    lines = spark.createDataFrame([("a \r",), ("b \u2028",)], "line string")
    assert rows_of(word_count(lines, keep_empty=True)) == [("\r", 1), ("\u2028", 1), ("a", 1), ("b", 1)]
