"""Jobs give the same answer from plain text files as from tables."""

from __future__ import annotations

import os
import tempfile

from rows import rows_of

from quarry.operators import text
from quarry.plans.text import corpus_tables
from quarry.sources.corpus import read_article_folder
from quarry.sources.tables import read_table


def test_keywords_from_article_files(spark, scratch, tiny):
    articles, stops = os.path.join(scratch, "articles"), os.path.join(scratch, "stop.txt")
    os.makedirs(articles)
    for row in read_table(spark, tiny, "articles").where("body is not null and doc_id is not null").collect():
        with open(os.path.join(articles, f"{row.doc_id:012d}.txt"), "w", newline="") as file:
            file.write(row.body)
    with open(stops, "w") as file:
        file.write("\n".join(row.word for row in read_table(spark, tiny, "stop_words").collect() if row.word) + "\n\n")
    found = [text.doc_keywords(text.build_corpus(*corpus_tables(spark, tiny, *files)).weights, 5) for files in ((), (articles, stops))]
    table, files = (rows_of(keywords.withColumn("doc_id", keywords["doc_id"].cast("long"))) for keywords in found)
    assert table and files == table


def test_article_files_are_listed_once_with_the_empty_ones(spark, scratch):
    folder = os.path.join(scratch, "new articles")
    os.makedirs(folder)
    # Made-up articles, one with a byte that is not UTF-8.
    for name, body in {"1.txt": b"same", "2.txt": b"same", "3.txt": b"", "4": b"a\xffb", "no number.txt": b"x", "5 %20.txt": b""}.items():
        with open(os.path.join(folder, name), "wb") as file:
            file.write(body)
    articles = read_article_folder(spark, folder)
    assert rows_of(articles) == sorted([(1, "same"), (2, "same"), (3, ""), (4, "a\ufffdb"), (None, "x"), (None, "")], key=repr)
    assert len(set(articles.inputFiles())) == 6  # Spark's own list of files, which asks for no owner or permission of each
