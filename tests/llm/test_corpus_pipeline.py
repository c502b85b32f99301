"""The stages of the corpus pipeline on rows that share an id or have none.

All texts are made up for the tests.
"""

from __future__ import annotations

import os

import corpus_pipeline

COLUMNS = "doc_id long, text string, n_chars long"
LONG = " ".join(f"word{i}" for i in range(40))


def rows(spark, *pairs):
    return spark.createDataFrame([(doc_id, text, len(text)) for doc_id, text in pairs], COLUMNS)


def texts(found):
    assert found.columns == ["doc_id", "text", "n_chars"]
    return sorted(((r.doc_id is None, r.doc_id or 0, r.text) for r in found.collect() if r.n_chars == len(r.text)))


def test_one_copy_of_a_repeated_row_keeps_its_text(spark):
    docs = rows(spark, (1, LONG), (1, LONG), (2, "other"), (2, "another"), (None, LONG))
    cut = texts(corpus_pipeline.cut_repeated_strings(spark, docs, ""))
    assert cut == [(False, 1, ""), (False, 1, LONG), (False, 2, "another"), (False, 2, "other"), (True, 0, "")]
    lines = texts(corpus_pipeline.drop_repeated_lines(spark, docs, ""))
    assert lines == cut
    near = texts(corpus_pipeline.drop_near_duplicates(spark, docs, ""))
    assert near == [(False, 1, LONG), (False, 2, "another"), (False, 2, "other")]


def test_toxic_rows_without_an_id_are_removed(spark, scratch):
    # Made-up insults, so that the classifier has something to learn.
    said = [f"{LONG[: 40 + i % 50]}" + (" you nasty fool" if i % 4 == 0 else "") for i in range(200)]
    labels = [(i, int(i % 3 > 0), int(i % 4 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))
    docs = rows(spark, *enumerate(said), (None, "you nasty fool"), (None, "a calm word"), (1, "you nasty fool"))
    kept = texts(corpus_pipeline.drop_toxic(spark, docs, scratch))
    assert len(kept) == 151 and (True, 0, "a calm word") in kept
    assert not any("nasty" in text for _, _, text in kept)
