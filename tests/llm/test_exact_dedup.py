"""Exact deduplication against a brute-force version, over several deliveries.

All texts are made up for the tests.
"""

from __future__ import annotations

import re
from hashlib import sha256

from quarry.llm.exact_dedup import DigestIndex

TEXTS = [None, "", " \n\t", "one text", "onetext", "one  text", "One text", "é\x0b1", "é 1", " ", "x" * 70_000, "x " * 70_000, "one text"]


def delivery(spark, rows):
    """Documents with further columns whose names could clash with the index's own."""
    return spark.createDataFrame([(i, text, "d", 5, False) for i, text in rows], "doc_id long, text string, digest string, part int, kept boolean")


def expected(rows, known):
    """What stays of ``rows`` when the texts in ``known`` have their document already."""
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id))
    for key, found in groups.items():
        known.setdefault(key, min(found)[2])
    answer = [(doc_id, re.sub(r"[\x20\x09-\x0D]", "", text or "")) for doc_id, text in rows]
    return sorted(((i, known[key], len(groups[key]), i == known[key], sha256(key.encode()).digest()) for i, key in answer), key=repr)


def found(df):
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.kept, bytes(r.digest)) for r in df.collect()), key=repr)


def test_deliveries_match_a_dictionary_of_texts(spark, scratch):
    known = {}
    first = list(enumerate(TEXTS))
    second = [(100, "one text"), (101, "new"), (102, "n e w"), (102, "n e w"), (None, "nobody's"), (None, "One text")]
    index = DigestIndex(spark, f"{scratch}/index", buckets=4)
    assert found(index.add(delivery(spark, first))) == expected(first, known)
    assert found(index.add(delivery(spark, second))) == expected(second, known)
    size = index.rows().count()
    assert size == len(known)
    # The same delivery again, through an index opened anew: same answer, nothing appended.
    spark.sql(f"DROP TABLE {index.table}")
    again = DigestIndex(spark, f"{scratch}/index")
    assert again.buckets == 4
    assert found(again.add(delivery(spark, second))) == expected(second, known)
    assert again.rows().count() == size


def test_an_empty_delivery_changes_nothing(spark, scratch):
    index = DigestIndex(spark, f"{scratch}/index")
    assert index.add(delivery(spark, TEXTS and [(1, "a")]).where("false")).count() == 0
    assert index.rows().count() == 0


def test_the_index_is_compared_without_a_shuffle(spark, scratch):
    index = DigestIndex(spark, f"{scratch}/index")
    index.add(delivery(spark, [(1, "a")]))
    new = index.rows().groupBy("digest").count().join(index.rows().hint("merge"), "digest", "left_anti")
    plan = new._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
