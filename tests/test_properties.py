"""Splitting and tokenising against plain-Python versions on random strings."""

from __future__ import annotations

from collections import Counter

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators.text import tokenize
from quarry.operators.wordcount import word_count

# Random lines made up for the test: words, spaces, tabs, punctuation, letters with marks,
# other scripts and non-ASCII digits.
ALPHABET = st.sampled_from(list("ab Z  \t.,é1٣ßжü²"))
LINES = st.lists(st.text(ALPHABET, max_size=12), min_size=1, max_size=8)


def classic_split(line: str) -> list[str]:
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return [""] if line == "" else parts


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES)
def test_word_counts_match_python(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    want = Counter(w for line in lines for w in line.split(" ") if w)
    assert {r.word: r["count"] for r in word_count(df).collect()} == dict(want)
    want_keep = Counter(w for line in lines for w in classic_split(line))
    assert {r.word: r["count"] for r in word_count(df, keep_empty=True).collect()} == dict(want_keep)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=LINES)
def test_tokens_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, body string")
    got = sorted((r.doc_id, r.pos, r.token) for r in tokenize(df).collect())
    want = sorted((i, p, tok) for i, t in enumerate(texts) for p, tok in enumerate(regex.findall(r"[\p{L}\p{Nd}]+", t)))
    assert got == want
