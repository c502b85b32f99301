"""Text chain: tokens, lemmas, filters, weights and keywords against SQL and small cases."""

from __future__ import annotations

import pytest
from rows import assert_same_rows, rows_of
from pyspark.sql import functions as F

from quarry.operators import text
from quarry.plans import text as plans

QUERIES = [
    (plans.text_tokenize_query, plans.TEXT_TOKENIZE_SQL),
    (plans.text_lemmatize_query, plans.TEXT_LEMMATIZE_SQL),
    (plans.text_filter_terms_query, plans.TEXT_FILTER_TERMS_SQL),
    (plans.text_filter_docs_query, plans.TEXT_FILTER_DOCS_SQL),
    (plans.term_frequencies_query, plans.TERM_FREQUENCIES_SQL),
    (plans.doc_frequencies_query, plans.DOC_FREQUENCIES_SQL),
    (plans.inverse_doc_frequencies_query, plans.INVERSE_DOC_FREQUENCIES_SQL),
    (plans.tfidf_matrix_query, plans.TFIDF_MATRIX_SQL),
    (plans.doc_keywords_query, plans.DOC_KEYWORDS_SQL),
    (plans.doc_frequency_export_query, plans.DOC_FREQUENCY_EXPORT_SQL),
    (plans.article_phrases_query, plans.ARTICLE_PHRASES_SQL),
    (plans.article_sample_query, plans.ARTICLE_SAMPLE_SQL),
    (plans.first_articles_query, plans.FIRST_ARTICLES_SQL),
]


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql)


@pytest.mark.parametrize("query,sql", QUERIES[7:9], ids=["tfidf", "keywords"])
def test_matches_sql_at_small_scale(spark, tiny, query, sql):
    assert_same_rows(query(spark, tiny), tiny, sql)


def test_small_weighting_case(spark):
    stops = spark.createDataFrame([(w,) for w in "the and that was for with this are from".split()], "word string")
    lemmas = spark.createDataFrame([], "form string, lemma string")
    docs = spark.createDataFrame(
        [(1, "The spark spark data r2d2 ok"), (2, "data graph"), (3, "graph data café"), (4, "solo"), (5, None)],
        "doc_id long, body string",
    )
    corpus = text.build_corpus(docs, lemmas, stops, num_terms=3)
    assert corpus.docs.count() == 3
    assert [r.term for r in corpus.vocabulary.orderBy("term_id").collect()] == ["data", "graph", "café"]
    got = {(r.doc_id, r.term): round(r.weight, 6) for r in corpus.weights.collect()}
    assert got == {
        (1, "data"): 0.0,
        (2, "data"): 0.0,
        (2, "graph"): 0.202733,
        (3, "data"): 0.0,
        (3, "graph"): 0.135155,
        (3, "café"): 0.366204,
    }
    four = text.build_corpus(docs, lemmas, stops, num_terms=4)
    spark_weight = four.weights.where((F.col("doc_id") == 1) & (F.col("term") == "spark")).first().weight
    assert round(spark_weight, 6) == 0.732408


def test_capitalised_stop_words_and_lemmas(spark):
    # Text made up for the test.
    stops = spark.createDataFrame([("the",)], "word string")
    lemmas = spark.createDataFrame([("cats", "cat")], "form string, lemma string")
    docs = spark.createDataFrame([(1, "THE Cats, the cat. x2 ab")], "doc_id long, body string")
    kept = text.terms_of(docs, lemmas, stops)
    assert rows_of(kept) == [(1, 1, "cat"), (1, 3, "cat")]
