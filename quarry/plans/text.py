"""Text jobs over an article corpus: tokens, term weights, keywords and samples.

Each ``*_query`` function takes a session and the folder holding the tables
``articles``, ``lemma_forms`` and ``stop_words`` and returns a DataFrame. The SQL
constants state the same results in plain SQL over those tables; the tests run them
on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import relational, text
from quarry.session import scratch_path
from quarry.sources.corpus import read_article_folder, read_stop_words
from quarry.sources.sinks import read_tsv, write_tsv
from quarry.sources.tables import read_table, spread


def corpus_tables(spark: SparkSession, folder: str, article_dir: str | None = None, stop_word_file: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The articles, lemma dictionary and stop list of a data folder.

    ``article_dir`` (one text file for each article) and ``stop_word_file`` (one word for
    each line) take the place of the tables ``articles`` and ``stop_words``.
    """
    articles = read_article_folder(spark, article_dir) if article_dir else read_table(spark, folder, "articles").select("doc_id", "body")
    stops = read_stop_words(spark, stop_word_file) if stop_word_file else read_table(spark, folder, "stop_words")
    return spread(articles), read_table(spark, folder, "lemma_forms"), stops


def load_corpus(spark: SparkSession, folder: str, num_terms: int = text.DEFAULT_NUM_TERMS) -> text.Corpus:
    articles, lemmas, stops = corpus_tables(spark, folder)
    return text.build_corpus(articles, lemmas, stops, num_terms=num_terms)


def text_tokenize_query(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered word tokens of every article body."""
    return text.tokenize(read_table(spark, folder, "articles"))


def text_lemmatize_query(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens lower-cased and mapped to their base word."""
    articles, lemmas, _ = corpus_tables(spark, folder)
    return text.lemmatize(text.tokenize(articles), lemmas)


def text_filter_terms_query(spark: SparkSession, folder: str) -> DataFrame:
    """Terms that are all letters, longer than two characters and not stop words."""
    articles, lemmas, stops = corpus_tables(spark, folder)
    return text.terms_of(articles, lemmas, stops)


def text_filter_docs_query(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus documents: those with at least two kept terms."""
    return load_corpus(spark, folder).docs


def term_frequencies_query(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each kept term in each corpus document."""
    return load_corpus(spark, folder).term_freqs.select("doc_id", "term", F.col("tf").cast("long"))


def doc_frequencies_query(spark: SparkSession, folder: str) -> DataFrame:
    """The 500-term vocabulary by document frequency, with dense ids."""
    return load_corpus(spark, folder).vocabulary


def inverse_doc_frequencies_query(spark: SparkSession, folder: str) -> DataFrame:
    """Unsmoothed inverse document frequency of each vocabulary term."""
    return load_corpus(spark, folder).idf


def tfidf_matrix_query(spark: SparkSession, folder: str) -> DataFrame:
    """Length-normalised TF-IDF weight of each vocabulary term in each document."""
    return load_corpus(spark, folder).weights


def doc_keywords_query(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest-weighted vocabulary terms of each article."""
    return text.doc_keywords(load_corpus(spark, folder).weights, 5)


def article_phrases_query(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbouring terms of the articles that belong together, with their log-likelihood score."""
    articles, lemmas, stops = corpus_tables(spark, folder)
    return text.phrases(text.terms_of(articles, lemmas, stops))


VOCABULARY_TSV_SCHEMA = T.StructType([T.StructField("term", T.StringType()), T.StructField("df", T.LongType())])


def export_doc_frequencies(vocabulary: DataFrame, path: str) -> None:
    """Write the vocabulary as ``term<TAB>df`` lines for other tools."""
    write_tsv(vocabulary, path, ["term", "df"])


def doc_frequency_export_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write the vocabulary as tab-separated text and read it back."""
    path = scratch_path(spark, "doc-frequencies")
    export_doc_frequencies(load_corpus(spark, folder).vocabulary, path)
    return read_tsv(spark, path, VOCABULARY_TSV_SCHEMA)


def article_sample_query(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable 10% sample of article ids (seed 42)."""
    return relational.sample_by_hash(read_table(spark, folder, "articles"), "doc_id", 0.1, 42).select("doc_id")


def first_articles_query(spark: SparkSession, folder: str) -> DataFrame:
    """The ten articles with the smallest ids, titles as stored."""
    first = relational.take_first(read_table(spark, folder, "articles").select("doc_id", "title"), "doc_id", 10)
    return first.select("position", "doc_id", "title")


# The weighting chain in SQL: tokens, lemmas, kept terms, counts, corpus documents,
# vocabulary of 500 terms, idf and tf-idf. Later constants append one SELECT.
CORPUS_CHAIN_SQL = r"""
WITH toks AS (
  SELECT doc_id, regexp_extract_all(body, '[\p{L}\p{Nd}]+') AS t FROM articles WHERE body IS NOT NULL
), tokens AS (
  SELECT doc_id, CAST(unnest(range(0, len(t))) AS INTEGER) AS pos, unnest(t) AS token FROM toks
), lemmas AS (
  SELECT k.doc_id, k.pos, coalesce(l.lemma, lower(k.token)) AS term
  FROM tokens k LEFT JOIN lemma_forms l ON lower(k.token) = l.form
), kept AS (
  SELECT doc_id, pos, term FROM lemmas
  WHERE regexp_full_match(term, '\p{L}+') AND length(term) > 2
    AND term NOT IN (SELECT lower(word) FROM stop_words)
), counts AS (
  SELECT doc_id, term, count(*) AS tf FROM kept GROUP BY doc_id, term
), docs AS (
  SELECT doc_id, CAST(sum(tf) AS BIGINT) AS n_terms FROM counts GROUP BY doc_id HAVING sum(tf) >= 2
), tf AS (
  SELECT c.doc_id, c.term, c.tf FROM counts c WHERE c.doc_id IN (SELECT doc_id FROM docs)
), dfs AS (
  SELECT term, count(*) AS df FROM tf GROUP BY term
), vocab AS (
  SELECT CAST(row_number() OVER (ORDER BY df DESC, term) - 1 AS INTEGER) AS term_id, term, CAST(df AS BIGINT) AS df
  FROM dfs QUALIFY term_id < 500
), idf AS (
  SELECT term_id, term, ln((SELECT count(*) FROM docs) / df) AS idf FROM vocab
), tfidf AS (
  SELECT tf.doc_id, idf.term_id, idf.term, idf.idf * tf.tf / docs.n_terms AS weight
  FROM tf JOIN idf ON tf.term = idf.term JOIN docs ON tf.doc_id = docs.doc_id
)
"""

TEXT_TOKENIZE_SQL = CORPUS_CHAIN_SQL + "SELECT doc_id, pos, token FROM tokens"
TEXT_LEMMATIZE_SQL = CORPUS_CHAIN_SQL + "SELECT doc_id, pos, term FROM lemmas"
TEXT_FILTER_TERMS_SQL = CORPUS_CHAIN_SQL + "SELECT doc_id, pos, term FROM kept"
TEXT_FILTER_DOCS_SQL = CORPUS_CHAIN_SQL + "SELECT doc_id, n_terms FROM docs"
TERM_FREQUENCIES_SQL = CORPUS_CHAIN_SQL + "SELECT doc_id, term, CAST(tf AS BIGINT) AS tf FROM tf"
DOC_FREQUENCIES_SQL = CORPUS_CHAIN_SQL + "SELECT term_id, term, df FROM vocab"
DOC_FREQUENCY_EXPORT_SQL = CORPUS_CHAIN_SQL + "SELECT term, df FROM vocab"
INVERSE_DOC_FREQUENCIES_SQL = CORPUS_CHAIN_SQL + "SELECT term_id, term, idf FROM idf"
TFIDF_MATRIX_SQL = CORPUS_CHAIN_SQL + "SELECT doc_id, term_id, term, weight FROM tfidf"
DOC_KEYWORDS_SQL = CORPUS_CHAIN_SQL + """
SELECT doc_id, CAST(rank AS INTEGER) AS rank, term, weight FROM (
  SELECT doc_id, term, weight, row_number() OVER (PARTITION BY doc_id ORDER BY round(weight, 6) DESC, term) AS rank
  FROM tfidf
) WHERE rank <= 5
"""

ARTICLE_PHRASES_SQL = CORPUS_CHAIN_SQL + """
, pairs AS (
  SELECT a.term AS first, b.term AS second, count(*) AS o FROM kept a JOIN kept b ON a.doc_id = b.doc_id AND b.pos = a.pos + 1 GROUP BY ALL
), sums AS (
  SELECT *, sum(o) OVER (PARTITION BY first) AS r, sum(o) OVER (PARTITION BY second) AS c, sum(o) OVER () AS n FROM pairs
), cells AS (
  SELECT first, second, o, CAST(r * c AS DOUBLE) / n AS e, unnest([o, r - o, c - o, n - r - c + o]) AS seen,
         unnest([r * c / n, r * (n - c) / n, (n - r) * c / n, (n - r) * (n - c) / n]) AS expected FROM sums
)
SELECT first, second, CAST(o AS BIGINT) AS count, 2 * sum(CASE WHEN seen > 0 THEN seen * ln(seen / expected) ELSE 0 END) AS score
FROM cells WHERE o >= 3 AND o > e GROUP BY first, second, o HAVING round(score, 6) >= 10.83
"""

ARTICLE_SAMPLE_SQL = """
SELECT doc_id FROM articles
WHERE CAST(('0x' || substr(md5('42:' || CAST(doc_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 < 1000
"""

FIRST_ARTICLES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY doc_id) AS INTEGER) AS position, doc_id, title
FROM articles ORDER BY doc_id LIMIT 10
"""
