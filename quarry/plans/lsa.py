"""Latent semantic analysis jobs over ``articles``, ``lemma_forms`` and ``stop_words``
(and ``search_queries`` for free-text search)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import lsa, matching, text
from quarry.plans.text import CORPUS_CHAIN_SQL, corpus_tables, export_doc_frequencies, load_corpus
from quarry.sources.tables import read_table, spread

LARGE_VOCABULARY = 50_000
LARGE_CONCEPTS = 100


def factors_of(spark: SparkSession, folder: str, k: int = lsa.N_CONCEPTS) -> tuple[text.Corpus, lsa.Factors]:
    corpus = load_corpus(spark, folder)
    return corpus, lsa.factorise(spark, corpus, k)


def _sigma_table(factors: lsa.Factors) -> DataFrame:
    return factors.sigmas.select("concept", "sigma")


def lsa_svd_query(spark, folder):
    """The ten largest singular values of the TF-IDF matrix."""
    return _sigma_table(factors_of(spark, folder)[1])


def lsa_svd_large_query(spark, folder):
    """The 100 largest singular values over a 50,000-term vocabulary, by subspace iteration."""
    corpus = load_corpus(spark, folder, num_terms=LARGE_VOCABULARY)
    return _sigma_table(lsa.factorise(spark, corpus, LARGE_CONCEPTS, method="iterative"))


def concept_top_terms_query(spark, folder):
    """Each concept's ten terms with the largest loading."""
    return lsa.concept_top_terms(factors_of(spark, folder)[1])


def concept_top_docs_query(spark, folder):
    """Each concept's ten documents with the largest weight."""
    return lsa.concept_top_docs(factors_of(spark, folder)[1])


def doc_concept_coords_query(spark, folder):
    """Every corpus document's coordinates in concept space (U times S)."""
    return factors_of(spark, folder)[1].coords


def doc_concept_unit_query(spark, folder):
    """Document concept coordinates scaled to unit length."""
    return lsa.doc_unit_coords(factors_of(spark, folder)[1])


def _first_term(corpus: text.Corpus) -> str | None:
    row = corpus.vocabulary.where(F.col("term_id") == 0).select("term").first()
    return row[0] if row else None


def related_terms_query(spark, folder, term: str | None = None):
    """The ten terms closest to a term by cosine in concept space."""
    corpus, factors = factors_of(spark, folder)
    return lsa.related_terms(factors, term if term is not None else _first_term(corpus))


def related_docs_query(spark, folder, doc_id: int | None = None):
    """The ten documents closest to a document by cosine in concept space."""
    _, factors = factors_of(spark, folder)
    if doc_id is None:
        doc_id = lsa.doc_unit_coords(factors).select(F.min("doc_id")).first()[0]
    return lsa.related_docs(factors, doc_id)


def docs_for_term_query(spark, folder, term: str | None = None):
    """The ten documents scoring highest for a term in concept space."""
    corpus, factors = factors_of(spark, folder)
    return lsa.docs_for_term(factors, term if term is not None else _first_term(corpus))


def _query_vectors(spark, folder, corpus: text.Corpus) -> DataFrame:
    _, lemmas, stops = corpus_tables(spark, folder)
    queries = read_table(spark, folder, "search_queries")
    return lsa.query_terms(queries, corpus.idf, lambda docs: text.terms_of(docs, lemmas, stops))


def query_vector_query(spark, folder):
    """Each search query's vocabulary terms with their idf."""
    return _query_vectors(spark, folder, load_corpus(spark, folder))


def docs_for_query_query(spark, folder):
    """The ten best documents for every search query through concept space."""
    corpus, factors = factors_of(spark, folder)
    return lsa.docs_for_queries(factors, _query_vectors(spark, folder, corpus))


def concept_summary_for_query_query(spark, folder):
    """Why each query found its ten documents: both sides' coordinates, concept by concept."""
    corpus, factors = factors_of(spark, folder)
    vectors = _query_vectors(spark, folder, corpus).persist()
    return lsa.explain_matches(factors, vectors, lsa.docs_for_queries(factors, vectors))


def lsa_concepts(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    k: int = lsa.N_CONCEPTS,
    num_terms: int = text.DEFAULT_NUM_TERMS,
    sample_fraction: float | None = None,
    seed: int = 42,
    article_dir: str | None = None,
    stop_word_file: str | None = None,
) -> DataFrame:
    """End to end LSA: weight terms, factorise, and report each concept's top terms and documents.

    The corpus comes from the tables in ``folder``; articles and stop words may come from
    plain files instead (see ``corpus_tables``).

    Writes under ``out_dir``: ``tfidf`` (Parquet), ``doc_frequencies`` (tab-separated text),
    ``doc_factors`` (``U S`` coordinates), ``term_factors`` (``V``), ``singular_values`` and
    ``concepts``. ``sample_fraction`` optionally keeps a repeatable hash sample of the
    articles first. Returns the concept summary as read back.
    """
    from quarry.operators.relational import sample_by_hash

    articles, lemmas, stops = corpus_tables(spark, folder, article_dir, stop_word_file)
    if sample_fraction is not None:
        articles = sample_by_hash(articles, "doc_id", sample_fraction, seed)
    corpus = text.build_corpus(articles, lemmas, stops, num_terms=num_terms)
    corpus.weights.write.mode("overwrite").parquet(f"{out_dir}/tfidf")
    export_doc_frequencies(corpus.vocabulary, f"{out_dir}/doc_frequencies")
    weights = spark.read.parquet(f"{out_dir}/tfidf")
    corpus = text.Corpus(corpus.kept_terms, corpus.docs, corpus.term_freqs, corpus.vocabulary, corpus.idf, weights)
    factors = lsa.factorise(spark, corpus, k)
    factors.coords.write.mode("overwrite").parquet(f"{out_dir}/doc_factors")
    factors.terms.write.mode("overwrite").parquet(f"{out_dir}/term_factors")
    factors.sigmas.write.mode("overwrite").parquet(f"{out_dir}/singular_values")
    lsa.concept_summary(factors).write.mode("overwrite").parquet(f"{out_dir}/concepts")
    return spark.read.parquet(f"{out_dir}/concepts")


# Articles published from this moment on are new to the fitted concept space.
NEW_FROM = "2026-01-01 00:00:00+00:00"


def write_concept_space(corpus: text.Corpus, factors: lsa.Factors, model_dir: str) -> None:
    """Write what later articles are matched with: ``vocabulary`` with idf, ``term_factors`` and ``doc_factors``."""
    corpus.idf.write.parquet(f"{model_dir}/vocabulary")
    factors.terms.write.parquet(f"{model_dir}/term_factors")
    factors.coords.write.parquet(f"{model_dir}/doc_factors")


def match_new_articles(spark: SparkSession, articles: DataFrame, lemmas: DataFrame, stops: DataFrame, model_dir: str, n: int = lsa.TOP) -> DataFrame:
    """The ``n`` fitted documents closest to each new article, by cosine in concept space.

    Only the tables of ``write_concept_space`` are read; nothing is fitted. Articles with
    fewer than two terms, and documents without any weight in the space, have no matches.
    """
    counts = text.count_terms(text.terms_of(articles, lemmas, stops))
    weights = text.tfidf(counts, text.filter_docs(counts), spark.read.parquet(f"{model_dir}/vocabulary"))
    new = matching.unit_vectors(lsa.fold_in(weights, spark.read.parquet(f"{model_dir}/term_factors")))
    known = matching.unit_vectors(matching.vectors(spark.read.parquet(f"{model_dir}/doc_factors"), "doc_id"))
    found = matching.best_matches(new, known, n)
    return found.select(F.col("query_id").alias("doc_id"), "rank", F.col("target_id").alias("match_id"), "score")


def new_article_matches_query(spark, folder, new_from: str = NEW_FROM):
    """The ten earlier articles closest to each new one, in a concept space fitted on the earlier ones."""
    from quarry.session import scratch_path

    _, lemmas, stops = corpus_tables(spark, folder)
    articles = read_table(spark, folder, "articles").select("doc_id", "body", "published_at")
    is_new = F.coalesce(F.col("published_at") >= F.lit(new_from).cast("timestamp"), F.lit(False))
    corpus = text.build_corpus(spread(articles.where(~is_new)), lemmas, stops)
    model_dir = scratch_path(spark, "concept-space")
    write_concept_space(corpus, lsa.factorise(spark, corpus), model_dir)
    return match_new_articles(spark, articles.where(is_new), lemmas, stops, model_dir)


def lsa_concepts_query(spark, folder):
    """The end-to-end concept report, written under the checkpoint folder."""
    from quarry.session import scratch_path

    return lsa_concepts(spark, folder, scratch_path(spark, "lsa"))


def lsa_concepts_sampled_query(spark, folder):
    """The concept report on a repeatable 10% sample of the articles (seed 42)."""
    from quarry.session import scratch_path

    return lsa_concepts(spark, folder, scratch_path(spark, "lsa-sample"), sample_fraction=0.1, seed=42)


# Query terms by the corpus rules, restricted to the vocabulary, with their idf.
QUERY_VECTOR_SQL = CORPUS_CHAIN_SQL.replace(
    "WITH toks AS (",
    r"""WITH qtoks AS (
  SELECT query_id, regexp_extract_all(query_text, '[\p{L}\p{Nd}]+') AS t FROM search_queries WHERE query_text IS NOT NULL
), qterms AS (
  SELECT DISTINCT q.query_id, coalesce(l.lemma, lower(q.token)) AS term
  FROM (SELECT query_id, unnest(t) AS token FROM qtoks) q LEFT JOIN lemma_forms l ON lower(q.token) = l.form
), toks AS (""",
    1,
) + """
SELECT q.query_id, idf.term_id, idf.term, idf.idf FROM qterms q JOIN idf ON q.term = idf.term
WHERE regexp_full_match(q.term, '\\p{L}+') AND length(q.term) > 2 AND q.term NOT IN (SELECT lower(word) FROM stop_words)
"""
