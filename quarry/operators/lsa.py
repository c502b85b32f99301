"""Latent semantic analysis: a truncated SVD of the TF-IDF matrix and searches in concept space.

``A`` is documents × vocabulary (long table ``(doc_id, term_id, weight)``) and
``A ≈ U S Vᵀ``. The factorisation never materialises ``A`` on one machine:

- Exact route (default vocabulary of 500): ``AᵀA`` is folded per partition and summed
  by Spark, giving a vocabulary-sized matrix whose eigenvectors are ``V`` and whose
  eigenvalues are ``S²``. Its size depends on the vocabulary only.
- Large vocabularies: subspace iteration (Halko, Martinsson and Tropp, 2011). Each
  pass multiplies a thin ``n × l`` basis by ``AᵀA`` in one distributed pass; the basis
  is re-orthonormalised on the driver (its size is bounded by ``n · l``), and a final
  Rayleigh-Ritz step gives the singular values.

Each concept's ``V`` column is signed so its largest-magnitude entry is positive.
Document coordinates ``A V = U S`` are computed as a Spark job. Searches are joins and
aggregations over these factor tables; queries are scored against documents in blocks,
so no (query, document) pair table is ever built.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.linalg import (
    collect_blocks,
    collect_square,
    gram_entries,
    normalize_rows,
    pack_rows,
    project_rows,
    sign_by_largest_entry,
    symmetric_eigen_top,
)
from quarry.operators import matching
from quarry.operators.text import Corpus, top_k_per_group
from quarry.operators.relational import top_k

N_CONCEPTS = 10
TOP = 10
# A singular value this small relative to the largest is treated as zero. Eigenvalues are
# its square and exact to about 1e-13 of the largest, so smaller values would be noise.
ZERO_TOLERANCE = 1e-6


@dataclass
class Factors:
    """Truncated SVD of a TF-IDF matrix, as factor tables."""

    sigma: np.ndarray  # (k,) descending, all non-zero
    v: np.ndarray  # (n_terms, k), columns signed
    sigmas: DataFrame  # (concept, sigma)
    terms: DataFrame  # (term_id, term, concept, value): V
    coords: DataFrame  # (doc_id, concept, value): A V = U S, zero rows included


def _keep_nonzero(values: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sigma = np.sqrt(np.clip(values, 0.0, None))
    if len(sigma) == 0:
        return sigma, vectors
    keep = sigma > ZERO_TOLERANCE * sigma[0]
    return sigma[keep], vectors[:, keep]


def exact_right_factors(packed: DataFrame, n_terms: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Top ``k`` singular values and right vectors from the distributed Gram matrix ``AᵀA``."""
    gram = collect_square(gram_entries(packed, n_terms), n_terms)
    values, vectors = symmetric_eigen_top(gram, k)
    return _keep_nonzero(values, vectors)


def iterative_right_factors(
    spark: SparkSession, packed: DataFrame, n_terms: int, k: int, oversample: int | None = None, passes: int = 4, seed: int = 42
) -> tuple[np.ndarray, np.ndarray]:
    """Top ``k`` singular values and right vectors by randomised subspace iteration.

    Uses a basis of ``l = k + oversample`` columns (default ``3k``) and ``passes`` products
    with ``AᵀA``; each pass is one distributed job over the packed rows. On the article
    corpus the default keeps every one of the top 100 values within 0.2% of the exact
    value, where a ``2k`` basis was only just inside 1%.
    """
    width = min(n_terms, k + (oversample if oversample is not None else 2 * k))
    rng = np.random.default_rng(seed)
    basis, _ = np.linalg.qr(rng.standard_normal((n_terms, width)))
    product = None
    for i in range(passes + 1):
        product = collect_blocks(project_rows(packed, basis, spark, then_transpose=True), n_terms, width)
        if i < passes:
            basis, _ = np.linalg.qr(product)
    small = basis.T @ product
    values, vectors = symmetric_eigen_top((small + small.T) / 2, k)
    return _keep_nonzero(values, basis @ vectors)


def factorise(spark: SparkSession, corpus: Corpus, k: int = N_CONCEPTS, method: str = "exact", **options) -> Factors:
    """Rank-``k`` SVD of the corpus TF-IDF matrix, with factor tables for the searches.

    ``method`` is ``"exact"`` (vocabulary-sized Gram matrix) or ``"iterative"`` (subspace
    iteration, for large vocabularies).
    """
    vocabulary = corpus.vocabulary.persist()
    n_terms = vocabulary.count()
    packed = pack_rows(corpus.weights, "doc_id", "term_id", "weight").persist()
    if method == "exact":
        sigma, v = exact_right_factors(packed, n_terms, k)
    else:
        sigma, v = iterative_right_factors(spark, packed, n_terms, k, **options)
    v = sign_by_largest_entry(v)
    k_kept = len(sigma)
    sigmas = spark.createDataFrame(
        pd.DataFrame({"concept": np.arange(k_kept, dtype=np.int32), "sigma": sigma.astype(float)}), "concept int, sigma double"
    )
    rows, cols = np.indices(v.shape)
    v_long = spark.createDataFrame(
        pd.DataFrame({"term_id": rows.ravel().astype(np.int32), "concept": cols.ravel().astype(np.int32), "value": v.ravel()}),
        "term_id int, concept int, value double",
    )
    terms = v_long.join(F.broadcast(vocabulary.select("term_id", "term")), "term_id").select("term_id", "term", "concept", "value")
    projected = project_rows(packed, v, spark)  # (row=doc_id, vec)
    zeros = F.array_repeat(F.lit(0.0), k_kept)
    coords = (
        corpus.docs.select("doc_id")
        .join(projected.withColumnRenamed("row", "doc_id"), "doc_id", "left")
        .select("doc_id", F.posexplode(F.coalesce(F.col("vec"), zeros)).alias("concept", "value"))
        .select("doc_id", F.col("concept").cast("int"), "value")
    )
    return Factors(sigma, v, sigmas, terms, coords)


def concept_top_terms(factors: Factors, n: int = TOP) -> DataFrame:
    """Per concept, the ``n`` terms with the largest signed loading: ``(concept, rank, term, loading)``."""
    ranked = top_k_per_group(factors.terms, "concept", "value", "term", n)
    return ranked.select("concept", "rank", "term", F.col("value").alias("loading"))


def doc_weights(factors: Factors) -> DataFrame:
    """``U`` as a long table: coordinates divided by each concept's singular value."""
    return factors.coords.join(F.broadcast(factors.sigmas), "concept").select(
        "doc_id", "concept", (F.col("value") / F.col("sigma")).alias("weight")
    )


def concept_top_docs(factors: Factors, n: int = TOP) -> DataFrame:
    """Per concept, the ``n`` documents with the largest signed ``U`` value."""
    ranked = top_k_per_group(doc_weights(factors), "concept", "weight", "doc_id", n)
    return ranked.select("concept", "rank", "doc_id", "weight")


def concept_summary(factors: Factors, n: int = TOP) -> DataFrame:
    """One row per concept: its singular value, top terms and top documents as text."""

    def joined(df: DataFrame, value_col: str, out: str) -> DataFrame:
        ordered = F.sort_array(F.collect_list(F.struct("rank", F.col(value_col).cast("string").alias("v"))))
        return df.groupBy("concept").agg(F.array_join(F.transform(ordered, lambda s: s["v"]), ", ").alias(out))

    terms = joined(concept_top_terms(factors, n), "term", "terms")
    docs = joined(concept_top_docs(factors, n), "doc_id", "docs")
    return factors.sigmas.join(terms, "concept", "left").join(docs, "concept", "left").select("concept", "sigma", "terms", "docs")


def doc_unit_coords(factors: Factors) -> DataFrame:
    """Document coordinates scaled to unit length; all-zero documents are left out."""
    return normalize_rows(factors.coords, "doc_id")


def term_unit_rows(factors: Factors) -> DataFrame:
    """Term rows ``V · S`` scaled to unit length; all-zero rows are left out."""
    scaled = factors.terms.join(F.broadcast(factors.sigmas), "concept").select(
        "term_id", "term", "concept", (F.col("value") * F.col("sigma")).alias("value")
    )
    return normalize_rows(scaled, "term_id")


def _dot_with(rows: DataFrame, query: DataFrame, key_cols: list[str]) -> DataFrame:
    """Dot product of every row of a long table with one query row ``(concept, q)``."""
    return rows.join(F.broadcast(query), "concept").groupBy(*key_cols).agg(F.sum(F.col("value") * F.col("q")).alias("score"))


def related_terms(factors: Factors, term: str, n: int = TOP) -> DataFrame:
    """The ``n`` terms nearest to ``term`` by cosine of their ``V · S`` rows (itself included)."""
    unit = term_unit_rows(factors)
    query = unit.where(F.col("term") == term).select("concept", F.col("value").alias("q"))
    return top_k(_dot_with(unit, query, ["term"]), "score", "term", n).select("rank", "term", "score")


def related_docs(factors: Factors, doc_id: int, n: int = TOP) -> DataFrame:
    """The ``n`` documents nearest to ``doc_id`` by cosine of their ``U · S`` rows."""
    unit = doc_unit_coords(factors)
    query = unit.where(F.col("doc_id") == doc_id).select("concept", F.col("value").alias("q"))
    return top_k(_dot_with(unit, query, ["doc_id"]), "score", "doc_id", n).select("rank", "doc_id", "score")


def docs_for_term(factors: Factors, term: str, n: int = TOP) -> DataFrame:
    """The ``n`` documents with the largest ``(U S) · V[term]``, unnormalised."""
    query = factors.terms.where(F.col("term") == term).select("concept", F.col("value").alias("q"))
    return top_k(_dot_with(factors.coords, query, ["doc_id"]), "score", "doc_id", n).select("rank", "doc_id", "score")


def query_terms(queries: DataFrame, idf: DataFrame, terms_of_text) -> DataFrame:
    """Each query's distinct vocabulary terms with their idf: ``(query_id, term_id, term, idf)``.

    ``terms_of_text`` applies the corpus term rules to ``(doc_id, body)`` rows.
    """
    texts = queries.select(F.col("query_id").alias("doc_id"), F.col("query_text").alias("body"))
    distinct = terms_of_text(texts).select(F.col("doc_id").alias("query_id"), "term").distinct()
    return distinct.join(F.broadcast(idf), "term").select("query_id", "term_id", "term", "idf")


def query_concepts(factors: Factors, vectors: DataFrame) -> DataFrame:
    """``q[query, concept] = Σ idf · V[term, concept]``: ``(query_id, concept, q)``."""
    v = factors.terms.select("term_id", "concept", "value")
    return vectors.join(F.broadcast(v), "term_id").groupBy("query_id", "concept").agg(F.sum(F.col("idf") * F.col("value")).alias("q"))


def explain_matches(factors: Factors, vectors: DataFrame, matches: DataFrame) -> DataFrame:
    """Beside each match of ``docs_for_queries``, the concept coordinates of query and document.

    Over all concepts of a match, ``query_value * doc_value`` adds up to its score.
    """
    wanted = matches.select("query_id", "rank", "doc_id").join(query_concepts(factors, vectors), "query_id")
    return wanted.join(factors.coords, ["doc_id", "concept"]).select(
        "query_id", "rank", "concept", "doc_id", F.col("q").alias("query_value"), F.col("value").alias("doc_value")
    )


def docs_for_queries(factors: Factors, vectors: DataFrame, n: int = TOP, **blocks) -> DataFrame:
    """For every query with vocabulary terms, the ``n`` best documents by ``(U S) · q``.

    Every document is scored, block by block (see ``matching.best_matches``), so the result
    is exact. Queries and documents are brought into vector form once.
    """
    queries = matching.vectors(query_concepts(factors, vectors), "query_id", "q")
    docs = matching.vectors(factors.coords, "doc_id")
    found = matching.best_matches(queries, docs, n, **blocks)
    return found.select("query_id", "rank", F.col("target_id").alias("doc_id"), "score")


def fold_in(weights: DataFrame, terms: DataFrame) -> DataFrame:
    """Place documents in a concept space that was fitted without them: ``(id, vec)``.

    ``weights (doc_id, term_id, weight)`` uses the space's own vocabulary and idf; ``terms
    (term_id, concept, value)`` is its ``V``, bounded by the vocabulary. A document's
    coordinates are its weights times ``V``.
    """
    loadings = matching.vectors(terms, "term_id").select(F.col("id").alias("term_id"), "vec")
    first = loadings.first()
    concepts = len(first["vec"]) if first else 0
    sums = [F.sum(F.col("weight") * F.col("vec")[i]) for i in range(concepts)]
    return weights.join(F.broadcast(loadings), "term_id").groupBy(F.col("doc_id").alias("id")).agg(F.array(*sums).cast("array<double>").alias("vec"))
