"""Text mining: tokens, lemmas, term filters, term weights and keywords.

The corpus is kept as long tables (one row per token, or per document and term),
never as per-document maps on the driver. Small dictionaries (lemma forms, stop
words, the bounded vocabulary) are broadcast after a size check; everything that
grows with the corpus stays distributed and is combined with partial aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.sizing import broadcast_if_small
from quarry.functions.text import is_letters_only, word_tokens
from quarry.session import staged

DEFAULT_NUM_TERMS = 500
DEFAULT_MIN_TERM_LENGTH = 3
DEFAULT_MIN_DOC_TERMS = 2
SCORE_DECIMALS = 6


def tokenize(docs: DataFrame, id_col: str = "doc_id", text_col: str = "body") -> DataFrame:
    """One row per word token: ``(doc_id, pos, token)``, positions 0-based, case kept.

    A token is a maximal run of Unicode letters or decimal digits. Null and empty
    texts give no rows. The explode stays inside one task per input row.
    """
    return (
        docs.where(F.col(text_col).isNotNull())
        .select(F.col(id_col).alias("doc_id"), F.posexplode(word_tokens(F.col(text_col))).alias("pos", "token"))
        .select("doc_id", F.col("pos").cast("int").alias("pos"), "token")
    )


def lemmatize(tokens: DataFrame, lemma_forms: DataFrame, form_col: str = "form", lemma_col: str = "lemma") -> DataFrame:
    """Lower-case each token and replace an inflected form by its lemma.

    ``lemma_forms`` is a dictionary table; it is broadcast when its size allows.
    Output ``(doc_id, pos, term)``.
    """
    forms = broadcast_if_small(
        lemma_forms.select(F.col(form_col).alias("_form"), F.col(lemma_col).alias("_lemma")).dropDuplicates(["_form"])
    )
    lowered = tokens.withColumn("_lower", F.lower("token"))
    return lowered.join(forms, lowered["_lower"] == forms["_form"], "left").select(
        "doc_id", "pos", F.coalesce("_lemma", "_lower").alias("term")
    )


def filter_terms(terms: DataFrame, stop_words: DataFrame, min_length: int = DEFAULT_MIN_TERM_LENGTH, word_col: str = "word") -> DataFrame:
    """Keep terms made only of letters, at least ``min_length`` long, and not stop words.

    The stop test is applied to the lower-cased term, so capitalised stop words go too.
    """
    stops = broadcast_if_small(stop_words.select(F.lower(F.col(word_col)).alias("term")).distinct())
    candidates = terms.where(is_letters_only(F.col("term")) & (F.length("term") >= min_length))
    return candidates.join(stops, "term", "left_anti").select("doc_id", "pos", "term")


def count_terms(kept_terms: DataFrame) -> DataFrame:
    """Occurrences of each term in each document: ``(doc_id, term, tf)``."""
    return kept_terms.groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf"))


def filter_docs(term_counts: DataFrame, min_terms: int = DEFAULT_MIN_DOC_TERMS) -> DataFrame:
    """Documents with at least ``min_terms`` kept terms, repeats counted: ``(doc_id, n_terms)``."""
    return (
        term_counts.groupBy("doc_id")
        .agg(F.sum("tf").cast("long").alias("n_terms"))
        .where(F.col("n_terms") >= min_terms)
    )


def document_frequencies(term_freqs: DataFrame, num_terms: int = DEFAULT_NUM_TERMS) -> DataFrame:
    """The vocabulary: the ``num_terms`` terms in the most documents, ties by term.

    Output ``(term_id, term, df)`` with dense ids 0.. in rank order. The top-k is a
    ``TakeOrderedAndProject``, so only ``num_terms`` rows reach the final task.
    """
    dfs = term_freqs.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    top = dfs.orderBy(F.desc("df"), F.asc("term")).limit(num_terms)
    order = Window.orderBy(F.desc("df"), F.asc("term"))
    return top.select((F.row_number().over(order) - 1).cast("int").alias("term_id"), "term", F.col("df").cast("long"))


def inverse_document_frequencies(vocabulary: DataFrame, docs: DataFrame) -> DataFrame:
    """Unsmoothed ``ln(N / df)`` per vocabulary term; N is the number of corpus documents."""
    n_docs = docs.select(F.count(F.lit(1)).cast("double")).scalar()
    return vocabulary.select("term_id", "term", F.log(n_docs / F.col("df")).alias("idf"))


def tfidf(term_freqs: DataFrame, docs: DataFrame, idf: DataFrame) -> DataFrame:
    """Length-normalised weights ``idf * tf / n_terms`` for vocabulary terms.

    ``n_terms`` counts all of a document's kept terms, including those outside the
    vocabulary. The vocabulary side is bounded by its term count and broadcast.
    """
    weighted = term_freqs.join(F.broadcast(idf), "term").join(docs, "doc_id")
    return weighted.select(
        "doc_id", "term_id", "term", (F.col("idf") * F.col("tf") / F.col("n_terms")).alias("weight")
    )


def top_k_per_group(df: DataFrame, group_col: str, score_col: str, tie_col: str, k: int, decimals: int | None = SCORE_DECIMALS, rank_col: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest score in each group, ties by ``tie_col``.

    Scores are compared after rounding to ``decimals`` places so that engines with
    different floating-point summation order agree. Spark plans this as a
    ``WindowGroupLimit`` before the window, so each group keeps only ``k`` rows early.
    """
    key = F.round(F.col(score_col), decimals) if decimals is not None else F.col(score_col)
    order = Window.partitionBy(group_col).orderBy(key.desc(), F.col(tie_col).asc())
    return df.withColumn(rank_col, F.row_number().over(order).cast("int")).where(F.col(rank_col) <= k)


def doc_keywords(weights: DataFrame, k: int = 5) -> DataFrame:
    """Each document's ``k`` highest-weighted vocabulary terms: ``(doc_id, rank, term, weight)``."""
    return top_k_per_group(weights, "doc_id", "weight", "term", k).select("doc_id", "rank", "term", "weight")


@dataclass
class Corpus:
    """The stages of the term-weighting chain, each a lazily planned DataFrame."""

    kept_terms: DataFrame  # (doc_id, pos, term) after lemmas and filters
    docs: DataFrame  # (doc_id, n_terms) documents with enough terms
    term_freqs: DataFrame  # (doc_id, term, tf) restricted to those documents
    vocabulary: DataFrame  # (term_id, term, df)
    idf: DataFrame  # (term_id, term, idf)
    weights: DataFrame  # (doc_id, term_id, term, weight)


def terms_of(docs: DataFrame, lemma_forms: DataFrame, stop_words: DataFrame, id_col: str = "doc_id", text_col: str = "body", min_length: int = DEFAULT_MIN_TERM_LENGTH) -> DataFrame:
    """Tokenise, lemmatise and filter: the kept terms ``(doc_id, pos, term)``."""
    return filter_terms(lemmatize(tokenize(docs, id_col, text_col), lemma_forms), stop_words, min_length)


def build_corpus(
    articles: DataFrame,
    lemma_forms: DataFrame,
    stop_words: DataFrame,
    num_terms: int = DEFAULT_NUM_TERMS,
    id_col: str = "doc_id",
    text_col: str = "body",
    min_length: int = DEFAULT_MIN_TERM_LENGTH,
    min_doc_terms: int = DEFAULT_MIN_DOC_TERMS,
) -> Corpus:
    """Run the whole weighting chain: kept terms, corpus documents, tf, vocabulary, idf, tf-idf."""
    kept = terms_of(articles, lemma_forms, stop_words, id_col, text_col, min_length)
    # Every later stage reads the term counts; keep them rather than re-tokenising the corpus.
    counts = count_terms(kept).persist()
    docs = filter_docs(counts, min_doc_terms)
    term_freqs = counts.join(docs.select("doc_id"), "doc_id", "left_semi")
    vocabulary = document_frequencies(term_freqs, num_terms)
    idf = inverse_document_frequencies(vocabulary, docs)
    weights = tfidf(term_freqs, docs, idf)
    return Corpus(kept, docs, term_freqs, vocabulary, idf, weights)


def phrases(kept_terms: DataFrame, least_count: int = 3, least_score: float = 10.83) -> DataFrame:
    """Neighbouring terms that occur together more often than chance has it: ``(first, second, count, score)``.

    ``kept_terms`` is ``(doc_id, pos, term)``; neighbours have consecutive positions. The score
    is Dunning's log-likelihood ratio over the four cells of "first term or not" and "second
    term or not"; 10.83 is its bound for a chance of one in a thousand. Pairs are counted
    with partial sums before any join, so a common term does not skew it.
    """
    following = Window.partitionBy("doc_id").orderBy("pos")
    ahead = kept_terms.withColumn("second", F.lead("term").over(following)).withColumn("next", F.lead("pos").over(following))
    pairs = ahead.where("next = pos + 1").groupBy(F.col("term").alias("first"), "second").agg(F.count("*").alias("count"))
    pairs = staged(pairs, "neighbours")  # read four times below
    total = pairs.select(F.sum("count").cast("double")).scalar()
    firsts = pairs.groupBy("first").agg(F.sum("count").alias("with_first"))
    seconds = pairs.groupBy("second").agg(F.sum("count").alias("with_second"))
    cells = pairs.where(F.col("count") >= least_count).join(firsts, "first").join(seconds, "second").withColumn("total", total)

    def part(observed, row, column):
        return F.when(observed > 0, observed * F.log(observed * F.col("total") / (row * column))).otherwise(0.0)

    both, a, b, n = F.col("count"), F.col("with_first"), F.col("with_second"), F.col("total")
    score = 2 * (part(both, a, b) + part(a - both, a, n - b) + part(b - both, n - a, b) + part(n - a - b + both, n - a, n - b))
    found = cells.where(both * n > a.cast("double") * b).select("first", "second", "count", score.alias("score"))
    return found.where(F.round("score", SCORE_DECIMALS) >= least_score)
