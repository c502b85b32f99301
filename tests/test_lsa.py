"""LSA: singular values against NumPy, factor identities, and searches against brute force."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from rows import assert_same_rows
from rows import sql_rows as duck

from quarry.operators import linalg, lsa
from quarry.plans import lsa as plans
from quarry.plans.text import CORPUS_CHAIN_SQL, load_corpus


def dense_matrix(corpus):
    docs = sorted(r.doc_id for r in corpus.docs.select("doc_id").collect())
    vocab = {r.term_id: r.term for r in corpus.vocabulary.collect()}
    pos = {d: i for i, d in enumerate(docs)}
    a = np.zeros((len(docs), len(vocab)))
    for r in corpus.weights.collect():
        a[pos[r.doc_id], r.term_id] = r.weight
    return a, docs, vocab


@pytest.fixture(scope="module", params=["odd", "small"])
def fitted(request, spark):
    folder = request.getfixturevalue(request.param)
    corpus = load_corpus(spark, folder)
    factors = lsa.factorise(spark, corpus)
    a, docs, vocab = dense_matrix(corpus)
    return folder, corpus, factors, a, docs, vocab


def top_ids(scores, ids, n=10):
    order = sorted(range(len(ids)), key=lambda i: (-round(scores[i], 6), ids[i]))
    return [ids[i] for i in order[:n]]


def test_singular_values_and_factor_identities(spark, fitted):
    _, _, factors, a, docs, _ = fitted
    exact = np.linalg.svd(a, compute_uv=False)[:10]
    exact = exact[exact > 1e-10 * exact[0]]
    assert np.allclose(factors.sigma, exact, rtol=1e-9, atol=1e-12)
    sig = {r.concept: r.sigma for r in factors.sigmas.collect()}
    assert [sig[i] for i in range(len(sig))] == pytest.approx(list(exact), rel=1e-9)
    v = factors.v
    assert np.allclose(v.T @ v, np.eye(v.shape[1]), atol=1e-9)
    for c in range(v.shape[1]):
        assert v[np.argmax(np.abs(v[:, c])), c] > 0
    coords = np.zeros((len(docs), v.shape[1]))
    pos = {d: i for i, d in enumerate(docs)}
    rows = factors.coords.collect()
    assert len(rows) == len(docs) * v.shape[1]
    for r in rows:
        coords[pos[r.doc_id], r.concept] = r.value
    assert np.allclose(coords, a @ v, atol=1e-9)
    u = coords / factors.sigma
    assert np.allclose(u.T @ u, np.eye(v.shape[1]), atol=1e-8)


def test_top_terms_and_docs(spark, fitted):
    _, corpus, factors, a, docs, vocab = fitted
    terms = [vocab[i] for i in range(len(vocab))]
    got_terms = {}
    for r in lsa.concept_top_terms(factors).collect():
        got_terms.setdefault(r.concept, []).append((r.rank, r.term))
    u = (a @ factors.v) / factors.sigma
    got_docs = {}
    for r in lsa.concept_top_docs(factors).collect():
        got_docs.setdefault(r.concept, []).append((r.rank, r.doc_id))
    for c in range(len(factors.sigma)):
        assert [t for _, t in sorted(got_terms[c])] == top_ids(factors.v[:, c], terms)
        assert [d for _, d in sorted(got_docs[c])] == top_ids(u[:, c], docs)
    summary = {r.concept: r for r in lsa.concept_summary(factors).collect()}
    assert summary[0].terms == ", ".join(t for _, t in sorted(got_terms[0]))
    assert summary[0].docs == ", ".join(str(d) for _, d in sorted(got_docs[0]))


def test_searches_match_brute_force(spark, fitted):
    folder, corpus, factors, a, docs, vocab = fitted
    terms = [vocab[i] for i in range(len(vocab))]
    v, s = factors.v, factors.sigma
    coords = a @ v
    term_rows = v * s
    term_norm = np.linalg.norm(term_rows, axis=1)
    keep_t = term_norm > 0
    unit_t = term_rows[keep_t] / term_norm[keep_t, None]
    kept_terms = [t for t, k in zip(terms, keep_t) if k]
    query = unit_t[kept_terms.index(terms[0])]
    got = [r.term for r in sorted(plans.related_terms_query(spark, folder).collect(), key=lambda r: r.rank)]
    assert got == top_ids(unit_t @ query, kept_terms)
    assert got[0] == terms[0] or round(float(unit_t[kept_terms.index(got[0])] @ query), 6) == 1.0

    doc_norm = np.linalg.norm(coords, axis=1)
    keep_d = doc_norm > 0
    unit_d = coords[keep_d] / doc_norm[keep_d, None]
    kept_docs = [d for d, k in zip(docs, keep_d) if k]
    got = [r.doc_id for r in sorted(plans.related_docs_query(spark, folder).collect(), key=lambda r: r.rank)]
    assert got == top_ids(unit_d @ unit_d[0], kept_docs)

    got = [r.doc_id for r in sorted(plans.docs_for_term_query(spark, folder).collect(), key=lambda r: r.rank)]
    assert got == top_ids(coords @ v[0], docs)


def test_query_vector_matches_sql(spark, odd, small):
    for folder in (odd, small):
        assert_same_rows(plans.query_vector_query(spark, folder), folder, plans.QUERY_VECTOR_SQL)


def test_docs_for_query_match_brute_force(spark, fitted):
    folder, corpus, factors, a, docs, vocab = fitted
    vectors = plans._query_vectors(spark, folder, corpus).collect()
    q = {}
    for r in vectors:
        q.setdefault(r.query_id, np.zeros(len(factors.sigma)))
        q[r.query_id] += r.idf * factors.v[r.term_id]
    coords = a @ factors.v
    got = {}
    for r in plans.docs_for_query_query(spark, folder).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.doc_id))
    assert set(got) == set(q)
    for qid, vec in q.items():
        assert [d for _, d in sorted(got[qid])] == top_ids(coords @ vec, docs)


@pytest.mark.parametrize("which", ["small", "medium"])
def test_large_setting_within_one_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    corpus = load_corpus(spark, folder, num_terms=plans.LARGE_VOCABULARY)
    a, _, _ = dense_matrix(corpus)
    exact = np.sqrt(np.clip(np.linalg.eigvalsh(a @ a.T)[::-1][:100], 0, None))
    exact = exact[exact > 1e-10 * exact[0]]
    got = lsa.factorise(spark, corpus, 100, method="iterative").sigma
    assert len(got) == len(exact)
    assert np.all(np.abs(got - exact) <= 0.01 * exact)


def test_docs_for_query_in_small_slices_and_passes(spark, fitted):
    folder, corpus, factors, a, docs, vocab = fitted
    vectors = plans._query_vectors(spark, folder, corpus)
    whole = sorted(lsa.docs_for_queries(factors, vectors).collect())
    sliced = sorted(lsa.docs_for_queries(factors, vectors, query_block=4, target_block=50).collect())
    assert [(r.query_id, r.rank, r.doc_id) for r in sliced] == [(r.query_id, r.rank, r.doc_id) for r in whole]


@pytest.mark.parametrize("method", ["exact", "iterative"])
def test_zero_singular_values_are_left_out(spark, method):
    # Three articles made up for the test, two of them equal, so the matrix has rank two.
    entries = [(1, 0, 0.6), (1, 1, 0.8), (2, 0, 0.6), (2, 1, 0.8), (3, 2, 1.0)]
    packed = lsa.pack_rows(spark.createDataFrame(entries, "doc_id long, term_id int, weight double"), "doc_id", "term_id", "weight")
    find = lsa.exact_right_factors if method == "exact" else lambda *a: lsa.iterative_right_factors(spark, *a)
    sigma, vectors = find(packed, 5, 5)
    assert np.allclose(sigma, [2**0.5, 1.0]) and vectors.shape == (5, 2)


@pytest.mark.parametrize("scale", ["odd", "small"])
def test_new_articles_match_earlier_ones_in_their_space(spark, request, scale):
    folder = request.getfixturevalue(scale)
    got = {}
    for row in plans.new_article_matches_query(spark, folder).orderBy("doc_id", "rank").collect():
        got.setdefault(row.doc_id, []).append((row.match_id, row.score))

    # The same with dense matrices: idf and V from the earlier articles alone.
    (kept,) = duck(folder, CORPUS_CHAIN_SQL + "SELECT list((doc_id, term)) FROM kept")[0]
    new = {i for i, in duck(folder, "SELECT doc_id FROM articles WHERE published_at >= '2026-01-01'")}
    docs = {}
    for doc_id, term in kept:
        docs.setdefault(doc_id, []).append(term)
    docs = {i: terms for i, terms in docs.items() if len(terms) > 1}
    df = Counter(term for i, terms in docs.items() if i not in new for term in set(terms))
    vocabulary = sorted(df, key=lambda term: (-df[term], term))[:500]
    idf = np.log(len(docs.keys() - new) / np.array([df[term] for term in vocabulary]))
    ids = sorted(docs)
    weights = np.array([[docs[i].count(term) / len(docs[i]) for term in vocabulary] for i in ids]) * idf
    old = np.array([i not in new for i in ids])
    v = np.linalg.svd(weights[old])[2][:10].T
    coords = weights @ v
    length = np.linalg.norm(coords, axis=1)
    unit = coords / np.maximum(length, 1e-12)[:, None]
    earlier = [k for k in range(len(ids)) if old[k] and length[k] >= 1e-9]
    wanted = [k for k in range(len(ids)) if not old[k] and length[k] >= 1e-9]
    assert set(got) == {ids[k] for k in wanted} and wanted
    for k in wanted:
        scores = unit[earlier] @ unit[k]
        best = top_ids(scores, [ids[e] for e in earlier])
        assert [score for _, score in got[ids[k]]] == pytest.approx(sorted(scores, reverse=True)[:10], abs=1e-6)
        assert len(set(best) & {match for match, _ in got[ids[k]]}) >= 9  # the last may differ by rounding


def test_sparse_products_take_some_rows_at_a_time():
    rows = [np.arange(n % 300) for n in range(5_000)]
    batch = pd.DataFrame({"idx": rows, "val": [row.astype(float) for row in rows]})
    parts = list(linalg._row_blocks(batch, 300))
    assert [i for part, _ in parts for i in range(part.start, part.stop)] == list(range(5_000))
    assert sum(len(values) for _, (_, _, values, _) in parts) == sum(map(len, rows))
    assert max(len(values) for _, (_, _, values, _) in parts) * 300 <= linalg.PRODUCT_VALUES
    assert [part for part, _ in linalg._row_blocks(batch.iloc[:3], 10 * linalg.PRODUCT_VALUES)] == [slice(0, 1), slice(1, 2), slice(2, 3)]
