"""Toxicity scores by a classifier chain of logistic regressions.

The categories are predicted one after another. Each linear model sees which word
beginnings a text holds, and the probabilities of all earlier categories. For training,
those probabilities come from models that have not seen the row (out-of-fold predictions),
so later models learn how far to trust them.

Word beginnings are chosen by how well they tell the category, counted with Spark on the
labelled rows. The models are fitted in NumPy on a sample of bounded size, and every text
is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root, ship_package

FOLDS = 3
# Most labelled rows that the models are fitted on, the first by a hash of their id.
LABELLED_ROWS = 20_000
# Word beginnings that are chosen for each category.
FEATURES = 300
# Least chi-squared statistic of a chosen word beginning; chance seldom reaches it.
TELLING = 30
MARKS = str.maketrans(dict.fromkeys(".,;:!?\"()", " "))


def word_beginnings(text: str) -> set[str]:
    """The words of a text in lower case, cut to their first four, five and eight characters."""
    words = set(text.lower().translate(MARKS).split())
    return {word[:4] for word in words} | {word[:5] for word in words} | {word[:8] for word in words}


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [list(word_beginnings(text.as_py() or "")) for text in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(pa.string()))], names=["doc_id", "words"])


def logistic_fit(rows: np.ndarray, target: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton's method; the last one is the intercept."""
    rows = np.column_stack([rows, np.ones(len(rows), rows.dtype)])
    weights = np.zeros(rows.shape[1])
    penalty = np.full(len(weights), ridge)
    penalty[-1] = 1e-6
    for _ in range(12):
        chance = _chance(rows @ weights)
        slope = rows.T @ (target - chance) - penalty * weights
        curve = (rows * np.maximum(chance * (1 - chance), 1e-6)[:, None].astype(rows.dtype)).T @ rows
        step = np.linalg.solve(curve + np.diag(penalty), slope)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _chance(score):
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


@dataclass
class Chain:
    """For each category in turn: weights of word beginnings, of earlier probabilities, and an intercept."""

    categories: list[str]
    words: list[dict[str, float]]
    earlier: list[list[float]]
    intercepts: list[float]

    def probabilities(self, text: str) -> list[float]:
        """The probability of each category for one text."""
        found, known = word_beginnings(text), []
        for words, earlier, intercept in zip(self.words, self.earlier, self.intercepts, strict=True):
            score = intercept + sum(words[w] for w in words.keys() & found) + sum(a * b for a, b in zip(earlier, known, strict=True))
            known.append(float(_chance(score)))
        return known

    def score(self, documents: DataFrame) -> DataFrame:
        """``doc_id`` and the probability of each category, in a column ``p_<category>``.

        Takes ``doc_id`` and ``text``; other columns are ignored. A null text counts as
        empty, and every row gets its scores.
        """
        ship_package(documents.sparkSession)
        names = [f"p_{category}" for category in self.categories]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = np.array([self.probabilities(text.as_py() or "") for text in batch["text"]]).reshape(-1, len(names))
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, scores.T)], names=["doc_id", *names])

        schema = ", ".join(["doc_id long", *[f"{name} double" for name in names]])
        return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def _telling(rows: DataFrame, category: str, total: int, positive: float) -> list[str]:
    """The word beginnings that depend most on a category, by the chi-squared statistic."""
    counts = rows.select(F.explode("words").alias("word"), category).groupBy("word").agg(F.count("*").alias("n"), F.sum(category).alias("k")).where("n >= 3")
    n, k = F.col("n"), F.col("k")
    excess = k * total - n * positive
    chi_squared = excess * excess * total / (n * (total - n + 1) * positive * (total - positive) + 1)
    told = counts.withColumn("told", chi_squared).where(F.col("told") >= TELLING)
    return [row.word for row in told.orderBy(F.desc("told"), "word").limit(FEATURES).collect()]


def fit(documents: DataFrame, labels: DataFrame, categories: Sequence[str], most_rows: int = LABELLED_ROWS) -> Chain:
    """Fit a chain on the documents that have labels: ``doc_id`` and a 0/1 column for each category.

    Labels with a null are left out, and at most ``most_rows`` labelled documents are used.
    Without any, every probability is one half.
    """
    ship_package(documents.sparkSession)
    checkpoint_root(documents.sparkSession)
    names = [f"is_{category}" for category in categories]
    known = labels.select(F.col("doc_id").cast("long"), *[F.col(c).cast("double").alias(n) for c, n in zip(categories, names, strict=True)]).dropna()
    chosen = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")  # at most most_rows ids
    rows = texts.mapInArrow(_beginnings, "doc_id long, words array<string>").join(chosen, "doc_id").checkpoint()
    total = rows.count()
    sums = rows.agg(*[F.coalesce(F.sum(name), F.lit(0.0)) for name in names]).first()
    telling = [_telling(rows, name, total, positive) for name, positive in zip(names, sums, strict=True)]

    vocabulary = sorted({word for words in telling for word in words})
    place = {word: i for i, word in enumerate(vocabulary)}
    own = rows.select("doc_id", F.array_intersect("words", F.array(*map(F.lit, vocabulary)).cast("array<string>")).alias("words"), *names).orderBy("doc_id").toArrow()
    grid = np.zeros((total, len(vocabulary)), np.float32)
    for i, words in enumerate(own["words"].to_pylist()):
        grid[i, [place[word] for word in words]] = 1
    fold = np.arange(total) % FOLDS
    chain = Chain(list(categories), [], [], [])
    before = np.zeros((total, 0), np.float32)
    for name, words in zip(names, telling, strict=True):
        target = own[name].to_numpy()
        seen = np.column_stack([grid[:, [place[word] for word in words]], before])
        weights = logistic_fit(seen, target)
        chain.words.append(dict(zip(words, weights.tolist(), strict=False)))
        chain.earlier.append(weights[len(words) : -1].tolist())
        chain.intercepts.append(float(weights[-1]))
        held_out = np.zeros(total, np.float32)
        for part in range(FOLDS if name != names[-1] else 0):
            model = logistic_fit(seen[fold != part], target[fold != part])
            held_out[fold == part] = _chance(seen[fold == part] @ model[:-1] + model[-1])
        before = np.column_stack([before, held_out])
    return chain
