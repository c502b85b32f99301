"""Cover-type classification: decoding, repeatable splits, trees, forests and metrics.

Splits come from a hash of the plot id, so they are the same on any layout or engine.
Shallow trees are Spark ML estimators fed by a vector column; deep trees and forests come
from ``quarry.operators.trees``. Both split categorical features as unordered sets.
Metrics are plain aggregations over a ``(label, prediction)`` table, so the same code
scores a fitted model or any other prediction table.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.relational import assign_split, with_global_position
from quarry.operators.trees import Plan, TreeModel, fit_trees
from quarry.session import staged

N_CLASSES = 7
N_NUMERIC = 10
WILDERNESS_VALUES = 4
SOIL_VALUES = 40
SPLIT_80_10_10 = [("train", 0.8), ("validation", 0.1), ("test", 0.1)]
SPLIT_90_10 = [("train", 0.9), ("test", 0.1)]

# The settings compared by the two grid searches.
NUMERIC_GRID = {"impurity": ["gini", "entropy"], "max_depth": [1, 20], "max_bins": [10, 300]}
CATEGORICAL_GRID = {"impurity": ["gini", "entropy"], "max_depth": [10, 20, 30], "max_bins": [40, 300]}


def decode_one_hot(parsed: DataFrame) -> DataFrame:
    """Collapse the wilderness (4) and soil (40) one-hot blocks into two category indexes.

    The index is the 0-based position of the first 1 in the block, or -1 when the
    block has none. 54 features become 12.
    """
    wild = (F.array_position(F.slice("features", N_NUMERIC + 1, WILDERNESS_VALUES), 1.0) - 1).cast("double")
    soil = (F.array_position(F.slice("features", N_NUMERIC + WILDERNESS_VALUES + 1, SOIL_VALUES), 1.0) - 1).cast("double")
    decoded = F.concat(F.slice("features", 1, N_NUMERIC), F.array(wild, soil)).alias("features")
    others = [c for c in parsed.columns if c != "features"]
    return parsed.select("plot_id", decoded, *[c for c in others if c != "plot_id"])


def has_categories() -> F.Column:
    """True when both category indexes of a decoded row are present (not -1)."""
    return (F.element_at("features", N_NUMERIC + 1) >= 0) & (F.element_at("features", N_NUMERIC + 2) >= 0)


def with_splits(df: DataFrame, weights=SPLIT_80_10_10, seed: int = 42) -> DataFrame:
    """Add a ``split`` column from the hash bucket of ``plot_id``."""
    return assign_split(df, "plot_id", weights, seed)


def class_priors(labelled: DataFrame) -> DataFrame:
    """Rows and share of each label within each split: ``(split, label, rows, share)``."""
    counts = labelled.groupBy("split", "label").agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("split")))


def random_baseline(priors: DataFrame, fit_split: str = "train", score_split: str = "validation") -> DataFrame:
    """Accuracy of guessing at training frequencies: ``sum(p_train * p_score)`` matched by label."""
    p = priors.where(F.col("split") == fit_split).select("label", F.col("share").alias("p"))
    q = priors.where(F.col("split") == score_split).select("label", F.col("share").alias("q"))
    return p.join(q, "label").agg(F.coalesce(F.sum(F.col("p") * F.col("q")), F.lit(0.0)).alias("baseline"))


def confusion_matrix(predictions: DataFrame, spark: SparkSession, n_classes: int = N_CLASSES) -> DataFrame:
    """Counts for every (label, prediction) pair of classes, zeros included."""
    cells = spark.range(n_classes * n_classes).select(
        (F.col("id") / n_classes).cast("int").cast("double").alias("label"), (F.col("id") % n_classes).cast("double").alias("prediction")
    )
    counts = predictions.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("rows"))
    return cells.join(counts, ["label", "prediction"], "left").select("label", "prediction", F.coalesce("rows", F.lit(0)).alias("rows"))


def precision_recall(predictions: DataFrame, spark: SparkSession, n_classes: int = N_CLASSES) -> DataFrame:
    """Per class: precision and recall; a zero denominator gives 0."""
    per_class = predictions.agg(
        *[
            agg
            for c in range(n_classes)
            for agg in (
                F.sum(((F.col("label") == c) & (F.col("prediction") == c)).cast("long")).alias(f"tp{c}"),
                F.sum((F.col("prediction") == c).cast("long")).alias(f"pp{c}"),
                F.sum((F.col("label") == c).cast("long")).alias(f"ap{c}"),
            )
        ]
    )
    rows = [
        F.struct(
            F.lit(float(c)).alias("label"),
            F.coalesce(F.try_divide(F.col(f"tp{c}").cast("double"), F.col(f"pp{c}")), F.lit(0.0)).alias("precision"),
            F.coalesce(F.try_divide(F.col(f"tp{c}").cast("double"), F.col(f"ap{c}")), F.lit(0.0)).alias("recall"),
        )
        for c in range(n_classes)
    ]
    return per_class.select(F.inline(F.array(*rows)))


def accuracy(predictions: DataFrame) -> DataFrame:
    """Share of rows whose prediction equals the label."""
    return predictions.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))


def accuracy_value(predictions: DataFrame) -> float:
    return predictions.select(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0] or 0.0


def categorical_metadata(n_features: int = N_NUMERIC + 2) -> dict:
    """``ml_attr`` metadata marking the two decoded category indexes as nominal features."""
    return {
        "ml_attr": {
            "attrs": {
                "numeric": [{"idx": i, "name": f"f{i}"} for i in range(N_NUMERIC)],
                "nominal": [
                    {"idx": N_NUMERIC, "name": "wilderness", "num_vals": WILDERNESS_VALUES},
                    {"idx": N_NUMERIC + 1, "name": "soil", "num_vals": SOIL_VALUES},
                ],
            },
            "num_attrs": n_features,
        }
    }


def as_vectors(df: DataFrame, categorical: bool = False) -> DataFrame:
    """Replace the ``features`` array with an ML vector, declaring categories if asked."""
    vec = array_to_vector("features")
    vec = vec.alias("features", metadata=categorical_metadata()) if categorical else vec.alias("features")
    return df.select(*[c for c in df.columns if c != "features"], vec)


# Decoded features without an order, with their numbers of values.
CATEGORIES = {N_NUMERIC: WILDERNESS_VALUES, N_NUMERIC + 1: SOIL_VALUES}
# Rows of a training partition, and the number of partitions from which on they get larger.
PARTITION_ROWS = 8_192
MOST_PARTITIONS = 50_000


def training_layout(rows: DataFrame) -> DataFrame:
    """Deal rows out by plot and sort them, so that a fit is the same on every machine.

    Spark ML samples split points and rows partition by partition. The number of partitions
    therefore follows from the number of rows alone, not from the cores that happen to be there.
    """
    partitions = min(MOST_PARTITIONS, max(1, -(-rows.count() // PARTITION_ROWS)))
    return rows.repartition(partitions, "plot_id").sortWithinPartitions("plot_id")


def tree(impurity: str = "gini", max_depth: int = 4, max_bins: int = 100, seed: int = 42) -> DecisionTreeClassifier:
    """A shallow tree. Each level is a pass over the rows; for deep trees use ``deep_trees``."""
    return DecisionTreeClassifier(impurity=impurity, maxDepth=max_depth, maxBins=max_bins, seed=seed, labelCol="label", featuresCol="features")


def deep_trees(rows: DataFrame, settings: list[tuple[str, int]], max_bins: int, categorical: bool = False) -> TreeModel:
    """A tree for each ``(impurity, max_depth)``, fitted to all ``rows``."""
    plans = [Plan(impurity, depth) for impurity, depth in settings]
    return fit_trees(rows, plans, max_bins, CATEGORIES if categorical else {}, N_CLASSES)


def forest(rows: DataFrame, trees: int = 20, impurity: str = "entropy", max_depth: int = 30, max_bins: int = 300, seed: int = 42) -> TreeModel:
    """A random forest on decoded features: each tree has its own draw of the rows, each split tries a square-root share of the features."""
    tried = math.ceil(math.sqrt(N_NUMERIC + len(CATEGORIES)))
    return fit_trees(rows, [Plan(impurity, max_depth, tried, resampled=True, seed=seed)] * trees, max_bins, CATEGORIES, N_CLASSES)


def predict(model, vectors: DataFrame) -> DataFrame:
    """``(plot_id, label?, prediction)`` for each row of a vector table."""
    keep = [c for c in ("plot_id", "label") if c in vectors.columns]
    return model.transform(vectors).select(*keep, "prediction")


@dataclass
class GridRow:
    impurity: str
    max_depth: int
    max_bins: int
    train_accuracy: float | None
    validation_accuracy: float


def grid_search(train: DataFrame, validation: DataFrame, grid: dict, score_train: bool = False, categorical: bool = False) -> list[GridRow]:
    """Fit one tree per setting on ``train`` and score ``validation`` (and ``train`` if asked).

    Both inputs should be stored tables. Settings with the same bins are fitted together; rows
    come back in grid order.
    """
    shapes = list(itertools.product(grid["impurity"], grid["max_depth"]))
    fitted = {bins: deep_trees(train, shapes, bins, categorical) for bins in grid["max_bins"]}
    found = []
    for place, (impurity, depth) in enumerate(shapes):
        for bins, models in fitted.items():
            model = models.only(place)
            train_acc = accuracy_value(predict(model, train)) if score_train else None
            found.append(GridRow(impurity, depth, bins, train_acc, accuracy_value(predict(model, validation))))
    return found


def best_setting(rows: list[GridRow]) -> GridRow:
    """Highest validation accuracy; ties by impurity, then depth, then bins, ascending."""
    return sorted(rows, key=lambda r: (-r.validation_accuracy, r.impurity, r.max_depth, r.max_bins))[0]


DEALS = 5


def feature_importance(model, plots: DataFrame, deals: int = DEALS, seed: int = 42) -> DataFrame:
    """How much accuracy a fitted model loses when a feature's values are dealt out anew.

    ``plots (plot_id, label, features)`` has arrays of decoded features. In each deal every plot
    gets a donor, each plot being the donor of one, and its prediction is repeated with one
    feature at a time taken from there. Returns ``feature`` (from 1), ``accuracy``,
    ``shuffled_accuracy`` (the mean over the deals) and ``loss``. Donors follow from a hash of the
    plot ids, so the result is repeatable.
    """
    width = len(plots.select("features").first().features) if not plots.isEmpty() else 0
    placed = with_global_position(plots.select("plot_id", "label", "features"), [F.asc("plot_id")])
    variants = placed.select("plot_id", "label", F.lit(0).alias("feature"), "features")
    for deal in range(deals):
        drawn = with_global_position(plots.select("plot_id", F.col("features").alias("given")), [F.xxhash64("plot_id", F.lit(seed), F.lit(deal)), F.asc("plot_id")])
        pairs = placed.join(drawn.select("position", "given"), "position").withColumn("feature", F.explode(F.sequence(F.lit(1), F.lit(width))))
        replaced = F.transform("features", lambda value, i: F.when(i + 1 == F.col("feature"), F.get("given", i)).otherwise(value))
        variants = variants.union(pairs.select("plot_id", "label", "feature", replaced.alias("features")))
    scored = model.transform(as_vectors(variants, categorical=True))
    shares = scored.groupBy("feature").agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("shuffled_accuracy"))
    shares = staged(shares, "feature-accuracy")
    whole = shares.where("feature = 0").first()
    accuracy = F.lit(whole.shuffled_accuracy if whole else None).cast("double")
    return shares.where("feature > 0").select("feature", accuracy.alias("accuracy"), "shuffled_accuracy", (accuracy - F.col("shuffled_accuracy")).alias("loss"))
