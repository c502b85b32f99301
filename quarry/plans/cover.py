"""Cover-type jobs over ``cover_plots`` and ``plots_to_score``.

Parsing, splitting and metrics are exact and have reference SQL. Model queries fit
trees and forests with the classic settings and report their figures.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import classify as C
from quarry.session import scratch_path, staged
from quarry.sources.cover import PLOT_SCHEMA, parse_plots
from quarry.sources.tables import spread


def read_plots(spark: SparkSession, path: str) -> DataFrame:
    """Plot lines read with an explicit schema, spread over the cores for model fitting."""
    return spread(spark.read.schema(PLOT_SCHEMA).parquet(path))


def parsed(spark, folder) -> DataFrame:
    return parse_plots(read_plots(spark, f"{folder.rstrip('/')}/cover_plots.parquet"))[0]


def split_plots(spark, folder, weights=C.SPLIT_80_10_10) -> DataFrame:
    return C.with_splits(parsed(spark, folder), weights)


def stand_in_predictions(spark, folder) -> DataFrame:
    """A fixed prediction over the test plots, for checking metrics: the label, shifted by
    one class on every fifth plot id."""
    test = split_plots(spark, folder).where(F.col("split") == "test")
    shifted = (F.col("label") + 1) % C.N_CLASSES
    return test.select("plot_id", "label", F.when(F.col("plot_id") % 5 != 0, F.col("label")).otherwise(shifted).alias("prediction"))


def cover_rows_parse_query(spark, folder):
    """Labelled plot lines parsed into 54 features and a 0-based class.

    Lines that do not parse are written, with plot and reason, to a new folder
    ``cover-quarantine-...`` beside the checkpoints.
    """
    good, bad = parse_plots(read_plots(spark, f"{folder.rstrip('/')}/cover_plots.parquet"))
    bad.write.parquet(scratch_path(spark, "cover-quarantine"))
    return good


def cover_rows_decode_query(spark, folder):
    """Parsed plots with the two one-hot blocks collapsed to category indexes (12 features)."""
    return C.decode_one_hot(parsed(spark, folder))


def cover_split_query(spark, folder):
    """Each parsed plot with its repeatable 80/10/10 split name."""
    return split_plots(spark, folder).select("plot_id", "split")


def class_priors_query(spark, folder):
    """Rows and share of each class within each split."""
    return C.class_priors(split_plots(spark, folder))


def random_baseline_query(spark, folder):
    """Accuracy of guessing classes at training frequencies, scored on validation."""
    return C.random_baseline(C.class_priors(split_plots(spark, folder)))


def confusion_matrix_query(spark, folder):
    """True against predicted class counts for a fixed stand-in prediction on the test plots."""
    return C.confusion_matrix(stand_in_predictions(spark, folder), spark)


def class_precision_recall_query(spark, folder):
    """Per-class precision and recall for the stand-in prediction on the test plots."""
    return C.precision_recall(stand_in_predictions(spark, folder), spark)


def accuracy_query(spark, folder):
    """Share of test plots the stand-in prediction gets right."""
    return C.accuracy(stand_in_predictions(spark, folder))


def _numeric_splits(spark, folder):
    vectors = staged(C.as_vectors(split_plots(spark, folder)), "plots")
    return vectors, C.training_layout(vectors.where(F.col("split") == "train")), vectors.where(F.col("split") == "validation"), vectors.where(F.col("split") == "test")


def decoded_with_categories(spark, folder, weights=C.SPLIT_80_10_10) -> DataFrame:
    """Decoded plots with both category indexes present, as categorical vectors, with splits."""
    decoded = C.decode_one_hot(split_plots(spark, folder, weights)).where(C.has_categories())
    return staged(C.as_vectors(decoded, categorical=True), "plots")


def tree_train_query(spark, folder):
    """Shallow tree (gini, depth 4, 100 bins) on 54 numeric features: size and test accuracy."""
    _, train, _, test = _numeric_splits(spark, folder)
    model = C.tree("gini", 4, 100).fit(train)
    acc = C.accuracy(C.predict(model, test))
    return acc.select(
        F.lit(model.depth).cast("int").alias("depth"), F.lit(model.numNodes).cast("int").alias("nodes"), F.col("accuracy").alias("test_accuracy")
    )


def tree_predict_query(spark, folder):
    """The shallow tree's class for every test plot, beside its true class."""
    _, train, _, test = _numeric_splits(spark, folder)
    return C.predict(C.tree("gini", 4, 100).fit(train), test).select("plot_id", "label", "prediction")


def tree_confusion_matrix_query(spark, folder):
    """Counts of true against predicted class for the shallow tree on the test plots."""
    return C.confusion_matrix(tree_predict_query(spark, folder), spark)


def tree_train_categorical_query(spark, folder):
    """Deep tree (entropy, depth 30, 300 bins) with wilderness and soil as categories."""
    data = decoded_with_categories(spark, folder)
    model = C.deep_trees(data.where(F.col("split") == "train"), [("entropy", 30)], 300, categorical=True)
    return C.accuracy(C.predict(model, data.where(F.col("split") == "test"))).select(F.col("accuracy").alias("test_accuracy"))


GRID_SCHEMA = T.StructType(
    [
        T.StructField("impurity", T.StringType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("max_bins", T.IntegerType()),
        T.StructField("validation_accuracy", T.DoubleType()),
    ]
)
CATEGORICAL_GRID_SCHEMA = T.StructType(GRID_SCHEMA.fields[:3] + [T.StructField("train_accuracy", T.DoubleType()), GRID_SCHEMA.fields[3]])


def _numeric_grid(spark, folder):
    vectors = staged(C.as_vectors(split_plots(spark, folder)), "plots")
    return C.grid_search(vectors.where(F.col("split") == "train"), vectors.where(F.col("split") == "validation"), C.NUMERIC_GRID), vectors


def tree_grid_search_query(spark, folder):
    """Validation accuracy of eight tree settings on the 54 raw features."""
    rows = _numeric_grid(spark, folder)[0]
    return spark.createDataFrame([(r.impurity, r.max_depth, r.max_bins, r.validation_accuracy) for r in rows], GRID_SCHEMA)


def tree_grid_search_categorical_query(spark, folder):
    """Training and validation accuracy of twelve tree settings with categorical features."""
    data = decoded_with_categories(spark, folder)
    rows = C.grid_search(
        data.where(F.col("split") == "train"), data.where(F.col("split") == "validation"), C.CATEGORICAL_GRID, score_train=True, categorical=True
    )
    return spark.createDataFrame(
        [(r.impurity, r.max_depth, r.max_bins, r.train_accuracy, r.validation_accuracy) for r in rows], CATEGORICAL_GRID_SCHEMA
    )


def tree_refit_holdout_query(spark, folder):
    """Refit the numeric grid's winner on train plus validation; test and fit accuracy."""
    rows, vectors = _numeric_grid(spark, folder)
    best = C.best_setting(rows)
    fit_rows = vectors.where(F.col("split").isin("train", "validation"))
    model = C.deep_trees(fit_rows, [(best.impurity, best.max_depth)], best.max_bins)
    test_acc = C.accuracy_value(C.predict(model, vectors.where(F.col("split") == "test")))
    fit_acc = C.accuracy_value(C.predict(model, fit_rows))
    schema = "impurity string, max_depth int, max_bins int, test_accuracy double, fit_accuracy double"
    return spark.createDataFrame([(best.impurity, best.max_depth, best.max_bins, test_acc, fit_acc)], schema)


def _forest_model(spark, folder):
    data = decoded_with_categories(spark, folder, C.SPLIT_90_10)
    model = C.forest(data.where(F.col("split") == "train"))
    return model, data


def forest_train_query(spark, folder):
    """Test accuracy of the 20-tree forest on the decoded features with a 90/10 split."""
    model, data = _forest_model(spark, folder)
    acc = C.accuracy(C.predict(model, data.where(F.col("split") == "test")))
    return acc.select(F.lit(len(model.trees)).cast("int").alias("trees"), F.col("accuracy").alias("test_accuracy"))


def score_plots(spark: SparkSession, model, plots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Predict classes for unlabelled plot lines; returns predictions and quarantine.

    Lines that do not parse, and plots with a missing category, go to the quarantine.
    """
    good, bad = parse_plots(plots, labelled=False)
    decoded = C.decode_one_hot(good)
    missing = decoded.where(~C.has_categories()).join(plots, "plot_id").select("plot_id", "line", F.lit("missing category").alias("reason"))
    usable = C.as_vectors(decoded.where(C.has_categories()), categorical=True)
    return C.predict(model, usable).select("plot_id", "prediction"), bad.unionByName(missing)


def forest_confusion_matrix_query(spark, folder):
    """Counts of true against predicted class for the forest on its test plots."""
    model, data = _forest_model(spark, folder)
    return C.confusion_matrix(C.predict(model, data.where(F.col("split") == "test")), spark)


def cover_feature_importance_query(spark, folder):
    """The accuracy that the forest loses on its test plots without each of the 12 decoded features."""
    model, data = _forest_model(spark, folder)
    test = data.where(F.col("split") == "test").withColumn("features", vector_to_array("features"))
    return C.feature_importance(model, test)


def forest_predict_query(spark, folder):
    """The forest's class for every valid unlabelled plot with both categories present.

    The other plots are written, with their reason, to a new folder ``score-quarantine-...``
    beside the checkpoints.
    """
    model, _ = _forest_model(spark, folder)
    scored, bad = score_plots(spark, model, read_plots(spark, f"{folder.rstrip('/')}/plots_to_score.parquet"))
    bad.write.parquet(scratch_path(spark, "score-quarantine"))
    return scored


def cover_type_training(spark: SparkSession, plots_path: str, out_dir: str, seed: int = 42) -> DataFrame:
    """End to end: parse, quarantine, split, fit the shallow tree and the forest, write metrics.

    Writes ``quarantine`` and ``metrics`` under ``out_dir``; metrics rows are
    ``(metric, label, value)``: tree accuracy, per-class precision and recall of the
    tree, the guessing baseline and the forest accuracy.
    """
    good, bad = parse_plots(read_plots(spark, plots_path))
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    labelled = C.with_splits(good, C.SPLIT_80_10_10, seed)
    vectors = staged(C.as_vectors(labelled), "plots")
    train = C.training_layout(vectors.where(F.col("split") == "train"))
    test = vectors.where(F.col("split") == "test")
    tree_model = C.tree("gini", 4, 100, seed).fit(train)
    tree_pred = C.predict(tree_model, test).persist()
    priors = C.class_priors(labelled)
    forest_data = C.decode_one_hot(C.with_splits(good, C.SPLIT_90_10, seed)).where(C.has_categories())
    forest_vectors = staged(C.as_vectors(forest_data, categorical=True), "plots")
    forest_model = C.forest(forest_vectors.where(F.col("split") == "train"), seed=seed)
    forest_acc = C.accuracy(C.predict(forest_model, forest_vectors.where(F.col("split") == "test")))

    def metric(name: str, df: DataFrame, col: str) -> DataFrame:
        return df.select(F.lit(name).alias("metric"), F.lit(-1).alias("label"), F.col(col).alias("value"))

    pr = C.precision_recall(tree_pred, spark)
    metrics = (
        metric("tree_accuracy", C.accuracy(tree_pred), "accuracy")
        .unionByName(pr.select(F.lit("precision").alias("metric"), F.col("label").cast("int").alias("label"), F.col("precision").alias("value")))
        .unionByName(pr.select(F.lit("recall").alias("metric"), F.col("label").cast("int").alias("label"), F.col("recall").alias("value")))
        .unionByName(metric("baseline", C.random_baseline(priors), "baseline"))
        .unionByName(metric("forest_accuracy", forest_acc, "accuracy"))
    )
    metrics.write.mode("overwrite").parquet(f"{out_dir}/metrics")
    tree_pred.unpersist()
    return spark.read.parquet(f"{out_dir}/metrics")


def cover_type_training_query(spark, folder):
    """The end-to-end training job's metrics table, written under the checkpoint folder."""
    return cover_type_training(spark, f"{folder.rstrip('/')}/cover_plots.parquet", scratch_path(spark, "cover-type"))


# Reference SQL for the exact cover-type queries (seed 42, 80/10/10 split).
COVER_ROWS_PARSE_SQL = """
WITH s AS (SELECT plot_id, string_split(line, ',') AS f FROM cover_plots)
SELECT plot_id, list_transform(f[1:54], lambda x: CAST(x AS DOUBLE)) AS features, CAST(f[55] AS DOUBLE) - 1 AS label
FROM s
WHERE len(f) = 55 AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '-?[0-9]+')))
  AND TRY_CAST(f[55] AS DOUBLE) BETWEEN 1 AND 7
"""

COVER_ROWS_DECODE_SQL = f"""
SELECT plot_id,
  list_concat(features[1:10], [CAST(coalesce(list_position(features[11:14], 1.0), 0) - 1 AS DOUBLE),
                               CAST(coalesce(list_position(features[15:54], 1.0), 0) - 1 AS DOUBLE)]) AS features,
  label
FROM ({COVER_ROWS_PARSE_SQL})
"""

COVER_SPLIT_SQL = f"""
SELECT plot_id, CASE WHEN b < 8000 THEN 'train' WHEN b < 9000 THEN 'validation' ELSE 'test' END AS split
FROM (SELECT plot_id, CAST(('0x' || substr(md5('42:' || CAST(plot_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 AS b
      FROM ({COVER_ROWS_PARSE_SQL}))
"""

CLASS_PRIORS_SQL = f"""
WITH l AS (SELECT p.label, s.split FROM ({COVER_ROWS_PARSE_SQL}) p JOIN ({COVER_SPLIT_SQL}) s USING (plot_id))
SELECT split, label, CAST(count(*) AS BIGINT) AS rows, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM l GROUP BY split, label
"""

RANDOM_BASELINE_SQL = f"""
WITH p AS ({CLASS_PRIORS_SQL})
SELECT coalesce(sum(a.share * b.share), 0.0) AS baseline
FROM p a JOIN p b ON a.label = b.label AND a.split = 'train' AND b.split = 'validation'
"""

STAND_IN_PREDICTIONS_SQL = f"""
SELECT p.plot_id, p.label, CASE WHEN p.plot_id % 5 <> 0 THEN p.label ELSE (p.label + 1) % 7 END AS prediction
FROM ({COVER_ROWS_PARSE_SQL}) p JOIN ({COVER_SPLIT_SQL}) s USING (plot_id) WHERE s.split = 'test'
"""

CONFUSION_MATRIX_SQL = f"""
WITH p AS ({STAND_IN_PREDICTIONS_SQL}),
cells AS (SELECT CAST(l AS DOUBLE) AS label, CAST(q AS DOUBLE) AS prediction FROM range(7) a(l), range(7) b(q))
SELECT c.label, c.prediction, CAST(count(p.plot_id) AS BIGINT) AS rows
FROM cells c LEFT JOIN p ON c.label = p.label AND c.prediction = p.prediction GROUP BY c.label, c.prediction
"""

CLASS_PRECISION_RECALL_SQL = f"""
WITH p AS ({STAND_IN_PREDICTIONS_SQL}), c AS (SELECT CAST(range AS DOUBLE) AS label FROM range(7))
SELECT c.label,
  coalesce(sum(CASE WHEN p.label = c.label AND p.prediction = c.label THEN 1 ELSE 0 END)
           / nullif(sum(CASE WHEN p.prediction = c.label THEN 1 ELSE 0 END), 0), 0.0) AS precision,
  coalesce(sum(CASE WHEN p.label = c.label AND p.prediction = c.label THEN 1 ELSE 0 END)
           / nullif(sum(CASE WHEN p.label = c.label THEN 1 ELSE 0 END), 0), 0.0) AS recall
FROM c, p GROUP BY c.label
"""

ACCURACY_SQL = f"SELECT avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy FROM ({STAND_IN_PREDICTIONS_SQL})"
