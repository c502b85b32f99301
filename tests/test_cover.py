"""Cover-type parsing, splits and metrics against SQL; decoder and metric goldens; model quality."""

from __future__ import annotations

import pytest
from rows import assert_same_rows, rows_of
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from quarry.operators import classify as C
from quarry.plans import cover as plans
from quarry.sources.cover import parse_plots

EXACT = [
    (plans.cover_rows_parse_query, plans.COVER_ROWS_PARSE_SQL),
    (plans.cover_rows_decode_query, plans.COVER_ROWS_DECODE_SQL),
    (plans.cover_split_query, plans.COVER_SPLIT_SQL),
    (plans.class_priors_query, plans.CLASS_PRIORS_SQL),
    (plans.random_baseline_query, plans.RANDOM_BASELINE_SQL),
    (plans.confusion_matrix_query, plans.CONFUSION_MATRIX_SQL),
    (plans.class_precision_recall_query, plans.CLASS_PRECISION_RECALL_SQL),
    (plans.accuracy_query, plans.ACCURACY_SQL),
]


@pytest.mark.parametrize("query,sql", EXACT, ids=[q.__name__ for q, _ in EXACT])
@pytest.mark.parametrize("which", ["odd", "small"])
def test_matches_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(query(spark, folder), folder, sql)


def _row(numeric, wild, soil, cls):
    bits = [0] * 44
    if wild is not None:
        bits[wild] = 1
    if soil is not None:
        bits[4 + soil] = 1
    return ",".join(str(v) for v in numeric + bits + [cls])


def test_parse_and_decode_goldens(spark):
    # Plot lines made up for the test, including deliberately malformed ones.
    numeric = [1, 274, 15, 30, 2, 1982, 178, 242, 203, 1360]
    lines = [
        (1, _row(numeric, 2, 22, 5)),
        (2, _row(numeric, None, 3, 1)),
        (3, _row(numeric, 1, 3, 8)),
        (4, "NA," + _row(numeric, 1, 3, 2).split(",", 1)[1]),
        (5, _row(numeric, 1, 3, 2).replace(",", ", ", 1)),
        (6, ""),
        (7, _row(numeric, 1, 3, 2) + ",1"),
    ]
    good, bad = parse_plots(spark.createDataFrame(lines, "plot_id long, line string"))
    decoded = {r.plot_id: (r.features, r.label) for r in C.decode_one_hot(good).collect()}
    assert decoded[1] == ([float(v) for v in numeric] + [2.0, 22.0], 4.0)
    assert decoded[2][0][-2:] == [-1.0, 3.0]
    assert sorted(r.plot_id for r in bad.collect()) == [3, 4, 5, 6, 7]


def test_parsing_takes_a_line_apart_once(spark):
    # A plot line made up for the test.
    good, _ = parse_plots(spark.createDataFrame([(1, _row([1] * 10, 2, 22, 5))], "plot_id long, line string"))
    usable = C.decode_one_hot(good).where(C.has_categories())
    assert usable._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    assert usable.count() == 1


def test_metric_goldens(spark):
    preds = spark.createDataFrame([(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (2.0, 1.0)], "label double, prediction double")
    assert rows_of(C.accuracy(preds)) == [(0.5,)]
    pr = {r.label: (r.precision, r.recall) for r in C.precision_recall(preds, spark, 3).collect()}
    assert pr[0.0] == (1.0, 0.5) and pr[1.0] == pytest.approx((1 / 3, 1.0)) and pr[2.0] == (0.0, 0.0)
    labels = spark.createDataFrame(
        [("train", 0.0), ("train", 0.0), ("train", 1.0), ("train", 2.0), ("validation", 1.0), ("validation", 2.0)], "split string, label double"
    )
    assert C.random_baseline(C.class_priors(labels)).first().baseline == pytest.approx(0.25)


@pytest.fixture(scope="module")
def baseline(spark, small):
    return plans.random_baseline_query(spark, small).first().baseline


def test_shallow_tree(spark, small, baseline):
    row = plans.tree_train_query(spark, small).first()
    assert row.depth <= 4 and row.nodes <= 31 and row.test_accuracy > baseline
    preds = plans.tree_predict_query(spark, small)
    ours = C.accuracy_value(preds)
    theirs = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(preds)
    assert ours == pytest.approx(theirs) and ours > baseline
    assert preds.count() == plans.split_plots(spark, small).where(F.col("split") == "test").count()
    cells = plans.tree_confusion_matrix_query(spark, small).collect()
    assert len(cells) == 49 and sum(r.rows for r in cells) == preds.count()
    assert sum(r.rows for r in cells if r.label == r.prediction) == round(ours * preds.count())


@pytest.mark.parametrize("categorical", [False, True])
def test_models_do_not_depend_on_how_the_rows_were_spread(spark, medium, categorical):
    plots = C.with_splits(C.decode_one_hot(parse_plots(spark.read.parquet(f"{medium}/cover_plots.parquet"))[0]), C.SPLIT_80_10_10)
    vectors = C.as_vectors(plots.where(C.has_categories()), categorical)
    trees = [C.tree("gini", 6, 100).fit(C.training_layout(vectors.repartition(parts))).toDebugString.split("\n", 1)[1] for parts in (4, 8)]
    assert trees[0] == trees[1]


def test_grids_and_refit(spark, small, baseline):
    grid = plans.tree_grid_search_query(spark, small).collect()
    assert len(grid) == 8 and all(0 <= r.validation_accuracy <= 1 for r in grid)
    assert all(r.validation_accuracy > baseline for r in grid if r.max_depth == 20)
    refit = plans.tree_refit_holdout_query(spark, small).first()
    assert (refit.impurity, refit.max_depth, refit.max_bins) in {(r.impurity, r.max_depth, r.max_bins) for r in grid}
    assert refit.test_accuracy > baseline
    cat = plans.tree_grid_search_categorical_query(spark, small).collect()
    assert len(cat) == 12 and all(baseline < r.validation_accuracy <= 1 and baseline < r.train_accuracy <= 1 for r in cat)


def test_categorical_tree_and_forest(spark, small, baseline):
    assert plans.tree_train_categorical_query(spark, small).first().test_accuracy > max(0.8, baseline)
    forest = plans.forest_train_query(spark, small).first()
    assert forest.trees == 20 and forest.test_accuracy > 0.8
    cells = plans.forest_confusion_matrix_query(spark, small).collect()
    assert len(cells) == 49
    assert sum(r.rows for r in cells if r.label == r.prediction) / sum(r.rows for r in cells) == pytest.approx(forest.test_accuracy)
    scored = plans.forest_predict_query(spark, small)
    assert scored.where(~F.col("prediction").between(0, 6)).count() == 0
    assert scored.count() > 0


def test_training_job_metrics(spark, small, scratch):
    metrics = {(r.metric, r.label): r.value for r in plans.cover_type_training_query(spark, small).collect()}
    assert len(metrics) == 17
    assert metrics[("tree_accuracy", -1)] > metrics[("baseline", -1)]
    assert metrics[("forest_accuracy", -1)] > 0.8


def test_feature_importance(spark, small):
    rows = plans.cover_feature_importance_query(spark, small).orderBy("feature").collect()
    assert [r.feature for r in rows] == list(range(1, 13)) and len({r.accuracy for r in rows}) == 1
    assert rows[0].accuracy == pytest.approx(plans.forest_train_query(spark, small).first().test_accuracy)
    assert all(r.loss == r.accuracy - r.shuffled_accuracy for r in rows) and max(r.loss for r in rows) > 0.1


def test_only_the_feature_that_a_tree_uses_matters(spark):
    values = [(i, float(i % 2), [float(i % 2)] + [float(i)] * 9 + [1.0, 3.0]) for i in range(200)]
    plots = spark.createDataFrame(values, "plot_id long, label double, features array<double>")
    model = C.tree("gini", 1, 100).fit(C.as_vectors(plots, categorical=True))
    loss = {r.feature: r.loss for r in C.feature_importance(model, plots).collect()}
    assert loss.pop(1) == pytest.approx(0.5, abs=0.1) and set(loss.values()) == {0.0}
