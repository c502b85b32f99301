"""Deep trees: the same tree however its growth is divided, exact splits, and repeatable draws."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.operators import trees


@pytest.fixture(scope="module")
def plots(spark):
    # Made up for the test: two measurements and a category with nine values.
    rng = np.random.default_rng(7)
    rows = [(i, float((a > 40) + (c in (1, 4, 8))), [float(a), float(b), float(c)]) for i, (a, b, c) in enumerate(rng.integers(0, (90, 50, 9), (3000, 3)))]
    return spark.createDataFrame(rows, "plot_id long, label double, features array<double>")


@pytest.mark.parametrize("plan", [trees.Plan("gini"), trees.Plan("entropy", 6, tried=2, resampled=True)])
def test_trees_do_not_depend_on_where_their_nodes_are_grown(plots, plan):
    features = np.array([r.features for r in plots.select("features").collect()])
    whole, divided = (trees.fit_trees(plots, [plan, plan], 100, {2: 9}, 3, node_rows) for node_rows in (None, 200))
    assert [len(t.feature) for t in whole.trees] == [len(t.feature) for t in divided.trees]
    assert (whole.classes(features) == divided.classes(features)).all()


def test_a_deep_tree_separates_all_classes(plots):
    model = trees.fit_trees(plots, [trees.Plan("gini"), trees.Plan("gini", 1)], 100, {2: 9}, 3)
    assert model.only(0).transform(plots).where("label != prediction").count() == 0
    assert len(model.trees[1].feature) == 3


def test_nodes_near_the_root_that_are_leaves_are_not_grown_again(plots):
    model = trees.fit_trees(plots, [trees.Plan("gini", 1)], 100, {2: 9}, 3, node_rows=10)
    assert len(model.trees[0].feature) == 3 and model.trees[0].shares.sum(axis=1) == pytest.approx(1)
