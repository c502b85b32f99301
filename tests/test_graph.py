"""PageRank against SQL, the four-page example and the drop-out rule."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.operators import communities


def _links(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


def test_planted_communities_are_found(spark):
    groups = [[f"{name}{i}" for i in range(6)] for name in "abc"]
    pairs = [(x, y) for group in groups for x in group for y in group if x < y]
    pairs += [("a0", "b0"), ("b1", "c1"), ("alone", "alone")]
    found = dict(map(tuple, communities.link_communities(_links(spark, pairs)).collect()))
    assert found == {page: group[0] for group in [*groups, ["alone"]] for page in group}
    assert communities.link_communities(_links(spark, [])).count() == 0
