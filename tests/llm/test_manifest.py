"""The dataset manifest against a tree built level by level. All rows are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from quarry.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """Root, and for each leaf its siblings as (before, after)."""
    paths = [[] for _ in leaves]
    below = [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        pairs = [leaves[i : i + 2] for i in range(0, len(leaves), 2)]
        for number, members in enumerate(below):
            pair = pairs[number // 2]
            step = ("", "") if len(pair) == 1 else (pair[0], "") if number % 2 else ("", pair[1])
            for leaf in members:
                paths[leaf].append(step)
        below = [sum(below[i : i + 2], []) for i in range(0, len(below), 2)]
        leaves = [digest(*pair) for pair in pairs]
    return leaves[0], paths


@pytest.mark.parametrize("leaves", [1, 2, 3, 5, 8, 13, 100])
def test_places_are_those_of_a_builder_that_completes_nodes_one_after_the_other(leaves):
    tall = manifest.height(leaves)
    done = []

    def complete(level, number):
        if number << level < leaves:
            if level:
                complete(level - 1, 2 * number)
                complete(level - 1, 2 * number + 1)
            done.append((level, number))

    complete(tall, 0)
    assert [int(manifest.place_of(level, number, leaves)) for level, number in done] == list(range(len(done)))


@pytest.mark.parametrize("levels", [12, 2])
def test_proofs_lead_from_every_row_to_the_root(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    parts = {None: [None, 3, 3], "": [1], "a": list(range(41)), "z": list(range(16)), "é": [5, 9]}
    rows = [(i, part, digest(str(part), str(i)), f"kept {i}") for part, ids in parts.items() for i in ids]
    made = manifest.build(spark.createDataFrame(rows, "id long, part string, leaf string, path_note string"))
    trees = {part: tree([digest(str(part), str(i)) for i in ids]) for part, ids in parts.items()}
    root, above = tree([trees[part][0] for part in parts])
    assert made.root == root
    want = [(str(part), str(i), trees[part][0], steps + beyond) for (part, ids), beyond in zip(parts.items(), above, strict=True) for i, steps in zip(ids, trees[part][1], strict=True)]
    proofs = made.proofs().withColumns({"up": manifest.folded(F.col("leaf"), F.col("path")), "wrong": manifest.folded(F.sha2("leaf", 256), F.col("path"))}).collect()
    assert sorted((str(r.part), str(r.id), r.subroot, [tuple(step) for step in r.path]) for r in proofs) == sorted(want)
    assert all(r.up == root != r.wrong and r.path_note == f"kept {r.id}" for r in proofs)


def test_row_digests_and_an_empty_dataset(spark):
    rows = spark.createDataFrame([(1, None, "é:")], "a int, b string, c string")
    assert rows.select(manifest.row_digest(F.col("a"), F.col("b"), F.col("c"))).first()[0] == digest("1:1", "-", "3:é:")
    made = manifest.build(spark.createDataFrame([], "id long, part string, leaf string"))
    assert made.root is None and made.proofs().count() == 0
