"""A Merkle manifest of a dataset: one root that vouches for every row.

The rows of each part of the dataset (such as a language) are the leaves of a binary tree,
and the roots of the parts, in order, are the leaves of another. A node is the SHA-256 of its
one or two children's hex digests.

The nodes are kept as a log in postorder, the order in which a builder that takes one leaf
after the other completes them. As ``place_of`` gives the place of any node from its level, its
number and the number of leaves alone, builders need not wait for each other: each takes an
aligned run of ``2 ** LEVELS`` leaves and writes its nodes with their places in the whole tree's log.
The roots of the runs are the leaves of the next tier of builders, until one node is left. A
proof is read back likewise: the places of a leaf's siblings are computed, not searched by
walking the tree.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from quarry.functions.sizing import broadcast_if_small
from quarry.operators.relational import with_global_position
from quarry.session import scratch_path, ship_package

LEVELS = 12  # of one tier


def row_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and the value; a null as ``-``."""
    values = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]).cast("binary"), 256)


def height(leaves: int) -> int:
    """Levels above the leaves of a tree."""
    return max(0, int(leaves) - 1).bit_length()


def place_of(level, number, leaves: int):
    """Places of nodes in the postorder log of a tree; ``level`` and ``number`` may be arrays.

    Before a node stand all nodes that the leaves to its left complete, of which level j has
    ``left >> j``, and its own descendants; the last node of a level may have fewer of them.
    """
    level, number = np.asarray(level, np.int64), np.asarray(number, np.int64)
    left = number << level
    own = np.minimum(leaves - left, np.int64(1) << level)
    levels = range(height(leaves) + 1)
    before = sum(left >> j for j in levels)
    below = sum(np.where(j <= level, -(-own >> j), 0) for j in levels)
    return before + below - 1


def _levels(digests: list[str], tall: int) -> list[list[str]]:
    """All levels of the tree over ``digests``, up to level ``tall``."""
    found = [digests]
    for _ in range(tall):
        last = found[-1]
        found.append([sha256("".join(last[i : i + 2]).encode()).hexdigest() for i in range(0, len(last), 2)])
    return found


NODES = "tree string, leaves long, run long, top boolean, place long, digest string"


def _build(tier: int):
    """Build the nodes over one run of leaves; ``leaves`` counts those of the whole tree."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("number")
        tree, leaves, number = table["tree"][0].as_py(), table["leaves"][0].as_py(), table["run"][0].as_py()
        base = LEVELS * tier
        built = _levels(table["digest"].to_pylist(), min(LEVELS, height(leaves) - base))
        places = np.concatenate([place_of(base + level, (number << LEVELS - level) + np.arange(len(nodes)), leaves) for level, nodes in enumerate(built)])
        digests = [digest for nodes in built for digest in nodes]
        order = np.argsort(places)  # the order of completion; the root of the run comes last
        size = len(digests)
        columns = [pa.array([tree] * size, pa.string()), pa.array([leaves] * size), pa.array([number] * size), pa.array(np.arange(size) == size - 1), pa.array(places[order]), pa.array(digests).take(pa.array(order))]
        return pa.table(columns, names=["tree", "leaves", "run", "top", "place", "digest"])

    return run


@dataclass
class Forest:
    """The logs of trees: one table of nodes for each tier, and ``roots (tree, leaves, digest)``."""

    tiers: list[DataFrame]
    roots: DataFrame


def _grow(leaves: DataFrame, folder: str) -> Forest:
    """Build a tree over each group of ``leaves (tree, leaves, number, digest)`` and write its log."""
    spark = leaves.sparkSession
    ship_package(spark)
    tiers, roots = [], []
    while True:
        tier = len(tiers)
        runs = leaves.withColumn("run", F.shiftright("number", LEVELS)).groupBy("tree", "run")
        path = f"{folder}/tier-{tier}"
        runs.applyInArrow(_build(tier), NODES).write.parquet(path)
        tiers.append(spark.read.parquet(path))
        tops = tiers[-1].where("top")
        done = F.col("leaves") <= F.lit(1 << LEVELS * (tier + 1)).cast("long")
        roots.append(tops.where(done).select("tree", "leaves", "digest"))
        leaves = tops.where(~done).select("tree", "leaves", F.col("run").alias("number"), "digest")
        if leaves.isEmpty():
            break
    whole = roots[0]
    for more in roots[1:]:
        whole = whole.union(more)
    return Forest(tiers, whole)


STEP = pa.struct([("before", pa.string()), ("after", pa.string())])
PATH = "array<struct<before:string,after:string>>"


def _siblings(tier: int, kinds: T.StructType):
    """Add to the wanted nodes of a run the siblings on their way to its root, then the run's own path."""
    names = kinds.fieldNames()

    def run(wanted: pa.Table, nodes: pa.Table) -> pa.Table:
        if not wanted.num_rows:
            return pa.table([pa.array([], to_arrow_type(field.dataType)) for field in kinds], names=names)
        leaves, base = wanted["leaves"][0].as_py(), LEVELS * tier
        nodes = nodes.sort_by("place")  # the run's own path comes first, with place -1
        places, number = nodes["place"].to_numpy(), wanted["number"].to_numpy()
        digests = [*nodes["digest"].to_pylist(), ""]
        before, after = [], []
        for level in range(min(LEVELS, height(leaves) - base)):
            other = (number >> level) ^ 1
            exists = other << (base + level) < leaves
            found = np.where(exists, np.searchsorted(places, place_of(base + level, np.where(exists, other, 0), leaves)), len(digests) - 1)
            before.append(np.where(other & 1, len(digests) - 1, found))
            after.append(np.where(other & 1, found, len(digests) - 1))
        for step in nodes["path"][0].as_py() or []:
            for side, column in (("before", before), ("after", after)):
                column.append(np.full(len(number), len(digests)))
                digests.append(step[side])
        texts = pa.array(digests, pa.string())
        sides = [texts.take(pa.array(np.stack(side, 1).ravel() if side else [], pa.int64())) for side in (before, after)]
        offsets = pa.array(np.arange(len(number) + 1) * len(before), pa.int32())
        path = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(sides, fields=list(STEP)))
        return wanted.drop_columns(["run"]).append_column("path", path).select(names)

    return run


def _paths(forest: Forest, wanted: DataFrame, beyond: DataFrame) -> DataFrame:
    """Add to ``wanted (tree, leaves, number, ...)`` the steps from each leaf up to the root.

    ``beyond (tree, path)`` is what follows after the root of each tree. The runs of the last
    tier are answered first, and their paths go with the nodes of the runs below them, once
    for each run.
    """
    above = None
    for tier in reversed(range(len(forest.tiers))):
        ends = F.col("leaves") <= F.lit(1 << LEVELS * (tier + 1)).cast("long")
        own = forest.roots.where(ends & (F.col("leaves") > (1 << LEVELS * tier if tier else 0))).select("tree").join(beyond, "tree").select("tree", F.lit(0).cast("long").alias("run"), "path")
        above = own if above is None else own.union(above)
        nodes = forest.tiers[tier].where("not top or leaves = 1").select("tree", "run", "place", "digest", F.lit(None).cast(PATH).alias("path"))
        nodes = nodes.union(above.select("tree", "run", F.lit(-1).cast("long"), F.lit(""), "path"))
        asked = wanted
        if tier:
            asked = wanted.where(F.col("leaves") > (1 << LEVELS * tier)).select("tree", "leaves", F.shiftright("number", LEVELS * tier).alias("number")).distinct()
        kinds = T.StructType([*asked.schema.fields, T.StructField("path", T.DataType.fromDDL(PATH))])
        asked = asked.withColumn("run", F.shiftright("number", LEVELS))
        found = asked.groupBy("tree", "run").cogroup(nodes.groupBy("tree", "run")).applyInArrow(_siblings(tier, kinds), kinds)
        above = found.select("tree", F.col("number").alias("run"), "path") if tier else found
    return above


@dataclass
class Manifest:
    """The root of a dataset, and the tables from which proofs are made."""

    root: str | None  # none for an empty dataset
    rows: DataFrame  # what ``build`` was given, with each row's tree and its number there
    parts: Forest
    whole: Forest
    order: DataFrame  # (tree, leaves, number): each part as a leaf of the whole

    def subroots(self) -> DataFrame:
        """The root of each part: ``tree, subroot``."""
        return self.parts.roots.select("tree", F.col("digest").alias("subroot"))

    def proofs(self) -> DataFrame:
        """Every row with its ``subroot`` and its ``path``: the siblings that lead from its leaf to the root.

        A step has the digest that stands before the node or after it; both are empty where a
        node is alone. ``folded`` carries a digest up a path.
        """
        order = self.order.select(F.lit("").alias("tree"), "leaves", "number", F.col("tree").alias("part_tree"))
        ends = self.whole.roots.select("tree", F.array().cast(PATH).alias("path"))
        beyond = _paths(self.whole, order, ends).select(F.col("part_tree").alias("tree"), "path")
        return _paths(self.parts, self.rows, beyond).join(broadcast_if_small(self.subroots()), "tree").drop("tree", "leaves", "number")


def folded(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the siblings on its path."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]).cast("binary"), 256))


def build(rows: DataFrame, folder: str | None = None) -> Manifest:
    """Write the manifest of ``rows (id, part, leaf, ...)`` to a new ``folder``.

    ``leaf`` is the row's digest, such as ``row_digest`` gives. Leaves stand in the order of
    ``id`` within their part, those without an id first and equal ids by digest; parts stand
    in the order of their names' bytes, a null part first. Repeated rows are leaves of their
    own. Further columns stay with their rows. Without a folder, a new one is made beside
    the checkpoints. An empty table has no root.
    """
    spark = rows.sparkSession
    folder = folder or scratch_path(spark, "manifest")
    rows.withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col("part")), F.lit("-"))).write.parquet(f"{folder}/digests")
    placed = with_global_position(spark.read.parquet(f"{folder}/digests"), [F.asc_nulls_first("part"), F.asc_nulls_first("id"), F.asc("leaf")], "number")
    parts = placed.groupBy("tree").agg(F.min("number").alias("first"), F.count("*").alias("leaves"))
    placed = placed.join(broadcast_if_small(parts), "tree").withColumn("number", F.col("number") - F.col("first")).drop("first")
    placed.write.parquet(f"{folder}/rows")
    numbered = spark.read.parquet(f"{folder}/rows")
    forest = _grow(numbered.select("tree", "leaves", "number", F.col("leaf").alias("digest")), f"{folder}/parts")

    # "-" stands before "=", so the trees' names are in the order of the parts.
    subroots = with_global_position(forest.roots.select("tree", "digest"), [F.asc("tree")], "number").withColumn("number", F.col("number") - 1)
    subroots.withColumn("leaves", F.lit(forest.roots.count())).write.parquet(f"{folder}/subroots")
    order = spark.read.parquet(f"{folder}/subroots")
    whole = _grow(order.select(F.lit("").alias("tree"), "leaves", "number", "digest"), f"{folder}/whole")
    root = whole.roots.first()
    return Manifest(root and root["digest"], numbered, forest, whole, order.select("tree", "leaves", "number"))
