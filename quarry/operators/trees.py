"""Deep classification trees and forests, grown where their rows are.

Near the root, a node's rows lie in every partition: each task counts classes by feature and
bin, the counts are summed, and the best split of each node follows. As soon as a node has few
enough rows, these are brought together and one task grows all that is below it. A row is moved
once for each tree, and the work grows with the rows times the depth, however many nodes there are.

What happens at a node follows from its rows and its place in the tree alone. The same rows give
the same trees on every machine, and wherever the change from one way to the other lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import ship_package, staged

# Rows that one task may grow a subtree from: this share of all rows, within these bounds.
NODE_SHARE = 1 / 32
NODE_ROWS = (100_000, 1_000_000)
# Up to so many values, every way to divide a category is tried; beyond it they are ordered first.
DIVIDED_VALUES = 8
MOST_VALUES = 64
NO_SPLIT = -1
ONE = np.uint64(1)


@dataclass(frozen=True)
class Plan:
    """How to grow one tree. ``tried`` features, drawn for each node, compete for its split (all if None)."""

    impurity: str = "gini"
    max_depth: int = 30
    tried: int | None = None
    resampled: bool = False
    seed: int = 42


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well mixed 64-bit numbers that follow from ``x`` alone."""
    x = np.asarray(x, np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _root_key(plan: Plan, tree: int) -> np.ndarray:
    return _mixed(_mixed(np.array([plan.seed], np.int64).view(np.uint64)) + np.uint64(tree))


def _child_keys(keys: np.ndarray) -> np.ndarray:
    return _mixed(np.stack([keys, keys ^ np.uint64(0x5555555555555555)], axis=1).ravel())


# Shares of rows drawn at most 0, 1, 2, ... times when as many rows are drawn as there are.
_DRAWN = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))


def _weights(ids: np.ndarray, plan: Plan, tree: int) -> np.ndarray:
    """How often each row is drawn for a tree, 0 to 12 times."""
    if not plan.resampled:
        return np.ones(len(ids), np.uint8)
    drawn = _mixed(_mixed(ids.view(np.uint64)) ^ _root_key(plan, tree)) / 2.0**64
    return np.searchsorted(_DRAWN, drawn, side="right").astype(np.uint8)


def _tried(keys: np.ndarray, width: int, tried: int | None) -> np.ndarray:
    """Which features each node may split on, as a table of nodes and features."""
    if tried is None or tried >= width:
        return np.ones((len(keys), width), bool)
    drawn = _mixed(keys[:, None] + np.arange(1, width + 1, dtype=np.uint64))
    return drawn.argsort(axis=1).argsort(axis=1) < tried


def _impurity(counts: np.ndarray, kind: str) -> np.ndarray:
    """Impurity times rows, for class counts along the last axis."""
    total = counts.sum(axis=-1)
    if kind == "gini":
        return total - (counts * counts).sum(axis=-1) / np.maximum(total, 1)
    return total * np.log(np.maximum(total, 1)) - (counts * np.log(np.maximum(counts, 1))).sum(axis=-1)


def _cells(node: np.ndarray, code: np.ndarray, label: np.ndarray, weight: np.ndarray, size: tuple[int, int, int]):
    """Class counts of every node and bin that has rows, in that order: ``node, bin, counts``."""
    nodes, bins, classes = size
    key = (node * bins + code) * classes + label
    if nodes * bins * classes <= 4 * len(key) + 10_000:
        counts = np.bincount(key, weight, nodes * bins * classes).reshape(-1, classes)
        used = np.flatnonzero(counts.any(axis=1))
        return used // bins, used % bins, counts[used]
    key = np.sort(key * 16 + weight)
    cell = key // (16 * classes)
    new = np.r_[True, cell[1:] != cell[:-1]]
    counts = np.bincount((new.cumsum() - 1) * classes + key // 16 % classes, key % 16, new.sum() * classes)
    return cell[new] // bins, cell[new] % bins, counts.reshape(-1, classes)


def _best_cut(cells: tuple, totals: np.ndarray, values: int, kind: str):
    """The best split of each node by one feature: ``impurity left, cut``.

    A cut is the last bin that goes left, or for a category with ``values`` the set of values that do.
    """
    node, code, counts = cells
    least, cut = np.full(len(totals), np.inf), np.zeros(len(totals), np.uint64)
    if 0 < values <= DIVIDED_VALUES:
        table = np.zeros((len(totals), values, totals.shape[1]))
        table[node, code] = counts
        sets = np.arange(1, max(2, 2 ** (values - 1)))
        left = ((sets[:, None] >> np.arange(values)) & 1).astype(float) @ table
        right = totals[:, None] - left
        cost = np.round(_impurity(left, kind) + _impurity(right, kind), 6)
        cost[~(left.any(axis=2) & right.any(axis=2))] = np.inf
        best = cost.argmin(axis=1)
        return cost[np.arange(len(best)), best], sets[best].astype(np.uint64)
    if values:
        # Values are ordered by their share of the node's most frequent class.
        share = counts[np.arange(len(node)), totals.argmax(axis=1)[node]] / counts.sum(axis=1)
        order = np.lexsort((code, share, node))
        code, counts = code[order], counts[order]
    first = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
    size = np.diff(np.r_[first, len(node)])
    left = counts.cumsum(axis=0)
    left -= np.repeat(left[first] - counts[first], size, axis=0)
    cost = np.round(_impurity(left, kind) + _impurity(totals[node] - left, kind), 6)
    cost[first + size - 1] = np.inf
    lowest = np.minimum.reduceat(cost, first)
    hits = np.flatnonzero(cost == np.repeat(lowest, size))
    hits = hits[np.unique(node[hits], return_index=True)[1]]
    least[node[first]] = lowest
    if values:
        bit = ONE << code.astype(np.uint64)
        upto = bit.cumsum(dtype=np.uint64)
        cut[node[first]] = upto[hits] - (upto[first] - bit[first])
    else:
        cut[node[first]] = code[hits]
    return least, cut


def _goes_left(code: np.ndarray, cut: np.ndarray, is_set: np.ndarray) -> np.ndarray:
    code = code.astype(np.uint64)
    return np.where(is_set, (cut >> np.minimum(code, np.uint64(MOST_VALUES - 1))) & ONE == ONE, code <= cut)


@dataclass
class Bins:
    """Where each feature is cut into bins; ``values`` has the number of values of a category, else 0."""

    cuts: list[np.ndarray]
    values: np.ndarray
    classes: int

    def sizes(self) -> list[int]:
        return [int(v) or len(c) + 1 for c, v in zip(self.cuts, self.values, strict=True)]

    def encode(self, features: np.ndarray) -> np.ndarray:
        """Bins of rows of features, one line for each feature."""
        lines = [x if v else np.searchsorted(c, x) for x, c, v in zip(features.T, self.cuts, self.values, strict=True)]
        return np.array(lines, np.uint16).reshape(len(self.cuts), -1)


@dataclass
class Tree:
    """Nodes in arrays. The children of a node are at ``child`` and ``child + 1``; a leaf has feature -1
    and in ``child`` its class, or the number of classes plus its line in ``shares``."""

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    shares: np.ndarray

    def leaves(self, codes: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The leaf that each row ends in."""
        at = np.zeros(codes.shape[1], np.int64)
        rows = np.arange(len(at))
        while len(rows := rows[self.feature[at[rows]] >= 0]):
            node = at[rows]
            feature = self.feature[node]
            at[rows] = self.child[node] + ~_goes_left(codes[feature, rows], self.cut[node], values[feature] > 0)
        return at


def _leaf_codes(totals: np.ndarray, known: int) -> tuple[np.ndarray, np.ndarray]:
    """What a leaf with these class counts has in ``child``, and the new lines of ``shares``."""
    mixed = (totals > 0).sum(axis=1) > 1
    codes = totals.argmax(axis=1)
    codes[mixed] = totals.shape[1] + known + np.arange(mixed.sum())
    return codes, totals[mixed] / totals[mixed].sum(axis=1, keepdims=True)


def grow(codes: np.ndarray, labels: np.ndarray, weights: np.ndarray, bins: Bins, plan: Plan, key: np.ndarray, depth: int = 0) -> Tree:
    """Grow everything below a node at ``depth`` from its rows, level by level."""
    sizes, classes = bins.sizes(), bins.classes
    rows, node = np.arange(len(labels)), np.zeros(len(labels), np.int64)
    levels, shares, n_shares, n_nodes = [], [], 0, 0
    while len(key):
        label, weight = labels[rows].astype(np.int64), weights[rows].astype(np.int64)
        totals = np.bincount(node * classes + label, weight, len(key) * classes).reshape(-1, classes)
        feature, cut = np.full(len(key), NO_SPLIT, np.int16), np.zeros(len(key), np.uint64)
        least = _impurity(totals, plan.impurity) - 1e-5
        open_nodes = ((totals > 0).sum(axis=1) > 1) & (depth < plan.max_depth)
        if open_nodes.any():
            inside = open_nodes[node]
            rows, node, label, weight = rows[inside], node[inside], label[inside], weight[inside]
            tried = _tried(key, len(sizes), plan.tried) & open_nodes[:, None]
            for f, size in enumerate(sizes):
                picked = np.flatnonzero(tried[:, f])
                if size < 2 or not len(picked):
                    continue
                place = np.full(len(key), -1)
                place[picked] = np.arange(len(picked))
                local = place[node]
                used = slice(None) if len(picked) == open_nodes.sum() else local >= 0
                cells = _cells(local[used], codes[f, rows[used]].astype(np.int64), label[used], weight[used], (len(picked), size, classes))
                cost, found = _best_cut(cells, totals[picked], int(bins.values[f]), plan.impurity)
                better = cost < least[picked]
                won = picked[better]
                least[won], feature[won], cut[won] = cost[better], f, found[better]
        split = feature >= 0
        child, order = np.zeros(len(key), np.int64), split.cumsum() - 1
        child[~split], new = _leaf_codes(totals[~split], n_shares)
        n_nodes += len(key)
        child[split] = n_nodes + 2 * order[split]
        levels.append((feature, cut, child.astype(np.int32)))
        shares.append(new)
        n_shares += len(new)
        inside = split[node] & open_nodes.any()
        rows, node = rows[inside], node[inside]
        left = _goes_left(codes[feature[node], rows], cut[node], bins.values[feature[node]] > 0)
        node = 2 * order[node] + ~left
        key, depth = _child_keys(key[split]), depth + 1
    return Tree(*(np.concatenate(part) for part in zip(*levels, strict=True)), np.concatenate(shares))


def _blocks(batches: Iterator[pa.RecordBatch], width: int):
    for batch in batches:
        for ids, labels, codes in zip(*(batch.column(name).to_pylist() for name in ("ids", "labels", "codes")), strict=True):
            yield np.frombuffer(ids, np.int64), np.frombuffer(labels, np.uint8), np.frombuffer(codes, np.uint16).reshape(width, -1)


def _arrays(rows: DataFrame):
    features = F.col("features")
    return features if isinstance(rows.schema["features"].dataType, T.ArrayType) else vector_to_array(features)


def find_bins(rows: DataFrame, max_bins: int, categories: dict[int, int], classes: int) -> Bins:
    """Cut every measured feature between values, into bins of about equal numbers of rows."""
    if any(n > MOST_VALUES for n in categories.values()):
        raise ValueError(f"a category may have {MOST_VALUES} values at most")
    values = rows.select(F.posexplode(_arrays(rows)).alias("feature", "value")).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    all_values = Window.partitionBy("feature")
    placed = values.select(
        "feature",
        "value",
        "n",
        F.lead("value").over(all_values.orderBy("value")).alias("next"),
        F.sum("n").over(all_values.orderBy("value")).alias("upto"),
        F.sum("n").over(all_values).alias("total"),
        F.count(F.lit(1)).over(all_values).alias("different"),
    )
    full = F.floor(F.col("upto") * max_bins / F.col("total")) > F.floor((F.col("upto") - F.col("n")) * max_bins / F.col("total"))
    ends = placed.where((F.col("different") <= max_bins) | full).select("feature", ((F.col("value") + F.col("next")) / 2).alias("cut"))
    found = ends.orderBy("feature", "cut").toPandas()
    width = int(found["feature"].max()) + 1 if len(found) else 0
    cuts = [found.loc[found["feature"] == f, "cut"].dropna().to_numpy() if f not in categories else np.empty(0) for f in range(width)]
    return Bins(cuts, np.array([categories.get(f, 0) for f in range(width)]), classes)


def _encoded(rows: DataFrame, bins: Bins) -> DataFrame:
    """The rows in blocks of ``ids, labels, codes``, written once for all steps."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                features = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)
                parts = batch.column("plot_id").to_numpy(zero_copy_only=False), batch.column("label").to_numpy().astype(np.uint8), bins.encode(features)
                yield pa.RecordBatch.from_pydict({name: [part.tobytes()] for name, part in zip(("ids", "labels", "codes"), parts, strict=True)})

    ids = F.coalesce(F.col("plot_id").cast("long"), F.lit(0)).alias("plot_id")
    return staged(rows.select(ids, "label", _arrays(rows).alias("features")).mapInArrow(encode, "ids binary, labels binary, codes binary"), "tree-rows")


class _Top:
    """The part of a tree near its root, as far as it is grown."""

    def __init__(self, key: np.ndarray):
        self.feature, self.cut, self.child, self.depth, self.key = [NO_SPLIT], [0], [0], [0], [key[0]]
        self.finished: dict[int, Tree] = {}

    def finish(self, node: int, totals: list[int]) -> None:
        """Make a node a leaf for good, so that its rows need not be brought together."""
        code, shares = _leaf_codes(np.array([totals], float), 0)
        self.finished[node] = Tree(np.array([NO_SPLIT], np.int16), np.zeros(1, np.uint64), code.astype(np.int32), shares)

    def split(self, node: int, feature: int, cut: int) -> int:
        self.feature[node], self.cut[node], self.child[node] = feature, cut, len(self.feature)
        for key in _child_keys(np.array([self.key[node]], np.uint64)):
            for part, value in ((self.feature, NO_SPLIT), (self.cut, 0), (self.child, 0), (self.depth, self.depth[node] + 1), (self.key, key)):
                part.append(value)
        return self.child[node]

    def tree(self) -> Tree:
        return Tree(np.array(self.feature, np.int16), np.array(self.cut, np.uint64), np.array(self.child, np.int32), np.empty((0, 0)))


def _split_large(blocks: DataFrame, bins: Bins, plans: list[Plan], tops: list[_Top], large: list[tuple[int, int]]) -> list:
    """The best split of each large node ``(tree, node)``, with the class counts on either side."""
    sizes, width, classes = bins.sizes(), len(bins.cuts), bins.classes
    trees = {t: tops[t].tree() for t, _ in large}
    nodes = {t: np.array([n for tree, n in large if tree == t]) for t in trees}
    tried = {t: _tried(np.array([tops[t].key[n] for n in nodes[t]], np.uint64), width, plans[t].tried) for t in trees}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for ids, labels, codes in _blocks(batches, width):
            for t, tree in trees.items():
                weights = _weights(ids, plans[t], t)
                place = np.full(len(tree.feature), -1)
                place[nodes[t]] = np.arange(len(nodes[t]))
                node = place[tree.leaves(codes, bins.values)]
                inside = np.flatnonzero(node >= 0)
                node, label, weight = node[inside], labels[inside], weights[inside]
                for f in np.flatnonzero(tried[t].any(axis=0)):
                    used = slice(None) if tried[t][:, f].all() else np.flatnonzero(tried[t][node, f])
                    key = (node[used] * sizes[f] + codes[f, inside[used]]) * classes + label[used]
                    found = np.bincount(key, weight[used], len(nodes[t]) * sizes[f] * classes).astype(np.int64)
                    sums[t, f] = sums[t, f] + found if (t, f) in sums else found
        for (t, f), found in sums.items():
            picked = np.flatnonzero(tried[t][:, f])
            counts = [line.tobytes() for line in found.reshape(len(nodes[t]), -1)[picked]]
            yield pa.RecordBatch.from_pydict({"tree": pa.array([t] * len(picked), pa.int32()), "node": pa.array(nodes[t][picked], pa.int32()), "feature": pa.array([f] * len(picked), pa.int32()), "counts": counts})

    def choose(key: tuple, table: pa.Table) -> pa.Table:
        t = key[0].as_py()
        best = (np.inf, NO_SPLIT, 0, np.zeros(classes), np.zeros(classes))
        features = table.column("feature").to_numpy()
        for f in np.unique(features):
            parts = table.column("counts").filter(pa.array(features == f)).to_pylist()
            counts = sum(np.frombuffer(part, np.int64) for part in parts).reshape(-1, classes).astype(float)
            used, total = np.flatnonzero(counts.any(axis=1)), counts.sum(axis=0)
            if best[1] == NO_SPLIT:
                best = (np.inf, NO_SPLIT, 0, total, best[4])
            if not len(used):
                continue
            cost, cut = _best_cut((np.zeros(len(used), np.int64), used, counts[used]), total[None], int(bins.values[f]), plans[t].impurity)
            if cost[0] < min(best[0], _impurity(total, plans[t].impurity) - 1e-5):
                left = _goes_left(np.arange(len(counts)), cut[0], np.array(bins.values[f] > 0))
                best = (cost[0], f, int(cut[0]), counts[left].sum(axis=0), counts[~left].sum(axis=0))
        names = ("tree", "node", "feature", "cut", "left", "right")
        values = (t, key[1].as_py(), int(best[1]), str(best[2]), best[3].astype(int).tolist(), best[4].astype(int).tolist())
        return pa.Table.from_pylist([dict(zip(names, values, strict=True))], pa.schema(list(zip(names, (pa.int32(), pa.int32(), pa.int32(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())), strict=True))))

    counted = blocks.mapInArrow(count, "tree int, node int, feature int, counts binary")
    return counted.groupBy("tree", "node").applyInArrow(choose, "tree int, node int, feature int, cut string, left array<long>, right array<long>").collect()


def _grow_small(blocks: DataFrame, bins: Bins, plans: list[Plan], tops: list[_Top]) -> DataFrame:
    """Bring the rows of every open node together and grow what is below: ``tree, node`` and the parts of a ``Tree``."""
    width = len(bins.cuts)
    trees = [top.tree() for top in tops]
    keys, depths = [top.key for top in tops], [top.depth for top in tops]
    is_open = [np.array([n not in top.finished for n in range(len(top.feature))]) for top in tops]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, labels, codes in _blocks(batches, width):
            for t, tree in enumerate(trees):
                weights = _weights(ids, plans[t], t)
                node = tree.leaves(codes, bins.values)
                order = np.argsort(node, kind="stable")
                order = order[(weights[order] > 0) & is_open[t][node[order]]]
                groups = [g for g in np.split(order, np.flatnonzero(np.diff(node[order])) + 1) if len(g)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "tree": pa.array([t] * len(groups), pa.int32()),
                        "node": pa.array([node[g[0]] for g in groups], pa.int32()),
                        "labels": pa.array([labels[g].tobytes() for g in groups], pa.binary()),
                        "weights": pa.array([weights[g].tobytes() for g in groups], pa.binary()),
                        "codes": pa.array([codes[:, g].tobytes() for g in groups], pa.binary()),
                    }
                )

    def below(key: tuple, table: pa.Table) -> pa.Table:
        t, node = key[0].as_py(), key[1].as_py()
        labels, weights = (np.frombuffer(b"".join(table.column(name).to_pylist()), np.uint8) for name in ("labels", "weights"))
        codes = np.concatenate([np.frombuffer(part.as_py(), np.uint16).reshape(width, -1) for part in table.column("codes")], axis=1)
        tree = grow(codes, labels, weights, bins, plans[t], np.array([keys[t][node]], np.uint64), depths[t][node])
        parts = {name: pa.array([getattr(tree, name).tobytes()], pa.binary()) for name in ("feature", "cut", "child", "shares")}
        return pa.table({"tree": pa.array([t], pa.int32()), "node": pa.array([node], pa.int32()), **parts})

    dealt = blocks.mapInArrow(deal, "tree int, node int, labels binary, weights binary, codes binary")
    return dealt.groupBy("tree", "node").applyInArrow(below, "tree int, node int, feature binary, cut binary, child binary, shares binary")


def _joined(top: Tree, below: dict[int, Tree], classes: int) -> Tree:
    """One tree of its top and the subtrees that hang from it."""
    feature, cut, child, shares = [top.feature.copy()], [top.cut.copy()], [top.child.copy()], [np.empty((0, classes))]
    n_nodes, n_shares = len(top.feature), 0
    for node, tree in sorted(below.items()):
        f, c = tree.feature, tree.cut
        # The subtree's root takes the place of the open node, so all others move up by one.
        moved = tree.child.copy()
        moved[f >= 0] += n_nodes - 1
        moved[(f < 0) & (moved >= classes)] += n_shares
        feature[0][node], cut[0][node], child[0][node] = f[0], c[0], moved[0]
        for part, values in ((feature, f), (cut, c), (child, moved)):
            part.append(values[1:])
        shares.append(tree.shares.reshape(-1, classes))
        n_nodes, n_shares = n_nodes + len(f) - 1, n_shares + len(shares[-1])
    return Tree(*(np.concatenate(part) for part in (feature, cut, child, shares)))


class TreeModel:
    """Fitted trees. A row's class is the one with the largest share, averaged over the leaves it ends in."""

    def __init__(self, trees: list[Tree], bins: Bins):
        self.trees, self.bins = trees, bins

    def only(self, tree: int) -> TreeModel:
        """One of the trees as a model of its own."""
        return TreeModel([self.trees[tree]], self.bins)

    def classes(self, features: np.ndarray) -> np.ndarray:
        codes, pure = self.bins.encode(features), np.eye(self.bins.classes)
        total = np.zeros((len(features), self.bins.classes))
        for tree in self.trees:
            leaf = tree.child[tree.leaves(codes, self.bins.values)]
            mixed = leaf >= self.bins.classes
            total[~mixed] += pure[leaf[~mixed]]
            total[mixed] += tree.shares[leaf[mixed] - self.bins.classes]
        return np.round(total, 9).argmax(axis=1).astype(float)

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with a column ``prediction``."""
        ship_package(rows.sparkSession)
        model = rows.sparkSession.sparkContext.broadcast((self.trees, self.bins))

        @F.arrow_udf("double")
        def predicted(features: pa.Array) -> pa.Array:
            return pa.array(TreeModel(*model.value).classes(features.flatten().to_numpy().reshape(len(features), -1)))

        return rows.withColumn("prediction", predicted(_arrays(rows)))


def fit_trees(rows: DataFrame, plans: list[Plan], max_bins: int, categories: dict[int, int], classes: int, node_rows: int | None = None) -> TreeModel:
    """Grow a tree for each plan from ``rows (plot_id, label, features)``.

    Features at the places in ``categories`` are unordered, with values from 0 to the given number.
    ``node_rows`` is the number of rows from which one task grows all that is below a node.
    """
    ship_package(rows.sparkSession)
    bins = find_bins(rows, max_bins, categories, classes)
    blocks = _encoded(rows, bins)
    n_rows = rows.count()
    node_rows = node_rows or int(min(max(n_rows * NODE_SHARE, NODE_ROWS[0]), NODE_ROWS[1]))
    tops = [_Top(_root_key(plan, t)) for t, plan in enumerate(plans)]
    large = [(t, 0) for t, plan in enumerate(plans) if n_rows > node_rows]
    while large:
        found = _split_large(blocks, bins, plans, tops, large)
        large = []
        for row in sorted(found, key=lambda row: (row.tree, row.node)):
            top = tops[row.tree]
            if row.feature == NO_SPLIT:
                top.finish(row.node, row.left)
                continue
            child = top.split(row.node, row.feature, int(row.cut))
            for node, totals in ((child, row.left), (child + 1, row.right)):
                if top.depth[node] == plans[row.tree].max_depth or sum(n > 0 for n in totals) == 1:
                    top.finish(node, totals)
                elif sum(totals) > node_rows:
                    large.append((row.tree, node))
    below = [dict(top.finished) for top in tops]
    # Stored first: fetching partition by partition would also grow them one after the other.
    for row in staged(_grow_small(blocks, bins, plans, tops), "subtrees").toLocalIterator():
        parts = np.frombuffer(row.feature, np.int16), np.frombuffer(row.cut, np.uint64), np.frombuffer(row.child, np.int32), np.frombuffer(row.shares)
        below[row.tree][row.node] = Tree(*parts)
    return TreeModel([_joined(top.tree(), below[t], classes) for t, top in enumerate(tops)], bins)
