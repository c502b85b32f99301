"""Communities of a link graph: groups of pages tied to each other far more than to the rest.

Pages move, round by round, to the neighbouring community that raises modularity most. When few
want to move, every community becomes one node and the rounds start again on the smaller graph,
until joining nodes gains nothing. All pages decide at the same time, so only half of them, drawn
anew each round, may move: two neighbours then cannot keep changing places.

Each round is written as a table. A checkpoint would carry along what Spark knows about the
columns, which doubles from round to round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.reading import numbered_pages
from quarry.session import staged

# A level ends when a smaller share of its nodes than this wants to move, or after so many rounds.
RESTLESS = 0.01
ROUNDS = 12
LEAST_GAIN = 1e-5


def _moved_once(ties: DataFrame, nodes: DataFrame, ends: float, turn: int) -> DataFrame:
    """``nodes (node, community, ends)`` after one round, with ``restless`` for those that want to move."""
    sizes = nodes.groupBy("community").agg(F.sum("ends").alias("size"))
    there = nodes.select(F.col("node").alias("b"), "community")
    shared = ties.where("a <> b").join(there, "b").select(F.col("a").alias("node"), "community", "ties")
    shared = shared.union(nodes.select("node", "community", F.lit(0))).groupBy("node", "community").agg(F.sum("ties").alias("ties"))
    choices = shared.join(sizes, "community").join(nodes.select("node", F.col("community").alias("own"), "ends"), "node")
    at_home = F.col("community") == F.col("own")
    others = F.col("size") - F.when(at_home, F.col("ends")).otherwise(0)
    gain = F.round(F.col("ties") - F.col("ends") * others / ends, 9)
    best = choices.groupBy("node").agg(F.max(F.struct(gain, at_home, -F.col("community"), "community")).alias("best"), F.first("own").alias("own"), F.first("ends").alias("ends"))
    restless = F.col("best.community") != F.col("own")
    may_move = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0
    return best.select("node", F.when(may_move, F.col("best.community")).otherwise(F.col("own")).alias("community"), "ends", restless.alias("restless"))


def _grouped(ties: DataFrame, ends: float) -> DataFrame:
    """Put the nodes of ``ties (a, b, ties)``, which has both directions, into communities."""
    nodes = staged(ties.groupBy(F.col("a").alias("node")).agg(F.sum("ties").alias("ends")).select("node", F.col("node").alias("community"), "ends"), "nodes")
    total = nodes.count()
    for turn in range(ROUNDS):
        nodes = staged(_moved_once(ties, nodes, ends, turn), "nodes")
        restless = nodes.where("restless").count()
        nodes = nodes.drop("restless")
        if restless <= RESTLESS * total:
            break
    return nodes.select("node", "community")


def _merged(ties: DataFrame, groups: DataFrame) -> DataFrame:
    """``ties`` between the communities of ``groups (node, community)``; those inside one tie it to itself."""
    for end in ("a", "b"):
        ties = ties.join(groups.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("community", f"{end}_")
    return staged(ties.groupBy(F.col("a_").alias("a"), F.col("b_").alias("b")).agg(F.sum("ties").alias("ties")), "merged-ties")


def _modularity(ties: DataFrame, ends: float) -> float:
    """The modularity of a division whose communities are the nodes of ``ties``."""
    per_node = ties.groupBy("a").agg(F.sum(F.when(F.col("a") == F.col("b"), F.col("ties")).otherwise(0)).alias("inside"), F.sum("ties").alias("ends"))
    return per_node.agg(F.sum(F.col("inside") / ends - F.pow(F.col("ends") / ends, 2))).first()[0]


def connected_parts(ties: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(node, part)``: the smallest node that each of ``nodes`` reaches by ``ties (a, b)``, both directions given.

    Each round takes the smallest label next door and then that label's own label, so labels
    cross long chains in leaps.
    """
    parts = nodes.select("node", F.col("node").alias("part"), F.lit(True).alias("changed"))
    while not parts.where("changed").isEmpty():
        near = ties.join(parts.select(F.col("node").alias("b"), "part"), "b").groupBy(F.col("a").alias("node")).agg(F.min("part").alias("near"))
        lower = staged(parts.join(near, "node", "left").select("node", F.col("part").alias("old"), F.least("part", "near").alias("part")), "parts")
        ahead = lower.select(F.col("node").alias("part"), F.col("part").alias("ahead"))
        parts = staged(lower.join(ahead, "part").select("node", F.col("ahead").alias("part"), (F.col("ahead") != F.col("old")).alias("changed")), "parts")
    return parts.select("node", "part")


def link_communities(links: DataFrame) -> DataFrame:
    """``(page, community)`` for every page of ``links (src, dst)``; a community is named by its smallest page.

    Direction is ignored, repeated links tie again and links of a page to itself tie nothing. A
    page without ties is a community of its own, and the pages of a community are connected
    inside it.
    """
    pages = numbered_pages(links)
    source, target = (pages.select(F.col("page").alias(name), F.col("id").alias(key)) for name, key in (("src", "a"), ("dst", "b")))
    one_way = links.where("src <> dst").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("ties")).join(source, "src").join(target, "dst")
    both = one_way.select("a", "b", "ties").union(one_way.select("b", "a", "ties"))
    ties = staged(both.groupBy("a", "b").agg(F.sum("ties").alias("ties")), "page-ties")
    ends = float(ties.agg(F.sum("ties")).first()[0] or 0)

    members = pages.select(F.col("id").alias("node"), F.col("id").alias("community"))
    level, quality = ties, _modularity(ties, ends) if ends else 0.0
    while ends:
        groups = _grouped(level, ends)
        merged = _merged(level, groups)
        better = _modularity(merged, ends)
        if better < quality + LEAST_GAIN:
            break
        level, quality = merged, better
        renamed = groups.select(F.col("node").alias("community"), F.col("community").alias("next"))
        members = staged(members.join(renamed, "community", "left").select("node", F.coalesce("next", "community").alias("community")), "members")

    inside = ties.select("a", "b")
    for end in ("a", "b"):
        inside = inside.join(members.select(F.col("node").alias(end), F.col("community").alias(f"{end}_")), end)
    parts = connected_parts(staged(inside.where("a_ = b_").select("a", "b"), "community-ties"), members)
    # Ids follow the order of the names, so the smallest id is the smallest page.
    return parts.join(pages.withColumnRenamed("id", "node"), "node").join(pages.select(F.col("id").alias("part"), F.col("page").alias("community")), "part").select("page", "community")
