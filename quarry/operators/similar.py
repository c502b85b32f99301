"""Artists that share their listeners, by the cosine of their sets of listeners.

Only artists with enough listeners to share take part. Pairs are counted inside the tasks, over
lists of bounded length: the list of a listener who plays very many artists is cut into parts,
and every two parts meet in a row of their own. So tasks send sums, not a row for every pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.relational import dense_ids
from quarry.operators.text import top_k_per_group
from quarry.session import ship_package, staged

LEAST_COMMON = 3
# Artists in one part of a listener's list, and pairs that a task gathers before it counts them.
PART = 1_000
PAIRS = 4_000_000


def _count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count the pairs of an artist in ``left`` and a later one in ``right``, each as one number."""
    waiting, size = [], 0

    def counted() -> pd.DataFrame:
        pairs, common = np.unique(np.concatenate(waiting), return_counts=True)
        return pd.DataFrame({"a": pairs >> 32, "b": pairs & 0xFFFFFFFF, "common": common})

    for batch in batches:
        for left, right in zip(batch["left"], batch["right"], strict=True):
            first, second = np.asarray(left, dtype=np.int64)[:, None], np.asarray(right, dtype=np.int64)[None, :]
            waiting.append(((first << 32) | second)[first < second])
            size += len(waiting[-1])
            if size >= PAIRS:
                yield counted()
                waiting, size = [], 0
    if waiting:
        yield counted()


def common_listeners(listens: DataFrame, part: int = PART) -> DataFrame:
    """``(a, b, common)`` for artists ``a < b``: how many users ``listens (user_id, i)`` pairs with both."""
    ship_package(listens.sparkSession)
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("i")) - 1
    parts = listens.withColumn("part", F.floor(place / part)).groupBy("user_id", "part").agg(F.collect_list("i").alias("artists"))
    parts = staged(parts, "listener-parts")
    left, right = (parts.select("user_id", F.col("part").alias(f"{side}_part"), F.col("artists").alias(side)) for side in ("left", "right"))
    meeting = left.join(right, "user_id").where("left_part <= right_part").select("left", "right")
    return meeting.mapInPandas(_count_pairs, "a long, b long, common long").groupBy("a", "b").agg(F.sum("common").alias("common"))


def similar_artists(ratings: DataFrame, n: int = 10, least_common: int = LEAST_COMMON, part: int = PART) -> DataFrame:
    """For each artist the ``n`` others that share its listeners most: ``artist_id, rank, similar_id, common, score``.

    ``score`` is the number of common listeners, at least ``least_common``, over the square root
    of the product of both artists' listeners. It is compared after rounding to six places, ties
    go to the smaller id. How often somebody plays an artist does not matter.
    """
    listens = staged(ratings.select("user_id", "artist_id").distinct(), "listens")
    sizes = listens.groupBy("artist_id").agg(F.count(F.lit(1)).alias("listeners")).where(F.col("listeners") >= least_common)
    artists = staged(dense_ids(sizes, "artist_id", "i").join(sizes, "artist_id"), "artists")
    pairs = common_listeners(listens.join(artists, "artist_id").select("user_id", "i"), part).where(F.col("common") >= least_common)
    for end in ("a", "b"):
        pairs = pairs.join(artists.select(F.col("i").alias(end), F.col("artist_id").alias(f"{end}_id"), F.col("listeners").alias(f"{end}_size")), end)
    score = F.col("common") / F.sqrt(F.col("a_size").cast("double") * F.col("b_size"))
    ways = [F.struct(F.col(f"{x}_id").alias("artist_id"), F.col(f"{y}_id").alias("similar_id"), "common", score.alias("score")) for x, y in ("ab", "ba")]
    return top_k_per_group(pairs.select(F.inline(F.array(*ways))), "artist_id", "score", "similar_id", n).select("artist_id", "rank", "similar_id", "common", "score")
