"""Approximate nearest neighbours by query-centred collision counting.

Vectors are projected onto random lines, and each projection is kept as one sorted array.
For a search radius, a vector collides with the query on a line if its projection lies in a
window around the query's own. Near vectors collide on most lines. The windows widen step
by step with the radius (virtual rehashing), without building anything anew, and vectors
that collide often enough are verified by their distance, until enough lie in the radius.

Vectors are dealt into blocks of bounded size, each with its own arrays, and every chunk of
queries visits every block. The best of all blocks are merged for each query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ship_package

LINES = 64
# Half a window in units of the radius: a vector at the radius collides on 68% of the lines.
HALF_WINDOW = 1.0
# Share of the lines on which a vector must collide to be verified.
THRESHOLD = 0.53
WIDEN = 1.25
BLOCK = 20_000
CHUNK = 2_000


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, at least one of them not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def search_block(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """The k nearest vectors of one block for each query, as (query id, id, distance)."""
    count, dims = vectors.shape
    lines = np.random.default_rng(dims).standard_normal((dims, LINES))
    places = (vectors @ lines).T
    order = np.argsort(places, axis=1)
    places = np.take_along_axis(places, order, axis=1)
    centres = (queries @ lines).T
    spread = float(np.median(places.std(axis=1))) or 1.0
    hits = np.zeros((len(queries), count), np.uint8)
    low = np.stack([np.searchsorted(row, c) for row, c in zip(places, centres, strict=True)])
    high = low.copy()
    active = np.arange(len(queries))
    known = np.sort(ids)
    others = count - (np.searchsorted(known, query_ids, "right") - np.searchsorted(known, query_ids))
    found: list[tuple[int, int, float]] = []
    radius = spread / 32
    while len(active):
        last = radius > 64 * spread + np.abs(centres).max()
        for line in range(LINES):
            centre = centres[line, active]
            new_low = np.minimum(low[line, active], np.searchsorted(places[line], centre - HALF_WINDOW * radius))
            new_high = np.maximum(high[line, active], np.searchsorted(places[line], centre + HALF_WINDOW * radius, "right"))
            for q, a, b, c, d in zip(active.tolist(), new_low.tolist(), low[line, active].tolist(), high[line, active].tolist(), new_high.tolist(), strict=True):
                hits[q, order[line, a:b]] += 1
                hits[q, order[line, c:d]] += 1
            low[line, active], high[line, active] = new_low, new_high
        waiting = []
        for q in active.tolist():
            near = np.flatnonzero((hits[q] >= THRESHOLD * LINES) | last)
            near = near[ids[near] != query_ids[q]]
            distance = np.sqrt(((vectors[near] - queries[q]) ** 2).sum(axis=1))
            if not last and np.count_nonzero(distance <= radius) < min(k, others[q]):
                waiting.append(q)
                continue
            best = np.lexsort((ids[near], distance))[:k]
            found += [(int(query_ids[q]), int(ids[near[i]]), float(distance[i])) for i in best]
        active = np.array(waiting, np.int64)
        radius *= WIDEN
    return found


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k nearest vectors by Euclidean distance for each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. A query never
    finds a row of its own id. Ties go to the smaller id. Vectors that are null, zero or hold
    null or non-finite components take no part, nor do rows without an id, and only vectors
    of the query's length are compared.
    """
    ship_package(vectors.sparkSession)
    fields = [F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), F.size("embedding").alias("dims")]
    vectors, queries = (table.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(*fields) for table in (vectors, queries))
    blocks = max(1, math.ceil(vectors.count() / BLOCK))
    parts = max(1, math.ceil(queries.count() / CHUNK))

    def own(name: str, number: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(number)).cast("int").alias(name)

    def every(name: str, number: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1))).alias(name)

    def search(block: pa.Table, chunk: pa.Table) -> pa.Table:
        rows = []
        if block.num_rows and chunk.num_rows:
            rows = search_block(_matrix(block["embedding"]), block["vec_id"].to_numpy(), _matrix(chunk["embedding"]), chunk["vec_id"].to_numpy(), k)
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("query_id", "vec_id", "score"), columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)})

    key = ["dims", "block", "part"]
    stored = vectors.select("*", own("block", blocks), every("part", parts)).groupBy(key)
    asked = queries.select("*", own("part", parts), every("block", blocks)).groupBy(key)
    best = stored.cogroup(asked).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
