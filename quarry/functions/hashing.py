"""Repeatable hash buckets for sampling and splitting.

A bucket depends only on a seed and a row key, never on partitioning or engine:
the first 8 hex digits of ``md5('<seed>:<key>')`` read as an unsigned integer,
modulo a number of buckets. Any SQL engine with ``md5`` gives the same answer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 10_000


def hash_bucket(key: Column, seed: int = 42, buckets: int = BUCKETS) -> Column:
    """Integer bucket in ``[0, buckets)`` from the MD5 digest of ``seed:key``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    prefix = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (prefix % F.lit(buckets)).cast("int")


def split_label(bucket: Column, cuts: list[tuple[str, int]], last: str) -> Column:
    """Name of the first split whose cut is above ``bucket``, else ``last``.

    ``cuts`` is an ordered list of ``(name, upper_bound)`` pairs, such as
    ``[("train", 8000), ("validation", 9000)]`` for an 80/10/10 split.
    """
    expr = None
    for name, bound in cuts:
        cond = bucket < F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(last)) if expr is not None else F.lit(last)
