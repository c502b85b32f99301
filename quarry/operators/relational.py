"""General keyed dataflow: sampling, splits, folds, grouping, cogroup and top-k.

Every fold takes its grouping from columns, never from the physical partitioning,
so results do not change when the data is laid out differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import BUCKETS, hash_bucket, split_label
from quarry.session import checkpoint_root


def sample_by_hash(df: DataFrame, key_col: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample: rows whose hash bucket is below ``fraction`` of the range.

    The same rows are chosen on any engine and any layout, unlike ``df.sample``.
    """
    cut = int(round(fraction * BUCKETS))
    return df.where(hash_bucket(F.col(key_col), seed) < F.lit(cut))


def assign_split(df: DataFrame, key_col: str, weights: list[tuple[str, float]], seed: int = 42, split_col: str = "split") -> DataFrame:
    """Label each row with a split name by hash bucket; weights are fractions summing to 1.

    ``[("train", .8), ("validation", .1), ("test", .1)]`` gives cuts at 8000 and 9000
    of 10000 buckets.
    """
    cuts: list[tuple[str, int]] = []
    acc = 0.0
    for name, weight in weights[:-1]:
        acc += weight
        cuts.append((name, int(round(acc * BUCKETS))))
    return df.withColumn(split_col, split_label(hash_bucket(F.col(key_col), seed), cuts, weights[-1][0]))


def take_first(df: DataFrame, order_col: str, n: int, position_col: str = "position") -> DataFrame:
    """The first ``n`` rows by ``order_col`` with a 1-based position (top-k, no full sort)."""
    top = df.orderBy(F.asc(order_col)).limit(n)
    return top.withColumn(position_col, F.row_number().over(Window.orderBy(F.asc(order_col))).cast("int"))


def max_then_sum(df: DataFrame, value_col: str, bucket: Column, keys: list[str] | None = None, zero: int = 0) -> DataFrame:
    """Two-level fold: ``greatest(zero, max(value))`` per bucket, summed over buckets.

    ``bucket`` is an explicit column expression, so the answer never depends on how
    rows happen to be partitioned. With ``keys`` the fold runs per key. Null values
    are ignored; a bucket with no counted value contributes nothing.
    """
    keys = keys or []
    counted = df.where(F.col(value_col).isNotNull()).withColumn("_bucket", bucket)
    per_bucket = counted.groupBy(*keys, "_bucket").agg(F.greatest(F.lit(zero), F.max(value_col)).alias("_m"))
    return per_bucket.groupBy(*keys).agg(F.sum("_m").cast("long").alias("value"))


def sum_count_mean(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Per key: sum, count and mean of the non-null values (``combineByKey``'s classic use)."""
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy(key_col)
        .agg(F.sum(value_col).alias("total"), F.count(value_col).alias("n"))
        .withColumn("mean", F.col("total") / F.col("n"))
    )


def group_values(df: DataFrame, key_col: str, value_col: str, out_col: str = "values") -> DataFrame:
    """All values of each key as a sorted list, repeats kept (``groupByKey``)."""
    return df.groupBy(key_col).agg(F.sort_array(F.collect_list(value_col)).alias(out_col))


def cogroup(left: DataFrame, right: DataFrame, key_col: str, left_value: str, right_value: str, left_out: str = "left", right_out: str = "right") -> DataFrame:
    """For every key on either side, the sorted values of both sides; a missing side is ``[]``."""
    lhs = group_values(left, key_col, left_value, left_out)
    rhs = group_values(right, key_col, right_value, right_out)
    joined = lhs.join(rhs, key_col, "full_outer")
    empty_l = F.array().cast(lhs.schema[left_out].dataType)
    empty_r = F.array().cast(rhs.schema[right_out].dataType)
    return joined.select(
        key_col, F.coalesce(F.col(left_out), empty_l).alias(left_out), F.coalesce(F.col(right_out), empty_r).alias(right_out)
    )


def column_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, population standard deviation, min and max of each column, one row each."""
    aggs = []
    for c in columns:
        aggs += [
            F.count(F.lit(1)).alias(f"{c}__n"),
            F.avg(F.col(c).cast("double")).alias(f"{c}__mean"),
            F.stddev_pop(F.col(c).cast("double")).alias(f"{c}__stddev"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"{c}__n").cast("long").alias("n"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__stddev").alias("stddev"),
            F.col(f"{c}__min").cast("long").alias("min"),
            F.col(f"{c}__max").cast("long").alias("max"),
        )
        for c in columns
    ]
    return wide.select(F.inline(F.array(*rows)))


def top_k(df: DataFrame, score_col: str, tie_col: str, k: int, decimals: int | None = 6, rank_col: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest score, ties by ``tie_col``; rank 1..k.

    Planned as ``TakeOrderedAndProject``: each task keeps its own top ``k`` and only
    those reach the final merge.
    """
    key = F.round(F.col(score_col), decimals) if decimals is not None else F.col(score_col)
    top = df.withColumn("_key", key).orderBy(F.desc("_key"), F.asc(tie_col)).limit(k)
    order = Window.orderBy(F.desc("_key"), F.asc(tie_col))
    return top.withColumn(rank_col, F.row_number().over(order).cast("int")).drop("_key")


def with_global_position(df: DataFrame, order: list, position_col: str = "position") -> DataFrame:
    """Sort ``df`` and number its rows 1.. in that order without a single-task window.

    The sort range-partitions the rows; the sorted result is checkpointed so that
    partition contents are fixed, each partition's row count gives its offset (a table
    with one row per partition), and rows are numbered within their partition.
    """
    checkpoint_root(df.sparkSession)
    sorted_rows = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    counts = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = sorted_rows.join(F.broadcast(offsets), "_pid").withColumn(
        position_col, (F.col("_offset") + F.row_number().over(Window.partitionBy("_pid").orderBy(*order))).cast("long")
    )
    return numbered.drop("_pid", "_offset")


def dense_ids(values: DataFrame, value_col: str, id_col: str = "idx") -> DataFrame:
    """Map each distinct value to a dense integer id 0..n-1 in sorted order, without one task.

    Used where a library needs 32-bit ids (such as matrix factorisation) but the keys are
    wider. The id is the value's rank among the distinct values, so it does not depend
    on partitioning.
    """
    distinct = values.select(value_col).where(F.col(value_col).isNotNull()).distinct()
    numbered = with_global_position(distinct, [F.asc(value_col)], "_pos")
    return numbered.select(value_col, (F.col("_pos") - 1).cast("int").alias(id_col))
