"""Keyed dataflow operators on small hand-made inputs, and independence from layout."""

from __future__ import annotations

import os

import pytest
from rows import rows_of
from pyspark.sql import functions as F

from quarry.operators import relational as R


def _pairs(spark, rows):
    return spark.createDataFrame(rows, "key long, value double, bucket int")


def test_max_then_sum_depends_on_buckets_not_layout(spark):
    values = spark.createDataFrame([(v, 0 if v <= 3 else 1) for v in range(1, 7)], "value long, bucket int")
    for layout in (values.coalesce(1), values.repartition(3), values.repartition(6, "value")):
        assert R.max_then_sum(layout, "value", F.col("bucket")).first().value == 9
        assert R.max_then_sum(layout, "value", F.lit(0)).first().value == 6


def test_max_then_sum_per_key(spark):
    rows = [(1, 3.0, 0), (1, 2.0, 0), (1, 4.0, 1), (2, 3.0, 1)]
    df = _pairs(spark, rows).withColumn("value", F.col("value").cast("long"))
    assert rows_of(R.max_then_sum(df, "value", F.col("bucket"), keys=["key"])) == [(1, 7), (2, 3)]
    assert rows_of(R.max_then_sum(df, "value", F.lit(0), keys=["key"])) == [(1, 4), (2, 3)]


def test_sum_count_mean_and_cogroup(spark):
    rows = [(1, 1.0, 0), (1, 2.0, 0), (1, 3.0, 0), (2, 4.0, 0), (2, 5.0, 0), (2, 6.0, 0)]
    df = _pairs(spark, rows)
    assert rows_of(R.sum_count_mean(df, "key", "value")) == [(1, 6.0, 3, 2.0), (2, 15.0, 3, 5.0)]
    grouped = rows_of(R.cogroup(df, df.where("key = 1"), "key", "value", "value"))
    assert grouped == [(1, (1.0, 2.0, 3.0), (1.0, 2.0, 3.0)), (2, (4.0, 5.0, 6.0), ())]


def test_column_stats(spark):
    df = spark.createDataFrame([(v,) for v in (2, 4, 5, 6, 7)], "x long")
    row = R.column_stats(df, ["x"]).first()
    assert (row.column, row.n, row.min, row.max) == ("x", 5, 2, 7)
    assert row.mean == pytest.approx(4.8) and row.stddev == pytest.approx(1.720465, abs=1e-6)


def test_positions_and_dense_ids_ignore_layout(spark):
    df = spark.createDataFrame([(v,) for v in [5, 3, 9, 1, 7, 3]], "v long")
    for layout in (df.coalesce(1), df.repartition(4)):
        assert [r.position for r in R.with_global_position(layout, [F.asc("v")]).orderBy("position").collect()] == [1, 2, 3, 4, 5, 6]
        assert rows_of(R.dense_ids(layout, "v")) == [(1, 0), (3, 1), (5, 2), (7, 3), (9, 4)]


def test_hash_split_matches_its_definition(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet")).select("doc_id")
    split = R.assign_split(docs, "doc_id", [("train", 0.8), ("validation", 0.1), ("test", 0.1)])
    counts = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 803, "validation": 93, "test": 104}
