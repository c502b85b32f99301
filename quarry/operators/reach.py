"""Active devices of every package over any span of days, from stored daily summaries.

A summary is a HyperLogLog sketch of the devices that reported a package on one day. Sketches
merge without counting a device twice, so a week or a month is answered from its days'
summaries and the log is not read again. A delivery only appends summaries of its own rows
to the days it touches; late and repeated rows need no special care, as merging a sketch with
one that it contains changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.installs import valid_rows

WINDOWS = (7, 28)
# Registers as a power of two: a standard error of about 1.6%, and 4 KB for a large count.
SKETCH_SIZE = 12
SUMMARIES = "package string, devices binary, report_date date"


def add_summaries(log: DataFrame, table_dir: str) -> None:
    """Append the summaries of a delivery, one for each day and package in it."""
    days = valid_rows(log).groupBy("report_date", "package").agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_SIZE)).alias("devices"))
    days.repartition("report_date").write.mode("append").partitionBy("report_date").parquet(table_dir)


def package_reach(spark: SparkSession, table_dir: str, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """Estimated devices of each package in the ``days`` up to each reported ``end_date``.

    Summaries are dealt by package once and merged there, so a package on every device costs
    no more than one with a summary for each day.
    """
    summaries = spark.read.schema(SUMMARIES).parquet(table_dir)
    dates = summaries.select(F.col("report_date").alias("end_date")).distinct()  # at most one for each day of the log

    def ends(days: int):
        """The last days of the windows of this length that hold a summary."""
        return F.transform(F.sequence("report_date", F.date_add("report_date", days - 1)), lambda end: F.struct(end.alias("end_date"), F.lit(days).alias("days")))

    every = F.inline(F.flatten(F.array(*map(ends, windows))))
    spread = summaries.repartition("package").select("package", "devices", every).join(F.broadcast(dates), "end_date")
    merged = spread.groupBy("end_date", "days", "package").agg(F.hll_union_agg("devices").alias("devices"))
    return merged.select("end_date", "days", "package", F.hll_sketch_estimate("devices").alias("users_estimate"))
