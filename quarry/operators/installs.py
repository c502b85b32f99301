"""Install-log analytics over daily package reports ``(report_date, user_id, package)``.

A device reports its whole package list each day it is active, so the log is large
and full of repeats. Every question dedupes on the key it needs before shuffling,
lets partial aggregation shrink rows map-side, and never collects a group to one task
beyond a device's own package list. Package co-occurrence is a Gram product of a
devices-by-top-packages matrix, folded per partition, so no per-device pair rows are
emitted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.linalg import gram_entries, pack_rows, symmetric
from quarry.session import ship_package

DEFAULT_DAY = "2026-03-16"
DEFAULT_TOP_N = 1000


def _day(day: str | dt.date):
    return F.to_date(F.lit(str(day)))


def valid_rows(log: DataFrame) -> DataFrame:
    """Rows with report_date, user_id and package all present."""
    return log.where(F.col("report_date").isNotNull() & F.col("user_id").isNotNull() & F.col("package").isNotNull())


def summary(log: DataFrame) -> DataFrame:
    """Lines, distinct non-null users and distinct non-null dates, as one row."""
    return log.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("report_date").alias("days"),
    )


def report_dates(log: DataFrame) -> DataFrame:
    """Each non-null report date with its number of lines (repeats and partial rows included)."""
    return log.where(F.col("report_date").isNotNull()).groupBy("report_date").agg(F.count(F.lit(1)).alias("rows"))


def day_pairs(log: DataFrame, day) -> DataFrame:
    """Distinct valid ``(user_id, package)`` pairs reported on ``day``."""
    return valid_rows(log).where(F.col("report_date") == _day(day)).select("user_id", "package").distinct()


def new_installs(log: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """Packages each device reports on ``day`` but did not report the calendar day before."""
    today = day_pairs(log, day)
    before = valid_rows(log).where(F.col("report_date") == F.date_sub(_day(day), 1)).select("user_id", "package")
    return today.join(before, ["user_id", "package"], "left_anti")


def daily_new_installs(log: DataFrame) -> DataFrame:
    """New installs for every day after the first, each against its previous calendar day.

    The valid rows are clustered once by (device, package); within that clustering the
    repeats are dropped and each report date is compared with the previous date of the
    same device and package. A (device, package) key holds at most one row per day, so
    the single shuffle cannot be skewed by a package that is on every device.
    """
    valid = valid_rows(log).select("report_date", "user_id", "package")
    first_day = valid.select(F.min("report_date")).scalar()
    triples = valid.repartition("user_id", "package").distinct()
    previous = F.lag("report_date").over(Window.partitionBy("user_id", "package").orderBy("report_date"))
    marked = triples.withColumn("_previous", previous)
    fresh = (F.col("_previous").isNull()) | (F.col("_previous") != F.date_sub("report_date", 1))
    return marked.where(fresh & (F.col("report_date") > first_day)).select("report_date", "user_id", "package")


def day_cogroup(log: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """Per device, its sorted package lists of the day before and of ``day`` (repeats kept).

    One grouping pass with conditional collection; a device's list is bounded by its
    own install list.
    """
    d = _day(day)
    prev = F.date_sub(d, 1)
    rows = valid_rows(log).where((F.col("report_date") == d) | (F.col("report_date") == prev))
    return rows.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("report_date") == prev, F.col("package")))).alias("before"),
        F.sort_array(F.collect_list(F.when(F.col("report_date") == d, F.col("package")))).alias("after"),
    )


def returning_users(log: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """Devices with a reported package both on ``day`` and on the day before."""
    d = _day(day)
    prev = F.date_sub(d, 1)
    rows = log.where(F.col("user_id").isNotNull() & F.col("package").isNotNull())
    rows = rows.where((F.col("report_date") == d) | (F.col("report_date") == prev))
    return rows.groupBy("user_id").agg(F.countDistinct("report_date").alias("_days")).where(F.col("_days") == 2).select("user_id")


def daily_returning_users(log: DataFrame) -> DataFrame:
    """For every day after the first, the devices that also reported the calendar day before.

    One semi-join of the distinct (date, device) pairs against themselves
    shifted by a day, then a count per day; devices never skew it, as the key holds both.
    """
    days = log.where(F.col("user_id").isNotNull() & F.col("package").isNotNull() & F.col("report_date").isNotNull())
    pairs = days.select("report_date", "user_id").distinct()
    shifted = pairs.select(F.date_add("report_date", 1).alias("report_date"), "user_id")
    back = pairs.join(shifted, ["report_date", "user_id"], "left_semi").groupBy("report_date").agg(F.count(F.lit(1)).alias("users"))
    reported = days.select("report_date").distinct()
    later = reported.join(F.broadcast(reported.agg(F.min("report_date").alias("_first"))), F.col("report_date") > F.col("_first")).select("report_date")
    return later.join(back, "report_date", "left").select("report_date", F.coalesce("users", F.lit(0)).cast("long").alias("users"))


def package_user_counts(log: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """Distinct devices per package on ``day``."""
    return day_pairs(log, day).groupBy("package").agg(F.count(F.lit(1)).alias("users"))


def package_daily_users(log: DataFrame) -> DataFrame:
    """Distinct devices per package for every day: the adoption trend."""
    triples = valid_rows(log).select("report_date", "package", "user_id").distinct()
    return triples.groupBy("report_date", "package").agg(F.count(F.lit(1)).alias("users"))


def package_daily_users_approx(log: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimate of distinct devices per package and day; no dedupe shuffle.

    At ``rsd=0.02`` each group keeps about 3 KB of registers, and small counts are
    near exact through linear counting.
    """
    est = F.approx_count_distinct("user_id", rsd)
    return valid_rows(log).groupBy("report_date", "package").agg(F.greatest(F.lit(1), est).cast("long").alias("users_estimate"))


def daily_users_approx(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct reporting devices per day."""
    rows = log.where(F.col("report_date").isNotNull() & F.col("user_id").isNotNull())
    return rows.groupBy("report_date").agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("users_estimate"))


def top_packages(counts: DataFrame, n: int = DEFAULT_TOP_N, ascending: bool = False) -> DataFrame:
    """The ``n`` packages with the most devices (or the fewest), ties by name; rank 1..n."""
    users = F.asc("users") if ascending else F.desc("users")
    top = counts.orderBy(users, F.asc("package")).limit(n)
    return top.select(F.row_number().over(Window.orderBy(users, F.asc("package"))).cast("long").alias("rank"), "package", "users")


def package_pair_rules(log: DataFrame, day=DEFAULT_DAY, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Support and confidence for ordered pairs of the day's top ``n`` packages sharing a device.

    ``support = both / day_users`` and ``confidence = both / users(a)``. The count of
    devices with both packages is the off-diagonal of ``XᵀX`` where X is the
    devices-by-top-packages indicator matrix; each task folds its devices into one
    ``n × n`` partial product, so the work per device is a dense row, not a pair list.
    """
    pairs = day_pairs(log, day)
    counts = pairs.groupBy("package").agg(F.count(F.lit(1)).alias("users"))
    top = top_packages(counts, n).select((F.col("rank") - 1).cast("int").alias("p"), "package", "users")
    day_users = pairs.select(F.countDistinct("user_id")).scalar()
    indicator = pairs.join(F.broadcast(top.select("p", "package")), "package")
    gram = symmetric(gram_entries(pack_rows(indicator, "user_id", "p"), n)).where(F.col("i") != F.col("j"))
    names_a = F.broadcast(top.select(F.col("p").alias("i"), F.col("package").alias("a"), F.col("users").alias("users_a")))
    names_b = F.broadcast(top.select(F.col("p").alias("j"), F.col("package").alias("b")))
    both = F.round(F.col("value")).cast("long")
    return (
        gram.join(names_a, "i")
        .join(names_b, "j")
        .select(
            "a",
            "b",
            both.alias("both_users"),
            (both / day_users).alias("support"),
            (both / F.col("users_a")).alias("confidence"),
        )
    )


def install_periods(log: DataFrame) -> DataFrame:
    """When each package appeared on each device, how long it stayed and when it was gone.

    A period is a longest run of a device's own report days that all list the package; days
    without a report do not end it. ``removed_date`` is the device's next report day after
    the period, or null. Windows run over the days of a device, or of a device and package,
    so their size is bounded by the length of the log.
    """
    listed = valid_rows(log).select("user_id", "package", "report_date").distinct()
    by_day = Window.partitionBy("user_id").orderBy("report_date")
    days = valid_rows(log).select("user_id", "report_date").distinct()
    days = days.select("user_id", "report_date", F.row_number().over(by_day).alias("day"), F.lead("report_date").over(by_day).alias("next"))
    run = F.col("day") - F.row_number().over(Window.partitionBy("user_id", "package").orderBy("report_date"))
    periods = listed.join(days, ["user_id", "report_date"]).withColumn("run", run).groupBy("user_id", "package", "run")
    return periods.agg(
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
        F.count("*").alias("report_days"),
        F.max_by("next", "report_date").alias("removed_date"),
    ).drop("run")


def package_lifetimes(log: DataFrame) -> DataFrame:
    """The share of installs of each package that stay longer than a number of days.

    Installs that are still there when the log ends count as long as they were seen (the
    Kaplan-Meier estimate). Only periods that begin after the device's first report are used,
    as the age of the others is unknown. One row for each package and number of days after
    which an install ended. Periods are counted by package and days before the windows run, so
    a window holds at most one row for each day of the log.
    """
    periods = install_periods(log).withColumn("first_report", F.min("first_date").over(Window.partitionBy("user_id")))
    until = F.coalesce("removed_date", "last_date")
    known = periods.where("first_date > first_report").select("package", F.datediff(until, "first_date").alias("days"), F.col("removed_date").isNotNull().cast("long").alias("ended"))
    counts = known.groupBy("package", "days").agg(F.count("*").alias("periods"), F.sum("ended").alias("removed"))
    by_days = Window.partitionBy("package").orderBy("days")
    counts = counts.withColumn("at_risk", F.sum("periods").over(by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    kept = F.product(1 - F.col("removed") / F.col("at_risk")).over(by_days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.withColumn("kept", kept).where("removed > 0").select("package", "days", "at_risk", "removed", "kept")


def package_suggestions(log: DataFrame, day=DEFAULT_DAY, n: int = DEFAULT_TOP_N, suggestions: int = 5) -> DataFrame:
    """For each device, the packages it lacks that its own packages most point to.

    The score of a package is the largest confidence of a rule (see ``package_pair_rules``)
    from one of the device's packages, named in ``because``; ties go to the smaller name.
    The rules, at most ``n`` squared, go to every task as a matrix, and each device is scored
    where its package list is, so no (device, rule) pairs are shuffled.
    """
    spark = log.sparkSession
    ship_package(spark)
    rules = package_pair_rules(log, day, n).select("a", "b", "confidence").toPandas()
    names = np.array(sorted(set(rules["a"])), dtype=object)  # every pair comes in both orders
    place = {name: i for i, name in enumerate(names)}
    confidence = np.zeros((len(names), len(names)))
    confidence[rules["a"].map(place).to_numpy(int), rules["b"].map(place).to_numpy(int)] = rules["confidence"]
    shared = spark.sparkContext.broadcast((names, confidence))

    def suggest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, confidence = shared.value
        for batch in batches:
            rows = []
            for user, own in zip(batch["row"], batch["idx"], strict=True):
                scores = confidence[own].max(axis=0)
                scores[own] = 0
                best = np.argsort(-scores, kind="stable")[:suggestions]
                best = best[scores[best] > 0]
                reasons = np.asarray(own)[confidence[np.ix_(own, best)].argmax(axis=0)]
                rows += zip([user] * len(best), range(1, len(best) + 1), names[best], scores[best], names[reasons], strict=True)
            yield pd.DataFrame(rows, columns=["user_id", "rank", "package", "score", "because"])

    places = spark.createDataFrame([(name, i) for name, i in place.items()], "package string, p int")
    own = pack_rows(day_pairs(log, day).join(F.broadcast(places), "package"), "user_id", "p")  # at most n names
    return own.select("row", "idx").mapInPandas(suggest, "user_id string, rank int, package string, score double, because string")
