"""Groups of packages that live on the same devices.

Frequent sets come from Spark ML's FP-growth: only packages that are frequent themselves take
part, each device's list is sent once to every group of packages it concerns, and sets are
grown there from prefix trees, so that no candidate set without support is ever counted.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.installs import DEFAULT_DAY, day_pairs
from quarry.session import staged

LEAST_SHARE = 0.01
LEAST_USERS = 3
LEAST_SIZE = 3


def package_sets(log: DataFrame, day=DEFAULT_DAY, least_share: float = LEAST_SHARE, least_users: int = LEAST_USERS, least_size: int = LEAST_SIZE) -> DataFrame:
    """Packages found together on at least a share of the day's devices, as rules.

    One row for each frequent set of ``least_size`` or more packages and each ``package`` in it;
    ``given`` has the others in order. ``users`` is the number of devices with the whole set,
    ``support`` their share of all devices of the day, and ``confidence`` their share of the
    devices that have ``given``. A device's list is bounded by what is installed on it.
    """
    lists = day_pairs(log, day).groupBy("user_id").agg(F.collect_list("package").alias("items")).select("items").persist()
    devices = lists.count()
    # The share is compared exactly: a binary 0.01 would ask for 8 of 700 devices.
    least = max(least_users, math.ceil(Fraction(str(least_share)) * devices))
    model = FPGrowth(minSupport=min(1.0, (least - 0.5) / max(devices, 1))).fit(lists)
    frequent = model.freqItemsets.where(F.col("freq") >= least).select(F.sort_array("items").alias("items"), F.col("freq").alias("users"))
    frequent = staged(frequent, "package-sets")
    lists.unpersist()
    rules = frequent.where(F.size("items") >= least_size).withColumn("package", F.explode("items"))
    rules = rules.withColumn("given", F.array_remove("items", F.col("package")))
    given = frequent.select(F.col("items").alias("given"), F.col("users").alias("given_users"))
    return rules.join(given, "given").select("given", "package", "users", (F.col("users") / devices).alias("support"), (F.col("users") / F.col("given_users")).alias("confidence"))
