"""Install-log jobs: daily questions, the resumable ingest and the end-to-end report.

Query functions take a session and the folder holding the ``installs`` table. The
report job reads a folder of tab-separated log files; the ingest job folds raw lines,
late arrivals included, into a table partitioned by report date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import installs as ops
from quarry.operators.package_sets import package_sets
from quarry.operators.reach import add_summaries, package_reach
from quarry.session import scratch_path, staged
from quarry.sources.tables import read_table

INSTALL_LOG_SCHEMA = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("package", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
# The tab-separated log files carry the first three fields only.
INSTALL_TSV_SCHEMA = T.StructType(INSTALL_LOG_SCHEMA.fields[:3])
KEY = ["report_date", "user_id", "package"]


def read_install_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "installs")


def read_install_tsv(spark: SparkSession, path: str) -> DataFrame:
    """A folder of ``date<TAB>user<TAB>package`` lines, one row for every line.

    Empty and missing fields and dates not written as ``yyyy-MM-dd`` are null.
    """
    fields = F.split("value", "\t")
    day, user, package = (F.nullif(F.get(fields, i), F.lit("")) for i in range(3))
    day = F.when(day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), day).try_cast("date")
    return spark.read.text(path).select(day.alias("report_date"), user.alias("user_id"), package.alias("package"))


def quarantine_reason() -> F.Column:
    """Why a log row cannot be used, or null when it is valid."""
    return (
        F.when(F.col("report_date").isNull(), F.lit("missing report_date"))
        .when(F.col("user_id").isNull(), F.lit("missing user_id"))
        .when(F.col("package").isNull(), F.lit("missing package"))
    )


def install_log_summary_query(spark, folder):
    """Lines, distinct devices and distinct report dates of the whole log."""
    return ops.summary(read_install_log(spark, folder))


def install_dates_query(spark, folder):
    """Each report date with its number of lines."""
    return ops.report_dates(read_install_log(spark, folder))


def new_installs_query(spark, folder, day=ops.DEFAULT_DAY):
    """Packages each device reports on the day but not on the day before."""
    return ops.new_installs(read_install_log(spark, folder), day)


def daily_new_installs_query(spark, folder):
    """New installs for every day against its previous calendar day."""
    return ops.daily_new_installs(read_install_log(spark, folder))


def install_day_cogroup_query(spark, folder, day=ops.DEFAULT_DAY):
    """Each device's package lists of the day before and of the day, side by side."""
    return ops.day_cogroup(read_install_log(spark, folder), day)


def returning_users_query(spark, folder, day=ops.DEFAULT_DAY):
    """Devices that reported both on the day and on the day before."""
    return ops.returning_users(read_install_log(spark, folder), day)


def daily_returning_users_query(spark, folder):
    """For every day, how many devices also reported the day before."""
    return ops.daily_returning_users(read_install_log(spark, folder))


def package_user_counts_query(spark, folder, day=ops.DEFAULT_DAY):
    """Distinct devices per package on the day."""
    return ops.package_user_counts(read_install_log(spark, folder), day)


def top_packages_query(spark, folder, day=ops.DEFAULT_DAY, n=ops.DEFAULT_TOP_N):
    """The packages on the most devices on the day, ranked."""
    return ops.top_packages(ops.package_user_counts(read_install_log(spark, folder), day), n)


def rarest_packages_query(spark, folder, day=ops.DEFAULT_DAY, n=ops.DEFAULT_TOP_N):
    """The ``n`` packages on the fewest devices on ``day``, ties by name."""
    return ops.top_packages(ops.package_user_counts(read_install_log(spark, folder), day), n, ascending=True)


def package_pair_rules_query(spark, folder, day=ops.DEFAULT_DAY, n=ops.DEFAULT_TOP_N):
    """Support and confidence of ordered pairs of the day's top packages."""
    return ops.package_pair_rules(read_install_log(spark, folder), day, n)


def package_suggestions_query(spark, folder, day=ops.DEFAULT_DAY, n=ops.DEFAULT_TOP_N):
    """Five packages that each device lacks, by the confidence of the day's pair rules."""
    return ops.package_suggestions(read_install_log(spark, folder), day, n)


def install_periods_query(spark, folder):
    """When each package was on each device, and when it was gone."""
    return ops.install_periods(read_install_log(spark, folder))


def package_lifetimes_query(spark, folder):
    """How long each package stays on a device, installs that are still there counted fairly."""
    return ops.package_lifetimes(read_install_log(spark, folder))


def package_sets_query(spark, folder, day=ops.DEFAULT_DAY):
    """Groups of three or more packages on the same devices, with support and confidence."""
    return package_sets(read_install_log(spark, folder), day)


def package_reach_query(spark, folder):
    """Weekly and monthly active devices of every package, from daily summaries written first."""
    table_dir = scratch_path(spark, "package-summaries")
    add_summaries(read_install_log(spark, folder), table_dir)
    return package_reach(spark, table_dir)


def package_daily_users_query(spark, folder):
    """Distinct devices per package for every day."""
    return ops.package_daily_users(read_install_log(spark, folder))


def package_users_approx_query(spark, folder):
    """Approximate distinct devices per package and day."""
    return ops.package_daily_users_approx(read_install_log(spark, folder))


def daily_users_approx_query(spark, folder):
    """Approximate distinct reporting devices per day."""
    return ops.daily_users_approx(read_install_log(spark, folder))


def install_log_report(spark: SparkSession, log: DataFrame, out_dir: str, day=ops.DEFAULT_DAY, n: int = ops.DEFAULT_TOP_N) -> DataFrame:
    """Answer the log's five standard questions for ``day`` and write them as tables.

    Writes ``quarantine``, ``new_installs``, ``package_user_counts``, ``top_packages``
    and ``package_pair_rules`` under ``out_dir`` and returns the three-row summary of
    lines, distinct users and distinct days.
    """
    # Four of the answers need two days only, which are set aside once.
    two_days = staged(log.where(F.col("report_date").between(F.date_sub(F.lit(day).cast("date"), 1), F.lit(day).cast("date"))), "report-days")
    reason = quarantine_reason()
    log.where(reason.isNotNull()).withColumn("reason", reason).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    ops.new_installs(two_days, day).write.mode("overwrite").parquet(f"{out_dir}/new_installs")
    counts = ops.package_user_counts(two_days, day)
    counts.write.mode("overwrite").parquet(f"{out_dir}/package_user_counts")
    ops.top_packages(counts, n).write.mode("overwrite").parquet(f"{out_dir}/top_packages")
    ops.package_pair_rules(two_days, day, n).write.mode("overwrite").parquet(f"{out_dir}/package_pair_rules")
    summary = ops.summary(log)
    answers = summary.select(
        F.inline(
            F.array(
                F.struct(F.lit("rows").alias("question"), F.col("rows").cast("long").alias("value")),
                F.struct(F.lit("users").alias("question"), F.col("users").cast("long").alias("value")),
                F.struct(F.lit("days").alias("question"), F.col("days").cast("long").alias("value")),
            )
        )
    )
    answers.write.mode("overwrite").parquet(f"{out_dir}/summary")
    return spark.read.parquet(f"{out_dir}/summary")


def _path_exists(spark: SparkSession, p: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(p)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def ingest_install_log(spark: SparkSession, raw: DataFrame, table_dir: str, files_per_day: int = 8) -> DataFrame:
    """Merge a delivery of raw log rows into a deduplicated table, and return the table.

    ``data`` holds one row for each (date, user, package), partitioned by date, whatever the
    order and the cut of the deliveries. A delivery appends the keys that are new to their
    day. If it shows that a known key arrived earlier than noted, the earlier time goes to
    ``earlier``, which reading takes into account; this happens only when deliveries
    come out of order. No file is ever changed, so a delivery may be repeated, and one that was
    stopped is simply run again. Of the table only the days that the delivery touches are
    read. Each distinct invalid row is kept in ``quarantine`` with its reason.
    """
    data_dir, earlier_dir, quarantine_dir = (f"{table_dir}/{name}" for name in ("data", "earlier", "quarantine"))
    raw = raw.select(*KEY, "received_at")
    invalid = raw.withColumn("reason", quarantine_reason()).where("reason is not null").distinct()
    if _path_exists(spark, quarantine_dir):
        held = spark.read.parquet(quarantine_dir).alias("held")
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"held.{c}")) for c in [*KEY, "received_at"]]
        invalid = invalid.alias("new").join(held, same, "left_anti")
    invalid.write.mode("append").parquet(quarantine_dir)

    def append(rows: DataFrame, path: str) -> None:
        clustered = rows.select(*KEY, "first_received_at").repartition("report_date", F.pmod(F.xxhash64("user_id"), F.lit(files_per_day)))
        clustered.write.mode("append").partitionBy("report_date").parquet(path)

    fresh = ops.valid_rows(raw).groupBy(*KEY).agg(F.min("received_at").alias("first_received_at"))
    if not _path_exists(spark, data_dir):
        append(fresh, data_dir)
        return read_ingested(spark, table_dir)
    days = [r["report_date"] for r in ops.valid_rows(raw).select("report_date").distinct().collect()]
    held = read_ingested(spark, table_dir).where(F.col("report_date").isin(days)).withColumnRenamed("first_received_at", "known")
    # Written once, because both appends read it, and the first changes what is held.
    changes = staged(fresh.join(held, KEY, "left").where("known is null or first_received_at < known"), "install-changes")
    append(changes.where("known is null"), data_dir)
    corrected = changes.where("known is not null")
    if not corrected.isEmpty():
        append(corrected, earlier_dir)
    return read_ingested(spark, table_dir)


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested log: ``report_date, user_id, package, first_received_at``."""
    kinds = T.StructType([*INSTALL_LOG_SCHEMA.fields[1:3], T.StructField("first_received_at", T.TimestampType()), INSTALL_LOG_SCHEMA.fields[0]])
    log = spark.read.schema(kinds).parquet(f"{table_dir}/data").select(*KEY, "first_received_at")
    if not _path_exists(spark, f"{table_dir}/earlier"):
        return log
    earlier = spark.read.schema(kinds).parquet(f"{table_dir}/earlier").groupBy(*KEY).agg(F.min("first_received_at").alias("earlier"))
    return log.join(earlier, KEY, "left").select(*KEY, F.least("first_received_at", "earlier").alias("first_received_at"))


def install_log_ingest_query(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the ``installs`` table into a fresh table folder."""
    raw = spark.read.schema(INSTALL_LOG_SCHEMA).parquet(f"{folder.rstrip('/')}/installs.parquet")
    return ingest_install_log(spark, raw, scratch_path(spark, "install-log"))


# Reference SQL over the ``installs`` table; the chosen day is 2026-03-16, n is 1000.
VALID_INSTALLS_SQL = "SELECT * FROM installs WHERE report_date IS NOT NULL AND user_id IS NOT NULL AND package IS NOT NULL"

INSTALL_LOG_SUMMARY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count(DISTINCT report_date) AS BIGINT) AS days
FROM installs
"""

INSTALL_DATES_SQL = """
SELECT report_date, CAST(count(*) AS BIGINT) AS rows FROM installs WHERE report_date IS NOT NULL GROUP BY report_date
"""

NEW_INSTALLS_SQL = f"""
WITH v AS ({VALID_INSTALLS_SQL})
SELECT DISTINCT user_id, package FROM v WHERE report_date = DATE '2026-03-16'
EXCEPT
SELECT user_id, package FROM v WHERE report_date = DATE '2026-03-15'
"""

DAILY_NEW_INSTALLS_SQL = f"""
WITH v AS (SELECT DISTINCT report_date, user_id, package FROM ({VALID_INSTALLS_SQL}))
SELECT a.report_date, a.user_id, a.package FROM v a
WHERE a.report_date > (SELECT min(report_date) FROM v)
  AND NOT EXISTS (SELECT 1 FROM v b WHERE b.report_date = a.report_date - INTERVAL 1 DAY
                  AND b.user_id = a.user_id AND b.package = a.package)
"""

INSTALL_DAY_COGROUP_SQL = f"""
WITH v AS ({VALID_INSTALLS_SQL})
SELECT user_id,
       list_sort(coalesce(list(package) FILTER (WHERE report_date = DATE '2026-03-15'), [])) AS before,
       list_sort(coalesce(list(package) FILTER (WHERE report_date = DATE '2026-03-16'), [])) AS after
FROM v WHERE report_date IN (DATE '2026-03-15', DATE '2026-03-16') GROUP BY user_id
"""

RETURNING_USERS_SQL = """
SELECT user_id FROM installs
WHERE user_id IS NOT NULL AND package IS NOT NULL AND report_date IN (DATE '2026-03-15', DATE '2026-03-16')
GROUP BY user_id HAVING count(DISTINCT report_date) = 2
"""

DAILY_RETURNING_USERS_SQL = """
WITH d AS (SELECT DISTINCT report_date, user_id FROM installs
           WHERE report_date IS NOT NULL AND user_id IS NOT NULL AND package IS NOT NULL)
SELECT a.report_date, CAST(count(b.user_id) AS BIGINT) AS users
FROM d a LEFT JOIN d b ON b.user_id = a.user_id AND b.report_date = a.report_date - INTERVAL 1 DAY
WHERE a.report_date > (SELECT min(report_date) FROM d) GROUP BY a.report_date
"""

PACKAGE_USER_COUNTS_SQL = f"""
SELECT package, CAST(count(DISTINCT user_id) AS BIGINT) AS users FROM ({VALID_INSTALLS_SQL})
WHERE report_date = DATE '2026-03-16' GROUP BY package
"""

TOP_PACKAGES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY users DESC, package) AS BIGINT) AS rank, package, users
FROM ({PACKAGE_USER_COUNTS_SQL}) ORDER BY users DESC, package LIMIT 1000
"""

RAREST_PACKAGES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY users, package) AS BIGINT) AS rank, package, users
FROM ({PACKAGE_USER_COUNTS_SQL}) ORDER BY users, package LIMIT 1000
"""

PACKAGE_PAIR_RULES_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, package FROM ({VALID_INSTALLS_SQL}) WHERE report_date = DATE '2026-03-16'),
top AS ({TOP_PACKAGES_SQL}),
t AS (SELECT d.user_id, d.package, top.users FROM d JOIN top USING (package))
SELECT a.package AS a, b.package AS b, CAST(count(*) AS BIGINT) AS both_users,
       count(*) / (SELECT count(DISTINCT user_id) FROM d) AS support,
       count(*) / any_value(a.users) AS confidence
FROM t a JOIN t b ON a.user_id = b.user_id AND a.package <> b.package
GROUP BY a.package, b.package
"""

PACKAGE_SUGGESTIONS_SQL = f"""
WITH rules AS ({PACKAGE_PAIR_RULES_SQL}),
d AS (SELECT DISTINCT user_id, package FROM ({VALID_INSTALLS_SQL}) WHERE report_date = DATE '2026-03-16'),
best AS (SELECT d.user_id, r.b AS package, max(r.confidence) AS score FROM d JOIN rules r ON d.package = r.a GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, package) AS rank
           FROM best ANTI JOIN d USING (user_id, package) QUALIFY rank <= 5)
SELECT user_id, CAST(rank AS INTEGER) AS rank, k.package, score, min(r.a) AS because
FROM ranked k JOIN d USING (user_id) JOIN rules r ON r.a = d.package AND r.b = k.package AND r.confidence = k.score
GROUP BY ALL
"""

INSTALL_PERIODS_SQL = f"""
WITH v AS (SELECT DISTINCT report_date, user_id, package FROM ({VALID_INSTALLS_SQL})),
days AS (SELECT user_id, report_date, row_number() OVER w AS day, lead(report_date) OVER w AS next
         FROM (SELECT DISTINCT user_id, report_date FROM v) WINDOW w AS (PARTITION BY user_id ORDER BY report_date)),
runs AS (SELECT v.*, next, day - row_number() OVER (PARTITION BY user_id, package ORDER BY report_date) AS run
         FROM v JOIN days USING (user_id, report_date))
SELECT user_id, package, min(report_date) AS first_date, max(report_date) AS last_date, CAST(count(*) AS BIGINT) AS report_days,
       CASE WHEN count(next) = count(*) THEN max(next) END AS removed_date
FROM runs GROUP BY user_id, package, run
"""

PACKAGE_LIFETIMES_SQL = f"""
WITH periods AS (SELECT *, min(first_date) OVER (PARTITION BY user_id) AS first_report FROM ({INSTALL_PERIODS_SQL})),
known AS (SELECT package, coalesce(removed_date, last_date) - first_date AS days, removed_date IS NOT NULL AS ended
          FROM periods WHERE first_date > first_report),
ends AS (SELECT package, days, count(*) AS removed FROM known WHERE ended GROUP BY ALL),
risks AS (SELECT e.package, e.days, e.removed, count(*) AS at_risk
          FROM ends e JOIN known k ON k.package = e.package AND k.days >= e.days GROUP BY ALL)
SELECT package, CAST(days AS INTEGER) AS days, at_risk, removed,
       product(1 - removed / at_risk) OVER (PARTITION BY package ORDER BY days) AS kept
FROM risks
"""

PACKAGE_DAILY_USERS_SQL = f"""
SELECT report_date, package, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM ({VALID_INSTALLS_SQL}) GROUP BY report_date, package
"""

INSTALL_LOG_INGEST_SQL = f"""
SELECT report_date, user_id, package, min(received_at) AS first_received_at
FROM ({VALID_INSTALLS_SQL}) GROUP BY report_date, user_id, package
"""
