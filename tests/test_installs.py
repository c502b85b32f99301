"""Install-log questions against SQL, approximate counts against exact ones, and the ingest job."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from rows import assert_same_rows, rows_of, sql_rows
from pyspark.sql import functions as F

from quarry.operators import installs as ops
from quarry.operators import reach
from quarry.plans import installs as plans

EXACT = [
    (plans.install_log_summary_query, plans.INSTALL_LOG_SUMMARY_SQL),
    (plans.install_dates_query, plans.INSTALL_DATES_SQL),
    (plans.new_installs_query, plans.NEW_INSTALLS_SQL),
    (plans.daily_new_installs_query, plans.DAILY_NEW_INSTALLS_SQL),
    (plans.install_day_cogroup_query, plans.INSTALL_DAY_COGROUP_SQL),
    (plans.returning_users_query, plans.RETURNING_USERS_SQL),
    (plans.daily_returning_users_query, plans.DAILY_RETURNING_USERS_SQL),
    (plans.package_user_counts_query, plans.PACKAGE_USER_COUNTS_SQL),
    (plans.top_packages_query, plans.TOP_PACKAGES_SQL),
    (plans.rarest_packages_query, plans.RAREST_PACKAGES_SQL),
    (plans.package_pair_rules_query, plans.PACKAGE_PAIR_RULES_SQL),
    (plans.package_daily_users_query, plans.PACKAGE_DAILY_USERS_SQL),
    (plans.package_suggestions_query, plans.PACKAGE_SUGGESTIONS_SQL),
    (plans.install_periods_query, plans.INSTALL_PERIODS_SQL),
    (plans.package_lifetimes_query, plans.PACKAGE_LIFETIMES_SQL),
]


@pytest.mark.parametrize("query,sql", EXACT, ids=[q.__name__ for q, _ in EXACT])
def test_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql)


@pytest.mark.parametrize("query,sql", EXACT[10:], ids=["pairs", "daily", "suggestions", "periods", "lifetimes"])
def test_matches_sql_at_small_scale(spark, small, query, sql):
    assert_same_rows(query(spark, small), small, sql)


def test_approximate_counts_are_close(spark, small):
    exact = {(r[0], r[1]): r[2] for r in sql_rows(small, plans.PACKAGE_DAILY_USERS_SQL)}
    approx = {(r[0], r[1]): r[2] for r in rows_of(plans.package_users_approx_query(spark, small))}
    assert set(exact) == set(approx)
    errors = [abs(approx[k] - v) / v for k, v in exact.items()]
    assert sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.30
    assert all(abs(approx[k] - v) <= 5 for k, v in exact.items() if v <= 100)
    assert min(approx.values()) >= 1
    daily = {r[0]: r[1] for r in sql_rows(small, "SELECT report_date, count(DISTINCT user_id) FROM installs WHERE report_date IS NOT NULL AND user_id IS NOT NULL GROUP BY 1")}
    est = {r[0]: r[1] for r in rows_of(plans.daily_users_approx_query(spark, small))}
    assert set(daily) == set(est)
    assert all(abs(est[d] - v) <= 0.05 * v for d, v in daily.items())


def _fixture_log(spark):
    # A small install log made up for the test.
    rows = [
        ("2016-03-29", "u1", "a"),
        ("2016-03-29", "u2", "a"),
        ("2016-03-29", "u2", "b"),
        ("2016-03-30", "u1", "a"),
        ("2016-03-30", "u1", "b"),
        ("2016-03-30", "u1", "b"),
        ("2016-03-30", "u2", "a"),
        ("2016-03-30", "u2", "b"),
        ("2016-03-30", "u3", "a"),
        ("2016-03-30", "u3", "c"),
    ]
    return spark.createDataFrame(rows, "d string, user_id string, package string").select(
        F.to_date("d").alias("report_date"), "user_id", "package"
    )


def test_small_log_questions(spark):
    log = _fixture_log(spark)
    assert rows_of(ops.summary(log)) == [(10, 3, 2)]
    assert rows_of(ops.new_installs(log, "2016-03-30")) == [("u1", "b"), ("u3", "a"), ("u3", "c")]
    assert rows_of(ops.package_user_counts(log, "2016-03-30")) == [("a", 3), ("b", 2), ("c", 1)]
    rules = {(r.a, r.b): (r.both_users, round(r.support, 6), round(r.confidence, 6)) for r in ops.package_pair_rules(log, "2016-03-30", 2).collect()}
    assert rules == {("a", "b"): (2, round(2 / 3, 6), round(2 / 3, 6)), ("b", "a"): (2, round(2 / 3, 6), 1.0)}
    cog = {r.user_id: (r.before, r.after) for r in ops.day_cogroup(log, "2016-03-30").collect()}
    assert cog["u1"] == (["a"], ["a", "b", "b"]) and cog["u3"] == ([], ["a", "c"])
    assert rows_of(ops.returning_users(log, "2016-03-30")) == [("u1",), ("u2",)]


def test_ingest_is_the_same_for_any_order_and_cut_of_deliveries(spark, odd, scratch):
    raw = spark.read.schema(plans.INSTALL_LOG_SCHEMA).parquet(f"{odd}/installs.parquet")
    want = sql_rows(odd, plans.INSTALL_LOG_INGEST_SQL)
    early, late = (raw.where(f"received_at {sign} timestamp'2026-03-14 12:00:00'") for sign in ("<", ">="))
    for name, deliveries in {"in order": [early, late], "late first": [late, early], "again whole": [early, raw, raw]}.items():
        for delivery in deliveries:
            table = plans.ingest_install_log(spark, delivery, f"{scratch}/{name}")
        assert rows_of(table) == want
        stored = spark.read.parquet(f"{scratch}/{name}/data")
        assert stored.count() == stored.select(*plans.KEY).distinct().count() == len(want)
        invalid = raw.where(plans.quarantine_reason().isNotNull()).distinct()
        assert spark.read.parquet(f"{scratch}/{name}/quarantine").count() == invalid.count()


def test_report_job_writes_tables(spark, odd, scratch):
    log = plans.read_install_log(spark, odd).select("report_date", "user_id", "package")
    out = f"{scratch}/report"
    summary = plans.install_log_report(spark, log, out)
    assert {r.question: r.value for r in summary.collect()} == dict(zip(["rows", "users", "days"], sql_rows(odd, plans.INSTALL_LOG_SUMMARY_SQL)[0]))
    assert rows_of(spark.read.parquet(f"{out}/top_packages")) == sql_rows(odd, plans.TOP_PACKAGES_SQL)
    assert rows_of(spark.read.parquet(f"{out}/package_pair_rules")) == sql_rows(odd, plans.PACKAGE_PAIR_RULES_SQL)


def test_tab_separated_log_reads_with_schema(spark, scratch):
    # Log lines made up for the test: an empty user field, padding kept, a bad date.
    path = f"{scratch}/log"
    os.makedirs(path)
    with open(f"{path}/part-0.txt", "w") as fh:
        fh.write("2026-03-16\tu1\tcom.a\n2026-03-16\t\tcom.b\n2026-03-16\tu2\t com.c \nnot-a-date\tu3\tcom.d\n\t\t\n")
    rows = sorted(plans.read_install_tsv(spark, path).collect(), key=lambda r: (r.user_id or "", r.package or ""))
    assert [(str(r.report_date), r.user_id, r.package) for r in rows] == [
        ("None", None, None),
        ("2026-03-16", None, "com.b"),
        ("2026-03-16", "u1", "com.a"),
        ("2026-03-16", "u2", " com.c "),
        ("None", "u3", "com.d"),
    ]


def test_a_day_without_returning_devices_counts_zero(spark):
    # Reports made up for the test: nobody of the 29th reports on the 30th.
    log = spark.sql("select * from values (date'2016-03-29', 'u1', 'a'), (date'2016-03-30', 'u2', 'a') as t(report_date, user_id, package)")
    assert [r.users for r in ops.daily_returning_users(log).collect()] == [0]


def test_lifetimes_count_installs_that_are_still_there(spark):
    # Reports made up for the test: package p comes to five devices on the 2nd and stays 1, 2, 2, 5+ and 1+ days.
    days = {"a": "01 02 03", "b": "01 02 03 04", "c": "01 02 03 04", "d": "01 02 03 04 05 06 07", "e": "01 02 03"}
    gone = {"a": "03", "b": "04", "c": "04"}
    rows = [(f"2026-03-{d}", u, name) for u, ds in days.items() for d in ds.split() for name in ("base", "p") if name == "base" or ("01" < d < gone.get(u, "99"))]
    log = spark.createDataFrame(rows, "d string, user_id string, package string").withColumn("report_date", F.to_date("d"))
    got = [(r.days, r.at_risk, r.removed, round(r.kept, 9)) for r in ops.package_lifetimes(log).where("package = 'p'").orderBy("days").collect()]
    assert got == [(1, 5, 1, 0.8), (2, 3, 2, round(0.8 / 3, 9))]


@pytest.mark.parametrize("scale", ["odd", "small"])
def test_package_sets_match_a_count_of_all_sets(spark, request, scale):
    folder = request.getfixturevalue(scale)
    lists = {}
    for user, package in sql_rows(folder, "SELECT DISTINCT user_id, package FROM installs WHERE report_date = DATE '2026-03-16' AND user_id IS NOT NULL AND package IS NOT NULL"):
        lists.setdefault(user, set()).add(package)
    # Grow the sets one package at a time, counting each one's devices directly.
    least = max(3, -(-len(lists) // 100))
    users = {}
    level = {(p,): {u for u, own in lists.items() if p in own} for p in set().union(*lists.values())}
    while level := {s: found for s, found in level.items() if len(found) >= least}:
        users |= {s: len(found) for s, found in level.items()}
        single = [s[0] for s in users if len(s) == 1]
        level = {(*s, p): {u for u in found if p in lists[u]} for s, found in level.items() for p in single if p > s[-1]}
    want = {(tuple(x for x in s if x != p), p): (n, n / len(lists), n / users[tuple(x for x in s if x != p)]) for s, n in users.items() if len(s) > 2 for p in s}
    got = {(tuple(r.given), r.package): (r.users, r.support, r.confidence) for r in plans.package_sets_query(spark, folder).collect()}
    assert got == want and want


def test_package_sets_of_an_empty_day(spark, odd):
    assert plans.package_sets_query(spark, odd, "1999-01-01").count() == 0


def test_reach_is_close_to_exact_counts_and_grows_with_late_rows(spark, small, scratch):
    raw = spark.read.schema(plans.INSTALL_LOG_SCHEMA).parquet(f"{small}/installs.parquet")
    table = f"{scratch}/summaries"
    late = F.col("received_at") >= F.expr("timestamp'2026-03-14 12:00:00'")
    for delivery in (raw.where(late), raw.where(~late), raw.where(late)):  # out of order, and one twice
        reach.add_summaries(delivery, table)
    got = {(r.end_date, r.days, r.package): r.users_estimate for r in reach.package_reach(spark, table).collect()}
    sql = f"""WITH v AS ({plans.VALID_INSTALLS_SQL})
        SELECT e.end_date, w.days, package, count(DISTINCT user_id) FROM (SELECT DISTINCT report_date AS end_date FROM v) e,
        (VALUES (7), (28)) w(days), v WHERE v.report_date BETWEEN e.end_date - w.days + 1 AND e.end_date GROUP BY ALL"""
    exact = {row[:3]: row[3] for row in sql_rows(small, sql)}
    assert set(got) == set(exact)
    assert all(abs(got[k] - n) <= 5 for k, n in exact.items() if n <= 100)
    errors = [abs(got[k] - n) / n for k, n in exact.items() if n > 100]
    assert errors and max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
