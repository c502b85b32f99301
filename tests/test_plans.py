"""Physical-plan properties that matter at scale: pushdown, pruning, no pair joins, no row UDFs."""

from __future__ import annotations

import contextlib
import io
from quarry.plans import installs, music, text

PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")
ROW_UDFS = ("BatchEvalPython",)


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_day_filter_and_columns_reach_the_scan(spark, small):
    plan = plan_of(installs.new_installs_query(spark, small))
    assert "EqualTo(report_date,2026-03-16)" in plan and "EqualTo(report_date,2026-03-15)" in plan
    assert "received_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_text_chain_stays_in_the_jvm_and_limits_groups_early(spark, small):
    plan = plan_of(text.doc_keywords_query(spark, small))
    assert not any(op in plan for op in ROW_UDFS + PAIR_JOINS)
    assert "WindowGroupLimit" in plan
    assert "ReadSchema: struct<doc_id:bigint,body:string>" in plan


def test_no_pair_joins_in_co_occurrence_and_ratings(spark, small):
    for df in (installs.package_pair_rules_query(spark, small), music.build_ratings_query(spark, small), installs.daily_new_installs_query(spark, small)):
        plan = plan_of(df)
        assert not any(op in plan for op in ROW_UDFS + PAIR_JOINS)
