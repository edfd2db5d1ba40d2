"""Physical-plan properties that matter at scale: scans, exchanges, no Python, no cartesian products."""

from __future__ import annotations

import pytest

from quarry.operators import kpis as K
from quarry.operators import naive_bayes as NB
from quarry.operators import servicelog as SL
from quarry.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native(plan: str):
    for node in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert node not in plan, node


def test_service_report_reads_the_log_once(spark, small_dir):
    parsed = SL.parse_service_log(read_table(spark, small_dir, "request_log"))
    plan = plan_of(K.service_report(parsed, "svc.record", "-6015", "SVC", 0))
    assert plan.count("FileScan") == 1
    assert "Expand" not in plan
    assert_native(plan)


def test_scan_reads_only_the_line_text(spark, small_dir):
    parsed = SL.parse_service_log(read_table(spark, small_dir, "request_log"))
    plan = plan_of(K.recover_totals(K.recover_lines(parsed, "svc.record", "-6015"), "SVC"))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "ReadSchema: struct<value:string>" in scan


@pytest.mark.parametrize("build", [
    lambda p: K.os_rollup(K.dimension_lines(p, "svc.record", "-6015"), "SVC"),
    lambda p: K.outcome_pairs(K.recover_lines(p, "svc.record", "-6015")),
    lambda p: K.quality_counts(p, "svc.record"),
    lambda p: K.exploratory_totals(p, "SVC", "-6015"),
])
def test_service_queries_have_no_expand_or_python(spark, small_dir, build):
    plan = plan_of(build(SL.parse_service_log(read_table(spark, small_dir, "request_log"))))
    assert "Expand" not in plan
    assert_native(plan)


def test_naive_bayes_scoring_is_a_narrow_projection(spark, small_dir):
    items = NB.usable_messages(read_table(spark, small_dir, "labelled_messages"))
    model = NB.NaiveBayesModel.from_table(NB.fit(items, 1000))
    plan = plan_of(NB.predictions(items, model))
    assert "Join" not in plan
    assert_native(plan)


def test_top_users_per_day_limits_before_the_shuffle(spark, small_dir):
    recover = K.recover_lines(SL.parse_service_log(read_table(spark, small_dir, "request_log")), "svc.record", "-6015")
    plan = plan_of(K.top_users_by(recover, "event_date", 10))
    assert plan.count("WindowGroupLimit") == 2
    assert_native(plan)
