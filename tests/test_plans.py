"""Physical plan checks: no Python outside archive handling, no cartesian keyed joins, pushdown."""

import pytest

from lablake.plans import joins, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [joins.join_left, joins.join_outer, reports.exams_per_patient,
                                reports.positivity_by_state_week, reports.orphan_exams, reports.pcr_episodes])
def test_no_python_and_no_cartesian(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_projection_is_pruned(spark, sf001):
    plan = _plan(reports.daily_exam_volume(spark, sf001))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "de_valor_referencia" not in scan and "cd_unidade" not in scan
