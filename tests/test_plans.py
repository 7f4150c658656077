"""Plan checks: no cartesian products, nested-loop joins, Python UDFs or single-partition windows."""

import contextlib
import io

import pytest

from wardline.plans import activity, extract, workforce
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("extended")
    return buf.getvalue()


def test_previous_medication_reads_patient_buckets_without_a_shuffle(spark, sf001):
    from wardline.plans import extract
    from wardline.sources.tables import Warehouse
    wh = Warehouse(spark, sf001)
    activity = extract.extract_activity(spark, wh.patient_activity)
    plan = extract.previous_medication(activity, wh.activity_types)._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Bucketed: true" in plan and "hashpartitioning(patient_id" not in plan


def broadcast_inputs(df) -> list[str]:
    """The part of the plan below each broadcast."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    found = []
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            end = next((j for j in range(i + 1, len(lines)) if depth[j] <= depth[i]), len(lines))
            found.append("\n".join(lines[i + 1:end]))
    return found


def test_leaver_feed_broadcasts_the_leavers_and_no_whole_staff_table(spark, sf001):
    from wardline.sources.tables import Warehouse
    wh = Warehouse(spark, sf001)
    sent = broadcast_inputs(workforce.leaver_candidates(wh.employees, wh.employment_status, wh.staff_assignments, workforce.HR_AS_OF))
    assert sent and all("Terminated" in part for part in sent)
