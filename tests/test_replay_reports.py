"""Reports over the daily replay keep their laws."""

import os
import re

from pyspark.sql import functions as F

from collectra.operators import planning
from collectra.plans import stream_jobs
from collectra.sources.tables import Inputs
from oracle import rows_of


def test_daily_activity_adds_up(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    act = stream_jobs.daily_ownership_activity(spark, root)
    hist = stream_jobs.replay_ownership_history(spark, root)
    totals = act.agg(F.sum("promises"), F.sum("inserted"), F.sum("updated")).first()
    assert totals[0] == Inputs(spark, root).promises.count()
    assert totals[1] + totals[2] == hist.count()
    assert act.where(F.col("priority_credit") + F.col("higher_priority") + F.col("reassigned")
                     != F.col("updated")).count() == 0


def test_versions_are_consecutive(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        audit = stream_jobs.ledger_version_audit(spark, os.path.join(data_dir, folder))
        assert audit.count() > 0
        assert audit.where(~F.col("consistent")).count() == 0


def test_versions_are_compared_by_more_tasks_when_tables_grow(spark, data_dir, monkeypatch):
    root = os.path.join(data_dir, "sf0.001")
    few = rows_of(stream_jobs.ledger_version_audit(spark, root))
    monkeypatch.setattr(planning, "ROWS_PER_TASK", 100)
    tasks = planning.tasks_for(Inputs(spark, root).payment_rows)
    audit = stream_jobs.ledger_version_audit(spark, root)
    plan = re.sub(r"#\d+L?", "", audit._jdf.queryExecution().executedPlan().toString())
    assert f"hashpartitioning(payment_id, {tasks})" in plan
    # Only the counts per payment keep the session's number; every join has more tasks.
    assert plan.count("hashpartitioning(payment_id, 8)") == 1
    assert rows_of(audit) == few
