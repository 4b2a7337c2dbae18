"""Physical-plan properties the jobs rely on at scale."""

import os

from collectra.plans import commission_jobs, diagnostic_jobs, ledger_jobs, ownership_jobs
from collectra.operators import ledger as L
from collectra.sources.tables import Inputs


def plan_of(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def test_cycle_filter_reaches_the_payment_scan(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = plan_of(commission_jobs.cycle_payments(spark, root))
    assert "GreaterThanOrEqual(payment_ts,2025-06-30T00:00)" in plan
    assert "LessThan(payment_ts,2025-07-01T00:00)" in plan


def test_ownership_jobs_never_read_the_promise_note(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for df in (ownership_jobs.payment_owner_winners(spark, root), ledger_jobs.merge_ownership_ledger(spark, root)):
        plan = plan_of(df)
        assert "ptp_note" not in plan


def test_commission_plan_has_no_python_or_cartesian_steps(spark, data_dir):
    i = Inputs(spark, os.path.join(data_dir, "sf0.001"))
    first, last = commission_jobs.COMMISSION.cycle_range()
    plan = plan_of(commission_jobs.commission_rows(i, first, last))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_configuration_joins_are_broadcast_by_size(spark, data_dir):
    from collectra.plans import ownership_jobs

    plan = ownership_jobs.promise_method_categories(spark, os.path.join(data_dir, "sf0.001"))
    assert "BroadcastHashJoin" in plan._jdf.queryExecution().executedPlan().toString()


def test_distinct_rows_are_not_moved_again_to_join_on_their_key(spark, data_dir):
    i = Inputs(spark, os.path.join(data_dir, "sf0.001"))
    for rows, key in ((i.payments, "payment_id"), (i.promises, "ptp_id")):
        other = i.ledger.select(key).hint("merge")
        assert plan_of(rows.join(other, key)).count("Exchange hashpartitioning") == 2


def test_candidates_are_compared_without_columns_that_a_winner_lacks(spark, data_dir):
    plan = plan_of(ownership_jobs.payment_owner_winners(spark, os.path.join(data_dir, "sf0.001")))
    for unused in ("category_name", "mapped_method"):
        assert unused not in plan


def test_owner_write_back_reads_payments_once(spark, data_dir):
    i = Inputs(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_of(L.owners_of_all(L.touched_payments(i.payments, i.promise_rows), i.ledger, i.balances))
    assert plan.count("payment_feed.parquet") == 1


def test_trace_joins_promises_with_payments_once_for_all_gates(spark, data_dir):
    plan = plan_of(diagnostic_jobs.match_failures(spark, os.path.join(data_dir, "sf0.001")))
    # Besides the gates, only the winners and their earlier payments read the feed.
    assert plan.count("payment_feed.parquet") == 3


def test_agent_outcomes_find_winners_once(spark, data_dir):
    plan = plan_of(diagnostic_jobs.agent_promise_outcomes(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.count("payment_feed.parquet") == 3
