"""Boundaries of the ownership gates, each on its own matter."""

from collectra.operators import matching as M
from collectra.settings import SCOPE_PROMISE, OwnershipSettings
from builders import arrangement, inputs, payment, promise

PTP = "2025-03-01 10:00:00"


def winners(spark, data_dir, promises, payments, arrangements, settings=OwnershipSettings()):
    i = inputs(spark, data_dir, promises=promises, payments=payments, arrangements=arrangements)
    df = M.payment_owner_winners(i.promise_rows, i.payment_rows, i.arrangements, i.method_lookup, i.rules, settings)
    return {r["payment_id"]: r for r in df.collect()}


def test_window_and_amount_boundaries(spark, data_dir):
    cases = {
        1: ("2025-03-01 10:00:00", "101.00", True),
        2: ("2025-03-01 09:59:59", "101.00", False),
        3: ("2025-03-31 10:00:00", "101.00", True),
        4: ("2025-03-31 10:00:01", "101.00", False),
        5: ("2025-03-10 12:00:00", "80.80", True),
        6: ("2025-03-10 12:00:00", "80.79", False),
    }
    promises = [promise(100 + m, m, PTP) for m in cases]
    payments = [payment(m, m, t, a) for m, (t, a, _) in cases.items()]
    got = winners(spark, data_dir, promises, payments, [arrangement(m) for m in cases])
    for m, (_, _, expected) in cases.items():
        assert (m in got) == expected, m
    assert got[1]["has_priority_credit"] is True  # same-day immediate-credit method


def test_amount_bands_pick_rules(spark, data_dir):
    promises = [promise(101, 1, PTP, first="200.00"), promise(102, 2, PTP, first="200.00")]
    payments = [payment(1, 1, "2025-03-05 08:00:00", "249.99"), payment(2, 2, "2025-03-05 08:00:00", "250.00")]
    got = winners(spark, data_dir, promises, payments, [arrangement(1), arrangement(2)])
    assert got[1]["rule_id"] == 11 and got[2]["rule_id"] == 7


def test_missing_amounts_settlement_and_methods(spark, data_dir):
    promises = [
        promise(101, 1, PTP, first=None, monthly=None),
        promise(102, 2, PTP, settlement=None),
        promise(103, 3, PTP, first=None, monthly="50.00"),
        promise(104, 4, PTP, method="bank transfer  "),
        promise(105, 5, PTP, method=" Bank Transfer"),
        promise(106, 6, PTP, method="Bank Transfer "),
        promise(107, 7, PTP, method=None),
        promise(108, 8, PTP, method="Agency Remittance", settlement=True),
        promise(109, 9, PTP, settlement=True),
    ]
    payments = [payment(m, m, "2025-03-05 08:00:00", "101.00" if m != 3 else "40.00") for m in range(1, 10)]
    got = winners(spark, data_dir, promises, payments, [arrangement(m) for m in range(1, 10)])
    assert set(got) == {3, 4, 9}
    assert got[4]["payment_method"] == "bank transfer  "
    assert got[9]["rule_id"] == 3


def test_grace_period_boundary(spark, data_dir):
    promises = [promise(101, 1, PTP), promise(102, 2, PTP), promise(103, 3, PTP)]
    payments = [payment(m, m, "2025-03-05 08:00:00", "101.00") for m in (1, 2, 3)]
    arr = [arrangement(1, False, "2025-06-17 00:00:00"), arrangement(2, False, "2025-06-16 23:59:59"),
           arrangement(3, False, "2025-09-01 00:00:00"), arrangement(3, False, "2025-06-16 23:59:59")]
    assert set(winners(spark, data_dir, promises, payments, arr)) == {1, 3}


def test_increase_credit_thresholds(spark, data_dir):
    # Previous payment on the matter, then a promise and a payment judged against it.
    cases = {1: ("2000.00", "2400.00", True), 2: ("2000.00", "2399.99", False),
             3: ("100.00", "300.00", True), 4: ("100.00", "299.99", False)}
    promises = [promise(100 + m, m, PTP, method="Card Debit", first="50.00") for m in cases]
    payments = []
    for m, (prev, amt, _) in cases.items():
        payments.append(payment(m * 10, m, "2025-02-01 09:00:00", prev))
        payments.append(payment(m, m, "2025-03-05 08:00:00", amt))
    got = winners(spark, data_dir, promises, payments, [arrangement(m) for m in cases])
    for m, (_, _, credit) in cases.items():
        assert got[m]["increase_credit"] is credit, m


def test_credit_beats_score_and_earlier_promise_breaks_ties(spark, data_dir):
    promises = [
        promise(1, 1, "2025-03-01 10:00:00", method="Bank Transfer", first="100.00", user_id=1),
        promise(2, 1, "2025-02-27 10:00:00", method="Mandate Instant", first="100.00", settlement=True, user_id=2),
        promise(3, 2, "2025-03-02 10:00:00", method="Card Debit", first="100.00", user_id=3),
        promise(4, 2, "2025-03-01 10:00:00", method="Card Credit", first="100.00", user_id=4),
    ]
    payments = [payment(1, 1, "2025-03-01 12:00:00", "100.00"), payment(2, 2, "2025-03-03 12:00:00", "100.00")]
    got = winners(spark, data_dir, promises, payments, [arrangement(1), arrangement(2)])
    assert got[1]["user_id"] == 1 and got[1]["has_priority_credit"]
    assert got[2]["user_id"] == 4


def test_batch_scope_can_judge_a_payment_against_itself(spark, data_dir):
    # The matter's latest promise comes after the payment, so the payment is its own yardstick.
    promises = [promise(1, 1, "2025-03-01 10:00:00", method="Card Debit", first="100.00"),
                promise(2, 1, "2025-03-20 10:00:00", method="Card Debit", first="100.00")]
    payments = [payment(1, 1, "2025-03-05 10:00:00", "500.00")]
    batch = winners(spark, data_dir, promises, payments, [arrangement(1)])
    per_promise = winners(spark, data_dir, promises, payments, [arrangement(1)],
                          OwnershipSettings(previous_scope=SCOPE_PROMISE))
    assert batch[1]["has_priority_credit"] is False
    assert per_promise[1]["has_priority_credit"] is False
    assert batch[1]["ptp_id"] == per_promise[1]["ptp_id"] == 1


def test_repeats_and_partitioning_do_not_change_winners(spark, data_dir):
    promises = [promise(1, 1, PTP), promise(2, 1, "2025-03-02 10:00:00", user_id=2)]
    payments = [payment(1, 1, "2025-03-05 08:00:00", "101.00"), payment(2, 1, "2025-03-06 08:00:00", "150.00")]
    once = winners(spark, data_dir, promises, payments, [arrangement(1)])
    twice = winners(spark, data_dir, promises * 2, (payments * 2)[::-1], [arrangement(1)] * 2)
    assert {k: v.asDict() for k, v in once.items()} == {k: v.asDict() for k, v in twice.items()}


def test_no_python_udf_or_cartesian_product_in_plan(spark, data_dir):
    import os
    from collectra.plans import ownership_jobs

    plan = ownership_jobs.payment_owner_winners(spark, os.path.join(data_dir, "sf0.001"))._jdf \
        .queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_numbering_splits_a_large_group_and_matches_a_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from collectra.operators.planning import number_within

    # One dominant group (a third of the rows and more) and many small ones.
    df = spark.range(3000).select(
        F.when(F.col("id") < 1200, F.lit(0)).otherwise(F.col("id") % 97).alias("g"),
        ((F.col("id") * 7919) % 3001).alias("k"), F.col("id").alias("tie"))
    got = number_within(df, "g", [F.col("k").asc(), F.col("tie").asc()], "n", partitions=16)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("k", "tie")))
    assert sorted(got.collect()) == sorted(want.collect())


def test_winners_do_not_depend_on_partition_count(spark, data_dir):
    import os
    from collectra.plans import ownership_jobs
    from oracle import rows_of

    root = os.path.join(data_dir, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = rows_of(ownership_jobs.payment_owner_winners(spark, root))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        seventeen = rows_of(ownership_jobs.payment_owner_winners(spark, root))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert three == seventeen and len(three) > 0
