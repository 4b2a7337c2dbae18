"""Commission arithmetic, first-payment flags, rate lookup and the cycle store."""

import os
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from collectra.functions import rules as R
from collectra.operators import commission as C
from collectra.settings import CommissionSettings
from collectra.sinks.commissions import read_commissions, write_commissions
from builders import frame, payment


def commission(spark, amount, rate, first, debit):
    df = spark.createDataFrame([(Decimal(amount), Decimal(rate) if rate else None, first, debit)],
                               "amount decimal(18,2), rate decimal(9,6), first boolean, debit boolean")
    p = R.bonus_rate(F.col("rate"), F.col("first"), F.col("debit"))
    r = df.select(p.cast("decimal(5,4)").alias("final"),
                  R.capped_commission(R.uncapped_commission(F.col("amount"), p)).alias("c")).first()
    return r["final"], r["c"]


def test_bonuses_cap_and_single_rounding(spark):
    assert commission(spark, "1000.00", "0.10", False, False) == (Decimal("0.1000"), Decimal("100.00"))
    assert commission(spark, "1000.00", "0.10", True, False) == (Decimal("0.1500"), Decimal("150.00"))
    assert commission(spark, "1000.00", "0.10", False, True) == (Decimal("0.1500"), Decimal("150.00"))
    assert commission(spark, "1000.00", "0.10", True, True) == (Decimal("0.2250"), Decimal("225.00"))
    assert commission(spark, "10000.00", "0.10", True, True) == (Decimal("0.2250"), Decimal("2000.00"))
    assert commission(spark, "1000.00", "0.10255", True, True) == (Decimal("0.2307"), Decimal("230.74"))
    assert commission(spark, "1000.00", None, True, True) == (None, None)


def test_first_payment_ties_and_null_matter(spark):
    p = frame(spark, "payment_feed", [
        payment(1, 1, "2025-01-01 10:00:00", "10.00"), payment(2, 1, "2025-01-01 10:00:00", "10.00"),
        payment(3, 1, "2025-01-02 10:00:00", "10.00"), payment(4, None, "2025-01-03 10:00:00", "10.00")])
    got = {r["payment_id"]: r["is_first_payment"] for r in C.first_payment_flags(p).collect()}
    assert got == {1: True, 2: True, 3: False, 4: True}


def test_rate_lookup_prefers_latest_start_then_end_then_rate(spark):
    rates = spark.createDataFrame([
        (7, date(2025, 1, 1), date(2025, 3, 31), Decimal("0.050000")),
        (7, date(2025, 3, 1), date(2025, 3, 15), Decimal("0.060000")),
        (7, date(2025, 3, 1), date(2025, 3, 20), Decimal("0.070000")),
        (7, date(2025, 3, 1), date(2025, 3, 20), Decimal("0.065000")),
        (7, date(2025, 4, 1), None, Decimal("0.090000"))],
        "client_id bigint, from_date date, to_date date, agent_rate decimal(9,6)")
    days = spark.createDataFrame([(7, date(2025, 2, 1)), (7, date(2025, 3, 10)), (7, date(2025, 3, 18)),
                                  (7, date(2025, 4, 5))], "client_id bigint, rate_date date")
    got = {r["rate_date"]: r["agent_rate"] for r in C.with_rate(days, rates, "rate_date").collect() if r["agent_rate"]}
    assert got == {date(2025, 2, 1): Decimal("0.050000"), date(2025, 3, 10): Decimal("0.070000"),
                   date(2025, 3, 18): Decimal("0.070000")}


def test_cycle_store_replaces_and_clears_requested_cycles(spark, scratch):
    def rows(days):
        return spark.createDataFrame(
            [(i, 1, 7, datetime(d.year, d.month, d.day, 9), Decimal("1.00"), Decimal("1.00"), None, True, False,
              None, None, None, None, datetime(2025, 7, 1), d) for i, d in enumerate(days)],
            "payment_id bigint, user_id bigint, client_id bigint, payment_ts timestamp_ntz, "
            "payment_amount decimal(18,2), commissionable_amount decimal(18,2), base_rate decimal(5,4), "
            "is_first_payment boolean, is_debit_order boolean, activation_multiplier decimal(5,2), "
            "debit_order_multiplier decimal(5,2), final_rate decimal(5,4), commission decimal(18,2), "
            "calculated_ts timestamp_ntz, cycle_date date")

    path = os.path.join(scratch, "commissions")
    d1, d2, d3 = date(2025, 6, 1), date(2025, 6, 2), date(2025, 6, 3)
    when = datetime(2025, 7, 1)
    write_commissions(spark, rows([d1, d2, d3]), path, d1, d3, when)
    write_commissions(spark, rows([d1]), path, d1, d1, when)
    assert read_commissions(spark, path).count() == 3
    write_commissions(spark, rows([d1, d1]), path, d1, d2, when)
    got = sorted(r["cycle_date"] for r in read_commissions(spark, path).collect())
    assert got == [d1, d1, d3]


def test_failed_cycle_write_stores_nothing_and_logs_one_row(spark, scratch):
    import pytest

    path = os.path.join(scratch, "commissions")
    d = date(2025, 6, 30)
    # A result whose commission fails at run time.
    broken = spark.createDataFrame([(1, 1, 7, datetime(2025, 6, 30, 9), Decimal("1.00"), Decimal("1.00"), None, True,
                                     False, None, None, None, None, datetime(2025, 7, 1), d)],
                                   "payment_id bigint, user_id bigint, client_id bigint, payment_ts timestamp_ntz, "
                                   "payment_amount decimal(18,2), commissionable_amount decimal(18,2), "
                                   "base_rate decimal(5,4), is_first_payment boolean, is_debit_order boolean, "
                                   "activation_multiplier decimal(5,2), debit_order_multiplier decimal(5,2), "
                                   "final_rate decimal(5,4), commission decimal(18,2), calculated_ts timestamp_ntz, "
                                   "cycle_date date").withColumn(
        "commission", F.raise_error(F.lit("rate service down")).cast("decimal(18,2)"))
    with pytest.raises(Exception):
        write_commissions(spark, broken, path, d, d, datetime(2025, 7, 1))
    assert read_commissions(spark, path).count() == 0
    errors = spark.read.parquet(os.path.join(path, "_errors"))
    assert errors.count() == 1 and errors.first()["ptp_id"] is None


def test_commission_never_exceeds_cap_and_rateless_rows_stay(spark, data_dir):
    from collectra.plans import commission_jobs
    from collectra.sources.tables import Inputs

    i = Inputs(spark, os.path.join(data_dir, "sf0.001"))
    rows = commission_jobs.range_rows(i)
    assert rows.where(F.col("commission") > 2000).count() == 0
    rateless = rows.where(F.col("base_rate").isNull())
    assert rateless.where(F.col("commission").isNotNull() | F.col("final_rate").isNotNull()).count() == 0
    assert rows.count() == rows.select("payment_id").distinct().count()


def test_commission_arithmetic_equals_exact_decimals(spark):
    import random
    from decimal import ROUND_HALF_UP

    rng = random.Random(7)
    rows = []
    for _ in range(3000):
        amount = Decimal(rng.randint(-50_000, 2_000_000)) / 100
        rate = Decimal(rng.randint(1, 400_000)) / 1_000_000
        rows.append((amount, rate, rng.random() < 0.5, rng.random() < 0.5))
    df = spark.createDataFrame(rows, "amount decimal(18,2), rate decimal(9,6), first boolean, debit boolean")
    p = R.bonus_rate(F.col("rate"), F.col("first"), F.col("debit"))
    got = df.select("amount", "rate", "first", "debit", p.cast("decimal(5,4)").alias("final"),
                    F.col("rate").cast("decimal(5,4)").alias("base"),
                    R.capped_commission(R.uncapped_commission(F.col("amount"), p)).alias("c")).collect()
    for r in got:
        exact = r["rate"] * (Decimal("1.5") if r["first"] else 1) * (Decimal("1.5") if r["debit"] else 1)
        raw = r["amount"] * exact
        want = (Decimal("2000.00") if raw > Decimal("2000.00") else raw).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert r["c"] == want, r
        assert r["final"] == exact.quantize(Decimal("0.0001"), ROUND_HALF_UP), r
        assert r["base"] == r["rate"].quantize(Decimal("0.0001"), ROUND_HALF_UP), r


def test_a_first_cycle_without_payments_returns_no_rows(spark, scratch):
    from datetime import date, datetime

    from collectra.sinks.commissions import COMMISSION_SCHEMA, read_commissions, write_commissions

    day = date(2025, 6, 30)
    write_commissions(spark, spark.createDataFrame([], COMMISSION_SCHEMA), f"{scratch}/store", day, day, datetime(2025, 7, 1))
    stored = read_commissions(spark, f"{scratch}/store")
    assert stored.count() == 0 and stored.columns == COMMISSION_SCHEMA.names


def test_a_failure_to_plan_is_logged_and_keeps_the_stored_cycle(spark, scratch):
    import pytest

    from collectra.sinks.commissions import COMMISSION_SCHEMA

    day = date(2025, 6, 30)
    row = [1, 1, 7, datetime(2025, 6, 30, 9), *[None] * 10, day]
    write_commissions(spark, spark.createDataFrame([row], COMMISSION_SCHEMA), scratch, day, day, datetime(2025, 7, 1))
    with pytest.raises(Exception):
        write_commissions(spark, lambda: spark.read.parquet(f"{scratch}/missing"), scratch, day, day, datetime(2025, 7, 1))
    assert spark.read.parquet(f"{scratch}/_errors").count() == 1
    assert read_commissions(spark, scratch).count() == 1


def test_an_unchanged_plan_has_no_impact_and_rates_can_change(spark):
    """Two payments: one earns both bonuses, one has no rate today."""
    cycle = spark.createDataFrame(
        [(1, 7, date(2025, 3, 4), Decimal("100.00"), True, True), (1, 8, date(2025, 3, 9), Decimal("50.00"), False, False)],
        "owner_user_id long, client_id long, cycle_date date, commissionable_amount decimal(18,2), is_first_payment boolean, "
        "is_debit_order boolean")
    rates = spark.createDataFrame([(7, date(2025, 1, 1), date(2025, 12, 31), Decimal("0.1"))],
                                  "client_id long, from_date date, to_date date, agent_rate decimal(9,6)")
    more = rates.unionByName(rates.selectExpr("8L client_id", "from_date", "to_date", "agent_rate"))
    plan = CommissionSettings()
    assert C.plan_impact(cycle, rates, plan, plan).count() == 0
    sum_of_both = replace(plan, combined_multiplier=Decimal("2.00"))
    assert [tuple(r)[2:] for r in C.plan_impact(cycle, rates, plan, sum_of_both).collect()] == [
        (1, Decimal("22.50"), Decimal("20.00"), Decimal("-2.50"))]
    assert [tuple(r)[2:] for r in C.plan_impact(cycle, rates, plan, plan, more).collect()] == [
        (1, Decimal("22.50"), Decimal("27.50"), Decimal("5.00"))]
