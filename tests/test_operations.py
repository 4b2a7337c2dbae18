"""Daily operations continue where they stopped, and corrections settle what was paid with what is due."""

import os
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from collectra.plans import operation_jobs
from collectra.sinks.commissions import read_commissions
from oracle import rows_of


def test_stopping_after_a_day_gives_the_same_commissions(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    whole = operation_jobs.daily_operations(spark, root)
    operation_jobs.operate(spark, root, scratch, date(2025, 3, 14))
    stored = read_commissions(spark, f"{scratch}/commissions")
    assert stored.count() and stored.agg(F.max("cycle_date")).first()[0] <= date(2025, 3, 14)
    assert rows_of(operation_jobs.daily_operations(spark, root, scratch)) == rows_of(whole)


def test_adjustments_sum_to_due_minus_paid(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    rows = operation_jobs.commission_corrections(spark, root, scratch).collect()
    assert rows and len({(r["payment_id"], r["user_id"]) for r in rows}) == len(rows)
    assert all(r["adjustment"] == r["due"] - r["paid"] != 0 for r in rows)
    stored = {(r["payment_id"], r["user_id"]): r["commission"]
              for r in read_commissions(spark, f"{scratch}/commissions").collect()}
    assert all(r["paid"] == (stored.get((r["payment_id"], r["user_id"])) or Decimal(0)) for r in rows)
