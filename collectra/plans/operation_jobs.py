"""The deployed system: daily ownership batches and daily commissions in stores that later runs continue."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collectra.operators import commission as C
from collectra.plans.commission_jobs import COMMISSION, OWNERSHIP
from collectra.session import run_folder
from collectra.sinks.commissions import read_commissions, run_of_cycle, write_commissions
from collectra.sinks.store import guarded
from collectra.sources.tables import Inputs
from collectra.streaming import ownership_stream as OS


def deployed_commissions(inputs: Inputs, stream: OS.DailyOwnershipStream, first: date, last: date) -> DataFrame:
    """Commission rows of the cycles ``first``..``last`` as each cycle's own evening knew owners and payments."""
    midnight = F.date_add(F.to_date("payment_ts"), 1).cast("timestamp_ntz")
    # Only payments with both ids can have an owner. Said here, it makes both uses read the same rows once.
    seen = C.cycle_payments(inputs.payments, first, last).where(F.col("loaded_ts") < midnight).where(
        "payment_id is not null and matter_id is not null")
    owned = C.owned_payments(seen, stream.ledger_on_payment_day(seen), inputs.balances, OWNERSHIP.balance_cap_days)
    cycle = C.classify_ledger_method(C.cycle_payments(owned, first, last), inputs.method_lookup)
    flagged = C.with_first_payment_flag_as_loaded(cycle, inputs.payment_rows)
    return C.commission_frame(flagged, inputs.rates, COMMISSION).withColumn("calculated_ts", midnight)


def operate(spark: SparkSession, root: str, path: str, through: date) -> OS.DailyOwnershipStream:
    """Run every ownership batch and commission cycle up to ``through`` that has not run yet.

    All pending days are computed in one job for the batches and one for the
    cycles. Each cycle takes owners from the ledger as it stood after its own
    day's batch, so the result is that of a run every evening, and stopping
    after any day changes nothing. Stored cycles are never recomputed.
    """
    inputs = Inputs(spark, root)
    when = datetime.combine(through + timedelta(days=1), time())
    stream = OS.DailyOwnershipStream(spark, inputs, f"{path}/ownership", OWNERSHIP)
    source = guarded(stream.store, None, OS.STAGE, when, lambda: OS.promise_stream_source(spark, root))
    stream.run(source, f"{path}/checkpoint", through)
    stored = run_of_cycle(spark, f"{path}/commissions")
    first = max(stored) + timedelta(days=1) if stored else COMMISSION.cycle_range()[0]
    if first <= through:
        write_commissions(spark, lambda: deployed_commissions(inputs, stream, first, through),
                          f"{path}/commissions", first, through, when)
    return stream


def daily_operations(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Operate the system to the end of the default range; returns all stored commissions.

    ``path`` holds the stores of earlier runs to continue; by default new ones.
    """
    path = path or run_folder(spark, "operations")
    operate(spark, root, path, COMMISSION.cycle_range()[1])
    return read_commissions(spark, f"{path}/commissions")


def commission_corrections(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """What payroll must pay out or take back since commissions were stored, per payment and agent.

    Payments may have arrived, or changed owner, after their day's cycle ran.
    A payment that changed hands gives one row for each of its agents.
    """
    path = path or run_folder(spark, "operations")
    inputs, (first, last) = Inputs(spark, root), COMMISSION.cycle_range()
    stream = operate(spark, root, path, last)
    paid = read_commissions(spark, f"{path}/commissions")
    # Batches loaded after the last cycle also decide who is due.
    stream.process_pending(complete_only=False)
    due = C.calculate_commission(inputs.payments, stream.ledger(), inputs.balances, inputs.method_lookup, inputs.rates,
                                 COMMISSION, first, last, OWNERSHIP.balance_cap_days, inputs.payment_rows)
    nothing = F.lit(0).cast("decimal(18,2)")
    amount = F.coalesce("commission", nothing)
    key = ["payment_id", "user_id", "cycle_date"]
    both = paid.select(*key, amount.alias("paid"), nothing.alias("due")).unionByName(
        due.select(*key, nothing.alias("paid"), amount.alias("due")))
    totals = both.groupBy(*key).agg(*[F.sum(c).cast("decimal(18,2)").alias(c) for c in ("paid", "due")])
    return totals.where("paid <> due").withColumn("adjustment", (F.col("due") - F.col("paid")).cast("decimal(19,2)"))
