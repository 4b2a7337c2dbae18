"""Commission jobs over the tables under ``root``.

Owners come from one ownership run of all distinct promises merged into the
stored ledger (run date 2025-07-01 00:00:00); the daily cycle is the day
before the run date and the backfill range is 2025-01-01 to 2025-06-30.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collectra.operators import commission as C
from collectra.operators import ledger as L
from collectra.plans.ledger_jobs import merged
from collectra.plans.ownership_jobs import winners
from collectra.session import run_folder
from collectra.settings import CommissionSettings, OwnershipSettings, RatePeriod
from collectra.sinks.commissions import read_commissions, write_commissions
from collectra.sources.tables import Inputs

OWNERSHIP = OwnershipSettings()
COMMISSION = CommissionSettings()


def owned(inputs: Inputs) -> DataFrame:
    """Owned payments after the ownership run, with owner, commissionable amount and ledger method."""
    ledger = L.merged_ledger(merged(inputs, OWNERSHIP))
    return C.owned_payments(inputs.payments, ledger, inputs.balances, OWNERSHIP.balance_cap_days)


def commission_rows(inputs: Inputs, first: date, last: date,
                    settings: CommissionSettings = COMMISSION) -> DataFrame:
    """Commission rows of every cycle in ``first``..``last``, each at its own payment date's rate."""
    ledger = L.merged_ledger(merged(inputs, OWNERSHIP))
    return C.calculate_commission(inputs.payments, ledger, inputs.balances, inputs.method_lookup, inputs.rates,
                                  settings, first, last, OWNERSHIP.balance_cap_days)


def range_rows(inputs: Inputs) -> DataFrame:
    first, last = COMMISSION.cycle_range()
    return commission_rows(inputs, first, last)


def cycle_payments(spark: SparkSession, root: str) -> DataFrame:
    """Owned payments paid on the default cycle date."""
    d = COMMISSION.default_cycle
    return C.cycle_payments(owned(Inputs(spark, root)), d).select(
        "payment_id", "matter_id", "client_id", "payment_ts", "amount", "owner_user_id", "commissionable_amount")


def owned_cycle_payments(spark: SparkSession, root: str) -> DataFrame:
    """Cycle payments with the category and debit-order flag of their stored ledger method."""
    i = Inputs(spark, root)
    cycle = C.classify_ledger_method(C.cycle_payments(owned(i), COMMISSION.default_cycle), i.method_lookup)
    return cycle.select("payment_id", F.col("owner_user_id").alias("user_id"), "client_id", "payment_ts", "amount",
                        "commissionable_amount", "ledger_method", "category_id", "is_debit_order")


def first_payment_flags(spark: SparkSession, root: str) -> DataFrame:
    """Whether each payment is the first on its matter (activation bonus)."""
    return C.first_payment_flags(Inputs(spark, root).payments)


def effective_client_rates(spark: SparkSession, root: str) -> DataFrame:
    """Each client's rate in force for every day of the first half of 2025."""
    p = RatePeriod()
    return C.client_rate_calendar(Inputs(spark, root).rates, p.first_day, p.last_day)


def daily_commission_cycle(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Compute and store the default daily cycle; returns the stored cycle.

    ``path`` is the commission store, whose cycle is replaced; by default a new one.
    """
    i = Inputs(spark, root)
    d = COMMISSION.default_cycle
    path = path or run_folder(spark, "commissions")
    write_commissions(spark, lambda: commission_rows(i, d, d), path, d, d, COMMISSION.as_of)
    return read_commissions(spark, path).where(F.col("cycle_date") == F.lit(d))


def commission_cycle_range(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Backfill every daily cycle of the default range in one job; returns the stored cycles.

    ``path`` is the commission store, whose cycles are replaced; by default a new one.
    """
    i = Inputs(spark, root)
    first, last = COMMISSION.cycle_range()
    path = path or run_folder(spark, "commissions")
    write_commissions(spark, lambda: commission_rows(i, first, last), path, first, last, COMMISSION.as_of)
    return read_commissions(spark, path).where(F.col("cycle_date").between(first, last))


def payments_missing_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per client and cycle, owned payments that earn nothing because no rate was in force."""
    rows = range_rows(Inputs(spark, root)).where(F.col("base_rate").isNull())
    return rows.groupBy("client_id", "cycle_date").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("commissionable_amount").cast("decimal(28,2)").alias("commissionable_total"))


def _capped() -> F.Column:
    return F.coalesce(F.col("uncapped") > F.lit(COMMISSION.cap), F.lit(False))


def agent_commission_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per agent and month: commission and counts of activations, debit orders, capped and rateless rows."""
    rows = range_rows(Inputs(spark, root)).withColumn("cycle_month", F.trunc("cycle_date", "month"))
    return rows.groupBy("user_id", "cycle_month").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("is_first_payment")).alias("first_payments"),
        F.count_if(F.col("is_debit_order")).alias("debit_order_payments"),
        F.count_if(_capped()).alias("capped_payments"),
        F.count_if(F.col("base_rate").isNull()).alias("rateless_payments"),
        F.coalesce(F.sum("commission"), F.lit(0)).cast("decimal(28,2)").alias("total_commission"))


def client_commission_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per client and month: collections, commissionable total and commission, for reconciliation."""
    rows = range_rows(Inputs(spark, root)).withColumn("cycle_month", F.trunc("cycle_date", "month"))
    return rows.groupBy("client_id", "cycle_month").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("payment_amount").cast("decimal(28,2)").alias("amount_total"),
        F.sum("commissionable_amount").cast("decimal(28,2)").alias("commissionable_total"),
        F.coalesce(F.sum("commission"), F.lit(0)).cast("decimal(28,2)").alias("commission_total"))


def capped_commission_report(spark: SparkSession, root: str) -> DataFrame:
    """Payments whose commission was held at the cap, with the uncapped amount."""
    rows = range_rows(Inputs(spark, root)).where(_capped())
    return rows.select("payment_id", "user_id", "cycle_date", "commissionable_amount", "final_rate",
                       F.col("uncapped").cast("decimal(18,2)").alias("uncapped_commission"), "commission")


def stale_method_bonus_impact(spark: SparkSession, root: str) -> DataFrame:
    """Commission rows whose stored ledger method's debit-order flag differs from the current winner's."""
    i = Inputs(spark, root)
    rows = range_rows(i)
    w = winners(i, OWNERSHIP).select("payment_id", F.col("is_debit_order").alias("winner_debit_order"))
    j = C.with_rate(rows.join(w, "payment_id").where(F.col("is_debit_order") != F.col("winner_debit_order")), i.rates, name="base_raw")
    from collectra.functions import rules as R

    product = R.bonus_rate(F.col("base_raw"), F.col("is_first_payment"), F.col("winner_debit_order"),
                           COMMISSION.activation_multiplier, COMMISSION.debit_order_multiplier)
    alt = R.capped_commission(R.uncapped_commission(F.col("commissionable_amount"), product), COMMISSION.cap)
    return j.select(
        "payment_id", "user_id", "cycle_date", F.col("is_debit_order").alias("stored_debit_order"),
        "winner_debit_order", "commission", alt.alias("commission_with_winner_method"),
        (alt - F.col("commission")).cast("decimal(19,2)").alias("difference"))


def open_ended_rate_misses(spark: SparkSession, root: str) -> DataFrame:
    """Commission rows without a rate whose client has an open-ended rate period in force.

    The rate lookup only applies periods with an end date, so a client whose
    current rate was entered without one earns nothing; this lists those
    payments with the open-ended rate that would apply (latest start, then
    highest rate), so the rate table can be corrected.
    """
    i = Inputs(spark, root)
    missing = range_rows(i).where(F.col("base_rate").isNull() & F.col("client_id").isNotNull())
    days = missing.select("client_id", "cycle_date").distinct()
    open_rates = i.rates.distinct().where(F.col("to_date").isNull())
    best = F.max_by(F.struct("agent_rate", "from_date"), F.struct("from_date", "agent_rate"))
    applicable = (
        days.join(open_rates, "client_id").where(F.col("from_date") <= F.col("cycle_date"))
        .groupBy("client_id", "cycle_date").agg(best.alias("_r"))
    )
    return missing.join(applicable, ["client_id", "cycle_date"]).select(
        "payment_id", "user_id", "client_id", "cycle_date", "commissionable_amount",
        F.col("_r.agent_rate").alias("open_rate"), F.col("_r.from_date").alias("open_from"))


def commission_plan_impact(spark: SparkSession, root: str, changed: CommissionSettings | None = None) -> DataFrame:
    """What each agent would gain or lose per month under a changed commission plan; nothing stored is touched.

    By default a first payment by debit order earns 2.00 times the rate, the
    sum of both bonuses as the plan is documented, instead of their product.
    """
    i = Inputs(spark, root)
    first, last = COMMISSION.cycle_range()
    cycle = C.flagged_cycle(i.payments, L.merged_ledger(merged(i, OWNERSHIP)), i.balances, i.method_lookup, first, last,
                            OWNERSHIP.balance_cap_days)
    return C.plan_impact(cycle, i.rates, COMMISSION, changed or replace(COMMISSION, combined_multiplier=Decimal("2.00")))
