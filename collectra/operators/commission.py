"""Daily commission: owned payments of a cycle, first-payment flag, effective rate, bonuses and cap.

Scale notes. The first-payment flag needs every payment's history, so the
earliest time per matter is aggregated (map-side combined) before any
filter and joined back; overlapping rate periods are resolved once per client,
so a payment meets one rate at most.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from collectra.functions import rules as R
from collectra.settings import CommissionSettings

COMMISSION_COLUMNS = [
    "payment_id", "user_id", "client_id", "payment_ts", "payment_amount", "commissionable_amount",
    "base_rate", "is_first_payment", "is_debit_order", "activation_multiplier", "debit_order_multiplier",
    "final_rate", "commission", "calculated_ts", "cycle_date",
]


def owned_payments(payments: DataFrame, ledger: DataFrame, balances: DataFrame, days: int = 30) -> DataFrame:
    """Payments with an owner: a ledger row and a matter balance row; commissionable amount applied."""
    from collectra.operators.ledger import owner_columns

    return owner_columns(payments, ledger, balances, days).select(
        "payment_id", "matter_id", "client_id", "payment_ts", "amount", "owner_user_id", "commissionable_amount",
        "ledger_method")


def cycle_payments(owned: DataFrame, first_cycle: date, last_cycle: date | None = None) -> DataFrame:
    """Owned payments paid on a cycle day (or on any day of a range), with their ``cycle_date``."""
    last = last_cycle or first_cycle
    start = datetime(first_cycle.year, first_cycle.month, first_cycle.day)
    end = datetime(last.year, last.month, last.day) + timedelta(days=1)
    # A plain timestamp range (not a function of the column) reaches the Parquet scan as a pushed filter.
    in_range = (F.col("payment_ts") >= R.ts_lit(start)) & (F.col("payment_ts") < R.ts_lit(end))
    return owned.where(in_range).withColumn("cycle_date", F.to_date("payment_ts"))


def classify_ledger_method(cycle: DataFrame, lookup: DataFrame) -> DataFrame:
    """Category and debit-order flag of the method stored in each payment's ledger row; unmapped drop."""
    lk = lookup.select("method_key", "category_id", "is_debit_order")
    return cycle.withColumn("method_key", R.method_key("ledger_method")).join(
        lk, "method_key").drop("method_key")


def with_first_payment_flag(rows: DataFrame, payments: DataFrame) -> DataFrame:
    """``rows`` with whether no payment of their matter is strictly earlier (a null matter is first)."""
    earliest = payments.where(F.col("matter_id").isNotNull()).groupBy("matter_id").agg(
        F.min("payment_ts").alias("_first_ts"))
    return _flagged(rows.join(earliest, "matter_id", "left"))


def with_first_payment_flag_as_loaded(rows: DataFrame, payments: DataFrame) -> DataFrame:
    """The same for ``rows`` with a ``cycle_date``, among the payments loaded by the end of that day.

    The earliest payment known on each day is a running minimum over one row
    per matter and day, so a matter costs its calendar, not its payments.
    """
    loaded = payments.where(F.col("matter_id").isNotNull() & F.col("loaded_ts").isNotNull()).groupBy(
        "matter_id", F.to_date("loaded_ts").alias("cycle_date")).agg(F.min("payment_ts").alias("_ts"))
    asked = rows.select("matter_id", "cycle_date").where("matter_id IS NOT NULL").distinct()
    known = F.min("_ts").over(Window.partitionBy("matter_id").orderBy("cycle_date"))
    earliest = loaded.unionByName(asked, allowMissingColumns=True).groupBy("matter_id", "cycle_date").agg(
        F.min("_ts").alias("_ts")).select("matter_id", "cycle_date", known.alias("_first_ts"))
    return _flagged(rows.join(earliest, ["matter_id", "cycle_date"], "left"))


def _flagged(rows: DataFrame) -> DataFrame:
    first = F.coalesce(~(F.col("_first_ts") < F.col("payment_ts")), F.lit(True))
    return rows.withColumn("is_first_payment", first).drop("_first_ts")


def first_payment_flags(payments: DataFrame) -> DataFrame:
    """Per payment, whether it is the first of its matter."""
    return with_first_payment_flag(payments.select("payment_id", "matter_id", "payment_ts"), payments).select(
        "payment_id", "matter_id", "payment_ts", "is_first_payment")


def rate_periods(rates: DataFrame) -> DataFrame:
    """Each client's rates as periods that don't overlap, so every day has one row at most.

    Periods are cut wherever one starts or ends. A piece takes the rate that
    started last among those that hold it, then the one that ends last, then
    the highest. Rates without an end are never in force. Adds ``first_day``
    and ``last_day`` of each piece to the columns of its rate.
    """
    dated = rates.distinct().where("from_date <= to_date")
    cuts = dated.select("client_id", F.explode(F.array("from_date", F.date_add("to_date", 1))).alias("first_day")).distinct()
    following = F.lead("first_day").over(Window.partitionBy("client_id").orderBy("first_day"))
    pieces = cuts.withColumn("last_day", F.date_sub(following, 1)).where("last_day is not null").alias("p")
    r = dated.alias("r")
    held = (F.col("p.client_id") == F.col("r.client_id")) & (F.col("p.first_day") >= F.col("r.from_date")) & (
        F.col("p.first_day") <= F.col("r.to_date"))
    best = F.max_by(F.struct("agent_rate", "from_date", "to_date"), F.struct("from_date", "to_date", "agent_rate"))
    return pieces.join(r, held).groupBy("p.client_id", "p.first_day", "p.last_day").agg(best.alias("_r")).select(
        "client_id", "first_day", "last_day", "_r.*")


def with_rate(rows: DataFrame, rates: DataFrame, day: str = "cycle_date", name: str = "agent_rate") -> DataFrame:
    """``rows`` with the client's rate in force on their ``day``, null where there is none."""
    periods = rate_periods(rates).select(F.col("client_id").alias("_client"), "first_day", "last_day", F.col("agent_rate").alias(name))
    in_force = (F.col("client_id") == F.col("_client")) & F.col(day).between(F.col("first_day"), F.col("last_day"))
    return rows.join(periods, in_force, "left").drop("_client", "first_day", "last_day")


def client_rate_calendar(rates: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Effective rate of every client of the table for each day of a period that has one."""
    inside = rate_periods(rates).withColumns({
        "first_day": F.greatest("first_day", R.date_lit(first_day)), "last_day": F.least("last_day", R.date_lit(last_day))})
    return inside.where("first_day <= last_day").select(
        "client_id", F.explode(F.sequence("first_day", "last_day")).alias("rate_date"), "agent_rate", "from_date", "to_date")


def commission_frame(cycle: DataFrame, rates: DataFrame,
                     settings: CommissionSettings = CommissionSettings()) -> DataFrame:
    """Rate, bonuses and capped commission of each classified cycle payment.

    ``cycle`` has payment_id, owner_user_id, client_id, payment_ts, amount,
    commissionable_amount, is_first_payment, is_debit_order and cycle_date.
    Rows without a rate are kept with null rates, multipliers and commission. Adds the
    exact uncapped product as ``uncapped`` for reports.
    """
    j = with_rate(cycle, rates)
    product = R.bonus_rate(F.col("agent_rate"), F.col("is_first_payment"), F.col("is_debit_order"),
                           settings.activation_multiplier, settings.debit_order_multiplier, settings.combined_multiplier)
    has_rate = F.col("agent_rate").isNotNull()
    raw = R.uncapped_commission(F.col("commissionable_amount"), product)
    return j.select(
        "payment_id", F.col("owner_user_id").alias("user_id"), "client_id", "payment_ts",
        F.col("amount").alias("payment_amount"), "commissionable_amount",
        F.col("agent_rate").cast("decimal(5,4)").alias("base_rate"),
        "is_first_payment", "is_debit_order",
        F.when(has_rate, F.lit(settings.activation_multiplier)).cast("decimal(5,2)").alias("activation_multiplier"),
        F.when(has_rate, F.lit(settings.debit_order_multiplier)).cast("decimal(5,2)").alias("debit_order_multiplier"),
        product.cast("decimal(5,4)").alias("final_rate"),
        R.capped_commission(raw, settings.cap).alias("commission"),
        R.ts_lit(settings.as_of).alias("calculated_ts"),
        "cycle_date",
        raw.alias("uncapped"),
    )


def calculate_commission(payments: DataFrame, ledger: DataFrame, balances: DataFrame, lookup: DataFrame,
                         rates: DataFrame, settings: CommissionSettings = CommissionSettings(),
                         first_cycle: date | None = None, last_cycle: date | None = None,
                         balance_cap_days: int = 30, history: DataFrame | None = None) -> DataFrame:
    """Commission rows of the cycles ``first_cycle``..``last_cycle`` for owners in ``ledger``.

    The cycle defaults to the day before the run date; a range computes every
    daily cycle in one job, each payment at the rate in force on its own day.
    """
    first = first_cycle or settings.default_cycle
    last = last_cycle or first
    return commission_frame(flagged_cycle(payments, ledger, balances, lookup, first, last, balance_cap_days, history), rates, settings)


def flagged_cycle(payments: DataFrame, ledger: DataFrame, balances: DataFrame, lookup: DataFrame, first: date, last: date,
                  balance_cap_days: int = 30, history: DataFrame | None = None) -> DataFrame:
    """Owned payments of the cycles ``first``..``last`` with what decides their bonuses.

    First-payment flags look at the whole payment history. Repeats don't
    change them, so give the feed as ``history`` where there is one.
    """
    owned = owned_payments(payments, ledger, balances, balance_cap_days)
    return with_first_payment_flag(classify_ledger_method(cycle_payments(owned, first, last), lookup), payments if history is None else history)


def plan_impact(cycle: DataFrame, rates: DataFrame, plan: CommissionSettings, changed: CommissionSettings,
                changed_rates: DataFrame | None = None) -> DataFrame:
    """Per agent and month with a changed commission: how many changed, and the whole commission under both plans.

    ``cycle`` is computed once and both plans are applied to the same row.
    A payment without a rate counts 0.00. The same plan twice gives no rows.
    """
    rated = with_rate(cycle, rates)
    rated = rated.withColumn("_changed_rate", F.col("agent_rate")) if changed_rates is None else with_rate(
        rated, changed_rates, name="_changed_rate")

    def commission(rate: str, p: CommissionSettings):
        product = R.bonus_rate(F.col(rate), F.col("is_first_payment"), F.col("is_debit_order"), p.activation_multiplier,
                               p.debit_order_multiplier, p.combined_multiplier)
        earned = R.capped_commission(R.uncapped_commission(F.col("commissionable_amount"), product), p.cap)
        return F.coalesce(earned, F.lit(0).cast("decimal(18,2)"))

    both = rated.select(F.col("owner_user_id").alias("user_id"), F.trunc("cycle_date", "month").alias("cycle_month"),
                        commission("agent_rate", plan).alias("before"), commission("_changed_rate", changed).alias("after"))
    return both.groupBy("user_id", "cycle_month").agg(
        F.count_if(F.col("before") != F.col("after")).alias("changed_payments"),
        F.sum("before").cast("decimal(28,2)").alias("before_commission"),
        F.sum("after").cast("decimal(28,2)").alias("after_commission")).where("changed_payments > 0").withColumn(
        "difference", (F.col("after_commission") - F.col("before_commission")).cast("decimal(28,2)"))
