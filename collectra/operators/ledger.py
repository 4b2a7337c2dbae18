"""Ledger changes of an ownership batch: upsert, change feed, audit history, write-back.

The ledger holds one row per owned payment. A batch's winners are merged by
a full outer join on ``payment_id`` (both sides unique on it), so the merge
is one co-partitioned join whatever the ledger's size, and every output of
the merge is a projection of the same joined frame.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collectra.functions import rules as R
from collectra.settings import TAKEOVER_ALWAYS, TAKEOVER_IF_BETTER
from collectra.sources.schemas import LEDGER_COLUMNS

REASON_INSERT = "Initial ownership assignment"
REASON_CREDIT = "Priority credit (immediate or payment increase)"
REASON_HIGHER = "Higher priority payment method"
REASON_REASSIGNED = "Ownership reassigned"
REASON_OVERRIDE = "Approved manual owner change"

_WINNER_FIELDS = ["matter_id", "ptp_id", "user_id", "rule_id", "rule_score", "ownership_ts",
                  "payment_amount", "payment_method", "is_settlement", "has_priority_credit"]


def takeover_condition(takeover: str, w_user: Column, w_rule: Column, w_score: Column, w_credit: Column,
                       l_user: Column, l_rule: Column, l_score: Column) -> Column:
    """Whether a batch winner replaces the stored owner of a payment."""
    better = (w_score > l_score) | (w_credit & (w_score >= l_score))
    if takeover == TAKEOVER_ALWAYS:
        cond = (w_user != l_user) | better | (w_rule != l_rule)
    elif takeover == TAKEOVER_IF_BETTER:
        cond = better
    else:
        raise ValueError(f"unknown takeover policy {takeover!r}")
    return F.coalesce(cond, F.lit(False))


def merge_frame(ledger: DataFrame, winners: DataFrame, takeover: str = TAKEOVER_ALWAYS,
                winners_only: bool = False) -> DataFrame:
    """Ledger joined with the batch's winners, with the merged row and what changed.

    With ``winners_only``, ledger rows without a winner, which never change,
    are left out.

    Columns: the merged ledger columns, ``action`` ('INSERT', 'UPDATE' or
    null when unchanged), the stored owner and score before the change, and
    the winner's promise, method, settlement flag and credit.
    """
    l = ledger.select([F.col(c).alias(f"l_{c}") for c in LEDGER_COLUMNS])
    w = winners.select(F.col("payment_id").alias("w_payment_id"), *[F.col(c).alias(f"w_{c}") for c in _WINNER_FIELDS])
    j = l.join(w, F.col("l_payment_id") == F.col("w_payment_id"), "right" if winners_only else "full_outer")

    stored = F.col("l_payment_id").isNotNull()
    won = F.col("w_payment_id").isNotNull()
    change = takeover_condition(takeover, F.col("w_user_id"), F.col("w_rule_id"), F.col("w_rule_score"),
                                F.col("w_has_priority_credit"), F.col("l_user_id"), F.col("l_rule_id"),
                                F.col("l_rule_score"))
    insert = ~stored
    update = stored & won & change
    action = F.when(insert, F.lit("INSERT")).when(update, F.lit("UPDATE"))

    def pick(col: str, on_update: bool) -> Column:
        cond = (insert | update) if on_update else insert
        return F.when(cond, F.col(f"w_{col}")).otherwise(F.col(f"l_{col}")).alias(col)

    return j.select(
        F.coalesce("l_payment_id", "w_payment_id").alias("payment_id"),
        pick("matter_id", False), pick("ptp_id", False), pick("user_id", True), pick("rule_id", True),
        pick("ownership_ts", True), pick("payment_amount", False), pick("payment_method", False),
        pick("is_settlement", False), pick("rule_score", True),
        F.when(insert, F.lit(1)).when(update, F.col("l_process_version") + 1)
        .otherwise(F.col("l_process_version")).cast("int").alias("process_version"),
        F.when(insert, F.lit(True)).otherwise(F.col("l_is_active")).alias("is_active"),
        action.alias("action"),
        F.col("l_user_id").alias("previous_user_id"),
        F.col("l_rule_score").alias("previous_rule_score"),
        F.col("l_ptp_id").alias("ledger_ptp_id"),
        F.col("l_payment_method").alias("ledger_payment_method"),
        F.col("l_is_settlement").alias("ledger_is_settlement"),
        F.col("w_ptp_id").alias("winner_ptp_id"),
        F.col("w_payment_method").alias("winner_payment_method"),
        F.col("w_is_settlement").alias("winner_is_settlement"),
        F.col("w_user_id").alias("winner_user_id"),
        F.coalesce(F.col("w_has_priority_credit"), F.lit(False)).alias("has_priority_credit"),
    )


def merged_ledger(frame: DataFrame) -> DataFrame:
    return frame.select(*LEDGER_COLUMNS)


def merge_ownership(ledger: DataFrame, winners: DataFrame, takeover: str = TAKEOVER_ALWAYS) -> DataFrame:
    """The ledger after upserting a batch's winners."""
    return merged_ledger(merge_frame(ledger, winners, takeover))


def ownership_changes(frame: DataFrame) -> DataFrame:
    """Change feed of one merge: inserted and updated payments, owner and score before and after."""
    return frame.where(F.col("action").isNotNull()).select(
        "payment_id", "action",
        F.when(F.col("action") == "UPDATE", F.col("previous_user_id")).alias("previous_user_id"),
        F.col("user_id").alias("new_user_id"),
        F.when(F.col("action") == "UPDATE", F.col("previous_rule_score")).alias("previous_rule_score"),
        F.col("rule_score").alias("new_rule_score"),
        "process_version", "has_priority_credit",
    )


def change_reason() -> Column:
    return (
        F.when(F.col("action") == "INSERT", F.lit(REASON_INSERT))
        .when(F.col("has_priority_credit"), F.lit(REASON_CREDIT))
        .when(F.col("new_rule_score") > F.col("previous_rule_score"), F.lit(REASON_HIGHER))
        .otherwise(F.lit(REASON_REASSIGNED))
    )


def ownership_history(changes: DataFrame, modified_ts: Column | datetime) -> DataFrame:
    """One audit row per change: why it happened, and the new owner as ``modified_by``."""
    ts = R.ts_lit(modified_ts) if isinstance(modified_ts, datetime) else modified_ts
    return changes.select(
        "payment_id", "process_version", "action", "previous_user_id", "new_user_id",
        "previous_rule_score", "new_rule_score", change_reason().alias("reason"),
        F.col("new_user_id").alias("modified_by"), ts.alias("modified_ts"),
    )


def stale_attributes(frame: DataFrame) -> DataFrame:
    """Updated rows whose kept promise, method or settlement flag belong to the earlier owner."""
    differs = (
        (F.col("ledger_ptp_id") != F.col("winner_ptp_id"))
        | ~F.col("ledger_payment_method").eqNullSafe(F.col("winner_payment_method"))
        | ~F.col("ledger_is_settlement").eqNullSafe(F.col("winner_is_settlement"))
    )
    return frame.where((F.col("action") == "UPDATE") & differs).select(
        "payment_id", "ledger_ptp_id", "winner_ptp_id", "ledger_payment_method", "winner_payment_method",
        "ledger_is_settlement", "winner_is_settlement",
    )


def touched_payments(payments: DataFrame, batch_promises: DataFrame) -> DataFrame:
    """Payments on a matter that received a promise in the batch (semi join)."""
    matters = batch_promises.select("matter_id").where(F.col("matter_id").isNotNull()).distinct()
    return payments.join(matters, "matter_id", "left_semi")


def owner_columns(payments: DataFrame, ledger: DataFrame, balances: DataFrame, days: int = 30) -> DataFrame:
    """Owner and commissionable amount of each payment that has a ledger row and a matter balance row."""
    return (
        payments.select("payment_id", "matter_id", "client_id", "payment_ts", "amount")
        .join(ledger.select("payment_id", F.col("user_id").alias("owner_user_id"), "ownership_ts",
                            F.col("payment_method").alias("ledger_method")), "payment_id")
        .join(balances.select("matter_id", "current_balance"), "matter_id")
        .select("payment_id", "matter_id", "client_id", "payment_ts", "amount",
                "owner_user_id", "ownership_ts", "ledger_method", "current_balance",
                R.commissionable_amount(F.col("amount"), F.col("current_balance"), F.col("ownership_ts"),
                                        F.col("payment_ts"), days).alias("commissionable_amount"))
    )


def owners_of_all(payments: DataFrame, ledger: DataFrame, balances: DataFrame, days: int = 30) -> DataFrame:
    """Owner and commissionable amount of every payment, null without a ledger row or a matter balance row.

    One pass over the payments: those without an owner need no second join.
    """
    known = F.col("_balance").isNotNull() & F.col("_stored").isNotNull()
    amount = R.commissionable_amount(F.col("amount"), F.col("current_balance"), F.col("ownership_ts"), F.col("payment_ts"), days)
    return (
        payments.select("payment_id", "matter_id", "payment_ts", "amount")
        .join(balances.select("matter_id", "current_balance", F.lit(True).alias("_balance")), "matter_id", "left")
        .join(ledger.select("payment_id", "user_id", "ownership_ts", F.lit(True).alias("_stored")), "payment_id", "left")
        .select("payment_id", F.when(known, F.col("user_id")).alias("owner_user_id"), F.when(known, amount).alias("commissionable_amount"))
    )


def write_back(payments: DataFrame, ledger: DataFrame, balances: DataFrame, batch_promises: DataFrame,
               days: int = 30) -> DataFrame:
    """Payments with owner and commissionable amount set on the touched, owned ones; null elsewhere."""
    updates = owner_columns(touched_payments(payments, batch_promises), ledger, balances, days)
    return payments.join(updates.select("payment_id", "owner_user_id", "commissionable_amount"),
                         "payment_id", "left").select(
        "payment_id", "matter_id", "client_id", "payment_ts", "amount", "loaded_ts",
        "owner_user_id", "commissionable_amount")


def commissionable_amounts(ledger: DataFrame, payments: DataFrame, balances: DataFrame, days: int = 30) -> DataFrame:
    """Commissionable amount of each stored ledger row, with the day gap and whether the balance capped it."""
    j = (
        ledger.select("payment_id", "user_id", "ownership_ts")
        .join(payments.select("payment_id", "matter_id", "payment_ts", "amount"), "payment_id")
        .join(balances.select("matter_id", "current_balance"), "matter_id")
    )
    gap = R.days_between(F.col("ownership_ts"), F.col("payment_ts"))
    capped = F.coalesce((F.col("amount") > F.col("current_balance")) & (gap > F.lit(days)), F.lit(False))
    return j.select(
        "payment_id", "user_id", "amount", "current_balance", gap.cast("int").alias("days_after"),
        capped.alias("balance_capped"),
        F.when(capped, F.col("current_balance")).otherwise(F.col("amount")).alias("commissionable_amount"),
    )
