"""Ledger jobs over the tables under ``root``: one batch of all distinct promises merged
into the stored ledger, with the default run date 2025-07-01 00:00:00."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collectra.operators import diagnostics as D
from collectra.operators import ledger as L
from collectra.plans import ownership_run
from collectra.plans.ownership_jobs import candidates, winners
from collectra.session import checkpointed, run_folder
from collectra.settings import TAKEOVER_IF_BETTER, OwnershipSettings
from collectra.sinks.store import OwnershipStore
from collectra.sources.schemas import LEDGER_COLUMNS
from collectra.sources.tables import Inputs

DEFAULT = OwnershipSettings()


def merged(inputs: Inputs, settings: OwnershipSettings = DEFAULT) -> DataFrame:
    """Stored ledger joined with this run's winners (see ``ledger.merge_frame``)."""
    return L.merge_frame(inputs.ledger, winners(inputs, settings), settings.takeover)


def merge_ownership_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger after upserting this run's winners under the default takeover rules."""
    return L.merged_ledger(merged(Inputs(spark, root)))


def merge_ownership_if_better(spark: SparkSession, root: str) -> DataFrame:
    """The ledger after upserting winners that only replace an owner when they rank better."""
    return L.merged_ledger(merged(Inputs(spark, root), OwnershipSettings(takeover=TAKEOVER_IF_BETTER)))


def ownership_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Inserted and updated payments of the merge, with owner and score before and after."""
    return L.ownership_changes(merged(Inputs(spark, root)))


def ownership_audit_history(spark: SparkSession, root: str) -> DataFrame:
    """One audit row per change of the merge, with its reason."""
    return L.ownership_history(L.ownership_changes(merged(Inputs(spark, root))), DEFAULT.as_of)


def stale_ledger_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Updated ledger rows that keep the earlier owner's promise, method or settlement flag."""
    return L.stale_attributes(merged(Inputs(spark, root)))


def touched_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments on matters that received a promise in the batch."""
    i = Inputs(spark, root)
    return L.touched_payments(i.payments, i.promise_rows)


def payment_owner_write_back(spark: SparkSession, root: str) -> DataFrame:
    """Every payment with owner and commissionable amount written on the touched, owned ones."""
    i = Inputs(spark, root)
    ledger = L.merged_ledger(merged(i))
    return L.write_back(i.payments, ledger, i.balances, i.promise_rows, DEFAULT.balance_cap_days)


def commissionable_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Commissionable amount of each stored ledger row, capped at the balance when paid late."""
    i = Inputs(spark, root)
    return L.commissionable_amounts(i.ledger, i.payments, i.balances, DEFAULT.balance_cap_days)


def agent_ownership_share(spark: SparkSession, root: str) -> DataFrame:
    """Per agent: payments the merged ledger gives them, their amount, and what this run added."""
    frame = merged(Inputs(spark, root))
    return frame.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("owned_payments"),
        F.sum("payment_amount").cast("decimal(28,2)").alias("owned_amount"),
        F.count_if(F.col("is_settlement")).alias("settlement_payments"),
        F.count_if(F.col("action") == "INSERT").alias("inserted_payments"),
        F.count_if((F.col("action") == "UPDATE") & (F.col("previous_user_id") != F.col("user_id")))
        .alias("gained_payments"),
    )


def ownerless_ledger_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments with a merged-ledger row that get no owner because their matter has no balance row."""
    i = Inputs(spark, root)
    ledger = L.merged_ledger(merged(i)).select("payment_id", "user_id")
    with_balance = i.balances.select("matter_id")
    p = i.payments.select("payment_id", "matter_id", "payment_ts", "amount")
    missing = p.join(with_balance, "matter_id", "left_anti")
    return missing.join(ledger, "payment_id").select("payment_id", "matter_id", "user_id", "payment_ts", "amount")


def assign_payment_ownership(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Run one whole ownership batch of all distinct promises and publish it; returns the new ledger.

    ``path`` is the store of earlier runs, in which a batch that already ran
    is recognised; by default a new one.
    """
    i = Inputs(spark, root)
    store = OwnershipStore(spark, path or run_folder(spark, "ownership"))
    ledger = ownership_run.assign_ownership(i, store, lambda: i.promise_rows, "all-promises-2025-07-01", DEFAULT)
    return ledger.select(*LEDGER_COLUMNS)


def catch_up_recent_promises(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Re-run ownership over the last 30 days of promises against all payments; returns the new ledger.

    ``path`` is the store of earlier runs to continue; by default a new one.
    """
    i = Inputs(spark, root)
    store = OwnershipStore(spark, path or run_folder(spark, "ownership"))
    ledger = ownership_run.assign_ownership(
        i, store, lambda: ownership_run.recent_promises(i.promise_rows, DEFAULT), "catch-up-2025-07-01", DEFAULT)
    return ledger.select(*LEDGER_COLUMNS)


def contested_owner_requests(inputs: Inputs) -> DataFrame:
    """Stand-in requests: each contested payment is asked for by its runner-up; those with an even id are approved."""
    # Contests are found in several passes over the candidates.
    scored = checkpointed(candidates(inputs).select(
        "payment_id", "user_id", "ptp_id", "rule_id", "rule_score", "has_priority_credit", "priority", "ptp_ts"))
    return D.contested_payments(scored).select(
        "payment_id", F.col("runner_up_user_id").alias("user_id"), (F.col("payment_id") % 2 == 0).alias("approved"))


def manual_owner_overrides(spark: SparkSession, root: str, path: str | None = None,
                           requests: DataFrame | None = None) -> DataFrame:
    """Apply approved owner changes after one ownership run, then catch up recent promises around them.

    ``requests`` has ``payment_id``, ``user_id`` and ``approved``. Returns the
    final ledger and whether each payment's owner was set by hand. ``path``
    is the store of earlier runs to continue; by default a new one.
    """
    path = path or run_folder(spark, "ownership")
    i, store = Inputs(spark, root), OwnershipStore(spark, path)
    assign_payment_ownership(spark, root, path)
    ownership_run.override_owners(i, store, requests if requests is not None else lambda: contested_owner_requests(i),
                                  "owner-requests-2025-07-01", DEFAULT)
    ledger = catch_up_recent_promises(spark, root, path)
    by_hand = store.overridden().withColumn("is_override", F.lit(True))
    return ledger.join(by_hand, "payment_id", "left").select(
        *LEDGER_COLUMNS, F.coalesce("is_override", F.lit(False)).alias("is_override"))
