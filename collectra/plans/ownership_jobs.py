"""Ownership jobs over the tables under ``root``.

Each function takes ``(spark, root)``, runs with the default settings (all
distinct promises form one batch, run date 2025-07-01 00:00:00) and returns
the result DataFrame without collecting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from collectra.operators import matching as M
from collectra.operators.planning import tasks_for
from collectra.settings import SCOPE_PROMISE, OwnershipSettings
from collectra.sources.tables import Inputs

DEFAULT = OwnershipSettings()


def winners(inputs: Inputs, settings: OwnershipSettings = DEFAULT) -> DataFrame:
    """Winner per payment for one batch of all promises, with ranking extras."""
    return M.payment_owner_winners(inputs.promise_rows, inputs.payment_rows, inputs.arrangements,
                                   inputs.method_lookup, inputs.rules, settings)


def candidates(inputs: Inputs, settings: OwnershipSettings = DEFAULT) -> DataFrame:
    """Scored candidates of one batch of all distinct promises, one row per (payment, promise, rule)."""
    return M.candidate_frame(inputs.promises, inputs.payments, inputs.arrangements,
                             inputs.method_lookup, inputs.rules, settings, tasks_for(inputs.payment_rows))


def eligible_matters(spark: SparkSession, root: str) -> DataFrame:
    """Matters whose payments can be owned on the run date."""
    return M.eligible_matters(Inputs(spark, root).arrangements, DEFAULT)


def eligible_promises(spark: SparkSession, root: str) -> DataFrame:
    """Distinct promises on eligible matters."""
    i = Inputs(spark, root)
    return M.eligible_promises(i.promises, i.arrangements, DEFAULT).select(
        "ptp_id", "matter_id", "ptp_ts", "payment_method", "first_payment", "monthly_amount",
        "is_settlement", "user_id")


def window_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Eligible promise and payment pairs inside the 30-day window, flagged when the amount is met."""
    i = Inputs(spark, root)
    return M.window_pairs(i.promises, i.payments, i.arrangements, DEFAULT)


def matched_payments(spark: SparkSession, root: str) -> DataFrame:
    """Eligible promise and payment pairs inside the window that meet the promised amount."""
    i = Inputs(spark, root)
    return M.matched_payments(i.promises, i.payments, i.arrangements, DEFAULT)


def previous_payment_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Per matter of the batch: largest and latest payment before its latest promise."""
    i = Inputs(spark, root)
    return M.previous_payment_amounts(i.promise_rows, i.payment_rows)


def previous_payment_amounts_per_promise(spark: SparkSession, root: str) -> DataFrame:
    """Per promise: largest and latest payment on its matter before the promise."""
    i = Inputs(spark, root)
    return M.previous_payment_amounts_per_promise(i.promise_rows, i.payment_rows)


def promise_method_categories(spark: SparkSession, root: str) -> DataFrame:
    """Each mapped promise's configured method and category."""
    i = Inputs(spark, root)
    return M.classify_promises(i.promises, i.method_lookup).select(
        "ptp_id", "payment_method", "mapped_method", "category_id", "category_name", "priority",
        "is_debit_order", "immediate_credit")


def rule_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Every matched pair scored against each fitting active rule, with priority credits."""
    return candidates(Inputs(spark, root)).select(*M.CANDIDATE_COLUMNS)


def ranked_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Candidates numbered per payment in ranking order."""
    return M.rank_candidates(candidates(Inputs(spark, root))).select(
        "payment_id", "ptp_id", "rule_id", "user_id", "has_priority_credit", "rule_score", "priority",
        "ptp_ts", "candidate_rank")


def payment_owner_winners(spark: SparkSession, root: str) -> DataFrame:
    """The owning promise of each payment that has at least one candidate."""
    return winners(Inputs(spark, root)).select(*M.WINNER_COLUMNS)


def payment_owner_winners_promise_scope(spark: SparkSession, root: str) -> DataFrame:
    """Owners when payment-increase credit is judged against each promise's own earlier payments."""
    settings = OwnershipSettings(previous_scope=SCOPE_PROMISE)
    return winners(Inputs(spark, root), settings).select(*M.WINNER_COLUMNS)
