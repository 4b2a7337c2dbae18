"""Matching promises to payments and picking one owner per payment.

Pipeline of one ownership batch::

    arrangements -> eligible matters -> eligible promises (+ previous-payment yardstick)
    -> method category -> window join with payments (same matter, 30 days,
    80% of a promised amount) -> scored rules -> priority credit -> winner per payment

Scale notes. The window join keys on (matter, time bucket): each promise is
repeated over the two buckets its window touches, so a matter with a huge
payment history is spread over many join keys instead of one task. The winner
per payment is a minimum over rows that hold no more than a winner needs. It
combines map-side, so a payment with many competing promises never gathers
them in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collectra.functions import rules as R
from collectra.operators.planning import dealt, number_within, tasks_for
from collectra.settings import SCOPE_BATCH, SCOPE_PROMISE, OwnershipSettings

WINNER_COLUMNS = [
    "payment_id", "matter_id", "ptp_id", "user_id", "rule_id", "rule_score", "category_id",
    "ownership_ts", "payment_amount", "payment_method", "is_settlement", "has_priority_credit",
]
CANDIDATE_COLUMNS = [
    "payment_id", "ptp_id", "rule_id", "matter_id", "user_id", "category_id", "priority",
    "rule_score", "ptp_ts", "payment_ts", "amount", "is_settlement", "previous_amount",
    "same_day_credit", "increase_credit", "has_priority_credit",
]


# ---------------------------------------------------------------- configuration

def method_category_lookup(mappings: DataFrame, categories: DataFrame) -> DataFrame:
    """Configured method names with their category, keyed by the method matching key.

    A mapping's own ``is_active`` flag is not consulted: ownership runs map
    a method whether or not its mapping is marked active.
    """
    return (
        mappings.select(
            R.method_key("payment_method").alias("method_key"),
            F.col("payment_method").alias("mapped_method"),
            "category_id",
        )
        .join(
            categories.select("category_id", "category_name", "priority", "is_debit_order", "immediate_credit"),
            "category_id",
        )
    )


def active_rules(rules: DataFrame) -> DataFrame:
    """Rules an ownership run scores with. Start and end times are carried but not applied."""
    return rules.where(F.col("is_active")).select(
        "rule_id", "category_id", "is_settlement", "min_amount", "max_amount", "rule_score",
    )


def classify_promises(promises: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the configured method and category to each promise; unmapped promises drop out unless ``how`` is "left"."""
    return (
        promises.withColumn("method_key", R.method_key("payment_method"))
        .join(lookup, "method_key", how)
        .drop("method_key")
    )


# ---------------------------------------------------------------- eligibility

def eligible_matters(arrangements: DataFrame, settings: OwnershipSettings = OwnershipSettings()) -> DataFrame:
    """Matters with an active arrangement, or one that ended within the grace period (or ends later)."""
    return (
        arrangements.where(F.col("is_active") | (F.col("end_ts") >= R.ts_lit(settings.grace_cutoff)))
        .select("matter_id")
        .distinct()
    )


def eligible_promises(promises: DataFrame, arrangements: DataFrame,
                      settings: OwnershipSettings = OwnershipSettings()) -> DataFrame:
    """Promises whose matter is eligible on the run date (semi join, promise columns unchanged)."""
    return promises.join(eligible_matters(arrangements, settings), "matter_id", "left_semi")


# ---------------------------------------------------------------- window join

def window_join(promises: DataFrame, payments: DataFrame, settings: OwnershipSettings,
                payment_columns: Sequence[str] = ("payment_id", "payment_ts", "amount"), tasks: int | None = None,
                how: str = "inner") -> DataFrame:
    """Pair promises with the payments on their matter paid in ``[ptp_ts, ptp_ts + window]``.

    Equi-join on (matter_id, bucket) where a bucket is as long as the window:
    a payment falls in exactly one bucket and a promise is repeated in the two
    that its window covers, so each pair is produced once, few copies of a
    promise are moved, and only rows of neighbouring buckets are compared.
    ``tasks`` is the number of tasks that share the join (see ``planning.tasks_for``).
    With ``how="left"`` a promise also has a row for each bucket without a payment.
    """
    width = max(settings.window_days, 1)
    window_end = R.add_days("ptp_ts", settings.window_days)
    p = promises.withColumn("_bucket", F.explode_outer(F.sequence(
        F.floor(R.day_number("ptp_ts") / width), F.floor(R.day_number(window_end) / width))))
    q = (
        payments.where(F.col("matter_id").isNotNull())
        .select(F.col("matter_id").alias("_matter"), *payment_columns)
        .withColumn("_paid_bucket", F.floor(R.day_number("payment_ts") / width))
    )
    paired = ((F.col("matter_id") == F.col("_matter")) & (F.col("_bucket") == F.col("_paid_bucket"))
              & (F.col("payment_ts") >= F.col("ptp_ts")) & (F.col("payment_ts") <= window_end))
    return dealt(p, tasks, "matter_id", "_bucket").join(q, paired, how).drop("_bucket", "_matter", "_paid_bucket")


def meets_amount(settings: OwnershipSettings) -> Column:
    return R.meets_promise(F.col("amount"), F.col("first_payment"), F.col("monthly_amount"), settings.amount_ratio)


def window_pairs(promises: DataFrame, payments: DataFrame, arrangements: DataFrame,
                 settings: OwnershipSettings = OwnershipSettings()) -> DataFrame:
    """Every eligible promise with every payment inside its window, flagged when the amount is met."""
    eligible = eligible_promises(promises, arrangements, settings)
    return window_join(eligible, payments, settings).select(
        "ptp_id", "payment_id", "matter_id", "ptp_ts", "payment_ts", "amount",
        meets_amount(settings).alias("meets_amount"),
    )


def matched_payments(promises: DataFrame, payments: DataFrame, arrangements: DataFrame,
                     settings: OwnershipSettings = OwnershipSettings()) -> DataFrame:
    """Window pairs that meet the promised amount."""
    eligible = eligible_promises(promises, arrangements, settings)
    return (
        window_join(eligible, payments, settings)
        .where(meets_amount(settings))
        .select("ptp_id", "payment_id", "matter_id", "user_id", "ptp_ts", "payment_ts", "amount")
    )


# ---------------------------------------------------------------- payment history

def _payments_by_day(payment_rows: DataFrame) -> DataFrame:
    return payment_rows.where(F.col("matter_id").isNotNull()).select(
        "matter_id", "payment_ts", "amount", R.day_number("payment_ts").alias("_day"))


def _same_day_part(pays: DataFrame, cuts: DataFrame, out_keys: list[str]) -> DataFrame:
    """Payments on the cut-off's own day that precede it, compared one by one."""
    return (
        cuts.join(pays.withColumnRenamed("payment_ts", "_pts"), ["matter_id", "_day"])
        .where(F.col("_pts") < F.col("cutoff_ts"))
        .select(*out_keys, F.col("amount").alias("_a"), F.col("_pts").alias("_t"))
    )


def _combine(earlier: DataFrame, same_day: DataFrame, out_keys: list[str]) -> DataFrame:
    return (
        earlier.unionByName(same_day)
        .groupBy(*out_keys)
        .agg(F.max("_a").alias("previous_amount"), F.max("_t").alias("previous_ts"))
        .where(F.col("previous_amount").isNotNull())
    )


def previous_payments(payment_rows: DataFrame, cutoffs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Largest amount and latest time among a matter's payments strictly before a cut-off.

    ``cutoffs`` holds ``keys``, ``matter_id`` and ``cutoff_ts``. With one
    cut-off per matter (``keys == ["matter_id"]``) each payment meets one
    cut-off at most, so both are joined directly and payments are moved once.
    With many (one per promise) payments are first reduced to one row per
    matter and day, a running maximum over each matter's days keeps the work
    linear, and only the cut-off's own day is compared payment by payment.
    Duplicated payment rows do not change a maximum, so raw feeds are fine.
    """
    keys = list(keys)
    out_keys = keys + (["matter_id"] if "matter_id" not in keys else [])
    if out_keys == ["matter_id"]:
        return (payment_rows.select("matter_id", "payment_ts", "amount").join(cutoffs.select("matter_id", "cutoff_ts"), "matter_id")
                .where(F.col("payment_ts") < F.col("cutoff_ts"))
                .groupBy("matter_id").agg(F.max("amount").alias("previous_amount"), F.max("payment_ts").alias("previous_ts"))
                .where(F.col("previous_amount").isNotNull()))

    pays = _payments_by_day(payment_rows)
    cuts = cutoffs.select(*out_keys, "cutoff_ts", R.day_number("cutoff_ts").alias("_day"))
    daily = pays.groupBy("matter_id", "_day").agg(F.max("amount").alias("_amt"), F.max("payment_ts").alias("_ts"))

    marks = cuts.select("matter_id", "_day").distinct().select(
        "matter_id", "_day", F.lit(None).cast("decimal(18,2)").alias("_amt"),
        F.lit(None).cast("timestamp_ntz").alias("_ts"))
    before = Window.partitionBy("matter_id").orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    timeline = (
        daily.unionByName(marks)
        .groupBy("matter_id", "_day").agg(F.max("_amt").alias("_amt"), F.max("_ts").alias("_ts"))
        .select("matter_id", "_day",
                F.max("_amt").over(before).alias("_prior_amt"),
                F.max("_ts").over(before).alias("_prior_ts"))
    )
    earlier = cuts.join(timeline, ["matter_id", "_day"]).select(
        *out_keys, F.col("_prior_amt").alias("_a"), F.col("_prior_ts").alias("_t"))
    return _combine(earlier, _same_day_part(pays, cuts, out_keys), out_keys)


def batch_cutoffs(promises: DataFrame) -> DataFrame:
    """Per matter of a batch, its latest promise time (eligible, mapped or matched or not)."""
    return promises.groupBy("matter_id").agg(F.max("ptp_ts").alias("cutoff_ts"))


def previous_payment_amounts(promises: DataFrame, payment_rows: DataFrame) -> DataFrame:
    """Batch-scope yardstick: per matter, payments before the matter's latest promise."""
    cut = batch_cutoffs(promises)
    prev = previous_payments(payment_rows, cut, ["matter_id"])
    return prev.join(cut, "matter_id").select("matter_id", "cutoff_ts", "previous_amount", "previous_ts")


def previous_payment_amounts_per_promise(promises: DataFrame, payment_rows: DataFrame) -> DataFrame:
    """Promise-scope yardstick: per promise, payments on its matter before its own time."""
    cuts = promises.select("ptp_id", "matter_id", F.col("ptp_ts").alias("cutoff_ts")).dropDuplicates(["ptp_id"])
    return previous_payments(payment_rows, cuts, ["ptp_id"]).select(
        "ptp_id", "matter_id", "previous_amount", "previous_ts")


# ---------------------------------------------------------------- candidates

def match_rules(pairs: DataFrame, rules: DataFrame, how: str = "inner") -> DataFrame:
    """Band join: active rules of the promise's category and settlement flag holding the paid amount."""
    r = active_rules(rules).alias("r")
    cond = (
        (F.col("c.category_id") == F.col("r.category_id"))
        & (F.col("c.is_settlement") == F.col("r.is_settlement"))
        & (F.col("r.min_amount").isNull() | (F.col("c.amount") >= F.col("r.min_amount")))
        & (F.col("r.max_amount").isNull() | (F.col("c.amount") <= F.col("r.max_amount")))
    )
    return pairs.alias("c").join(r, cond, how).select("c.*", "r.rule_id", "r.rule_score")


def with_priority_credit(candidates: DataFrame, settings: OwnershipSettings) -> DataFrame:
    sd = R.same_day_credit(F.col("immediate_credit"), F.col("payment_ts"), F.col("ptp_ts"))
    inc = R.increase_credit(F.col("amount"), F.col("previous_amount"), settings.increase_ratio, settings.increase_step)
    return (
        candidates.withColumn("same_day_credit", sd)
        .withColumn("increase_credit", inc)
        .withColumn("has_priority_credit", F.col("same_day_credit") | F.col("increase_credit"))
    )


def candidate_frame(batch_promises: DataFrame, payment_rows: DataFrame, arrangements: DataFrame,
                    lookup: DataFrame, rules: DataFrame,
                    settings: OwnershipSettings = OwnershipSettings(), tasks: int | None = None) -> DataFrame:
    """All scored candidates of one batch, with the columns later steps need.

    Promises that can never score (null settlement flag, no promised
    amount) are dropped before the window join; they would fail the rule
    or amount test anyway. The payment-increase yardstick is attached to the
    promises before the window join (both are keyed by matter, so this join
    reuses the eligibility shuffle) instead of to the larger candidate set.
    ``tasks`` is the number of tasks that share each join (see ``planning.tasks_for``).
    """
    eligible = eligible_promises(batch_promises, dealt(arrangements, tasks, "matter_id"), settings).where(
        F.col("is_settlement").isNotNull()
        & (F.col("first_payment").isNotNull() | F.col("monthly_amount").isNotNull()))
    if settings.previous_scope == SCOPE_PROMISE:
        prev = previous_payment_amounts_per_promise(batch_promises, payment_rows).select("ptp_id", "previous_amount")
        eligible = eligible.join(prev, "ptp_id", "left")
    elif settings.previous_scope == SCOPE_BATCH:
        prev = previous_payments(payment_rows, batch_cutoffs(dealt(batch_promises, tasks, "matter_id")), ["matter_id"]).select(
            "matter_id", "previous_amount")
        eligible = eligible.join(prev, "matter_id", "left")
    else:
        raise ValueError(f"unknown previous_scope {settings.previous_scope!r}")
    classified = classify_promises(eligible, lookup)
    pairs = window_join(classified, payment_rows, settings, tasks=tasks).where(meets_amount(settings))
    return with_priority_credit(match_rules(pairs, rules), settings)


def rule_candidates(batch_promises: DataFrame, payments: DataFrame, arrangements: DataFrame,
                    lookup: DataFrame, rules: DataFrame,
                    settings: OwnershipSettings = OwnershipSettings()) -> DataFrame:
    """One row per (payment, promise, fitting rule) with the ranking inputs and credit flags."""
    return candidate_frame(batch_promises, payments, arrangements, lookup, rules, settings).select(*CANDIDATE_COLUMNS)


# ---------------------------------------------------------------- ranking

def rank_key() -> Column:
    """Total order of a payment's candidates: credit, score, category priority, then the earliest promise."""
    return F.struct(
        (~F.col("has_priority_credit")).alias("no_credit"),
        (-F.col("rule_score")).alias("neg_score"),
        F.col("priority").alias("priority"),
        F.col("ptp_ts").alias("ptp_ts"),
        F.col("ptp_id").alias("ptp_id"),
        F.col("rule_id").alias("rule_id"),
    )


def rank_order() -> list[Column]:
    return [F.col("has_priority_credit").desc(), F.col("rule_score").desc(), F.col("priority").asc(),
            F.col("ptp_ts").asc(), F.col("ptp_id").asc(), F.col("rule_id").asc()]


def rank_candidates(candidates: DataFrame) -> DataFrame:
    """Number each payment's candidates 1, 2, ... in ranking order.

    A payment contested by very many promises is split across tasks (see
    ``planning.number_within``) rather than ranked inside one window group.
    """
    return number_within(candidates, "payment_id", rank_order(), "candidate_rank")


def pick_owner(candidates: DataFrame, keys: Sequence[str] = ("payment_id",)) -> DataFrame:
    """Rank-1 candidate per payment, as a map-side-combinable minimum over the ranking order.

    What the order already holds is not carried a second time.
    """
    keys, ranked = list(keys), {
        "has_priority_credit": ~F.col("_w.key.no_credit"), "rule_score": -F.col("_w.key.neg_score"),
        **{c: F.col(f"_w.key.{c}") for c in ("priority", "ptp_ts", "ptp_id", "rule_id")}}
    rest = [c for c in candidates.columns if c not in keys and c not in ranked]
    best = candidates.groupBy(*keys).agg(F.min(F.struct(rank_key().alias("key"), *rest)).alias("_w"))
    return best.select(*keys, *[ranked[c].alias(c) if c in ranked else F.col(f"_w.{c}") for c in candidates.columns if c not in keys])


def winners_from_candidates(candidates: DataFrame, keys: Sequence[str] = ("payment_id",)) -> DataFrame:
    """Winning promise per payment in ledger terms (owner, rule, score, credit)."""
    extra = [k for k in keys if k != "payment_id"]
    # Columns are chosen before candidates are moved.
    return pick_owner(candidates.select(
        *extra, "payment_id", "matter_id", "ptp_id", "user_id", "rule_id", "rule_score", "category_id",
        F.col("payment_ts").alias("ownership_ts"), F.col("amount").alias("payment_amount"),
        "payment_method", "is_settlement", "has_priority_credit", "same_day_credit", "increase_credit",
        "priority", "ptp_ts", "is_debit_order",
    ), keys)


def payment_owner_winners(batch_promises: DataFrame, payment_rows: DataFrame, arrangements: DataFrame,
                          lookup: DataFrame, rules: DataFrame,
                          settings: OwnershipSettings = OwnershipSettings()) -> DataFrame:
    """One winner per payment with at least one candidate.

    Copies of a promise or payment produce identical candidates, and the
    winner is a minimum over them, so raw feeds can be passed here.
    """
    return winners_from_candidates(candidate_frame(
        batch_promises, payment_rows, arrangements, lookup, rules, settings, tasks_for(payment_rows)))
