"""Why promises win or lose, and how contested payments are decided.

Table-wide diagnostics: every promise is traced through the ownership gates
at once, as joins and aggregates keyed by promise or payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collectra.operators import matching as M
from collectra.operators.planning import dealt, tasks_for
from collectra.settings import OwnershipSettings

GATES = [
    ("arrangement_ok", "no_arrangement"),
    ("payment_in_window", "no_payment_in_window"),
    ("amount_ok", "amount_short"),
    ("method_mapped", "method_unmapped"),
    ("rule_found", "no_rule"),
]


def match_trace(promise_rows: DataFrame, payment_rows: DataFrame, arrangements: DataFrame, lookup: DataFrame,
                rules: DataFrame, settings: OwnershipSettings = OwnershipSettings()) -> DataFrame:
    """One row per distinct promise with a flag per gate, each judged on its own, and the payments and amount it won.

    One join of every promise with the payments of its window judges all gates
    but the last, and promises without a payment stay in it. A promise's rows
    and the payments it won are then put together by one aggregate, to which
    copies of a promise or payment make no difference, so raw feeds are passed.
    """
    tasks = tasks_for(payment_rows)
    candidates = M.candidate_frame(promise_rows, payment_rows, arrangements, lookup, rules, settings, tasks)
    winners = M.pick_owner(candidates.select(
        "payment_id", "ptp_id", "rule_id", "rule_score", "has_priority_credit", "priority", "ptp_ts",
        "amount"))
    eligible = M.eligible_matters(dealt(arrangements, tasks, "matter_id"), settings).withColumn("arrangement_ok", F.lit(True))
    judged = M.classify_promises(promise_rows.join(eligible, "matter_id", "left"), lookup, "left").select(
        "ptp_id", "matter_id", "user_id", "ptp_ts", "first_payment", "monthly_amount", "is_settlement", "category_id",
        "arrangement_ok", F.col("category_id").isNotNull().alias("method_mapped"))
    pairs = M.match_rules(M.window_join(judged, payment_rows, settings, ("payment_ts", "amount"), tasks, "left"), rules, "left")
    enough = M.meets_amount(settings)
    gates = pairs.select(
        "ptp_id", "user_id", "arrangement_ok", F.col("payment_ts").isNotNull().alias("payment_in_window"),
        enough.alias("amount_ok"), "method_mapped",
        (F.col("arrangement_ok") & enough & F.col("rule_id").isNotNull()).alias("rule_found"))
    won = winners.select("ptp_id", F.lit(1).alias("_won"), "amount")
    return gates.unionByName(won, allowMissingColumns=True).groupBy("ptp_id").agg(
        F.max("user_id").alias("user_id"), *[F.coalesce(F.bool_or(g), F.lit(False)).alias(g) for g, _ in GATES],
        (F.count("_won") > 0).alias("won"), F.count("_won").alias("payments_won"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount_won"))


def outcome() -> F.Column:
    expr = F.when(F.col("won"), F.lit("won"))
    for gate, name in GATES:
        expr = expr.when(~F.col(gate), F.lit(name))
    return expr.otherwise(F.lit("outranked"))


def match_failures(trace: DataFrame) -> DataFrame:
    """Count promises by outcome: won, the first gate failed, or outranked."""
    return trace.groupBy(outcome().alias("outcome")).agg(F.count(F.lit(1)).alias("promises"))


def agent_promise_outcomes(trace: DataFrame) -> DataFrame:
    """Per agent: promises, eligible, honoured and winning ones, and the payments and amount won."""
    return trace.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("promises"),
        F.count_if(F.col("arrangement_ok")).alias("eligible_promises"),
        F.count_if(F.col("arrangement_ok") & F.col("amount_ok")).alias("honoured_promises"),
        F.count_if(F.col("won")).alias("winning_promises"),
        F.sum("payments_won").alias("payments_won"), F.sum("amount_won").cast("decimal(28,2)").alias("amount_won"))


def _winner_keys(candidates: DataFrame) -> DataFrame:
    """Rank-1 candidate of each payment with its sort key, as a map-side-combinable aggregate."""
    payload = F.struct("ptp_id", "rule_id", "user_id", "rule_score", "has_priority_credit", "priority", "ptp_ts")
    return candidates.groupBy("payment_id").agg(
        F.min_by(payload, M.rank_key()).alias("w"), F.min(M.rank_key()).alias("w_key"))


def contested_payments(candidates: DataFrame) -> DataFrame:
    """Payments whose candidates belong to two or more agents: winner and best-ranked rival.

    All steps are aggregates per payment (combined map-side): the winner is
    the minimum of the candidate order, the rival the minimum among
    candidates of other agents, and the rival's rank is one plus the number
    of candidates ordered before it.
    """
    top = _winner_keys(candidates)
    j = candidates.withColumn("_key", M.rank_key()).join(top, "payment_id")
    other = F.col("user_id") != F.col("w.user_id")
    stats = j.groupBy("payment_id", "w").agg(
        F.count(F.lit(1)).alias("candidates"), F.count_distinct("user_id").alias("users"),
        F.min(F.when(other, F.struct(F.col("_key").alias("k"), F.col("user_id").alias("u"),
                                     F.col("rule_score").alias("s")))).alias("_rival"))
    contested = stats.where(F.col("users") >= 2)
    ahead = (j.select("payment_id", "_key").join(contested.select("payment_id", "_rival"), "payment_id")
             .groupBy("payment_id").agg(F.count_if(F.col("_key") < F.col("_rival.k")).alias("_ahead")))
    return contested.join(ahead, "payment_id").select(
        "payment_id", "candidates", "users", F.col("w.user_id").alias("winner_user_id"),
        F.col("w.rule_score").alias("winner_score"), F.col("_rival.u").alias("runner_up_user_id"),
        F.col("_rival.s").alias("runner_up_score"), (F.col("_ahead") + 1).cast("int").alias("runner_up_rank"))


def tie_break_decided(candidates: DataFrame) -> DataFrame:
    """Payments whose first two candidates tie on credit, score and priority; which key decided.

    The second candidate is the minimum of the candidate order once the
    winning row is left out, so no payment's candidates are gathered.
    """
    top = _winner_keys(candidates)
    payload = F.struct("ptp_id", "rule_id", "user_id", "rule_score", "has_priority_credit", "priority", "ptp_ts")
    second = (candidates.join(top.select("payment_id", "w_key"), "payment_id")
              .where(M.rank_key() != F.col("w_key"))
              .groupBy("payment_id").agg(F.min_by(payload, M.rank_key()).alias("b")))
    j = top.join(second, "payment_id").where(
        (F.col("w.has_priority_credit") == F.col("b.has_priority_credit"))
        & (F.col("w.rule_score") == F.col("b.rule_score")) & (F.col("w.priority") == F.col("b.priority")))
    decided = (F.when(F.col("w.ptp_ts") != F.col("b.ptp_ts"), F.lit("ptp_ts"))
               .when(F.col("w.ptp_id") != F.col("b.ptp_id"), F.lit("ptp_id"))
               .otherwise(F.lit("rule_id")))
    return j.select("payment_id", F.col("w.ptp_id").alias("winner_ptp_id"), F.col("b.ptp_id").alias("runner_up_ptp_id"),
                    decided.alias("decided_by"), (F.col("w.user_id") == F.col("b.user_id")).alias("same_user"))


def winning_rule_counts(rules: DataFrame, candidates: DataFrame, winners: DataFrame) -> DataFrame:
    """Per configured rule: candidate rows, payments won, credit-decided wins and amount won."""
    cand = candidates.groupBy("rule_id").agg(F.count(F.lit(1)).alias("candidate_rows"))
    won = winners.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("winners"), F.count_if(F.col("same_day_credit")).alias("same_day_wins"),
        F.count_if(F.col("increase_credit")).alias("increase_wins"), F.sum("payment_amount").alias("won_amount"))
    return rules.select("rule_id").distinct().join(cand, "rule_id", "left").join(won, "rule_id", "left").select(
        "rule_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ["candidate_rows", "winners", "same_day_wins", "increase_wins"]],
        F.coalesce("won_amount", F.lit(0)).cast("decimal(28,2)").alias("won_amount"),
    )
