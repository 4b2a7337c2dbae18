"""Reading the stored audit history: ownership periods, and versions that break its laws."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from collectra.operators.ledger import REASON_HIGHER, REASON_INSERT, REASON_REASSIGNED


def ownership_periods(history: DataFrame) -> DataFrame:
    """One row per payment and unbroken run of history rows with the same new owner.

    A payment's history is a handful of versions, so a window per payment
    stays small whatever the size of the table.
    """
    order = Window.partitionBy("payment_id").orderBy("process_version", "modified_ts", "new_user_id")
    starts = F.coalesce(F.col("new_user_id") != F.lag("new_user_id").over(order), F.lit(True))
    runs = (
        history.select("payment_id", "process_version", "modified_ts", "new_user_id", starts.cast("int").alias("starts"),
                       F.row_number().over(order).alias("place"))
        .withColumn("period_no", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
        .groupBy("payment_id", "period_no").agg(
            F.first("new_user_id").alias("user_id"), F.min_by("modified_ts", "place").alias("from_ts"),
            F.count("*").alias("changes"))
    )
    until = F.lead("from_ts").over(Window.partitionBy("payment_id").orderBy("period_no"))
    return runs.select("payment_id", "period_no", "user_id", "from_ts", until.alias("to_ts"), "changes")


def history_issues(history: DataFrame, ledger: DataFrame) -> DataFrame:
    """``payment_id``, ``process_version`` and ``issue`` for every version that breaks a law of the history.

    Versions run from 1 to the ledger's without gap or repeat; the first is
    an insert; each starts from the owner and score the one before it left;
    the last agrees with the ledger; reasons fit the change.
    """
    current = ledger.select("payment_id", F.col("process_version").alias("last"), F.col("user_id").alias("owner"), "rule_score")
    rose = F.coalesce(F.col("new_rule_score") > F.col("previous_rule_score"), F.lit(False))
    insert = F.col("action") == "INSERT"
    wrong_action = F.when(F.col("process_version") == 1, ~insert).otherwise(F.col("action") != "UPDATE")
    wrong_reason = ((insert != (F.col("reason") == REASON_INSERT)) | ((F.col("reason") == REASON_HIGHER) & ~rose)
                    | ((F.col("reason") == REASON_REASSIGNED) & rose))
    versions = history.groupBy("payment_id", "process_version").agg(
        F.count("*").alias("rows"), F.bool_or(wrong_action).alias("wrong_action"), F.bool_or(wrong_reason).alias("wrong_reason"),
        F.collect_set(F.struct("new_user_id", "new_rule_score")).alias("after"),
        F.collect_set(F.struct("previous_user_id", "previous_rule_score")).alias("before"))
    earlier = versions.select("payment_id", (F.col("process_version") + 1).alias("process_version"), F.col("after").alias("left_by"))
    known = versions.join(earlier, ["payment_id", "process_version"], "left").join(current, "payment_id", "left")
    last = F.coalesce("last", F.lit(0))
    unlinked = F.expr("exists(before, b -> not exists(left_by, a -> coalesce("
                      "a.new_user_id = b.previous_user_id and a.new_rule_score = b.previous_rule_score, false)))")
    agrees = F.expr("exists(after, a -> coalesce(a.new_user_id = owner and a.new_rule_score = rule_score, false))")
    found = {
        "unknown": (F.col("process_version") < 1) | (F.col("process_version") > last),
        "repeated": F.col("rows") > 1,
        "wrong_action": F.col("wrong_action"),
        "broken_chain": F.col("left_by").isNotNull() & unlinked,
        "ledger_differs": (F.col("process_version") == last) & F.col("last").isNotNull() & ~agrees,
        "wrong_reason": F.col("wrong_reason"),
    }
    issues = F.array_compact(F.array(*[F.when(broken, F.lit(issue)) for issue, broken in found.items()]))
    missing = current.where("last >= 1").select(
        "payment_id", F.explode(F.sequence(F.lit(1), "last")).alias("process_version")).join(
        versions, ["payment_id", "process_version"], "left_anti").withColumn("issue", F.lit("missing"))
    return known.select("payment_id", "process_version", F.explode(issues).alias("issue")).unionByName(missing)
