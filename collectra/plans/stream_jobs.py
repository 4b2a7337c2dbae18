"""Streaming and daily-replay jobs over the tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collectra.operators import ledger as L
from collectra.operators.planning import dealt, tasks_for
from collectra.plans import replay as RP
from collectra.plans.ledger_jobs import merged
from collectra.session import run_folder
from collectra.settings import OwnershipSettings
from collectra.sources.schemas import LEDGER_COLUMNS
from collectra.sources.tables import Inputs
from collectra.streaming import ownership_stream as OS
from collectra.streaming import payment_stream as PS
from collectra.streaming.commission_dashboard import CommissionDashboard

DEFAULT = OwnershipSettings()


def daily_replay(inputs: Inputs) -> RP.ReplayResult:
    """Every load day of the promise feed as its own batch, starting from the stored ledger."""
    return RP.replay(inputs, RP.load_day_batches(inputs.promise_rows), inputs.ledger, DEFAULT)


def replay_ownership_history(spark: SparkSession, root: str) -> DataFrame:
    """Audit history of the daily batches replayed over the whole promise feed."""
    return daily_replay(Inputs(spark, root)).history


def ownership_transfer_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often payments pass between two agents over the daily batches, by recorded reason."""
    h = daily_replay(Inputs(spark, root)).history.where(
        (F.col("action") == "UPDATE") & (F.col("previous_user_id") != F.col("new_user_id")))
    return h.groupBy("previous_user_id", "new_user_id").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count_if(F.col("reason") == L.REASON_CREDIT).alias("priority_credit"),
        F.count_if(F.col("reason") == L.REASON_HIGHER).alias("higher_priority"),
        F.count_if(F.col("reason") == L.REASON_REASSIGNED).alias("reassigned"))


def batch_dependence_differences(spark: SparkSession, root: str) -> DataFrame:
    """Payments whose final owner, rule or version differ between one batch and the daily replay."""
    i = Inputs(spark, root)
    a = L.merged_ledger(merged(i, DEFAULT)).select(
        "payment_id", *[F.col(c).alias(f"a_{c}") for c in ("user_id", "rule_id", "process_version")])
    b = daily_replay(i).ledger.select(
        "payment_id", *[F.col(c).alias(f"b_{c}") for c in ("user_id", "rule_id", "process_version")])
    j = a.join(b, "payment_id", "full_outer")
    same = (F.col("a_user_id").eqNullSafe(F.col("b_user_id")) & F.col("a_rule_id").eqNullSafe(F.col("b_rule_id"))
            & F.col("a_process_version").eqNullSafe(F.col("b_process_version")))
    return j.where(~same).select("payment_id", "a_user_id", "b_user_id", "a_rule_id", "b_rule_id",
                                 "a_process_version", "b_process_version")


def stream_promise_ownership(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Stream the promise feed through daily ownership batches; returns the ledger after the last one.

    ``path`` holds the store and progress of an earlier run to continue; by default a new folder.
    """
    folder = path or run_folder(spark, "ownership_stream")
    stream = OS.DailyOwnershipStream(spark, Inputs(spark, root), f"{folder}/store", DEFAULT)
    return stream.run(OS.promise_stream_source(spark, root), f"{folder}/checkpoint").select(*LEDGER_COLUMNS)


def stream_payment_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the payment feed into the clean payment table; returns the table after the feed is consumed."""
    folder = run_folder(spark, "payment_stream")
    PS.start_payment_ingest(PS.payment_stream_source(spark, root), f"{folder}/out",
                            f"{folder}/checkpoint").awaitTermination()
    return PS.read_clean_payments(spark, f"{folder}/out")


def commission_dashboard(spark: SparkSession, root: str, path: str | None = None, max_files: int | None = None) -> DataFrame:
    """Follow the payment feed to its end; returns commission and disputes per agent and day.

    Owners are those of the stored ledger. ``path`` holds the figures and
    progress of an earlier run to continue; by default a new folder.
    ``max_files`` limits how many files make one delivery.
    """
    folder = path or run_folder(spark, "commission_dashboard")
    dashboard = CommissionDashboard(spark, Inputs(spark, root), f"{folder}/figures")
    dashboard.start(PS.payment_stream_source(spark, root, max_files), f"{folder}/checkpoint").awaitTermination()
    return dashboard.figures()


def daily_ownership_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per load day of the daily replay: new promises, payments won, and ledger changes by reason.

    A monitoring view of the daily ownership runs: how much each day's batch
    decided and how much of it overturned earlier owners.
    """
    i = Inputs(spark, root)
    batches = RP.load_day_batches(i.promise_rows)
    result = RP.replay(i, batches, i.ledger, DEFAULT)
    promises = batches.groupBy("batch_date").agg(F.count(F.lit(1)).alias("promises"))
    won = result.winners.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("payments_won"),
        F.count_if(F.col("has_priority_credit")).alias("credit_wins"))
    changes = (
        result.history.withColumn("batch_date", F.date_sub(F.to_date("modified_ts"), 1))
        .groupBy("batch_date").agg(
            F.count_if(F.col("action") == "INSERT").alias("inserted"),
            F.count_if(F.col("action") == "UPDATE").alias("updated"),
            F.count_if((F.col("action") == "UPDATE") & (F.col("previous_user_id") != F.col("new_user_id")))
            .alias("owner_changes"),
            F.count_if(F.col("reason") == L.REASON_CREDIT).alias("priority_credit"),
            F.count_if(F.col("reason") == L.REASON_HIGHER).alias("higher_priority"),
            F.count_if(F.col("reason") == L.REASON_REASSIGNED).alias("reassigned"))
    )
    counts = ["payments_won", "credit_wins", "inserted", "updated", "owner_changes", "priority_credit",
              "higher_priority", "reassigned"]
    return promises.join(won, "batch_date", "left").join(changes, "batch_date", "left").select(
        "batch_date", "promises", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])


def ledger_version_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per payment changed by the daily replay: do its audit rows carry consecutive versions
    from the stored version up to the final ledger's version?"""
    i = Inputs(spark, root)
    tasks = tasks_for(i.payment_rows)
    result = daily_replay(i)
    per_payment = result.history.groupBy("payment_id").agg(
        F.count(F.lit(1)).alias("history_rows"),
        F.min("process_version").alias("first_version"),
        F.max("process_version").alias("last_version"),
        F.count_distinct("process_version").alias("_distinct"))
    stored = dealt(i.ledger, tasks, "payment_id").select("payment_id", F.col("process_version").alias("stored_version"))
    final = dealt(result.ledger, tasks, "payment_id").select("payment_id", F.col("process_version").alias("final_version"))
    j = per_payment.join(stored, "payment_id", "left").join(final, "payment_id", "left")
    start = F.coalesce(F.col("stored_version"), F.lit(0)) + 1
    consistent = (
        (F.col("first_version") == start) & (F.col("last_version") == F.col("final_version"))
        & (F.col("_distinct") == F.col("history_rows"))
        & (F.col("last_version") - F.col("first_version") + 1 == F.col("history_rows"))
    )
    return j.select("payment_id", "stored_version", "final_version", "history_rows",
                    F.coalesce(consistent, F.lit(False)).alias("consistent"))
