"""Chance that a promise which is still open will be honoured.

Old promises, whose windows have closed, are followed day by day: of those
still open on a day of their window, how many were honoured later? That share
is counted for each day and for what the matter had paid before the promise,
and read off for promises that are open now. Rare cases lean on the share of
their day, and rare days on the share of all. Every step is a join or an
aggregate, so the table of shares has a fixed size and the work is linear.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collectra.functions import rules as R
from collectra.operators import matching as M
from collectra.settings import OwnershipSettings

# How many cases the wider group's share counts for.
PRIOR_CASES = 50


def first_honoured(promises: DataFrame, payments: DataFrame, settings: OwnershipSettings) -> DataFrame:
    """Per honoured promise, when the first payment that honours it was loaded."""
    pairs = M.window_join(promises, payments.withColumnRenamed("loaded_ts", "_paid_load"), settings,
                          ("payment_ts", "amount", "_paid_load"))
    return pairs.where(M.meets_amount(settings)).groupBy("ptp_id").agg(F.min("_paid_load").alias("honoured_ts"))


def paying_record(previous: Column) -> Column:
    """Whether the matter's largest earlier payment would have honoured the promise."""
    enough = R.meets_promise(previous, F.col("first_payment"), F.col("monthly_amount"))
    return F.when(previous.isNull(), "none").when(enough, "enough").otherwise("less")


def _age(until: Column) -> Column:
    """Days from the promise to a moment, with their fraction."""
    return F.timestamp_diff("SECOND", F.col("ptp_ts"), until) / F.lit(86400.0)


def open_promise_forecast(promises: DataFrame, payments: DataFrame, at: datetime,
                          settings: OwnershipSettings = OwnershipSettings(), late_days: int = 14) -> DataFrame:
    """Promises open at ``at`` with the probability that a payment loaded from then on honours them.

    Only rows loaded before ``at`` are used, and repeats count once. Promises
    are learned from once their window has been over for ``late_days``, so
    that most late payments are known. A promise without an amount or a
    matter can't be honoured and has probability 0. With nothing to learn
    from, all others have 0.5.
    """
    now = R.ts_lit(at)
    made = promises.where(F.col("loaded_ts") < now).select(
        "ptp_id", "matter_id", "user_id", "ptp_ts", "first_payment", "monthly_amount", "loaded_ts").dropDuplicates(["ptp_id"])
    known = payments.where(F.col("loaded_ts") < now)
    record = M.previous_payment_amounts_per_promise(made, known).select("ptp_id", "previous_amount")
    judged = (made.join(first_honoured(made.drop("loaded_ts"), known, settings), "ptp_id", "left").join(record, "ptp_id", "left")
              .withColumn("record", paying_record(F.col("previous_amount")))
              .withColumn("possible", F.col("matter_id").isNotNull() & F.coalesce("first_payment", "monthly_amount").isNotNull()))

    closed = judged.where(F.col("possible") & (F.col("ptp_ts") < R.ts_lit(at - timedelta(days=settings.window_days + late_days))))
    days = closed.withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(settings.window_days))))
    # Judged at noon of each day of the window, counted from the promise.
    moment = F.col("day") + F.lit(0.5)
    still_open = (_age(F.col("loaded_ts")) <= moment) & F.coalesce(_age(F.col("honoured_ts")) > moment, F.lit(True))
    cells = days.where(still_open).groupBy("day", "record").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("honoured_ts").isNotNull()).alias("k"))
    by_day = cells.groupBy("day").agg(F.sum("n").alias("day_n"), F.sum("k").alias("day_k"))
    overall = cells.agg(((F.coalesce(F.sum("k"), F.lit(0)) + 1) / (F.coalesce(F.sum("n"), F.lit(0)) + 2)).alias("base"))

    waiting = judged.where((R.add_days("ptp_ts", settings.window_days) >= now) & F.col("honoured_ts").isNull()).withColumn(
        "day", F.greatest(F.floor(_age(now)), F.lit(0)).cast("int"))

    def leaning(k: str, n: str, wider: Column) -> Column:
        return (F.coalesce(k, F.lit(0)) + PRIOR_CASES * wider) / (F.coalesce(n, F.lit(0)) + PRIOR_CASES)

    # The shares have one row per day and record at most, and ``overall`` is a single row.
    rated = waiting.join(F.broadcast(cells), ["day", "record"], "left").join(F.broadcast(by_day), "day", "left").join(
        F.broadcast(overall))
    chance = leaning("k", "n", leaning("day_k", "day_n", F.col("base")))
    return rated.select("ptp_id", "matter_id", "user_id", R.add_days("ptp_ts", settings.window_days).alias("open_until"),
                        F.when(F.col("possible"), chance).otherwise(0.0).cast("double").alias("probability"))
