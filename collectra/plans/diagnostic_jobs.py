"""Diagnostic, audit and ingest jobs over the tables under ``root``.

Diagnostics use one batch of all distinct promises and the run date
2025-07-01 00:00:00. Ingest jobs write their clean table and their
set-aside rows to a new folder under the storage root and return the clean
table as written.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collectra.operators import diagnostics as D
from collectra.operators import forecast as P
from collectra.operators import matching as M
from collectra.operators import quality as Q
from collectra.plans.ownership_jobs import candidates
from collectra.session import run_folder
from collectra.settings import OwnershipSettings
from collectra.sources import ingest as I
from collectra.sources import schemas
from collectra.sources.tables import Inputs

DEFAULT = OwnershipSettings()


def _trace(i: Inputs) -> DataFrame:
    return D.match_trace(i.promise_rows, i.payment_rows, i.arrangements, i.method_lookup, i.rules, DEFAULT)


def match_trace(spark: SparkSession, root: str) -> DataFrame:
    """Every promise through the ownership gates: arrangement, window, amount, method, rule, won."""
    return _trace(Inputs(spark, root)).drop("amount_won")


def match_failures(spark: SparkSession, root: str) -> DataFrame:
    """Promises counted by outcome: won, the first gate they fail, or outranked."""
    return D.match_failures(_trace(Inputs(spark, root)))


def agent_promise_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per agent: promises made, eligible, honoured and winning, and payments won."""
    return D.agent_promise_outcomes(_trace(Inputs(spark, root)))


def contested_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments that promises of several agents compete for, with the winner and best rival."""
    return D.contested_payments(candidates(Inputs(spark, root)))


def tie_break_decided_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments decided only by the tie-break after credit, score and priority."""
    return D.tie_break_decided(candidates(Inputs(spark, root)))


def winning_rule_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per rule: candidate rows, payments won and wins decided by priority credit."""
    i = Inputs(spark, root)
    cands = candidates(i)
    return D.winning_rule_counts(i.rules, cands, M.winners_from_candidates(cands))


def ledger_integrity_issues(spark: SparkSession, root: str) -> DataFrame:
    """Stored ledger rows that disagree with payments, rules or method mappings."""
    i = Inputs(spark, root)
    return Q.ledger_integrity_issues(i.ledger, i.payments, i.rules, i.mappings)


def key_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Repeated keys and nulls in required columns across the source tables."""
    i = Inputs(spark, root)
    return Q.constraint_violations({name: i.table(name) for name in Q.KEYS})


def unmapped_payment_methods(spark: SparkSession, root: str) -> DataFrame:
    """Promised method texts that match no configured method."""
    i = Inputs(spark, root)
    return Q.unmapped_methods(i.promises, i.mappings)


def rate_period_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Overlapping rate periods of a client."""
    return Q.rate_period_conflicts(Inputs(spark, root).rates)


def rule_band_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Active rules of one category and settlement flag whose amount bands intersect."""
    return Q.rule_band_overlaps(Inputs(spark, root).rules)


def late_loaded_payment_misses(spark: SparkSession, root: str) -> DataFrame:
    """Candidate pairs the daily stream never pairs: the payment loaded after the promise's load day."""
    i = Inputs(spark, root)
    pairs = candidates(i).groupBy("ptp_id", "payment_id").agg(F.max("rule_score").alias("rule_score"))
    p_load = i.promises.select("ptp_id", F.col("loaded_ts").alias("promise_loaded_ts"))
    y_load = i.payments.select("payment_id", F.col("loaded_ts").alias("payment_loaded_ts"))
    j = pairs.join(p_load, "ptp_id").join(y_load, "payment_id")
    next_day = F.date_add(F.to_date("promise_loaded_ts"), 1).cast("timestamp_ntz")
    return j.where(F.col("payment_loaded_ts") >= next_day).select(
        "ptp_id", "payment_id", "promise_loaded_ts", "payment_loaded_ts", "rule_score")


# ---------------------------------------------------------------- ingest

def _publish(spark: SparkSession, job: str, clean: DataFrame, aside: DataFrame, schema) -> DataFrame:
    folder = run_folder(spark, job)
    clean.write.parquet(f"{folder}/clean")
    aside.write.parquet(f"{folder}/set_aside")
    return spark.read.schema(schema).parquet(f"{folder}/clean")


def ingest_promise_feed(spark: SparkSession, root: str) -> DataFrame:
    """Clean promise table: one row per promise id, invalid or conflicting rows set aside."""
    raw = Inputs(spark, root).table("promise_feed")
    clean, aside = I.split_feed(raw, "ptp_id", ["ptp_id", "matter_id", "ptp_ts", "user_id"])
    return _publish(spark, "promise_feed", clean, aside, schemas.PROMISE_FEED)


def ingest_payment_feed(spark: SparkSession, root: str) -> DataFrame:
    """Clean payment table: one row per payment id, invalid or conflicting rows set aside."""
    raw = Inputs(spark, root).table("payment_feed")
    clean, aside = I.split_feed(raw, "payment_id", ["payment_id", "payment_ts", "amount"])
    return _publish(spark, "payment_feed", clean, aside, schemas.PAYMENT_FEED)


def ingest_matter_balances(spark: SparkSession, root: str) -> DataFrame:
    """Balance table, refused whole when a matter id is null or repeated."""
    raw = Inputs(spark, root).table("matter_balances")
    I.check_unique_key(raw, "matter_id")
    folder = run_folder(spark, "matter_balances")
    raw.write.parquet(f"{folder}/clean")
    return spark.read.schema(schemas.MATTER_BALANCES).parquet(f"{folder}/clean")


def ingest_matter_arrangements(spark: SparkSession, root: str) -> DataFrame:
    """Arrangement rows without exact repeats; rows without matter or status set aside."""
    raw = Inputs(spark, root).table("matter_arrangements")
    clean, aside = I.distinct_rows(raw, ["matter_id", "is_active"])
    return _publish(spark, "matter_arrangements", clean, aside, schemas.MATTER_ARRANGEMENTS)


def load_ownership_configuration(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Validated configuration: one resolved row per rule; any violation fails the run and writes nothing.

    ``path`` is a new folder for the configuration that later runs read their
    tables from; by default one of this run.
    """
    from collectra.sources.seeds import read_with_defaults
    from collectra.sources.tables import table_path

    tables = {name: read_with_defaults(spark, name, table_path(root, name), DEFAULT.as_of)
              for name in ("method_categories", "method_mappings", "ownership_rules")}
    i = Inputs(spark, root, tables)
    # Configuration is entered by hand: a few rows, and no more problems than those can have.
    problems = [r["problem"] for r in Q.configuration_problems(i.categories, i.mappings, i.rules).collect()]
    if problems:
        raise Q.ConfigurationError("\n".join(sorted(problems)))
    folder = path or run_folder(spark, "configuration")
    for name, table in tables.items():
        table.write.parquet(table_path(folder, name))
    Q.resolved_rules(i.categories, i.mappings, i.rules).write.parquet(table_path(folder, "resolved_rules"))
    return spark.read.parquet(table_path(folder, "resolved_rules"))


# ---------------------------------------------------------------- forecast

def open_promise_forecast(spark: SparkSession, root: str, at: datetime = datetime(2025, 6, 1)) -> DataFrame:
    """Promises open at ``at`` with the chance that they will still be honoured."""
    i = Inputs(spark, root)
    return P.open_promise_forecast(i.promise_rows, i.payments, at, DEFAULT)
