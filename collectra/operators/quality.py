"""Checks of the source and configuration tables, and audits of the stored ledger."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collectra.functions import rules as R

# Key column and required columns of each source table.
KEYS = {
    "promise_feed": "ptp_id",
    "payment_feed": "payment_id",
    "matter_balances": "matter_id",
    "method_categories": "category_id",
    "method_mappings": "payment_method",
    "ownership_rules": "rule_id",
    "ownership_ledger": "payment_id",
}
REQUIRED = {
    "promise_feed": ["ptp_id", "matter_id", "ptp_ts", "user_id"],
    "payment_feed": ["payment_id", "payment_ts", "amount"],
    "matter_balances": ["matter_id"],
    "method_categories": ["category_id", "category_name", "is_debit_order", "priority", "immediate_credit"],
    "method_mappings": ["payment_method", "category_id", "is_active", "modified_ts"],
    "ownership_rules": ["rule_id", "rule_name", "category_id", "is_settlement", "rule_score", "start_ts", "is_active"],
    "ownership_ledger": ["payment_id", "matter_id", "ptp_id", "user_id", "rule_id", "ownership_ts", "payment_amount",
                         "payment_method", "is_settlement", "rule_score", "process_version", "is_active"],
}


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    return (
        df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("check_name"),
                F.lit(key).alias("column_name"), F.col(key).cast("string").alias("key_value"), "row_count")
    )


def null_required(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per required column holding nulls, from a single pass over the table."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("row_count")) for c in columns])).alias("s"))
    return stacked.where(F.col("s.row_count") > 0).select(
        F.lit(table).alias("table_name"), F.lit("null_required").alias("check_name"), "s.column_name",
        F.lit(None).cast("string").alias("key_value"), "s.row_count")


def constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every repeated key and every null in a required column across the given tables."""
    parts = []
    for name, df in tables.items():
        parts.append(duplicate_keys(df, name, KEYS[name]))
        parts.append(null_required(df, name, REQUIRED[name]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unmapped_methods(promises: DataFrame, mappings: DataFrame) -> DataFrame:
    """Promised method texts that match no configured method, with promise and matter counts."""
    keys = mappings.select(R.method_key("payment_method").alias("method_key")).distinct()
    return (
        promises.withColumn("method_key", R.method_key("payment_method"))
        .join(keys, "method_key", "left_anti")
        .groupBy("payment_method")
        .agg(F.count_distinct("ptp_id").alias("promises"), F.count_distinct("matter_id").alias("matters"))
    )


def _month(col: str) -> Column:
    return F.trunc(F.col(col), "month")


def rate_period_conflicts(rates: DataFrame) -> DataFrame:
    """Pairs of one client's distinct rate rows whose inclusive ranges share a day (null end is open).

    A period that ends before it starts has no days and conflicts with nothing.

    Two periods overlap exactly when the later-starting one begins inside
    the earlier one. Each period is spread over the calendar months it
    covers (an open end is clipped at the latest start in the table, after
    which no period begins) and joined with the month of every other
    period's start, so the work follows the overlaps found instead of all
    pairs of a client's periods.
    """
    has_days = F.col("to_date").isNull() | (F.col("to_date") >= F.col("from_date"))
    r = rates.distinct().where(has_days).withColumn(
        "_o", F.struct("from_date", F.coalesce("to_date", F.lit("9999-12-31").cast("date")).alias("t"),
                       F.col("to_date").isNull().alias("open"), "agent_rate"))
    last_start = r.agg(F.max("from_date")).first()[0]
    if last_start is None:
        last_start = R.date_lit(date(1970, 1, 1))
    else:
        last_start = R.date_lit(last_start)
    covering = (
        r.withColumn("_until", F.least(F.coalesce("to_date", last_start), last_start))
        .where(F.col("_until") >= F.col("from_date"))
        .withColumn("_month", F.explode(F.sequence(_month("from_date"), _month("_until"),
                                                    F.expr("INTERVAL 1 MONTH"))))
        .drop("_until")
    )
    starts = r.withColumn("_month", _month("from_date"))
    a, b = covering.alias("a"), starts.alias("b")
    far = F.lit("9999-12-31").cast("date")
    cond = (
        (F.col("a.client_id") == F.col("b.client_id")) & (F.col("a._month") == F.col("b._month"))
        & (F.col("a._o") < F.col("b._o"))
        & (F.col("a.from_date") <= F.col("b.from_date"))
        & (F.col("b.from_date") <= F.coalesce(F.col("a.to_date"), far))
    )
    j = a.join(b, cond)
    return j.select(
        F.col("a.client_id").alias("client_id"),
        F.col("a.from_date").alias("from_date_a"), F.col("a.to_date").alias("to_date_a"),
        F.col("a.agent_rate").alias("rate_a"),
        F.col("b.from_date").alias("from_date_b"), F.col("b.to_date").alias("to_date_b"),
        F.col("b.agent_rate").alias("rate_b"),
        F.greatest("a.from_date", "b.from_date").alias("overlap_from"),
        F.least("a.to_date", "b.to_date").alias("overlap_to"),
    )


def rule_band_overlaps(rules: DataFrame) -> DataFrame:
    """Pairs of active rules of one category and settlement flag whose amount bands intersect."""
    r = rules.where(F.col("is_active"))
    a, b = r.alias("a"), r.alias("b")
    cond = (
        (F.col("a.category_id") == F.col("b.category_id")) & (F.col("a.is_settlement") == F.col("b.is_settlement"))
        & (F.col("a.rule_id") < F.col("b.rule_id"))
        & (F.col("a.min_amount").isNull() | F.col("b.max_amount").isNull() | (F.col("a.min_amount") <= F.col("b.max_amount")))
        & (F.col("b.min_amount").isNull() | F.col("a.max_amount").isNull() | (F.col("b.min_amount") <= F.col("a.max_amount")))
    )
    return a.join(b, cond).select(
        F.col("a.rule_id").alias("rule_id_a"), F.col("b.rule_id").alias("rule_id_b"),
        F.col("a.category_id").alias("category_id"), F.col("a.is_settlement").alias("is_settlement"),
        F.greatest("a.min_amount", "b.min_amount").alias("overlap_min"),
        F.least("a.max_amount", "b.max_amount").alias("overlap_max"),
    )


def ledger_integrity_issues(ledger: DataFrame, payments: DataFrame, rules: DataFrame, mappings: DataFrame) -> DataFrame:
    """Each stored ledger row and issue where it no longer agrees with payments, rules or mappings."""
    keys = mappings.select(R.method_key("payment_method").alias("_mk")).distinct().withColumn("_mapped", F.lit(True))
    j = (
        ledger.join(payments.select("payment_id", F.col("matter_id").alias("_p_matter"), F.col("amount").alias("_p_amt"),
                                    F.col("payment_ts").alias("_p_ts"), F.lit(True).alias("_p")), "payment_id", "left")
        .join(rules.select("rule_id", F.col("rule_score").alias("_r_score"), F.lit(True).alias("_r")), "rule_id", "left")
        .withColumn("_mk", R.method_key("payment_method"))
        .join(keys, "_mk", "left")
    )
    p = F.col("_p").isNotNull()
    r = F.col("_r").isNotNull()
    issues = [
        ("payment_missing", ~p),
        ("amount_mismatch", p & (F.col("_p_amt") != F.col("payment_amount"))),
        ("matter_mismatch", p & ~F.col("_p_matter").eqNullSafe(F.col("matter_id"))),
        ("rule_missing", ~r),
        ("score_mismatch", r & (F.col("_r_score") != F.col("rule_score"))),
        ("method_unmapped", F.col("_mapped").isNull()),
        ("owned_before_payment", p & (F.col("ownership_ts") < F.col("_p_ts"))),
    ]
    arr = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in issues])
    return (
        j.select("payment_id", "user_id", "rule_id", F.explode(arr).alias("issue"))
        .where(F.col("issue").isNotNull())
        .select("payment_id", "issue", "user_id", "rule_id")
    )


class ConfigurationError(ValueError):
    """The ownership configuration breaks a key or reference rule."""


def configuration_problems(categories: DataFrame, mappings: DataFrame, rules: DataFrame) -> DataFrame:
    """Violations that make a configuration unusable, one row per problem (empty when valid)."""
    mk = mappings.withColumn("payment_method", R.method_key("payment_method"))
    keyed = {"method_categories": categories, "method_mappings": mk, "ownership_rules": rules}
    parts = []
    for name, df in keyed.items():
        key = KEYS[name]
        for v in (duplicate_keys(df, name, key), null_required(df, name, [key])):
            parts.append(v.select(F.concat_ws(" ", "table_name", "check_name", "column_name",
                                              F.coalesce("key_value", F.lit(""))).alias("problem")))
    cats = categories.select("category_id").where(F.col("category_id").isNotNull()).distinct()
    for name, df in (("method_mappings", mappings), ("ownership_rules", rules)):
        parts.append(df.where(F.col("category_id").isNotNull()).join(cats, "category_id", "left_anti")
                     .select(F.concat(F.lit(f"{name} names missing category "),
                                      F.col("category_id").cast("string")).alias("problem")))
        parts.append(df.where(F.col("category_id").isNull())
                     .select(F.lit(f"{name} null category_id").alias("problem")))
    parts.append(rules.where(F.col("min_amount") > F.col("max_amount"))
                 .select(F.concat(F.lit("rule min_amount above max_amount: "),
                                  F.col("rule_id").cast("string")).alias("problem")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resolved_rules(categories: DataFrame, mappings: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per rule (inactive included) with its category and the number of mappings to it."""
    per_cat = mappings.groupBy("category_id").agg(F.count(F.lit(1)).alias("mapped_methods"))
    return (
        rules.join(categories.select("category_id", "category_name", "priority", "is_debit_order", "immediate_credit"),
                   "category_id", "left")
        .join(per_cat, "category_id", "left")
        .select("rule_id", "rule_name", "category_id", "category_name", "priority", "is_debit_order",
                "immediate_credit", "min_amount", "max_amount", "is_settlement", "rule_score", "start_ts", "end_ts",
                "is_active", F.coalesce("mapped_methods", F.lit(0)).cast("bigint").alias("mapped_methods"))
    )
