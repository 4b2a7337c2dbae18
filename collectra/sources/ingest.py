"""Ingest of the raw feeds and reference tables into clean, keyed tables.

A feed can deliver a row more than once. Exact copies count once. Rows are
grouped by key in one aggregation that keeps the smallest and largest whole
row of each key (combined map-side): when they are equal, the key has one
content; when they differ, every row of that key is set aside, complete or
not. Rows missing a required column are set aside too, each with a reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REASON_CONFLICT = "conflicting copies of key"


def split_feed(raw: DataFrame, key: str, required: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): one clean row per valid key; set-aside rows with ``reason``."""
    cols = raw.columns
    missing = F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    tagged = raw.withColumn("_missing", missing)
    bad_rows = tagged.where(F.col("_missing") != "").select(
        *cols, F.concat(F.lit("missing required "), F.col("_missing")).alias("reason"))
    row = F.struct(*[F.col(c) for c in cols])
    per_key = tagged.groupBy(key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"), F.max("_missing").alias("_missing"))
    same = F.col("_lo").eqNullSafe(F.col("_hi"))
    clean = per_key.where(same & (F.col("_missing") == "")).select("_lo.*")
    conflict_keys = per_key.where(~same).select(key)
    complete = tagged.where(F.col("_missing") == "").drop("_missing")
    conflicts = complete.join(conflict_keys, key, "left_semi").distinct().withColumn("reason", F.lit(REASON_CONFLICT))
    return clean.select(*cols), bad_rows.unionByName(conflicts.select(*cols, "reason"))


def distinct_rows(raw: DataFrame, required: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(clean, set aside): distinct rows with every required column present, and the others."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return raw.where(cond).distinct(), raw.where(~cond).withColumn("reason", F.lit("missing required column"))


class InvalidInput(ValueError):
    """A table breaks a rule that makes the run refuse it."""


def check_unique_key(df: DataFrame, key: str) -> None:
    """Fail when ``key`` is null or repeated anywhere in ``df``."""
    stats = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).agg(
        F.count_if(F.col(key).isNull()).alias("null_keys"), F.count_if(F.col("n") > 1).alias("repeated")).first()
    if stats["null_keys"] or stats["repeated"]:
        raise InvalidInput(f"{key}: {stats['null_keys']} null, {stats['repeated']} repeated")
