"""Reviews of past decisions and of the configuration over the tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collectra.functions import rules as R
from collectra.operators import history as H
from collectra.plans.ownership_jobs import winners
from collectra.settings import OwnershipSettings
from collectra.sources import seeds
from collectra.sources.tables import Inputs

DEFAULT = OwnershipSettings()

# The columns that a deployment is compared on, by table; the first is the item's key.
SEEDED_COLUMNS = {
    "method_categories": ["category_id", "category_name", "priority", "is_debit_order"],
    "method_mappings": ["payment_method", "category_id", "is_active"],
    "ownership_rules": ["rule_id", "category_id", "min_amount", "max_amount", "is_settlement", "rule_score", "is_active"],
}


def ownership_periods(spark: SparkSession, root: str) -> DataFrame:
    """Who owned each payment from when to when, by the stored audit history."""
    return H.ownership_periods(Inputs(spark, root).table("ownership_history"))


def ownership_history_issues(spark: SparkSession, root: str) -> DataFrame:
    """Stored history versions that do not agree with each other or with the ledger."""
    i = Inputs(spark, root)
    return H.history_issues(i.table("ownership_history"), i.ledger)


def changed_decisions(inputs: Inputs, changed_rules: DataFrame, settings: OwnershipSettings = DEFAULT) -> DataFrame:
    """Payments whose owner, rule or score differ when ``changed_rules`` replace the stored ones."""
    def decided(i: Inputs, when: str) -> DataFrame:
        return winners(i, settings).select(
            "payment_id", F.col("payment_amount").alias(f"{when}_amount"),
            *[F.col(c).alias(f"{when}_{c}") for c in ("user_id", "rule_id", "rule_score")])

    both = decided(inputs, "before").join(
        decided(inputs.with_table("ownership_rules", changed_rules), "after"), "payment_id", "full_outer")
    pairs = [(f"before_{c}", f"after_{c}") for c in ("user_id", "rule_id", "rule_score")]
    differs = F.lit(False)
    for before, after in pairs:
        differs = differs | ~F.col(before).eqNullSafe(F.col(after))
    return both.where(differs).select(
        "payment_id", F.coalesce("before_amount", "after_amount").alias("amount"), *[c for pair in pairs for c in pair])


def rule_change_impact(spark: SparkSession, root: str) -> DataFrame:
    """Payments decided differently once rules whose end has passed are retired."""
    i = Inputs(spark, root)
    expired = F.coalesce(F.col("end_ts") < R.ts_lit(DEFAULT.as_of), F.lit(False))
    return changed_decisions(i, i.rules.withColumn("is_active", F.col("is_active") & ~expired))


def seeded_configuration_check(spark: SparkSession, root: str) -> DataFrame:
    """Every difference between the configuration tables and the original seeds."""
    i = Inputs(spark, root)
    original = {
        "method_categories": seeds.seed_categories(spark),
        "method_mappings": seeds.seed_methods(spark, DEFAULT.as_of),
        "ownership_rules": seeds.seed_rules(spark, DEFAULT.as_of),
    }

    def values(df: DataFrame, table: str, name: str) -> DataFrame:
        key, *columns = SEEDED_COLUMNS[table]
        each = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias(name)) for c in columns]))
        return df.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("item_key"), each.alias("v")).select(
            "table_name", "item_key", "v.*")

    both = None
    for table, seed in original.items():
        compared = values(seed, table, "seed_value").join(
            values(i.table(table), table, "current_value"), ["table_name", "item_key", "column_name"], "full_outer")
        both = compared if both is None else both.unionByName(compared)
    return both.where(~F.col("seed_value").eqNullSafe(F.col("current_value")))
