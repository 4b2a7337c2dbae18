"""Starting configuration for a new deployment, and defaults for omitted columns.

The seed rows are the standard business configuration: five method
categories, twenty-one method names and thirteen scored rules. Deployments
usually keep their own configuration tables; these seeds give a working
configuration to start from and are never mixed into tables that exist.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from collectra.functions import rules as R
from collectra.sources import schemas

# Seed categories: (category_id, category_name, is_debit_order, priority).
# Immediate credit (same-day payment earns priority credit) applies to
# electronic payments only, category 3.
SEED_CATEGORIES = [
    (1, "DebiCheck", True, 1),
    (2, "NAEDO/Bank Debit Order", True, 2),
    (3, "Electronic Payment", False, 3),
    (4, "Card Payment", False, 4),
    (5, "Other", False, 5),
]
IMMEDIATE_CREDIT_CATEGORIES = {3}

# Seed method names and their category.
SEED_METHODS = [
    ("DebiCheck Realtime Delayed", 1),
    ("DebiCheck Batched", 1),
    ("Bank Integrated Debit Order", 2),
    ("Debit Order", 2),
    ("Manual Debit Order", 2),
    ("Persal", 2),
    ("EFT", 3),
    ("MasterPass", 3),
    ("EasyPay", 3),
    ("Pay@", 3),
    ("Zapper", 3),
    ("OZOW", 3),
    ("Instant Link", 3),
    ("Direct Deposit", 3),
    ("Debit Card", 4),
    ("Credit Card", 4),
    ("Card", 4),
    ("Recurring card Payment", 4),
    ("RMS", 5),
    ("Eduloan", 5),
    ("Ziyabuya", 5),
]

# Seed rules, numbered 1..13 in this order:
# (rule_name, category_id, min_amount, max_amount, is_settlement, rule_score).
SEED_RULES = [
    ("DebiCheck Settlement", 1, None, None, True, 100),
    ("NAEDO Settlement", 2, None, None, True, 95),
    ("Electronic Settlement", 3, None, None, True, 90),
    ("Card Settlement", 4, None, None, True, 85),
    ("DebiCheck Above R150", 1, "150", None, False, 80),
    ("NAEDO Above R150", 2, "150", None, False, 75),
    ("Electronic Above R150", 3, "150", None, False, 70),
    ("Card Above R150", 4, "150", None, False, 65),
    ("DebiCheck Below R150", 1, "0", "149.99", False, 60),
    ("NAEDO Below R150", 2, "0", "149.99", False, 55),
    ("Electronic Below R150", 3, "0", "149.99", False, 50),
    ("Card Below R150", 4, "0", "149.99", False, 45),
    ("Other Methods", 5, None, None, False, 40),
]


def seed_categories(spark: SparkSession) -> DataFrame:
    rows = [(i, n, d, p, i in IMMEDIATE_CREDIT_CATEGORIES) for i, n, d, p in SEED_CATEGORIES]
    return spark.createDataFrame(rows, schemas.METHOD_CATEGORIES)


def seed_methods(spark: SparkSession, as_of: datetime) -> DataFrame:
    return spark.createDataFrame([(m, c, True, as_of) for m, c in SEED_METHODS], schemas.METHOD_MAPPINGS)


def seed_rules(spark: SparkSession, as_of: datetime) -> DataFrame:
    def money(v):
        return None if v is None else Decimal(v).quantize(Decimal("0.01"))

    rows = [(n + 1, name, cat, money(lo), money(hi), settle, score, as_of, None, True)
            for n, (name, cat, lo, hi, settle, score) in enumerate(SEED_RULES)]
    return spark.createDataFrame(rows, schemas.OWNERSHIP_RULES)


def _defaults(as_of: datetime) -> dict[str, dict[str, Column]]:
    now = R.ts_lit(as_of)
    return {
        "method_categories": {"is_debit_order": F.lit(False), "immediate_credit": F.lit(False)},
        "method_mappings": {"is_active": F.lit(True), "modified_ts": now},
        "ownership_rules": {"is_settlement": F.lit(False), "is_active": F.lit(True), "start_ts": now},
        "ownership_ledger": {"ownership_ts": now, "is_settlement": F.lit(False), "process_version": F.lit(1),
                             "is_active": F.lit(True)},
    }


def apply_defaults(df: DataFrame, name: str, as_of: datetime) -> DataFrame:
    """Give omitted columns their default and cast every column to the declared type.

    Only a column absent from ``df`` is filled; an explicit null stays null.
    A column without a default that is absent becomes null.
    """
    schema = schemas.SOURCE_SCHEMAS[name]
    defaults = _defaults(as_of).get(name, {})
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(defaults.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_with_defaults(spark: SparkSession, name: str, path: str, as_of: datetime) -> DataFrame:
    """Read a configuration table, filling the columns its files do not have."""
    present = set(spark.read.parquet(path).columns)
    schema = schemas.SOURCE_SCHEMAS[name]
    fields = [f for f in schema.fields if f.name in present]
    from pyspark.sql.types import StructType

    return apply_defaults(spark.read.schema(StructType(fields)).parquet(path), name, as_of)
