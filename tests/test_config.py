"""Seed configuration, column defaults and configuration validation."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from collectra.operators import matching as M
from collectra.operators import quality as Q
from collectra.plans import diagnostic_jobs
from collectra.sources.seeds import apply_defaults, seed_categories, seed_methods, seed_rules

AS_OF = datetime(2025, 7, 1)


def test_seed_configuration_is_consistent(spark):
    cats, methods, rules = seed_categories(spark), seed_methods(spark, AS_OF), seed_rules(spark, AS_OF)
    assert (cats.count(), methods.count(), rules.count()) == (5, 21, 13)
    assert Q.configuration_problems(cats, methods, rules).count() == 0
    lookup = M.method_category_lookup(methods, cats)
    ozow = lookup.where(F.col("method_key") == "ozow").first()
    assert ozow["category_id"] == 3 and ozow["immediate_credit"] is True
    # The "Other" category has no settlement rule; 150.00 is "above 150".
    assert rules.where((F.col("category_id") == 5) & F.col("is_settlement")).count() == 0
    assert rules.where(F.col("rule_id") == 5).first()["min_amount"] == 150


def test_defaults_fill_only_omitted_columns(spark):
    df = spark.createDataFrame([("EFT", 3, None)], "payment_method string, category_id int, is_active boolean")
    row = apply_defaults(df, "method_mappings", AS_OF).first()
    assert row["is_active"] is None and row["modified_ts"] == AS_OF
    row = apply_defaults(df.drop("is_active"), "method_mappings", AS_OF).first()
    assert row["is_active"] is True


def test_invalid_configuration_fails_the_run(spark, scratch):
    cats, methods, rules = seed_categories(spark), seed_methods(spark, AS_OF), seed_rules(spark, AS_OF)
    bad_methods = methods.unionByName(methods.where(F.col("payment_method") == "EFT")
                                      .withColumn("payment_method", F.lit("eft  ")))
    bad_rules = rules.withColumn("category_id", F.when(F.col("rule_id") == 13, F.lit(9)).otherwise(F.col("category_id")))
    problems = [r[0] for r in Q.configuration_problems(cats, bad_methods, bad_rules).collect()]
    assert any("duplicate_key" in p for p in problems)
    assert any("missing category 9" in p for p in problems)
    root = os.path.join(scratch, "tables")
    for name, df in (("method_categories", cats), ("method_mappings", bad_methods), ("ownership_rules", rules)):
        df.write.parquet(os.path.join(root, f"{name}.parquet"))
    with pytest.raises(Q.ConfigurationError):
        diagnostic_jobs.load_ownership_configuration(spark, root)
