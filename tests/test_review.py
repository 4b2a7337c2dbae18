"""Reviews of past decisions against rows and laws stated by hand."""

import os

import pytest
from pyspark.sql import functions as F

from collectra.plans import review_jobs
from collectra.sources.tables import Inputs


@pytest.fixture()
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_unchanged_rules_change_nothing(spark, root):
    i = Inputs(spark, root)
    assert review_jobs.changed_decisions(i, i.rules).count() == 0


def test_without_rules_every_decision_is_listed(spark, root):
    i = Inputs(spark, root)
    rows = review_jobs.changed_decisions(i, i.rules.where("false"))
    assert rows.count() == review_jobs.winners(i).count() > 0
    assert rows.where("after_user_id is not null or amount is null").count() == 0


def test_configuration_drift_names_each_difference(spark, root):
    i = Inputs(spark, root)
    found = review_jobs.seeded_configuration_check(spark, root)
    assert found.columns == ["table_name", "item_key", "column_name", "seed_value", "current_value"]
    stored = {str(r.rule_id): r.rule_score for r in i.rules.collect()}
    for n in range(1, 14):
        listed = found.where((F.col("item_key") == str(n)) & (F.col("column_name") == "rule_score")).count()
        assert listed == (stored.get(str(n)) != 105 - 5 * n)
