"""Each job equals its reference SQL run in DuckDB over the same tables."""

import os

import pytest

from collectra.plans.catalog import jobs
from collectra.plans.oracles import available
from oracle import assert_matches_oracle

NAMES = available()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    assert_matches_oracle(jobs()[name](spark, root), root, name)
