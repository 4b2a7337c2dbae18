"""The set-based daily replay equals running the daily batches one after another."""

import os
import re
from decimal import Decimal
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F
from collectra.operators import ledger as L
from collectra.operators import matching as M
from collectra.operators import planning
from collectra.settings import OwnershipSettings


def latest_write(df):
    best = F.max_by(F.struct("owner_user_id", "commissionable_amount"), F.col("batch_date"))
    return df.groupBy("payment_id").agg(best.alias("w")).select("payment_id", "w.*")


def test_joins_of_the_replay_are_shared_by_more_tasks_when_tables_grow(spark, monkeypatch):
    monkeypatch.setattr(planning, "ROWS_PER_TASK", 10)
    day = datetime(2025, 3, 1, 9)
    pays = spark.createDataFrame([(m, day, day, Decimal(5)) for m in range(300)],
                                 "matter_id long, payment_ts timestamp_ntz, loaded_ts timestamp_ntz, amount decimal(18,2)")
    promises = spark.createDataFrame([(m, day) for m in range(300)], "matter_id long, ptp_ts timestamp_ntz")
    tasks = planning.tasks_for(pays)
    assert tasks == 30
    joined = M.window_join(promises, pays, OwnershipSettings(), ("payment_ts", "amount"), tasks)
    assert joined.count() == 300
    assert f"hashpartitioning(matter_id, _bucket, {tasks})" in re.sub(r"#\d+L?", "", joined._jdf.queryExecution().executedPlan().toString())
