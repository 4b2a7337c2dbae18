"""The forecast is calibrated on later payments, and rows loaded after its time change nothing."""

import os
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from collectra.operators import forecast
from collectra.plans import diagnostic_jobs
from collectra.settings import OwnershipSettings
from collectra.sources import schemas
from collectra.sources.tables import Inputs
from oracle import rows_of

AT = datetime(2025, 6, 1)


@pytest.mark.parametrize("at", [AT, datetime(2025, 5, 1)])
def test_forecast_beats_the_best_constant(spark, data_dir, at):
    root = os.path.join(data_dir, "sf0.01")
    i = Inputs(spark, root)
    made = i.promises.drop("loaded_ts").distinct()
    late = i.payments.where(F.col("loaded_ts") >= F.lit(at))
    kept = forecast.first_honoured(made, late, OwnershipSettings()).select("ptp_id", F.lit(1.0).alias("kept"))
    rows = diagnostic_jobs.open_promise_forecast(spark, root, at).join(kept, "ptp_id", "left").fillna(0.0, ["kept"]).collect()
    n = len(rows)
    share = sum(r["kept"] for r in rows) / n
    error = sum((r["probability"] - r["kept"]) ** 2 for r in rows) / n
    assert n >= 500 and error <= 0.95 * share * (1 - share)
    assert abs(sum(r["probability"] for r in rows) / n - share) <= 0.08


def test_small_tables(spark):
    def promise(ptp, matter, days_ago, first=Decimal("100.00"), loaded_later=0):
        made = AT - timedelta(days=days_ago)
        return (ptp, matter, made, "Cash", first, None, False, 1, made + timedelta(days=loaded_later), None)

    promises = [promise(1, 1, 5), promise(1, 1, 5), promise(2, 2, 5), promise(3, None, 5), promise(4, 4, 5, None),
                promise(5, 5, 31), promise(6, 6, 5, loaded_later=5), promise(7, 7, 30)]
    payments = [(1, 2, 1, AT - timedelta(days=4), Decimal("80.00"), AT - timedelta(days=3)),
                (2, 1, 1, AT - timedelta(days=4), Decimal("79.99"), AT - timedelta(days=3)),
                (3, 1, 1, AT - timedelta(days=4), Decimal("100.00"), AT)]
    p, y = spark.createDataFrame(promises, schemas.PROMISE_FEED), spark.createDataFrame(payments, schemas.PAYMENT_FEED)
    rows = {r["ptp_id"]: r["probability"] for r in forecast.open_promise_forecast(p, y, AT).collect()}
    # 2 is honoured, 5 is over, 6 was loaded too late; 3 and 4 can't be honoured.
    assert rows == {1: 0.5, 3: 0.0, 4: 0.0, 7: 0.5}
    known = forecast.open_promise_forecast(p.where(F.col("loaded_ts") < F.lit(AT)), y.where(F.col("loaded_ts") < F.lit(AT)), AT)
    assert rows_of(known) == rows_of(forecast.open_promise_forecast(p, y, AT))
    assert forecast.open_promise_forecast(p.limit(0), y, AT).isEmpty()
