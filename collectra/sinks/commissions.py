"""Commission results stored by cycle date.

Layout under the store folder::

    runs/run=<id>/cycle_date=<day>/                    rows of one run
    published/<seq>_<first day>_<last day>_<id>        marker of a finished run; written last
    _errors/                                           error log, appended

The stored rows of a cycle are those of the latest finished run that covers
it. A run so replaces all its cycles at once, those that come back empty
included, re-running a cycle never adds rows, and other cycles are untouched.
On failure nothing becomes visible, one keyless error row is logged and the
error is raised again. One writer is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from collectra.sinks import files
from collectra.sinks.store import error_rows
from collectra.sources import schemas

COMMISSION_SCHEMA = T.StructType([
    T.StructField("payment_id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("client_id", T.LongType()), T.StructField("payment_ts", schemas.TS),
    T.StructField("payment_amount", schemas.MONEY), T.StructField("commissionable_amount", schemas.MONEY),
    T.StructField("base_rate", T.DecimalType(5, 4)), T.StructField("is_first_payment", T.BooleanType()),
    T.StructField("is_debit_order", T.BooleanType()),
    T.StructField("activation_multiplier", T.DecimalType(5, 2)),
    T.StructField("debit_order_multiplier", T.DecimalType(5, 2)),
    T.StructField("final_rate", T.DecimalType(5, 4)), T.StructField("commission", schemas.MONEY),
    T.StructField("calculated_ts", schemas.TS), T.StructField("cycle_date", T.DateType()),
])
COLUMNS = [f.name for f in COMMISSION_SCHEMA.fields]


def _days(first: date, last: date) -> list[date]:
    return [first + timedelta(days=n) for n in range((last - first).days + 1)]


def _markers(spark: SparkSession, path: str) -> list[str]:
    return [n for n in files.list_names(spark, f"{path}/published") if not n.endswith(".writing")]


def run_of_cycle(spark: SparkSession, path: str) -> dict[date, str]:
    """The run whose rows count, for every cycle that was ever stored."""
    latest: dict[date, str] = {}
    for marker in _markers(spark, path):
        _, first, last, run = marker.split("_")
        latest.update(dict.fromkeys(_days(date.fromisoformat(first), date.fromisoformat(last)), run))
    return latest


def write_commissions(spark: SparkSession, rows: DataFrame | Callable[[], DataFrame], path: str, first: date,
                      last: date, when: datetime) -> None:
    """Store the rows of cycles ``first``..``last``, replacing exactly those cycles.

    Give a function for ``rows`` to have failures to read the input or to
    build the plan logged as well.
    """
    run = uuid.uuid4().hex
    try:
        rows = rows() if callable(rows) else rows
        (rows.select(*COLUMNS).where(F.col("cycle_date").between(first, last)).hint("rebalance", "cycle_date")
         .write.partitionBy("cycle_date").parquet(f"{path}/runs/run={run}"))
        seq = len(_markers(spark, path)) + 1
        files.write_marker(spark, f"{path}/published/{seq:08d}_{first}_{last}_{run}", run)
    except Exception as exc:
        try:
            error_rows(spark, None, exc, "calculate_commission", when).write.mode("append").parquet(
                f"{path}/_errors")
        finally:
            raise exc


def read_commissions(spark: SparkSession, path: str) -> DataFrame:
    """All stored cycles; no rows when none was ever stored."""
    latest = run_of_cycle(spark, path)
    if not latest:
        return spark.createDataFrame([], COMMISSION_SCHEMA)
    stored = spark.read.schema(T.StructType([*COMMISSION_SCHEMA.fields, T.StructField("run", T.StringType())])).option(
        "basePath", f"{path}/runs").parquet(f"{path}/runs")
    # One short row per calendar day.
    valid = spark.createDataFrame(list(latest.items()), "cycle_date date, run string")
    return stored.join(F.broadcast(valid), ["cycle_date", "run"], "left_semi").select(*COLUMNS)
