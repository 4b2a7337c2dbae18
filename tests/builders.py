"""Small hand-built tables for boundary tests, with the configuration tables of the sample data."""

from __future__ import annotations

import os
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from collectra.sources import schemas
from collectra.sources.tables import Inputs, read_table

CONFIG = ("method_categories", "method_mappings", "ownership_rules", "client_rate_periods")


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def money(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = schemas.SOURCE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def promise(ptp_id, matter_id, ptp_ts, method="Bank Transfer", first="101.00", monthly=None, settlement=False,
            user_id=1, loaded=None):
    return dict(ptp_id=ptp_id, matter_id=matter_id, ptp_ts=ts(ptp_ts), payment_method=method,
                first_payment=money(first), monthly_amount=money(monthly), is_settlement=settlement,
                user_id=user_id, loaded_ts=ts(loaded or ptp_ts))


def payment(payment_id, matter_id, payment_ts, amount, client_id=7, loaded=None):
    return dict(payment_id=payment_id, matter_id=matter_id, client_id=client_id, payment_ts=ts(payment_ts),
                amount=money(amount), loaded_ts=ts(loaded or payment_ts))


def arrangement(matter_id, active=True, end=None):
    return dict(matter_id=matter_id, is_active=active, start_ts=ts("2024-12-01 00:00:00"),
                end_ts=ts(end) if end else None)


def balance(matter_id, current, client_id=7):
    return dict(matter_id=matter_id, client_id=client_id, current_balance=money(current),
                balance_ts=ts("2025-06-30 00:00:00"))


def inputs(spark: SparkSession, data_dir: str, *, promises, payments, arrangements, balances=(), ledger=(),
           rates=None) -> Inputs:
    root = os.path.join(data_dir, "sf0.001")
    over = {name: read_table(spark, name, root) for name in CONFIG}
    over["promise_feed"] = frame(spark, "promise_feed", list(promises))
    over["payment_feed"] = frame(spark, "payment_feed", list(payments))
    over["matter_arrangements"] = frame(spark, "matter_arrangements", list(arrangements))
    over["matter_balances"] = frame(spark, "matter_balances", list(balances))
    over["ownership_ledger"] = frame(spark, "ownership_ledger", list(ledger))
    if rates is not None:
        over["client_rate_periods"] = frame(spark, "client_rate_periods", [
            dict(client_id=c, from_date=date.fromisoformat(a), to_date=date.fromisoformat(b) if b else None,
                 agent_rate=Decimal(r)) for c, a, b, r in rates])
    return Inputs(spark, root, over)
