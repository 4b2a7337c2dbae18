"""Declared schemas of every table the engine reads or writes.

Money is decimal(18,2) and never floating point; times are wall-clock
timestamp_ntz; entity keys are 64-bit.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(9, 6)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PROMISE_FEED = _schema(
    ("ptp_id", T.LongType()), ("matter_id", T.LongType()), ("ptp_ts", TS),
    ("payment_method", T.StringType()), ("first_payment", MONEY),
    ("monthly_amount", MONEY), ("is_settlement", T.BooleanType()),
    ("user_id", T.LongType()), ("loaded_ts", TS), ("ptp_note", T.StringType()),
)
PAYMENT_FEED = _schema(
    ("payment_id", T.LongType()), ("matter_id", T.LongType()), ("client_id", T.LongType()),
    ("payment_ts", TS), ("amount", MONEY), ("loaded_ts", TS),
)
MATTER_BALANCES = _schema(
    ("matter_id", T.LongType()), ("client_id", T.LongType()),
    ("current_balance", MONEY), ("balance_ts", TS),
)
MATTER_ARRANGEMENTS = _schema(
    ("matter_id", T.LongType()), ("is_active", T.BooleanType()),
    ("start_ts", TS), ("end_ts", TS),
)
CLIENT_RATE_PERIODS = _schema(
    ("client_id", T.LongType()), ("from_date", T.DateType()),
    ("to_date", T.DateType()), ("agent_rate", RATE),
)
METHOD_CATEGORIES = _schema(
    ("category_id", T.IntegerType()), ("category_name", T.StringType()),
    ("is_debit_order", T.BooleanType()), ("priority", T.IntegerType()),
    ("immediate_credit", T.BooleanType()),
)
METHOD_MAPPINGS = _schema(
    ("payment_method", T.StringType()), ("category_id", T.IntegerType()),
    ("is_active", T.BooleanType()), ("modified_ts", TS),
)
OWNERSHIP_RULES = _schema(
    ("rule_id", T.IntegerType()), ("rule_name", T.StringType()), ("category_id", T.IntegerType()),
    ("min_amount", MONEY), ("max_amount", MONEY), ("is_settlement", T.BooleanType()),
    ("rule_score", T.IntegerType()), ("start_ts", TS), ("end_ts", TS),
    ("is_active", T.BooleanType()),
)
OWNERSHIP_LEDGER = _schema(
    ("payment_id", T.LongType()), ("matter_id", T.LongType()), ("ptp_id", T.LongType()),
    ("user_id", T.LongType()), ("rule_id", T.IntegerType()), ("ownership_ts", TS),
    ("payment_amount", MONEY), ("payment_method", T.StringType()),
    ("is_settlement", T.BooleanType()), ("rule_score", T.IntegerType()),
    ("process_version", T.IntegerType()), ("is_active", T.BooleanType()),
)
OWNERSHIP_HISTORY = _schema(
    ("payment_id", T.LongType()), ("process_version", T.IntegerType()),
    ("action", T.StringType()), ("previous_user_id", T.LongType()),
    ("new_user_id", T.LongType()), ("previous_rule_score", T.IntegerType()),
    ("new_rule_score", T.IntegerType()), ("reason", T.StringType()),
    ("modified_by", T.LongType()), ("modified_ts", TS),
)
ERROR_LOG = _schema(
    ("error_ts", TS), ("ptp_id", T.LongType()), ("matter_id", T.LongType()),
    ("payment_method", T.StringType()), ("message", T.StringType()),
    ("procedure", T.StringType()), ("error_class", T.StringType()),
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "promise_feed": PROMISE_FEED,
    "payment_feed": PAYMENT_FEED,
    "matter_balances": MATTER_BALANCES,
    "matter_arrangements": MATTER_ARRANGEMENTS,
    "client_rate_periods": CLIENT_RATE_PERIODS,
    "method_categories": METHOD_CATEGORIES,
    "method_mappings": METHOD_MAPPINGS,
    "ownership_rules": OWNERSHIP_RULES,
    "ownership_ledger": OWNERSHIP_LEDGER,
    "ownership_history": OWNERSHIP_HISTORY,
}

LEDGER_COLUMNS = [f.name for f in OWNERSHIP_LEDGER.fields]
HISTORY_COLUMNS = [f.name for f in OWNERSHIP_HISTORY.fields]
PROMISE_COLUMNS = [
    "ptp_id", "matter_id", "ptp_ts", "payment_method", "first_payment",
    "monthly_amount", "is_settlement", "user_id",
]
PAYMENT_COLUMNS = [f.name for f in PAYMENT_FEED.fields]
