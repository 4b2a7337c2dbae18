"""Column-level business rules.

All money arithmetic stays in exact decimals: literals are ``Decimal`` so a
comparison such as ``80.80 >= 101.00 * 0.8`` is not evaluated in floating
point.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_lit(value: datetime) -> Column:
    """A wall-clock timestamp literal (timestamp_ntz), independent of the session zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_lit(value: date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def dec(value: str | Decimal) -> Column:
    return F.lit(Decimal(value))


def method_key(col: Column | str) -> Column:
    """Matching key of a payment-method text: trailing U+0020 spaces removed, case ignored.

    A leading space or a trailing no-break space is not removed, so such a
    text stays unmapped.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def add_days(ts: Column | str, days: int) -> Column:
    """``ts`` plus whole days, keeping the time of day to the microsecond."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c + F.expr(f"INTERVAL {int(days)} DAYS")


def day_number(ts: Column | str) -> Column:
    """Calendar day of a timestamp or date as days since 1970-01-01."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date"))


def meets_promise(amount: Column, first: Column, monthly: Column, ratio: Decimal = Decimal("0.8")) -> Column:
    """Paid at least ``ratio`` of either promised amount; a null amount never matches."""
    r = F.lit(ratio)
    return F.coalesce((amount >= first * r) | (amount >= monthly * r), F.lit(False))


def same_day_credit(immediate: Column, payment_ts: Column, ptp_ts: Column) -> Column:
    """Immediate-credit method paid on the promise's calendar day."""
    return F.coalesce(immediate & (F.to_date(payment_ts) == F.to_date(ptp_ts)), F.lit(False))


def increase_credit(
    amount: Column, previous: Column,
    ratio: Decimal = Decimal("1.2"), step: Decimal = Decimal("200.00"),
) -> Column:
    """Paid at least ``ratio`` times and ``step`` more than the previous amount; false without one."""
    return F.coalesce(
        previous.isNotNull() & (amount >= previous * F.lit(ratio)) & ((amount - previous) >= F.lit(step)),
        F.lit(False),
    )


def days_between(start_ts: Column, end_ts: Column) -> Column:
    """Calendar days from the date of ``start_ts`` to the date of ``end_ts``."""
    return F.datediff(F.to_date(end_ts), F.to_date(start_ts))


def commissionable_amount(amount: Column, balance: Column, ownership_ts: Column, payment_ts: Column, days: int = 30) -> Column:
    """The matter's balance when more was paid than owed more than ``days`` after ownership."""
    capped = (amount > balance) & (days_between(ownership_ts, payment_ts) > F.lit(days))
    return F.when(F.coalesce(capped, F.lit(False)), balance).otherwise(amount)


def bonus_rate(rate: Column, is_first: Column, is_debit: Column, activation: Decimal = Decimal("1.50"),
               debit: Decimal = Decimal("1.50"), combined: Decimal | None = None) -> Column:
    """Exact product of the base rate and the bonuses that apply (not rounded).

    Both bonuses multiply unless ``combined`` says what they are worth together.
    """
    one = F.lit(Decimal("1.00"))
    first, order = F.coalesce(is_first, F.lit(False)), F.coalesce(is_debit, F.lit(False))
    act, deb = F.when(first, F.lit(activation)).otherwise(one), F.when(order, F.lit(debit)).otherwise(one)
    return rate * (act * deb if combined is None else F.when(first & order, F.lit(combined)).otherwise(act * deb))


def uncapped_commission(amount: Column, product_rate: Column) -> Column:
    return amount * product_rate


def capped_commission(raw: Column, cap: Decimal = Decimal("2000.00")) -> Column:
    """Cap the exact commission, then round half away from zero to cents; null stays null."""
    return F.when(raw > F.lit(cap), F.lit(cap)).otherwise(raw).cast("decimal(18,2)")
