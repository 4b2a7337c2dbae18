"""Run parameters shared by the ownership and commission jobs.

Defaults reproduce the business rules: a 30-day match window, 80% of either
promised amount, a 14-day grace period after an arrangement ends, payment
increase credit at +20% and at least 200.00, 1.5x activation and debit-order
bonuses, and a 2,000.00 cap per payment.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import Decimal

DEFAULT_AS_OF = datetime(2025, 7, 1)

# Takeover policies for an owned payment: as coded, any different owner or
# rule replaces it; "if_better" only lets a better-ranked winner replace it.
TAKEOVER_ALWAYS = "always"
TAKEOVER_IF_BETTER = "if_better"

# Yardstick for payment-increase credit: the matter's payments before the
# batch's latest promise on it, or before each promise on its own.
SCOPE_BATCH = "batch"
SCOPE_PROMISE = "promise"


@dataclass(frozen=True)
class OwnershipSettings:
    as_of: datetime = DEFAULT_AS_OF
    window_days: int = 30
    grace_days: int = 14
    amount_ratio: Decimal = Decimal("0.8")
    increase_ratio: Decimal = Decimal("1.2")
    increase_step: Decimal = Decimal("200.00")
    balance_cap_days: int = 30
    previous_scope: str = SCOPE_BATCH
    takeover: str = TAKEOVER_ALWAYS

    @property
    def grace_cutoff(self) -> datetime:
        return self.as_of - timedelta(days=self.grace_days)


@dataclass(frozen=True)
class CommissionSettings:
    as_of: datetime = DEFAULT_AS_OF
    activation_multiplier: Decimal = Decimal("1.50")
    debit_order_multiplier: Decimal = Decimal("1.50")
    # For a first payment that is also a debit order; by default both bonuses multiply.
    combined_multiplier: Decimal | None = None
    cap: Decimal = Decimal("2000.00")
    first_cycle: date | None = None
    last_cycle: date | None = None

    @property
    def default_cycle(self) -> date:
        """The cycle a daily run settles: the day before the run date."""
        return (self.as_of - timedelta(days=1)).date()

    def cycle_range(self) -> tuple[date, date]:
        first = self.first_cycle or date(2025, 1, 1)
        last = self.last_cycle or self.default_cycle
        return first, last


@dataclass(frozen=True)
class RatePeriod:
    first_day: date = date(2025, 1, 1)
    last_day: date = date(2025, 6, 30)
