"""Payment attribution and commission engine on Spark.

Debt-collection agents record promises to pay on debtor accounts (matters).
Payments that arrive inside a promise's window are matched to it, scored by a
configurable rule table, and the best-ranked promise's agent owns the payment.
Owners are kept in a versioned ledger with an audit trail, and owned payments
earn a capped, bonus-adjusted commission at the client's date-effective rate.

Everything is expressed as DataFrame operations; see the README for the map of
modules to jobs.
"""

from collectra.settings import CommissionSettings, OwnershipSettings

__all__ = ["CommissionSettings", "OwnershipSettings"]
