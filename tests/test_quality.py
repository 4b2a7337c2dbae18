"""Configuration audits against brute-force answers."""

from datetime import date, timedelta
from decimal import Decimal

from collectra.operators import quality as Q


def test_rate_period_conflicts_match_all_pairs(spark):
    rows = [
        (1, date(2025, 1, 1), date(2025, 1, 31), "0.05"),
        (1, date(2025, 1, 31), date(2025, 2, 28), "0.06"),   # shares one day with the first
        (1, date(2025, 3, 1), None, "0.07"),                  # open end
        (1, date(2025, 3, 1), date(2025, 3, 1), "0.08"),      # same start, one day
        (1, date(2025, 2, 1), date(2025, 2, 27), "0.09"),
        (2, date(2024, 6, 1), None, "0.01"),
        (2, date(2025, 6, 1), None, "0.02"),
        (3, date(2025, 1, 10), date(2025, 1, 5), "0.03"),     # ends before it starts
        (3, date(2025, 1, 1), date(2025, 1, 20), "0.04"),
        (1, date(2025, 1, 1), date(2025, 1, 31), "0.05"),     # exact repeat
    ] + [(4, date(2025, 1, 1) + timedelta(days=k), date(2025, 3, 1), "0.10") for k in range(12)]
    df = spark.createDataFrame([(c, a, b, Decimal(r)) for c, a, b, r in rows],
                               "client_id bigint, from_date date, to_date date, agent_rate decimal(9,6)")
    far = date(9999, 12, 31)
    distinct = sorted(set((c, a, b, Decimal(r)) for c, a, b, r in rows),
                      key=lambda x: (x[0], x[1], x[2] or far, x[2] is None, x[3]))
    expected = set()
    for i, x in enumerate(distinct):
        for y in distinct[i + 1:]:
            has_days = all(p[2] is None or p[1] <= p[2] for p in (x, y))
            if has_days and x[0] == y[0] and x[1] <= (y[2] or far) and y[1] <= (x[2] or far):
                to = min([d for d in (x[2], y[2]) if d is not None], default=None)
                expected.add((x[0], x[1], x[2], x[3], y[1], y[2], y[3], max(x[1], y[1]), to))
    got = {tuple(r) for r in Q.rate_period_conflicts(df).collect()}
    assert got == expected and len(expected) > 66 and not any(e[0] == 3 for e in expected)
