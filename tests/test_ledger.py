"""Ledger takeover rules, change feed and audit reasons."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from collectra.operators import ledger as L
from collectra.settings import TAKEOVER_IF_BETTER
from builders import frame, ts

WINNER_SCHEMA = ("payment_id bigint, matter_id bigint, ptp_id bigint, user_id bigint, rule_id int, rule_score int, "
                 "ownership_ts timestamp_ntz, payment_amount decimal(18,2), payment_method string, "
                 "is_settlement boolean, has_priority_credit boolean")


def stored(spark):
    return frame(spark, "ownership_ledger", [dict(
        payment_id=1, matter_id=10, ptp_id=500, user_id=1, rule_id=5, ownership_ts=ts("2025-03-01 00:00:00"),
        payment_amount=Decimal("300.00"), payment_method="Mandate Instant", is_settlement=False, rule_score=78,
        process_version=1, is_active=True)])


def winner(spark, payment_id=1, user_id=1, rule_id=5, score=78, credit=False):
    return spark.createDataFrame([(payment_id, 10, 900, user_id, rule_id, score, datetime(2025, 3, 2),
                                   Decimal("300.00"), "Card Debit", True, credit)], WINNER_SCHEMA)


def merge(spark, w, takeover="always"):
    frame_ = L.merge_frame(stored(spark), w, takeover)
    rows = {r["payment_id"]: r for r in frame_.collect()}
    hist = {r["payment_id"]: r for r in L.ownership_history(L.ownership_changes(frame_), datetime(2025, 7, 1)).collect()}
    return rows, hist


def test_insert_unseen_payment(spark):
    rows, hist = merge(spark, winner(spark, payment_id=2))
    assert rows[2]["action"] == "INSERT" and rows[2]["process_version"] == 1 and rows[2]["is_active"]
    assert hist[2]["reason"] == L.REASON_INSERT and hist[2]["previous_user_id"] is None
    assert rows[1]["action"] is None and rows[1]["process_version"] == 1


def test_same_owner_without_credit_is_unchanged(spark):
    rows, hist = merge(spark, winner(spark))
    assert rows[1]["action"] is None and hist == {}


def test_priority_credit_bumps_version(spark):
    rows, hist = merge(spark, winner(spark, credit=True))
    assert rows[1]["process_version"] == 2 and hist[1]["reason"] == L.REASON_CREDIT


def test_higher_score_takes_over(spark):
    rows, hist = merge(spark, winner(spark, user_id=2, rule_id=1, score=100))
    assert rows[1]["user_id"] == 2 and hist[1]["reason"] == L.REASON_HIGHER and hist[1]["modified_by"] == 2


def test_lower_score_reassigns_but_keeps_stale_columns(spark):
    rows, hist = merge(spark, winner(spark, user_id=2, rule_id=13, score=35))
    r = rows[1]
    assert r["user_id"] == 2 and r["rule_score"] == 35 and r["process_version"] == 2
    assert r["ptp_id"] == 500 and r["payment_method"] == "Mandate Instant" and r["is_settlement"] is False
    assert hist[1]["reason"] == L.REASON_REASSIGNED
    stale = L.stale_attributes(L.merge_frame(stored(spark), winner(spark, user_id=2, rule_id=13, score=35))).collect()
    assert [s["winner_payment_method"] for s in stale] == ["Card Debit"]


def test_if_better_keeps_owner_against_lower_score(spark):
    rows, _ = merge(spark, winner(spark, user_id=2, rule_id=13, score=35), TAKEOVER_IF_BETTER)
    assert rows[1]["user_id"] == 1 and rows[1]["action"] is None
    rows, _ = merge(spark, winner(spark, user_id=2, rule_id=1, score=100), TAKEOVER_IF_BETTER)
    assert rows[1]["user_id"] == 2


def test_commissionable_amount_caps_late_payment_at_balance(spark):
    from collectra.functions import rules as R

    df = spark.createDataFrame(
        [(Decimal("500.00"), Decimal("300.00"), datetime(2025, 1, 1, 23), datetime(2025, 2, 1, 1)),
         (Decimal("500.00"), Decimal("300.00"), datetime(2025, 1, 1, 23), datetime(2025, 1, 31, 23)),
         (Decimal("500.00"), None, datetime(2025, 1, 1), datetime(2025, 3, 1)),
         (Decimal("200.00"), Decimal("300.00"), datetime(2025, 1, 1), datetime(2025, 3, 1))],
        "amount decimal(18,2), balance decimal(18,2), own timestamp_ntz, paid timestamp_ntz")
    got = [r[0] for r in df.select(R.commissionable_amount(F.col("amount"), F.col("balance"), F.col("own"),
                                                           F.col("paid"))).collect()]
    assert got == [Decimal("300.00"), Decimal("500.00"), Decimal("500.00"), Decimal("200.00")]
