"""Feed ingest: exact repeats count once, conflicting copies and rows missing a key are set aside."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from collectra.sources import ingest as I
from builders import frame, payment


def test_split_feed_sets_aside_conflicts_and_missing_columns(spark):
    rows = [
        payment(1, 10, "2025-03-01 10:00:00", "100.00"),
        payment(1, 10, "2025-03-01 10:00:00", "100.00"),          # exact repeat
        payment(2, 11, "2025-03-02 10:00:00", "50.00"),
        payment(2, 11, "2025-03-02 10:00:00", "55.00"),           # same id, different amount
        payment(3, None, "2025-03-03 10:00:00", "-20.00"),        # null matter and a reversal: valid
        dict(payment(4, 12, "2025-03-04 10:00:00", "10.00"), amount=None),
        dict(payment(5, 12, "2025-03-04 10:00:00", "10.00"), payment_id=None),
    ]
    raw = frame(spark, "payment_feed", rows)
    clean, aside = I.split_feed(raw, "payment_id", ["payment_id", "payment_ts", "amount"])
    assert sorted(r["payment_id"] for r in clean.collect()) == [1, 3]
    assert clean.where(F.col("payment_id") == 3).first()["amount"] == Decimal("-20.00")
    reasons = sorted(((r["payment_id"], r["reason"]) for r in aside.collect()), key=repr)
    assert reasons == sorted([(2, I.REASON_CONFLICT), (2, I.REASON_CONFLICT), (4, "missing required amount"),
                              (None, "missing required payment_id")], key=repr)
    doubled, _ = I.split_feed(raw.unionByName(raw), "payment_id", ["payment_id", "payment_ts", "amount"])
    assert sorted(map(tuple, doubled.collect())) == sorted(map(tuple, clean.collect()))


def test_unique_key_check_refuses_repeats_and_nulls(spark):
    good = spark.createDataFrame([(1, 7), (2, 7)], "matter_id bigint, client_id bigint")
    I.check_unique_key(good, "matter_id")
    with pytest.raises(I.InvalidInput):
        I.check_unique_key(good.unionByName(good.limit(1)), "matter_id")
    with pytest.raises(I.InvalidInput):
        I.check_unique_key(spark.createDataFrame([(None, 7)], "matter_id bigint, client_id bigint"), "matter_id")


def test_a_key_with_a_complete_and_an_incomplete_row_is_set_aside_whole(spark):
    raw = spark.createDataFrame([(1, 5, "a"), (1, None, "a"), (2, 6, "b"), (2, 6, "b"), (None, 1, "c")], "k int, amount int, note string")
    clean, aside = I.split_feed(raw, "k", ["k", "amount"])
    assert [tuple(r) for r in clean.collect()] == [(2, 6, "b")]
    assert {(r.k, r.amount, r.reason) for r in aside.collect()} == {
        (1, 5, I.REASON_CONFLICT), (1, None, "missing required amount"), (None, 1, "missing required k")}
