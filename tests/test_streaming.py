"""Streams survive a stop and restart and end where one uninterrupted run ends."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from collectra.sources import schemas
from collectra.sources.tables import read_table
from collectra.streaming import payment_stream as PS
from oracle import rows_of


def split_by_load_time(df, folder, parts):
    """Write a feed as ``parts`` files in load order, one file per range of load times."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("loaded_ts")))
    for k in range(1, parts + 1):
        ranked.where(F.col("_part") == k).drop("_part").coalesce(1).write.parquet(f"{folder}/part{k:02d}")


def part_files(folder):
    return sorted(os.path.join(dp, f) for dp, _, fs in os.walk(folder) for f in fs if f.endswith(".parquet"))


def test_payment_stream_restart_drops_repeats(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    raw = read_table(spark, "payment_feed", root)
    split_by_load_time(raw.where(F.col("loaded_ts").isNotNull()), f"{scratch}/parts", 3)
    files = part_files(f"{scratch}/parts")
    feed = f"{scratch}/feed"
    os.makedirs(feed)
    os.link(files[0], os.path.join(feed, "a.parquet"))
    PS.start_payment_ingest(spark.readStream.schema(schemas.PAYMENT_FEED).parquet(feed),
                            f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    for n, f in enumerate(files[1:]):
        os.link(f, os.path.join(feed, f"b{n}.parquet"))
    PS.start_payment_ingest(spark.readStream.schema(schemas.PAYMENT_FEED).parquet(feed),
                            f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = PS.read_clean_payments(spark, f"{scratch}/out")
    valid = raw.where(F.col("loaded_ts").isNotNull() & F.col("payment_id").isNotNull()
                      & F.col("payment_ts").isNotNull() & F.col("amount").isNotNull())
    assert got.count() == got.select("payment_id").distinct().count()
    assert rows_of(got) == rows_of(valid.dropDuplicates(["payment_id"]))
