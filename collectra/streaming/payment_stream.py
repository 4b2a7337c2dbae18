"""Payment feed ingest as a stream into the clean payment table.

Rows without a payment id, time or amount are set aside. Ids already
ingested are dropped by streaming de-duplication on ``payment_id`` (the
state store keeps the ids seen, partitioned by id across the cluster), so a
re-delivery in a later micro-batch adds nothing and the first delivery
stands. Each micro-batch is written to its own epoch folder with overwrite,
which together with the checkpoint makes a restart resume without loss or
repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collectra.sources import schemas
from collectra.sources.tables import table_path

REQUIRED = ["payment_id", "payment_ts", "amount"]


def payment_stream_source(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.PAYMENT_FEED)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(root, "payment_feed")
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def start_payment_ingest(source: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None):
    """Start the ingest; ``out_path`` receives ``clean/`` and ``set_aside/`` per epoch.

    One query reads the source once. Valid rows are de-duplicated on their
    payment id; set-aside rows on their whole content (exact copies count
    once), so both kinds share one streaming de-duplication.
    """
    valid = F.lit(True)
    for c in REQUIRED:
        valid = valid & F.col(c).isNotNull()
    keyed = source.withColumn("_valid", valid)
    # A valid row is known by its payment id alone, an invalid one by every column.
    keys = {f"_key_{c}": F.when(~F.col("_valid") | F.lit(c == "payment_id"), F.col(c)) for c in schemas.PAYMENT_COLUMNS}
    deduped = keyed.withColumns(keys).dropDuplicates(["_valid", *keys])

    def write(df: DataFrame, epoch_id: int) -> None:
        # Two outputs from one micro-batch: keep it for the two writes only.
        df.persist()
        try:
            df.where(F.col("_valid")).drop("_valid", *keys).write.mode("overwrite").parquet(
                f"{out_path}/clean/epoch={epoch_id}")
            df.where(~F.col("_valid")).drop("_valid", *keys).write.mode("overwrite").parquet(
                f"{out_path}/set_aside/epoch={epoch_id}")
        finally:
            df.unpersist()

    return (deduped.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_clean_payments(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(schemas.PAYMENT_FEED).option("basePath", f"{out_path}/clean").parquet(
        f"{out_path}/clean/epoch=*").select(*schemas.PAYMENT_COLUMNS)
