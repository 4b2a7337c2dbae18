"""Live commission figures per agent and day, kept up to date while payments stream in.

Each delivery adds its own payments to the figures. It can also hold a payment
that is earlier than one already counted as the first on its matter; that one
then loses its first-payment bonus, so its agent's commission is corrected.
Both are stored as changes, and the figures are the sums of all changes::

    changes/<attempt>/               what one delivery changes, per agent and day
    first/<attempt>/                 payments that were the first on their matter when they came
    published/<epoch>_<attempt>      marker of a delivery; written last

A delivery so costs its own payments and the first payments of matters, never
all payments. Readers see a delivery whole or not at all, and one that is
repeated after a restart is recognised by its epoch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from collectra.operators import commission as C
from collectra.session import checkpointed
from collectra.settings import CommissionSettings, OwnershipSettings
from collectra.sinks import files
from collectra.sources import schemas
from collectra.sources.tables import Inputs

TOTAL = T.DecimalType(28, 2)
FIGURES = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("pay_date", T.DateType()), T.StructField("payments", T.LongType()),
    T.StructField("collected", TOTAL), T.StructField("commission", TOTAL), T.StructField("disputed_payments", T.LongType())])
MEASURES = FIGURES.names[2:]


class CommissionDashboard:
    def __init__(self, spark: SparkSession, inputs: Inputs, path: str, settings: CommissionSettings = CommissionSettings(),
                 ownership: OwnershipSettings = OwnershipSettings()):
        self.spark = spark
        self.inputs = inputs
        self.path = path.rstrip("/")
        self.settings = settings
        self.ownership = ownership

    def _published(self) -> dict[int, str]:
        markers = [n.split("_") for n in files.list_names(self.spark, f"{self.path}/published")]
        return {int(epoch): attempt for epoch, attempt in markers}

    def _read(self, output: str, schema: T.StructType) -> DataFrame:
        folders = [f"{self.path}/{output}/{attempt}" for attempt in self._published().values()]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def figures(self) -> DataFrame:
        """Per agent and day: payments, amount collected, commission, and payments that changed agents."""
        sums = [F.sum(m).cast(FIGURES[m].dataType).alias(m) for m in MEASURES]
        return self._read("changes", FIGURES).groupBy("user_id", "pay_date").agg(*sums)

    def with_first_flags(self, new: DataFrame) -> DataFrame:
        """``new`` payments and the earlier counted ones that are no longer first, with ``is_new`` and ``is_first``."""
        matters = new.select("matter_id").where("matter_id is not null").distinct()
        counted = self._read("first", schemas.PAYMENT_FEED).join(matters, "matter_id", "left_semi")
        both = new.withColumn("is_new", F.lit(True)).unionByName(counted.withColumn("is_new", F.lit(False)))
        earliest = both.where("matter_id is not null").groupBy("matter_id").agg(
            F.min("payment_ts").alias("_now"), F.min(F.when(~F.col("is_new"), F.col("payment_ts"))).alias("_before"))
        first = F.col("matter_id").isNull() | (F.col("payment_ts") == F.col("_now"))
        return both.join(earliest, "matter_id", "left").withColumn("is_first", first).where(
            "is_new or (payment_ts = _before and not is_first)").drop("_now", "_before")

    def changes(self, flagged: DataFrame) -> DataFrame:
        """What ``flagged`` payments add to the figures of their agents and days."""
        i, (first, last) = self.inputs, self.settings.cycle_range()
        owned = C.cycle_payments(C.owned_payments(flagged, i.ledger, i.balances, self.ownership.balance_cap_days), first, last)
        cycle = C.classify_ledger_method(owned, i.method_lookup).join(
            flagged.select("payment_id", "is_new", "is_first"), "payment_id")
        # A payment that is no longer first is added without its bonus, and taken back with it.
        parts = F.when(F.col("is_new"), F.array("is_first")).otherwise(F.array(F.lit(False), F.lit(True)))
        rows = C.commission_frame(cycle.withColumn("is_first_payment", F.explode(parts)), i.rates, self.settings)
        agents = i.table("ownership_history").groupBy("payment_id").agg(F.count_distinct("new_user_id").alias("_agents"))
        disputed = agents.where("_agents >= 2").select("payment_id", F.lit(1).alias("_disputed"))
        rows = rows.join(flagged.select("payment_id", "is_new"), "payment_id").join(disputed, "payment_id", "left")
        counts = F.when(F.col("is_new"), 1).otherwise(0)
        sign = F.when(F.col("is_new") | ~F.col("is_first_payment"), 1).otherwise(-1)
        values = {"payments": counts, "collected": counts * F.col("payment_amount"),
                  "commission": sign * F.coalesce("commission", F.lit(0).cast("decimal(18,2)")),
                  "disputed_payments": counts * F.coalesce("_disputed", F.lit(0))}
        return rows.groupBy("user_id", F.col("cycle_date").alias("pay_date")).agg(
            *[F.sum(value).cast(FIGURES[name].dataType).alias(name) for name, value in values.items()])

    def add(self, payments: DataFrame, epoch: int) -> None:
        """Bring the figures up to date with one delivery of payments that were not delivered before."""
        if epoch in self._published():
            return
        flagged = checkpointed(self.with_first_flags(payments.select(*schemas.PAYMENT_COLUMNS)))
        attempt = uuid.uuid4().hex
        self.changes(flagged).write.parquet(f"{self.path}/changes/{attempt}")
        flagged.where("is_new and is_first and matter_id is not null").select(*schemas.PAYMENT_COLUMNS).write.parquet(
            f"{self.path}/first/{attempt}")
        files.create_empty(self.spark, f"{self.path}/published/{epoch:08d}_{attempt}")

    def start(self, source: DataFrame, checkpoint: str, trigger: dict | None = None):
        """Follow a stream of payments; a payment that is delivered again counts once."""
        return (source.dropDuplicates(["payment_id"]).writeStream.foreachBatch(self.add)
                .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())
