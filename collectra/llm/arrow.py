"""The size of the batches that Spark hands to Python workers."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

BATCH_BYTES = 8 << 20
LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Lower the session's byte limit on Arrow batches, so that texts of any length leave a worker's memory small.

    A lower limit that the session already sets stays.
    """
    if int(re.sub(r"\D", "", spark.conf.get(LIMIT))) > BATCH_BYTES:
        spark.conf.set(LIMIT, str(BATCH_BYTES))
