"""Session construction and the shared storage root for job outputs."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter at any scale: adaptive execution re-plans joins from
# run-time sizes, coalesces small shuffle partitions and splits skewed ones.
ADAPTIVE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "collectra") -> SparkSession:
    """A local session for development, tests and benchmarks."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in ADAPTIVE_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def storage_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and lineage cuts: the cluster's checkpoint directory.

    Read from the session (``spark.checkpoint.dir``, else the context's
    checkpoint directory); only when neither is set (a local run) is a fresh
    local folder taken. The context is given a checkpoint directory if it
    has none, so ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="collectra-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the storage root for one run of ``job``."""
    return f"{storage_root(spark)}/collectra/{job}/{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the cluster's checkpoint folder and cut its lineage.

    Used where one result feeds several outputs, or where a recomputation
    after a lost executor must see exactly the same rows.
    """
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)
