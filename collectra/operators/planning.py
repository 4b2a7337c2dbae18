"""Dealing out rows over tasks, and numbering them across partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 150_000


def tasks_for(table: DataFrame) -> int | None:
    """How many tasks a shuffle of ``table`` needs so that the part of one task doesn't grow with the table.

    None when the session's number of shuffle partitions is enough. Give a
    stored table as it is read: its rows are then counted from its files' footers.
    """
    tasks = -(-table.count() // ROWS_PER_TASK)
    return tasks if tasks > int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def dealt(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """``df`` placed by ``keys`` over ``tasks`` tasks; unchanged when ``tasks`` is None."""
    return df.repartition(tasks, *keys) if tasks else df


def number_within(df: DataFrame, group: str, order: list, name: str, partitions: int | None = None) -> DataFrame:
    """Number the rows of each ``group`` 1, 2, ... in ``order`` without gathering a group in one task.

    The rows are range-partitioned and sorted on (group, order), so a large
    group is split across partitions. A row's number is the count of its
    group's rows in earlier partitions (a table with one row per group and
    partition) plus its position inside its own partition (a group no
    larger than one partition). ``order`` must be a total order within a
    group.
    """
    from pyspark.sql import Window

    from collectra.session import checkpointed

    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(group)] + list(order)
    placed = (
        df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    placed = checkpointed(placed)
    counts = placed.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(group, "_part").orderBy("_seq")
    return (
        placed.withColumn("_pos", F.row_number().over(local))
        .join(offsets, [group, "_part"])
        .withColumn(name, (F.col("_offset") + F.col("_pos")).cast("int"))
        .drop("_part", "_seq", "_pos", "_offset")
    )
