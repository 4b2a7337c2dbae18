"""Intermediate results as tables of their own, and samples of a size that is known beforehand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collectra.session import run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df``, written to the shared folder and read again.

    Unlike a checkpoint, the table forgets how it was partitioned and knows
    its size: a join broadcasts it if it is small, and else shuffles both
    sides, so that adaptive execution can split a key that has very many rows.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def hashed_share(df: DataFrame, key: Column, share: float) -> DataFrame:
    """About ``share`` of the rows, chosen by a hash of ``key``, so that reruns choose the same.

    Every task keeps its part of the sample only, where a sorted limit would
    send a whole sample from each task to one place.
    """
    return df.where(F.pmod(F.xxhash64(key), F.lit(1 << 40)) < F.lit(int(min(share, 1.0) * (1 << 40))))
