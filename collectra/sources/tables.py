"""Typed scans of the source tables and the input bundle every job reads.

Each table is one Parquet dataset ``<root>/<name>.parquet`` read with its
declared schema, never inferred. Feeds can carry re-delivered copies of a
row; ``Inputs`` exposes both the raw rows and one row per key.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from collectra.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, name: str, root: str) -> DataFrame:
    """Scan one source table with its declared schema."""
    return spark.read.schema(schemas.SOURCE_SCHEMAS[name]).parquet(table_path(root, name))


@dataclass
class Inputs:
    """Lazy bundle of the source and configuration tables under one root.

    Any table can be replaced by passing a DataFrame in ``overrides``
    (for example a batch of new promises, or a ledger from an earlier run).
    """

    spark: SparkSession
    root: str
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return read_table(self.spark, name, self.root)

    def with_table(self, name: str, df: DataFrame) -> "Inputs":
        return Inputs(self.spark, self.root, {**self.overrides, name: df})

    # Raw feeds, copies included. Aggregations that only take maxima or
    # minima can read these and skip a de-duplication shuffle.
    @property
    def promise_rows(self) -> DataFrame:
        return self.table("promise_feed").select(*schemas.PROMISE_COLUMNS, "loaded_ts")

    @property
    def payment_rows(self) -> DataFrame:
        return self.table("payment_feed")

    # Exact repeats count once. Re-delivered copies are identical in every
    # column, so this is one row per key; grouping on every column (rather
    # than on the key) lets filters on any column pass below it to the scan.
    # Rows are placed by their key, so joins on it don't move them again.
    @cached_property
    def promises(self) -> DataFrame:
        """One row per promise (the free-text note is not read)."""
        return self.promise_rows.repartition("ptp_id").distinct()

    @cached_property
    def payments(self) -> DataFrame:
        """One row per payment."""
        return self.payment_rows.repartition("payment_id").distinct()

    @property
    def arrangements(self) -> DataFrame:
        return self.table("matter_arrangements")

    @property
    def balances(self) -> DataFrame:
        return self.table("matter_balances")

    @property
    def rates(self) -> DataFrame:
        return self.table("client_rate_periods")

    @property
    def categories(self) -> DataFrame:
        return self.table("method_categories")

    @property
    def mappings(self) -> DataFrame:
        return self.table("method_mappings")

    @property
    def rules(self) -> DataFrame:
        return self.table("ownership_rules")

    @property
    def ledger(self) -> DataFrame:
        return self.table("ownership_ledger")

    @cached_property
    def method_lookup(self) -> DataFrame:
        """Configured methods with their category, ready to join on a method key."""
        from collectra.operators.matching import method_category_lookup

        return method_category_lookup(self.mappings, self.categories)
