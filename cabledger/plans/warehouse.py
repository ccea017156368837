"""Star schema for rides: facts partitioned by month, with cab and driver dimensions.

A load first assigns integer surrogate keys to new IDs in the dimensions, then overwrites its fact
partitions. Each write is atomic, so a fact never references a missing key and an interrupted load
can simply be rerun. Concurrent loads into the same warehouse are not supported.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cabledger.feeds import FARES, RIDE_KEY, TRIPS
from cabledger.operators.numbering import add_row_numbers
from cabledger.sources.files import list_partition_values
from cabledger.sources.monthly import (
    filter_by_months,
    overwrite_partitions,
    read_months,
    write_months,
)
from cabledger.workspace import broadcast_if_small, scratch_folder, stored_briefly

_TRIP_FACT_COLUMNS = ("vendor_id", "pickup_datetime", *TRIPS.measures)
_FACT_SCHEMA = (
    f"cab_key bigint, driver_key bigint, {TRIPS.schema_of(_TRIP_FACT_COLUMNS)}, "
    f"{FARES.schema_of(FARES.measures)}, month int"
)


@dataclass(frozen=True)
class Dimension:
    """One row per ID, with ``<name>_key`` and ``<name>_first_month``, partitioned by ``load``."""

    path: str
    name: str
    id_column: str

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def first_month(self) -> str:
        return f"{self.name}_first_month"

    def read(self, spark: SparkSession) -> DataFrame:
        schema = f"{self.key} bigint, {self.id_column} string, {self.first_month} int, load int"
        return read_months(spark, self.path, schema, column="load").drop("load")

    def for_lookup(self, spark: SparkSession) -> DataFrame:
        dimension_df = self.read(spark)
        return broadcast_if_small(dimension_df, dimension_df.count())

    def extend(self, rides: DataFrame) -> None:
        """Add new IDs with sequential surrogate keys, ordered by first month, then code point."""
        spark = rides.sparkSession
        existing = self.read(spark)
        ids = rides.groupBy(self.id_column).agg(F.min("month").alias(self.first_month))
        new_ids = ids.dropna().join(existing, self.id_column, "left_anti")
        load_id = max(list_partition_values(spark, self.path, "load"), default=0) + 1
        with scratch_folder(spark, "keys") as scratch_dir:
            order_by = [self.first_month, self.id_column]
            new_rows = add_row_numbers(
                new_ids, self.key, order_by, path=scratch_dir
            ).withColumns(
                {self.key: col(self.key) + existing.count(), "load": lit(load_id)}
            )
            overwrite_partitions(
                new_rows.select(*existing.columns, "load"), self.path, "load"
            )


@dataclass(frozen=True)
class Warehouse:
    path: str

    @property
    def cabs(self) -> Dimension:
        return Dimension(f"{self.path}/cabs", "cab", "medallion")

    @property
    def drivers(self) -> Dimension:
        return Dimension(f"{self.path}/drivers", "driver", "hack_license")

    def load(self, rides: DataFrame, months: Collection[int]) -> None:
        """Overwrite only the fact partitions for ``months`` with the given merged rides.

        Incremental loads in ascending month order assign the same keys as a single full load. A key
        and its first month never change, even if an earlier month arrives late or is reloaded
        without the ID's rides. Rides with redacted IDs become facts with null keys.
        """
        spark = rides.sparkSession
        with stored_briefly(filter_by_months(rides, months)) as facts:
            for dimension in (self.cabs, self.drivers):
                dimension.extend(facts)
            for dimension in (self.cabs, self.drivers):
                facts = facts.join(
                    dimension.for_lookup(spark), dimension.id_column, "left"
                )
            columns = (
                self.cabs.key,
                self.drivers.key,
                *_TRIP_FACT_COLUMNS,
                *FARES.measures,
                "month",
            )
            write_months(facts.select(*columns), f"{self.path}/facts", months)

    def facts(
        self, spark: SparkSession, months: Collection[int] | None = None
    ) -> DataFrame:
        """Read the facts for ``months`` (default: all), with surrogate keys in place of the IDs."""
        return read_months(spark, f"{self.path}/facts", _FACT_SCHEMA, months)

    def rides(
        self, spark: SparkSession, months: Collection[int] | None = None
    ) -> DataFrame:
        """Read the facts for ``months`` (default: all), joined to the cab and driver dimensions."""
        rides = self.facts(spark, months)
        dimension_columns = []
        for dimension in (self.cabs, self.drivers):
            rides = rides.join(dimension.for_lookup(spark), dimension.key, "left")
            dimension_columns += [dimension.key, dimension.first_month]
        return rides.select(
            *RIDE_KEY, *TRIPS.measures, *FARES.measures, *dimension_columns
        )
