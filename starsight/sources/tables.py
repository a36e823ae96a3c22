"""Reading the warehouse tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` file or directory per table.  Reads go through
``spark.read.parquet`` so that the analyses' filters and projections reach the scan as
``PushedFilters`` and a pruned ``ReadSchema``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsight import schema


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder, cast to the declared column types in declared order."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    declared = schema.TABLES.get(name)
    if declared is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


@dataclass(frozen=True)
class StarTables:
    """Lazy handles on the star-schema tables of one folder."""

    spark: SparkSession
    folder: str

    @property
    def sales(self) -> DataFrame:
        return read_table(self.spark, self.folder, "fact_sales")

    @property
    def customers(self) -> DataFrame:
        return read_table(self.spark, self.folder, "dim_customers")

    @property
    def products(self) -> DataFrame:
        return read_table(self.spark, self.folder, "dim_products")

    @property
    def landing(self) -> DataFrame:
        return read_table(self.spark, self.folder, "landing_lines")


def read_star(spark: SparkSession, folder: str) -> StarTables:
    return StarTables(spark, folder)
