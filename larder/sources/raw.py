"""Read the raw tables with their declared schemas."""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from larder.sources.schemas import RAW_SCHEMAS

RAW_TABLES = tuple(RAW_SCHEMAS)


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one raw table ``<root>/<name>.parquet`` with its declared schema."""
    if name not in RAW_SCHEMAS:
        raise KeyError(f"unknown raw table {name!r}; expected one of {RAW_TABLES}")
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RawTables:
    """The seven raw inputs as lazy DataFrames."""

    orders: DataFrame
    transitions: DataFrame
    counts: DataFrame
    batches: DataFrame
    products: DataFrame
    stages: DataFrame
    locations: DataFrame

    def replace(self, **changes: DataFrame) -> "RawTables":
        return dataclasses.replace(self, **changes)

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "src_orders": self.orders,
            "src_inventory_transitions": self.transitions,
            "src_inventory_counts": self.counts,
            "src_product_item_supplier_batches": self.batches,
            "src_products": self.products,
            "src_inventory_stages": self.stages,
            "src_locations": self.locations,
        }


def read_raw(spark: SparkSession, root: str) -> RawTables:
    """All seven raw tables under ``root``."""
    def r(name: str) -> DataFrame:
        return read_source(spark, root, name)

    return RawTables(
        orders=r("src_orders"),
        transitions=r("src_inventory_transitions"),
        counts=r("src_inventory_counts"),
        batches=r("src_product_item_supplier_batches"),
        products=r("src_products"),
        stages=r("src_inventory_stages"),
        locations=r("src_locations"),
    )
