"""Staging: rename raw PascalCase columns to snake_case and drop invalid rows.

Each function is a pure DataFrame transformation of one raw table.  Rows are never
deduplicated: identical raw rows stay twice, and re-sent ids are kept as sent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.sources.raw import RawTables

BATCH = "product_item_supplier_batch_id"


def stage_orders(orders: DataFrame, with_loaded_at: bool = False) -> DataFrame:
    """Order lines with a time.  ``primary_key`` = order id + batch id + location id.

    The three parts are joined without a separator (so different triples can collide), a
    NULL batch or location reads as empty text, and a NULL order id gives a NULL key.
    ``with_loaded_at`` adds the load time as a last column, for targets that version rows.
    """
    cols = [F.concat(F.col("OrderId"),
                     F.coalesce(F.col("ProductItemSupplierBatchId"), F.lit("")),
                     F.coalesce(F.col("LocationId"), F.lit(""))).alias("primary_key"),
            F.col("OrderId").alias("order_id"),
            F.col("ProductItemSupplierBatchId").alias(BATCH),
            F.col("LocationId").alias("location_id"),
            F.col("CreatedAt").alias("created_at"),
            F.col("Amount").cast("bigint").alias("amount")]
    if with_loaded_at:
        cols.append(F.col("LoadedAt").alias("loaded_at"))
    return orders.where(F.col("CreatedAt").isNotNull()).select(*cols)


def stage_transitions(transitions: DataFrame, with_loaded_at: bool = False) -> DataFrame:
    """Stock movements with a positive amount; zero, negative and NULL amounts go."""
    cols = [F.col("InventoryTransitionId").alias("inventory_transition_id"),
            F.col("FromInventoryStageId").alias("from_inventory_stage_id"),
            F.col("ToInventoryStageId").alias("to_inventory_stage_id"),
            F.col("ProductItemSupplierBatchId").alias(BATCH),
            F.col("Amount").cast("bigint").alias("amount"),
            F.col("Comment").alias("comment"),
            F.col("CreatedAt").alias("created_at")]
    if with_loaded_at:
        cols.append(F.col("LoadedAt").alias("loaded_at"))
    return transitions.where(F.col("Amount") > 0).select(*cols)


def stage_counts(counts: DataFrame, with_loaded_at: bool = False) -> DataFrame:
    """Manual counts with an amount of 0 or more (zero is a real count).

    ``with_loaded_at`` adds the load time as a seventh column, for targets that track it.
    """
    cols = [F.col("InventoryCountId").alias("inventory_count_id"),
            F.col("InventoryStageId").alias("inventory_stage_id"),
            F.col("ProductItemSupplierBatchId").alias(BATCH),
            F.col("Amount").cast("bigint").alias("amount"),
            F.col("Comment").alias("comment"),
            F.col("CreatedAt").alias("created_at")]
    if with_loaded_at:
        cols.append(F.col("LoadedAt").alias("loaded_at"))
    return counts.where(F.col("Amount") >= 0).select(*cols)


def stage_batches(batches: DataFrame) -> DataFrame:
    """Batches whose production is not after expiry (full timestamps), dates truncated.

    The check runs on the raw timestamps before truncation, so a batch inverted within one
    day is dropped even though its two dates would be equal.
    """
    return (batches.where(F.col("ProductionDate") <= F.col("ExpiryDate"))
            .select(F.col("ProductItemSupplierBatchId").alias(BATCH),
                    F.col("ProductId").alias("product_id"),
                    F.to_date("ProductionDate").alias("production_date"),
                    F.to_date("ExpiryDate").alias("expiry_date")))


def stage_products(products: DataFrame) -> DataFrame:
    return products.select(F.col("ProductId").alias("product_id"),
                           F.col("ProductName").alias("product_name"),
                           F.col("FoodCategory").alias("food_category"),
                           F.col("ShelfLifeDays").cast("int").alias("shelf_life_days"))


def stage_stages(stages: DataFrame) -> DataFrame:
    """Stages keep the case of their type: 'sale' and 'Sale' stay different."""
    return stages.select(F.col("InventoryStageId").alias("inventory_stage_id"),
                         F.col("LocationId").alias("location_id"),
                         F.col("DeliveryBatchId").alias("delivery_batch_id"),
                         F.col("Discriminator").alias("discriminator"))


def stage_locations(locations: DataFrame) -> DataFrame:
    return locations.select(F.col("LocationId").alias("location_id"),
                            F.col("LocationName").alias("location_name"))


@dataclass(frozen=True)
class Staged:
    orders: DataFrame
    transitions: DataFrame
    counts: DataFrame
    batches: DataFrame
    products: DataFrame
    stages: DataFrame
    locations: DataFrame

    def by_table(self) -> dict[str, DataFrame]:
        return {
            "stg_orders": self.orders,
            "stg_inventory_transitions": self.transitions,
            "stg_inventory_counts": self.counts,
            "stg_product_item_supplier_batches": self.batches,
            "stg_products": self.products,
            "stg_inventory_stages": self.stages,
            "stg_locations": self.locations,
        }


def stage_all(raw: RawTables, with_loaded_at: bool = False) -> Staged:
    """All staged tables; ``with_loaded_at`` keeps the load time of the three event tables."""
    return Staged(orders=stage_orders(raw.orders, with_loaded_at),
                  transitions=stage_transitions(raw.transitions, with_loaded_at),
                  counts=stage_counts(raw.counts, with_loaded_at),
                  batches=stage_batches(raw.batches),
                  products=stage_products(raw.products),
                  stages=stage_stages(raw.stages),
                  locations=stage_locations(raw.locations))


def rejected_rows(raw: RawTables) -> DataFrame:
    """Every raw row that staging drops, with the reason: a quarantine table.

    Columns table_name, record_id (the row's first column) and reason.  Identical raw rows
    give identical quarantine rows.  The four filters are the exact complements of the
    staging filters, so staged and quarantined rows partition each raw table.
    """
    def rows(df: DataFrame, table: str, id_col: str, reason) -> DataFrame:
        return (df.select(F.lit(table).alias("table_name"), F.col(id_col).alias("record_id"),
                          reason.alias("reason"))
                .where(F.col("reason").isNotNull()))

    amount = F.col("Amount")
    orders = rows(raw.orders, "src_orders", "OrderId",
                  F.when(F.col("CreatedAt").isNull(), F.lit("null_created_at")))
    transitions = rows(raw.transitions, "src_inventory_transitions", "InventoryTransitionId",
                       F.when(amount.isNull(), F.lit("null_amount"))
                       .when(amount == 0, F.lit("zero_amount"))
                       .when(amount < 0, F.lit("negative_amount")))
    counts = rows(raw.counts, "src_inventory_counts", "InventoryCountId",
                  F.when(amount.isNull(), F.lit("null_amount"))
                  .when(amount < 0, F.lit("negative_amount")))
    produced, expires = F.col("ProductionDate"), F.col("ExpiryDate")
    batches = rows(raw.batches, "src_product_item_supplier_batches", "ProductItemSupplierBatchId",
                   F.when(produced.isNull() | expires.isNull(), F.lit("null_date"))
                   .when(produced > expires, F.lit("expiry_before_production")))
    return orders.unionByName(transitions).unionByName(counts).unionByName(batches)
