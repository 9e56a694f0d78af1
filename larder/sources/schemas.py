"""Declared schemas of the seven raw tables, as the loader delivers them.

Column names are PascalCase; Spark resolves them case-insensitively.  Timestamps carry no
time zone (``TIMESTAMP_NTZ``) and quantities are whole units (``bigint``).  Reading with a
declared schema keeps a drifting source from silently changing column types.
"""

from __future__ import annotations

from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, TS = StringType(), LongType(), IntegerType(), TimestampNTZType()

LOCATIONS = _schema(("LocationId", S), ("LocationName", S))
PRODUCTS = _schema(("ProductId", S), ("ProductName", S), ("FoodCategory", S),
                   ("ShelfLifeDays", I))
BATCHES = _schema(("ProductItemSupplierBatchId", S), ("ProductId", S),
                  ("ProductionDate", TS), ("ExpiryDate", TS))
STAGES = _schema(("InventoryStageId", S), ("LocationId", S), ("DeliveryBatchId", S),
                 ("Discriminator", S))
TRANSITIONS = _schema(("InventoryTransitionId", S), ("FromInventoryStageId", S),
                      ("ToInventoryStageId", S), ("ProductItemSupplierBatchId", S),
                      ("Amount", L), ("Comment", S), ("CreatedAt", TS), ("LoadedAt", TS))
COUNTS = _schema(("InventoryCountId", S), ("InventoryStageId", S),
                 ("ProductItemSupplierBatchId", S), ("Amount", L), ("Comment", S),
                 ("CreatedAt", TS), ("LoadedAt", TS))
ORDERS = _schema(("OrderId", S), ("ProductItemSupplierBatchId", S), ("LocationId", S),
                 ("CreatedAt", TS), ("Amount", L), ("LoadedAt", TS))

RAW_SCHEMAS: dict[str, StructType] = {
    "src_locations": LOCATIONS,
    "src_products": PRODUCTS,
    "src_product_item_supplier_batches": BATCHES,
    "src_inventory_stages": STAGES,
    "src_inventory_transitions": TRANSITIONS,
    "src_inventory_counts": COUNTS,
    "src_orders": ORDERS,
}
