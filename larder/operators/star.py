"""Star schema: four dimensions and three facts.

Dimensions are plain projections of the staged tables (no deduplication, surrogate keys or
history).  Facts left-join each staged event row to the dimensions: an unmatched row stays
once with NULL attributes, and a dimension key present twice multiplies rows.  Ids match
only when equal as text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.joins import left_lookup
from larder.operators.staging import BATCH, Staged


def product_dim(products: DataFrame) -> DataFrame:
    return products.select("product_id", "product_name", "shelf_life_days", "food_category")


def location_dim(locations: DataFrame) -> DataFrame:
    return locations.select("location_id", "location_name")


def stage_dim(stages: DataFrame) -> DataFrame:
    return stages.select("inventory_stage_id", "delivery_batch_id", "location_id",
                         "discriminator")


def batch_dim(batches: DataFrame) -> DataFrame:
    return batches.select(BATCH, "product_id", "production_date", "expiry_date")


@dataclass(frozen=True)
class Dims:
    products: DataFrame
    locations: DataFrame
    stages: DataFrame
    batches: DataFrame

    def by_table(self) -> dict[str, DataFrame]:
        return {"dim_products": self.products, "dim_locations": self.locations,
                "dim_inventory_stages": self.stages,
                "dim_product_item_supplier_batches": self.batches}


def build_dims(staged: Staged) -> Dims:
    return Dims(products=product_dim(staged.products),
                locations=location_dim(staged.locations),
                stages=stage_dim(staged.stages),
                batches=batch_dim(staged.batches))


# Each dimension is looked up through one fixed projection, so every use in a plan is the
# same subtree and Spark builds (or shuffles) it once and reuses it.
def _batch_lookup(dims: Dims) -> DataFrame:
    return dims.batches.select(F.col(BATCH).alias("_b"), "product_id", "production_date",
                               "expiry_date")


def _product_lookup(dims: Dims) -> DataFrame:
    return dims.products.select(F.col("product_id").alias("_p"), "product_name", "food_category")


def _stage_lookup(dims: Dims) -> DataFrame:
    return dims.stages.select(F.col("inventory_stage_id").alias("_s"),
                              F.col("discriminator").alias("_st"), F.col("location_id").alias("_sl"))


def _location_lookup(dims: Dims) -> DataFrame:
    return dims.locations.select(F.col("location_id").alias("_l"),
                                 F.col("location_name").alias("_ln"))


def _with_product(fact: DataFrame, dims: Dims, salt: list[str]) -> DataFrame:
    """Look up the batch (product id, dates) and then the batch's product attributes.

    Each dimension is joined on its own rather than pre-joined, so Spark's size check sees
    the plain table: products (fixed reference data) are broadcast, and batches are
    broadcast while small and sort-merge joined once they outgrow the threshold.
    """
    out = left_lookup(fact, _batch_lookup(dims), BATCH, "_b", salt)
    return left_lookup(out, _product_lookup(dims), "product_id", "_p")


def _with_stage(fact: DataFrame, dims: Dims, stage_key: str,
                type_col: str, location_id_col: str | None, name_col: str) -> DataFrame:
    """Look up a stage's type and location id, then the location's name.

    Stage ids of movements and counts are never NULL, so the stage join needs no spreading;
    locations are fixed reference data and always small enough to broadcast.
    """
    out = left_lookup(fact, _stage_lookup(dims), stage_key, "_s")
    out = left_lookup(out, _location_lookup(dims), "_sl", "_l")
    out = out.withColumnsRenamed({"_st": type_col, "_ln": name_col})
    return (out.withColumnRenamed("_sl", location_id_col) if location_id_col
            else out.drop("_sl"))


def _load_time(rows: DataFrame) -> list[str]:
    """The load time, for facts of staged rows that keep it."""
    return [c for c in rows.columns if c == "loaded_at"]


def order_facts(orders: DataFrame, dims: Dims) -> DataFrame:
    """Order lines with batch dates, product id, name and category, and location name."""
    salt = ["primary_key", "created_at", "amount"]
    out = _with_product(orders, dims, salt)
    out = left_lookup(out, _location_lookup(dims), "location_id", "_l")
    out = out.withColumnRenamed("_ln", "location_name")
    return out.select("primary_key", "order_id", BATCH, "location_id", "product_id",
                      "created_at", "location_name", "product_name", "food_category",
                      "production_date", "expiry_date", "amount", *_load_time(orders))


def transition_facts(transitions: DataFrame, dims: Dims) -> DataFrame:
    """Movements with product attributes and both ends' stage type and location name.

    ``location_id`` is the from-stage's location; the comment is dropped.
    """
    salt = ["inventory_transition_id", "created_at", "amount"]
    out = _with_product(transitions, dims, salt)
    out = _with_stage(out, dims, "from_inventory_stage_id", "from_stage", "location_id",
                      "from_location_name")
    out = _with_stage(out, dims, "to_inventory_stage_id", "to_stage", None,
                      "to_location_name")
    return out.select("inventory_transition_id", "location_id", "from_inventory_stage_id",
                      "to_inventory_stage_id", "created_at", "amount", BATCH, "product_id",
                      "product_name", "food_category", "from_stage", "to_stage",
                      "from_location_name", "to_location_name", *_load_time(transitions))


def count_facts(counts: DataFrame, dims: Dims) -> DataFrame:
    """Counts with product attributes, stage type (``inventory_stage``) and location."""
    salt = ["inventory_count_id", "created_at", "amount"]
    out = _with_product(counts, dims, salt)
    out = _with_stage(out, dims, "inventory_stage_id", "inventory_stage", "location_id",
                      "location_name")
    return out.select("inventory_count_id", "product_id", "inventory_stage_id", "location_id",
                      "created_at", "amount", BATCH, "product_name", "food_category", "comment",
                      "inventory_stage", "location_name", *_load_time(counts))


@dataclass(frozen=True)
class Facts:
    orders: DataFrame
    transitions: DataFrame
    counts: DataFrame


def build_facts(staged: Staged, dims: Dims) -> Facts:
    return Facts(orders=order_facts(staged.orders, dims),
                 transitions=transition_facts(staged.transitions, dims),
                 counts=count_facts(staged.counts, dims))
