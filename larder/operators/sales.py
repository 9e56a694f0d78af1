"""Sales and movement reports from the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import (DONATION_TYPE, SALE_TYPE, TRANSIT_TYPE, WASTE_TYPE,
                                      month_start)
from larder.operators.staging import BATCH


def named_orders(staged_orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Staged order lines with their location name (NULL when unmatched)."""
    return staged_orders.join(locations.select("location_id", "location_name"),
                              on="location_id", how="left")


def daily_sales_by_location(order_facts: DataFrame) -> DataFrame:
    """Units, order lines and distinct orders per location, day and food category."""
    return (order_facts.groupBy("location_name", F.to_date("created_at").alias("sale_date"),
                                "food_category")
            .agg(F.sum("amount").alias("units"), F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("order_id").alias("orders")))


def top_products_per_location_month(order_facts: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` best-selling products by units per location and month.

    Ties rank by product name in code-point order.  The ranking window runs over one
    location-month, which holds at most one row per product.
    """
    units = (order_facts.where(F.col("product_name").isNotNull())
             .groupBy("location_name", month_start("created_at").alias("month"), "product_name")
             .agg(F.sum("amount").alias("units"))
             .where(F.col("units").isNotNull()))
    w = Window.partitionBy("location_name", "month").orderBy(F.col("units").desc(),
                                                             F.col("product_name").asc())
    return (units.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("location_name", "month", F.col("rank").cast("int"), "product_name", "units"))


def hourly_sales_profile(named: DataFrame) -> DataFrame:
    """Units and lines per location, weekday (1 = Monday) and hour of day."""
    return (named.groupBy("location_name",
                          (F.weekday("created_at") + 1).cast("int").alias("weekday"),
                          F.hour("created_at").cast("int").alias("hour"))
            .agg(F.sum("amount").alias("units"), F.count(F.lit(1)).alias("lines")))


def order_basket_stats(staged_orders: DataFrame) -> DataFrame:
    """Per purchase: lines, units, distinct batches and locations, first and last time."""
    return (staged_orders.where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("units"),
                 F.countDistinct(BATCH).alias("distinct_batches"),
                 F.countDistinct("location_id").alias("locations"),
                 F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")))


def waste_rate_by_product_month(transition_facts: DataFrame) -> DataFrame:
    """Units delivered to fridges, wasted and donated per product and month."""
    tf = transition_facts.where(F.col("product_name").isNotNull() & F.col("created_at").isNotNull())
    frm, to = F.col("from_stage"), F.col("to_stage")

    def units(cond) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, F.col("amount"))), F.lit(0))

    out = (tf.groupBy("product_name", month_start("created_at").alias("month"))
           .agg(units(to == SALE_TYPE).alias("delivered"),
                units((frm == SALE_TYPE) & (to == WASTE_TYPE)).alias("wasted"),
                units((frm == SALE_TYPE) & (to == DONATION_TYPE)).alias("donated")))
    return out.withColumn("waste_rate", F.when(F.col("delivered") != 0,
                                               F.col("wasted") / F.col("delivered")))


def transfer_matrix(transition_facts: DataFrame) -> DataFrame:
    """Transfers and units moved between fridge locations per month."""
    return (transition_facts.where((F.col("from_stage") == SALE_TYPE) & (F.col("to_stage") == SALE_TYPE)
                                   & F.col("created_at").isNotNull())
            .groupBy("from_location_name", "to_location_name",
                     month_start("created_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("transfers"), F.sum("amount").alias("units")))


def delivery_contents(transition_facts: DataFrame, stages: DataFrame) -> DataFrame:
    """What each delivery run (transit stage) brought: rows, units, batches, places, times."""
    runs = (transition_facts.where(F.col("from_stage") == TRANSIT_TYPE)
            .groupBy(F.col("from_inventory_stage_id").alias("inventory_stage_id"))
            .agg(F.count(F.lit(1)).alias("movements"), F.sum("amount").alias("units"),
                 F.countDistinct(BATCH).alias("batches"),
                 F.countDistinct("to_location_name").alias("locations"),
                 F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")))
    return (runs.join(stages.select("inventory_stage_id", "delivery_batch_id"),
                      on="inventory_stage_id", how="left")
            .select("inventory_stage_id", "delivery_batch_id", "movements", "units", "batches",
                    "locations", "first_at", "last_at"))


def batch_shelf_life(batches: DataFrame) -> DataFrame:
    """Calendar days from production to expiry for each valid batch."""
    return batches.select(BATCH, "product_id", "production_date", "expiry_date",
                          F.datediff("expiry_date", "production_date").cast("int")
                          .alias("shelf_life_days"))
