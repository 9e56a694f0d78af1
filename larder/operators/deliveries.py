"""Deliveries whose first count at the fridge finds less than was delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import SALE_TYPE, TRANSIT_TYPE
from larder.functions.joins import left_lookup
from larder.operators.staging import BATCH, Staged


def _lot_moves(staged: Staged) -> DataFrame:
    """Each movement once, with both ends' stage type and fridge and the run's delivery batch."""
    stages = staged.stages.distinct()
    end = lambda side: stages.select(F.col("inventory_stage_id").alias("_s"), F.col("discriminator").alias(f"{side}_type"),
                                     F.col("location_id").alias(f"{side}_fridge"), F.col("delivery_batch_id").alias(f"{side}_run"))
    moves = left_lookup(staged.transitions.distinct(), end("from"), "from_inventory_stage_id", "_s")
    return left_lookup(moves, end("to"), "to_inventory_stage_id", "_s")


def delivery_shortfall(staged: Staged) -> DataFrame:
    """Per delivery run with a short delivery: how many, and the units short and unexplained.

    A delivery is what one run brought of one batch to one fridge.  It is short if the fridge's first
    count of the batch from then on is lower.  Units that left the fridge up to that count explain
    part of the gap; ``missing_units`` is the rest.  All joins are on fridge and batch, a single
    production lot in one fridge.
    """
    moves = _lot_moves(staged)
    delivered = (
        moves.where((F.col("from_type") == TRANSIT_TYPE) & (F.col("to_type") == SALE_TYPE) & F.col("to_fridge").isNotNull()
                    & F.col(BATCH).isNotNull() & F.col("created_at").isNotNull())
        .groupBy(F.col("from_inventory_stage_id").alias("inventory_stage_id"), F.col("to_fridge").alias("fridge"), BATCH)
        .agg(F.max("from_run").alias("delivery_batch_id"), F.sum("amount").alias("delivered"), F.max("created_at").alias("at")))
    stages = staged.stages.select(F.col("inventory_stage_id").alias("_s"), F.col("location_id").alias("_fridge")).distinct()
    counts = (left_lookup(staged.counts, stages, "inventory_stage_id", "_s")
              .groupBy("_fridge", F.col(BATCH).alias("_batch"), F.col("created_at").alias("counted_at"))
              .agg(F.max("amount").alias("counted")))
    same_lot = (F.col("fridge") == F.col("_fridge")) & (F.col(BATCH) == F.col("_batch"))
    checked = (delivered.join(counts, same_lot & (F.col("counted_at") >= F.col("at")), "left")
               .groupBy(*delivered.columns)
               .agg(F.min_by("counted", "counted_at").alias("counted"), F.min("counted_at").alias("until"))
               .withColumn("short", F.when(F.col("counted") < F.col("delivered"), F.col("delivered") - F.col("counted"))))

    sold = staged.orders.select(F.col("location_id").alias("_fridge"), F.col(BATCH).alias("_batch"), "created_at", "amount")
    moved = moves.select(F.col("from_fridge").alias("_fridge"), F.col(BATCH).alias("_batch"), "created_at", "amount")
    left = (sold.unionByName(moved).groupBy("_fridge", "_batch", F.col("created_at").alias("left_at"))
            .agg(F.sum("amount").alias("units")))
    meanwhile = (F.col("short") > 0) & F.col("left_at").between(F.col("at"), F.col("until"))
    gaps = (checked.join(left, same_lot & meanwhile, "left").groupBy(*checked.columns)
            .agg(F.coalesce(F.sum("units"), F.lit(0)).alias("gone")))
    is_short = F.col("short") > 0
    return (gaps.groupBy("inventory_stage_id")
            .agg(F.max("delivery_batch_id").alias("delivery_batch_id"), F.count(F.lit(1)).alias("deliveries"),
                 F.count("counted").alias("counted_deliveries"), F.count(F.when(is_short, 1)).alias("short_deliveries"),
                 F.sum("short").alias("short_units"),
                 F.sum(F.when(is_short, F.greatest(F.col("short") - F.col("gone"), F.lit(0)))).alias("missing_units"))
            .where(F.col("short_deliveries") > 0))
