"""Recall reach: every fridge a product's batches reached, by delivery or transfer chains.

A batch reaches a location when a delivery (transit -> sale stage) brings it there, or
when a transfer (sale -> sale stage) moves it from a location it had already reached at or
before the transfer.  The reached set is grown to a fixpoint by semi-naive iteration: each
round joins only the transfers against the (batch, location) pairs whose first time
improved in the previous round.  Rounds are bounded by the longest transfer chain, and
every round's state is checkpointed to the shared checkpoint folder, so the plan stays
short and a lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import SALE_TYPE, TRANSIT_TYPE
from larder.operators.staging import BATCH


def most_batched_product(staged_batches: DataFrame) -> str | None:
    """The product id with most staged batch rows (ties: smallest id)."""
    row = (staged_batches.where(F.col("product_id").isNotNull()).groupBy("product_id").count()
           .orderBy(F.col("count").desc(), F.col("product_id").asc()).select("product_id").first())
    return None if row is None else row[0]


def recall_reach(transition_facts: DataFrame, batches: DataFrame, product_id: str) -> DataFrame:
    """(batch, location) pairs reached by ``product_id``'s batches, first time, directness."""
    lots = batches.where(F.col("product_id") == product_id).select(BATCH).distinct()
    moves = transition_facts.where(F.col("created_at").isNotNull()).join(lots, on=BATCH, how="inner")
    deliveries = (moves.where((F.col("from_stage") == TRANSIT_TYPE) & (F.col("to_stage") == SALE_TYPE)
                              & F.col("to_location_name").isNotNull())
                  .groupBy(BATCH, F.col("to_location_name").alias("location_name"))
                  .agg(F.min("created_at").alias("_delivered")))
    transfers = (moves.where((F.col("from_stage") == SALE_TYPE) & (F.col("to_stage") == SALE_TYPE)
                             & F.col("from_location_name").isNotNull()
                             & F.col("to_location_name").isNotNull())
                 .select(BATCH, F.col("from_location_name").alias("_from"),
                         F.col("to_location_name").alias("location_name"),
                         F.col("created_at").alias("_at"))
                 .checkpoint())

    reached = deliveries.select(BATCH, "location_name",
                                F.col("_delivered").alias("first_reached_at")).checkpoint()
    frontier = reached
    while not frontier.isEmpty():
        hops = (transfers.join(frontier.select(BATCH, F.col("location_name").alias("_from"),
                                               F.col("first_reached_at").alias("_since")),
                               on=[BATCH, "_from"], how="inner")
                .where(F.col("_since") <= F.col("_at"))
                .groupBy(BATCH, "location_name").agg(F.min("_at").alias("_cand")))
        merged = (reached.join(hops, on=[BATCH, "location_name"], how="full_outer")
                  .select(BATCH, "location_name",
                          F.least("first_reached_at", "_cand").alias("first_reached_at"),
                          (F.col("_cand").isNotNull() & (F.col("first_reached_at").isNull()
                                                         | (F.col("_cand") < F.col("first_reached_at"))))
                          .alias("_improved"))
                  .checkpoint())
        frontier = merged.where("_improved").drop("_improved").checkpoint()
        reached = merged.drop("_improved")
    return (reached.join(deliveries, on=[BATCH, "location_name"], how="left")
            .select(BATCH, "location_name", "first_reached_at",
                    F.coalesce(F.col("_delivered") == F.col("first_reached_at"), F.lit(False))
                    .alias("direct")))
