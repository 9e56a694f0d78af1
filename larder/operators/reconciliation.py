"""Reconciliation analyses: trace one batch, and reconcile one location at a cutoff.

These answer "where did this batch go?" and "what should be in this fridge?" from the
facts directly, not from the ledger, and define stock differently from it: the location
reconciliation sums *all* counts up to the cutoff and ignores movements after them, while
the ledger takes the last count and applies later movements.  Both views are kept because
the gap between them is itself informative.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import ts_literal
from larder.operators.staging import BATCH
from larder.operators.star import Facts


def busiest_batch(staged_orders: DataFrame) -> str | None:
    """The non-NULL batch id with the most order lines (ties: smallest id)."""
    row = (staged_orders.where(F.col(BATCH).isNotNull()).groupBy(BATCH).count()
           .orderBy(F.col("count").desc(), F.col(BATCH).asc()).select(BATCH).first())
    return None if row is None else row[0]


def _joined_comments(col: str) -> F.Column:
    """Non-NULL comments joined by ',' in ascending code-point order; NULL if none."""
    items = F.array_sort(F.collect_list(col))
    return F.when(F.size(items) > 0, F.array_join(items, ","))


def batch_trace(facts: Facts, batch_id: str, scope_received: bool = False) -> DataFrame:
    """Per destination location: units received, the batch's units sold, expected stock,
    the batch's summed counts and their comments.

    By default receipts are summed over *all* batches, which overstates the expected stock
    of the traced batch; ``scope_received=True`` sums the traced batch's receipts only.
    Locations match by exact name; a NULL location matches nothing.
    """
    moves = facts.transitions
    if scope_received:
        moves = moves.where(F.col(BATCH) == batch_id)
    received = (moves.groupBy(F.col("to_location_name").alias("location_name"))
                .agg(F.sum("amount").alias("received_transit_sale")))
    sold = (facts.orders.where(F.col(BATCH) == batch_id).groupBy("location_name")
            .agg(F.sum("amount").alias("amount_sold")))
    counted = (facts.counts.where(F.col(BATCH) == batch_id).groupBy("location_name")
               .agg(F.sum("amount").alias("manual_inventory_count"),
                    _joined_comments("comment").alias("comment")))
    return (received.join(sold, on="location_name", how="left")
            .join(counted, on="location_name", how="left")
            .select("location_name", "received_transit_sale", "amount_sold",
                    (F.col("received_transit_sale") - F.col("amount_sold")).alias("expected_stock"),
                    "manual_inventory_count", "comment"))


def batch_reconciliation(facts: Facts, location: str,
                         as_of: str | _dt.datetime) -> DataFrame:
    """Per batch moved into ``location`` by ``as_of``: added, sold, moved out, counted.

    ``calculated_stock`` = added - sold - moved out (missing sums count as 0);
    ``final_stock`` is the summed counts when there are any, else the calculation.  Stage
    types are ignored, so a move inside the location is both added and moved out.
    """
    cut = ts_literal(as_of)
    moves = facts.transitions.where(F.col("created_at") <= cut)
    keys = [BATCH, "product_id"]
    added = (moves.where(F.col("to_location_name") == location)
             .groupBy(*keys, "product_name").agg(F.sum("amount").alias("total_stock_added")))
    sold = (facts.orders.where((F.col("location_name") == location) & (F.col("created_at") <= cut))
            .groupBy(*keys).agg(F.sum("amount").alias("_sold")))
    moved_out = (moves.where(F.col("from_location_name") == location)
                 .groupBy(*keys).agg(F.sum("amount").alias("_out")))
    counted = (facts.counts.where((F.col("location_name") == location) & (F.col("created_at") <= cut))
               .groupBy(*keys).agg(F.sum("amount").alias("manually_counted")))
    out = (added.join(sold, on=keys, how="left").join(moved_out, on=keys, how="left")
           .join(counted, on=keys, how="left")
           .where(F.col("product_name").isNotNull())
           .withColumns({"total_stock_sold": F.coalesce("_sold", F.lit(0)),
                         "total_stock_wasted_donated": F.coalesce("_out", F.lit(0))}))
    calc = F.col("total_stock_added") - F.col("total_stock_sold") - F.col("total_stock_wasted_donated")
    return out.select(BATCH, "product_id", "product_name", "total_stock_added", "total_stock_sold",
                      "total_stock_wasted_donated", "manually_counted",
                      calc.alias("calculated_stock"),
                      F.coalesce(F.col("manually_counted"), calc).alias("final_stock"))


def location_reconciliation(per_batch: DataFrame) -> DataFrame:
    """Batch reconciliation summed per (product name, counted amount), largest first.

    ``has_been_manually_adjusted`` is true where the counts changed the calculated figure.
    """
    sums = ["total_stock_added", "total_stock_sold", "total_stock_wasted_donated",
            "calculated_stock", "final_stock"]
    return (per_batch.groupBy("product_name", "manually_counted")
            .agg(*[F.sum(c).alias(c) for c in sums])
            .withColumn("has_been_manually_adjusted",
                        F.col("calculated_stock") != F.col("final_stock"))
            .orderBy(F.col("final_stock").desc()))
