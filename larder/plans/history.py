"""Every version of re-sent stock movements, with the time during which each was valid.

The source sends a movement again when it is corrected.  Each load that changes a movement starts a new
version, valid from the load until the next change.  The history is stored; a refresh reads only the rows
of loads that the history has not seen, compares them with the current versions of the same movements, and
stores the new versions and the ones that they close.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.staging import BATCH
from larder.sources.storage import Warehouse

ID = "inventory_transition_id"
CONTENT = ["created_at", "amount", "from_inventory_stage_id", "to_inventory_stage_id", BATCH, "comment"]
COLUMNS = [ID, "from_inventory_stage_id", "to_inventory_stage_id", BATCH, "amount", "comment", "created_at",
           "valid_from", "valid_to"]


def sent_movements(transitions: DataFrame) -> DataFrame:
    """Raw movements as sent, those that staging drops included; rows without a load time belong to no load."""
    return (transitions.where(F.col("LoadedAt").isNotNull())
            .select(F.col("InventoryTransitionId").alias(ID), F.col("FromInventoryStageId").alias("from_inventory_stage_id"),
                    F.col("ToInventoryStageId").alias("to_inventory_stage_id"), F.col("ProductItemSupplierBatchId").alias(BATCH),
                    F.col("Amount").cast("bigint").alias("amount"), F.col("Comment").alias("comment"),
                    F.col("CreatedAt").alias("created_at"), F.col("LoadedAt").alias("valid_from")))


def versions(sent: DataFrame) -> DataFrame:
    """The versions of each movement, from rows whose ``valid_from`` is the time of their load.

    Of several rows for one movement in one load the latest counts, then the largest; NULLs come last.
    """
    content = F.struct(*CONTENT)
    walk = Window.partitionBy(ID).orderBy("valid_from")
    loads = sent.groupBy(ID, "valid_from").agg(F.max(content).alias("_content"))
    changes = (loads.withColumns({"_before": F.lag("_content").over(walk), "_first": F.row_number().over(walk) == 1})
               .where(F.col("_first") | ~F.col("_content").eqNullSafe(F.col("_before"))))
    return (changes.withColumn("valid_to", F.lead("valid_from").over(walk))
            .select(ID, "valid_from", "valid_to", "_content.*").select(*COLUMNS))


def refresh_movement_history(wh: Warehouse, transitions: DataFrame, table: str = "movement_history") -> None:
    """Bring the stored history up to date with the raw movements; a repeated refresh changes nothing."""
    sent = sent_movements(transitions)
    last_change = wh.high_water_mark(table, "valid_from")
    if last_change is None:
        wh.overwrite(table, versions(sent))
        return
    # Loads after the last change that brought no other change are read again, and bring none again.
    new = sent.where(F.col("valid_from") >= F.lit(last_change.isoformat()).cast("timestamp_ntz"))
    stored = read_movement_history(wh, table)
    same_id = F.col(ID).eqNullSafe(F.col("_id"))
    current = stored.where(F.col("valid_to").isNull()).join(new.select(F.col(ID).alias("_id")), same_id, "left_semi")
    merged = versions(new.unionByName(current.drop("valid_to")))
    # A current version that stays open is stored already.
    kept = current.select(F.col(ID).alias("_id"), F.col("valid_from").alias("_from"))
    unchanged = same_id & (F.col("valid_from") == F.col("_from")) & F.col("valid_to").isNull()
    wh.append(table, merged.join(kept, unchanged, "left_anti"))


def read_movement_history(wh: Warehouse, table: str = "movement_history") -> DataFrame:
    """The stored history, each version as last stored."""
    return wh.read_newest(table, [ID, "valid_from"]).select(*COLUMNS)
