"""Load staged order lines as an upsert (merge) on the line key.

A re-sent line replaces its earlier version instead of being counted again.  Per key the
version with the latest load time wins, then the latest event time, then the larger
amount (NULL lowest); remaining ties are identical rows.  Lines without a key are not
loaded.  A merge looks up the stored versions of its own keys and stores only the lines that are new or win
over them, so it costs what its source costs and not what the table holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.staging import BATCH
from larder.sources.storage import Warehouse

ORDER_COLUMNS = ["primary_key", "order_id", BATCH, "location_id", "created_at", "amount"]


def _version(columns: list[str]) -> F.Column:
    """What decides between two rows of one key."""
    first = ["loaded_at", "created_at", "amount"]
    return F.struct(*first, *[c for c in columns if c not in first])


def merge_by_key(wh: Warehouse, table: str, source: DataFrame, key: str = "primary_key", columns: list[str] | None = None) -> None:
    """Merge ``source`` (``columns`` plus ``loaded_at``) into ``table`` on ``key``."""
    columns = columns or ORDER_COLUMNS
    rows = source.where(F.col(key).isNotNull()).select(*columns, "loaded_at").withColumn("_version", _version(columns))
    best = rows.withColumn("_rank", F.row_number().over(Window.partitionBy(key).orderBy(F.desc("_version")))).where("_rank = 1")
    if wh.exists(table):
        stored = wh.read_newest(table, [key]).select(F.col(key).alias("_key"), _version(columns).alias("_stored"))
        best = (best.join(stored, F.col(key) == F.col("_key"), "left")
                .where(F.col("_stored").isNull() | (F.col("_version") > F.col("_stored"))))
    wh.append(table, best.select(*columns, "loaded_at"))


def read_merged(wh: Warehouse, table: str, key: str = "primary_key", columns: list[str] | None = None) -> DataFrame:
    return wh.read_newest(table, [key]).select(*(columns or ORDER_COLUMNS))
