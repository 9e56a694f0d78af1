"""Stored daily stock snapshots, partitioned by date and clustered by location, product.

A snapshot row is the stock of a product at a location at 00:00 of a date.  Queries for a
date read one partition.  After new or late raw rows arrive, :func:`refresh_daily_snapshots`
recomputes the range in one pass, finds the dates whose rows differ from the stored ones,
and stores only those dates anew; the others keep their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.stock import Cutoff, daily_stock
from larder.sources.storage import Warehouse

SNAPSHOT_TABLE = "stock_snapshots"
SNAPSHOT_COLUMNS = ["snapshot_date", "location_name", "product_name", "current_stock"]
_SCHEMA = "snapshot_date date, location_name string, product_name string, current_stock bigint"
_LAYOUT = {"partition_by": "snapshot_date", "sort_within": ["location_name", "product_name"]}


def write_daily_snapshots(wh: Warehouse, ledger: DataFrame, start: Cutoff, end: Cutoff,
                          table: str = SNAPSHOT_TABLE) -> None:
    """Replace the snapshot table with the dates ``start``..``end``."""
    wh.overwrite(table, daily_stock(ledger, start, end).select(*SNAPSHOT_COLUMNS), **_LAYOUT)


def read_daily_snapshots(wh: Warehouse, table: str = SNAPSHOT_TABLE) -> DataFrame:
    """The stored snapshots, each date as last stored."""
    return wh.read_newest(table, ["snapshot_date"], _SCHEMA).select(*SNAPSHOT_COLUMNS)


def changed_dates(old: DataFrame, new: DataFrame) -> DataFrame:
    """Snapshot dates whose multiset of rows differs between ``old`` and ``new``."""
    return new.exceptAll(old).unionByName(old.exceptAll(new)).select("snapshot_date").distinct()


def refresh_daily_snapshots(wh: Warehouse, ledger: DataFrame, start: Cutoff, end: Cutoff,
                            table: str = SNAPSHOT_TABLE) -> DataFrame:
    """Store only the dates whose rows change; returns these dates.

    The new snapshots are computed once and kept, since the comparison and the write both read them.
    """
    if not wh.exists(table):
        write_daily_snapshots(wh, ledger, start, end, table)
        return read_daily_snapshots(wh, table).select("snapshot_date").distinct()
    new = daily_stock(ledger, start, end).select(*SNAPSHOT_COLUMNS).checkpoint()
    dates = changed_dates(read_daily_snapshots(wh, table), new).checkpoint()
    if not dates.join(new, "snapshot_date", "left_anti").isEmpty():  # a date without any row left has no folder to store
        wh.overwrite(table, new, **_LAYOUT)
    elif not dates.isEmpty():
        wh.append(table, new.join(F.broadcast(dates), "snapshot_date", "left_semi"), **_LAYOUT)  # one row a date
    return dates
