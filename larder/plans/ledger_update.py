"""Keep a stored ledger current by recomputing only the keys that new rows touch.

A key is K = (location name, batch, product id).  New rows change the balances of their own keys only, so an update
computes the ledger of these keys from all their events and appends it.  Readers take each key's rows from
the last load that holds it: other keys keep their stored rows, and the ledger is readable throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.ledger import KEY, LEDGER_COLUMNS, event_rows, key_id, ledger_from_events, merge_event_rows, stock_ledger
from larder.operators.star import Facts
from larder.sources.storage import Warehouse

LEDGER_TABLE = "stock_ledger"


def write_ledger(wh: Warehouse, facts: Facts, table: str = LEDGER_TABLE) -> None:
    """Store the full ledger."""
    wh.overwrite(table, stock_ledger(facts))


def update_ledger(wh: Warehouse, facts: Facts, new_facts: Facts, table: str = LEDGER_TABLE) -> None:
    """Store the ledger of the keys touched by ``new_facts``, whose rows ``facts`` already include."""
    named = lambda rows: rows.where(F.col("product_name").isNotNull()).withColumn("_kid", key_id())
    touched = named(event_rows(new_facts)).select("_kid").distinct()
    events = named(event_rows(facts)).join(touched, "_kid", "left_semi").drop("_kid")
    wh.append(table, ledger_from_events(merge_event_rows(events)))


def read_ledger(wh: Warehouse, table: str = LEDGER_TABLE) -> DataFrame:
    return wh.read_newest(table, KEY).select(*LEDGER_COLUMNS)
