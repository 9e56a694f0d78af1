"""Answers from the stored model: no raw table is read, and another question needs no new load."""

from __future__ import annotations

from pyspark.sql import DataFrame

from larder.operators import reconciliation, stock
from larder.operators.star import Facts
from larder.plans.build import LEDGER_TABLE
from larder.sources.storage import Warehouse

TRACE_REPORT = "report_batch_trace"
RECONCILIATION_REPORT = "report_location_reconciliation"


def stored_facts(wh: Warehouse) -> Facts:
    """The three fact tables as last stored."""
    return Facts(orders=wh.read("fct_orders"), transitions=wh.read("fct_inventory_transitions"),
                 counts=wh.read("fct_inventory_counts"))


def stock_as_of(wh: Warehouse, as_of: stock.Cutoff, location: str | None = None,
                product: str | None = None) -> DataFrame:
    """Stock of each product at each location at a moment, from the stored ledger."""
    return stock.stock_as_of(wh.read(LEDGER_TABLE), as_of, location, product)


def store_reports(wh: Warehouse, location: str, as_of: stock.Cutoff, batch_id: str | None = None) -> None:
    """Store a batch's trace (by default the busiest one's) and a location's reconciliation."""
    facts = stored_facts(wh)
    batch = batch_id or reconciliation.busiest_batch(wh.read("stg_orders"))
    wh.overwrite(TRACE_REPORT, reconciliation.batch_trace(facts, batch))
    per_batch = reconciliation.batch_reconciliation(facts, location, as_of)
    wh.overwrite(RECONCILIATION_REPORT, reconciliation.location_reconciliation(per_batch))
