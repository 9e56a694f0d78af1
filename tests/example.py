"""A small hand-checked example: two fridges, two products, four batches, 2024-03.

All ids, names and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from larder.sources.raw import RawTables
from larder.sources.schemas import RAW_SCHEMAS


def t(day: int, hour: int) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour)


LOCATIONS = [("L1", "North"), ("L2", "South")]
PRODUCTS = [("P1", "Soup", "Meals", 3), ("P2", "Juice", "Drinks", 10)]
STAGES = [("S1", "L1", None, "sale"), ("S2", "L2", None, "sale"), ("ST", None, "D1", "transit"),
          ("SW", None, None, "waste"), ("SD", None, None, "donation")]
BATCHES = [("B1", "P1", t(1, 6), t(4, 6)), ("B2", "P1", t(2, 6), t(5, 6)),
           ("B3", "P2", t(1, 6), t(11, 6)),
           ("B4", "P2", t(1, 18), t(1, 6))]            # inverted within one day: dropped
LOADED = dt.datetime(2024, 3, 20, 0, 5)
TRANSITIONS = [
    ("T1", "ST", "S1", "B1", 6, None, t(1, 8), LOADED),
    ("T2", "ST", "S1", "B1", 4, None, t(1, 8), LOADED),   # merges with T1
    ("T3", "S1", "SW", "B1", 1, None, t(3, 9), LOADED),   # waste
    ("T4", "ST", "S1", "B2", 5, None, t(2, 8), LOADED),
    ("T5", "S1", "S2", "B2", 2, None, t(3, 10), LOADED),  # transfer between fridges
    ("T6", "ST", "S2", "B3", 8, None, t(1, 8), LOADED),
    ("T7", "ST", "S1", "B4", 3, None, t(1, 8), LOADED),   # batch dropped by staging
    ("T8", "ST", "S1", "B1", 0, None, t(1, 9), LOADED),   # zero amount: dropped
    ("T9", "S2", "SD", "B3", 1, None, t(2, 8), LOADED),   # donation
]
ORDERS = [
    ("O1", "B1", "L1", t(1, 12), 2, LOADED),
    ("O2", "B1", "L1", t(2, 12), 1, LOADED),
    ("O3", "B3", "L2", t(2, 18), 1, LOADED),   # same instant as count C3
    ("O4", "B3", "L2", t(3, 12), 1, LOADED),   # goes negative
    ("O5", "B1", "L1", None, 1, LOADED),       # no time: dropped
    ("O6", None, "L1", t(1, 13), 1, LOADED),   # no batch, so no product
]
COUNTS = [
    ("C1", "S1", "B1", 7, "one missing", t(1, 18), LOADED),
    ("C2", "S1", "B1", 4, "recount", t(3, 18), LOADED),
    ("C3", "S2", "B3", 0, None, t(2, 18), LOADED),   # zero still resets
    ("C4", "S1", "B1", -1, "typo", t(2, 9), LOADED),  # negative: dropped
]


def raw_tables(spark, **overrides) -> RawTables:
    rows = dict(src_locations=LOCATIONS, src_products=PRODUCTS, src_inventory_stages=STAGES,
                src_product_item_supplier_batches=BATCHES, src_inventory_transitions=TRANSITIONS,
                src_orders=ORDERS, src_inventory_counts=COUNTS)
    rows.update(overrides)

    def df(name):
        return spark.createDataFrame(rows[name], RAW_SCHEMAS[name])

    return RawTables(orders=df("src_orders"), transitions=df("src_inventory_transitions"),
                     counts=df("src_inventory_counts"),
                     batches=df("src_product_item_supplier_batches"),
                     products=df("src_products"), stages=df("src_inventory_stages"),
                     locations=df("src_locations"))
