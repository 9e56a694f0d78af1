"""Column expressions shared by several operators."""

from larder.functions.columns import (COUNT_TYPE, SALE_TYPE, SOLD_TYPE, STOCK_ADDED_TYPE,
                                      event_kind, ledger_order, name_key, ts_literal)

__all__ = ["COUNT_TYPE", "SALE_TYPE", "SOLD_TYPE", "STOCK_ADDED_TYPE", "event_kind",
           "ledger_order", "name_key", "ts_literal"]
