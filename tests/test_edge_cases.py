"""Edge cases of loads, keys, NULLs, ties and stage casing (rows made up for the tests)."""

import datetime as dt

from example import LOADED, raw_tables, t
from pyspark.sql import functions as F

from larder.operators import ledger, quality, reconciliation, stock
from larder.operators.staging import stage_orders
from larder.plans import build as builder
from larder.plans.model import build_model
from larder.sources.storage import Warehouse


def _orders(spark, rows):
    return spark.createDataFrame(rows, "created_at timestamp_ntz, v int")


def test_high_water_mark_skips_late_equal_and_null_rows(spark, scratch):
    wh = Warehouse(spark, scratch)
    builder.load_incremental(wh, "t", _orders(spark, [(t(1, 12), 1)]))
    new = _orders(spark, [(t(1, 11), 2), (t(1, 12), 3), (t(1, 13), 4), (None, 5)])
    builder.load_incremental(wh, "t", new)
    assert sorted(r.v for r in wh.read("t").collect()) == [1, 4]
    builder.load_incremental(wh, "t", new)
    assert wh.read("t").count() == 2


def test_empty_target_loads_everything(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.overwrite("t", _orders(spark, []))
    assert wh.exists("t") and wh.read("t").count() == 0
    builder.load_incremental(wh, "t", _orders(spark, [(t(1, 11), 1), (None, 2)]))
    assert wh.read("t").count() == 2


def test_new_column_reads_null_in_old_rows(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.append("t", _orders(spark, [(t(1, 11), 1)]))
    wh.append("t", spark.createDataFrame([(t(1, 12), 2, "x")],
                                         "created_at timestamp_ntz, v int, extra string"))
    got = wh.read("t")
    assert got.columns == ["created_at", "v", "extra"]
    assert sorted((r.v, r.extra) for r in got.collect()) == [(1, None), (2, "x")]


def test_resent_id_is_kept_twice_and_reported(spark):
    resent = [("O9", "B1", "L1", t(1, 14), 1, LOADED), ("O9", "B1", "L1", t(1, 15), 1, LOADED)]
    m = build_model(raw_tables(spark, src_orders=resent))
    assert m.staged.orders.count() == 2
    dups = quality.duplicate_keys(m.staged).where("table_name = 'stg_orders'").collect()
    assert [(r.key_value, r.occurrences) for r in dups] == [("O9B1L1", 2)]


def test_line_keys_can_collide(spark):
    rows = [("A", "BC", "D", t(1, 14), 1, LOADED), ("AB", "C", "D", t(1, 14), 1, LOADED)]
    staged = build_model(raw_tables(spark, src_orders=rows)).staged
    dups = quality.duplicate_keys(staged).where("table_name = 'stg_orders'").collect()
    assert [(r.key_value, r.occurrences) for r in dups] == [("ABCD", 2)]


def test_null_order_id_gives_null_key(spark):
    rows = [(None, "B1", "L1", t(1, 14), 1, LOADED)]
    staged = build_model(raw_tables(spark, src_orders=rows)).staged
    failing = {(r.column_name) for r in quality.null_violations(staged).collect()
               if r.table_name == "stg_orders"}
    assert failing == {"primary_key", "order_id"}


def test_null_sale_amount_leaves_balance_null_until_a_change(spark):
    rows = [("O1", "B1", "L1", t(1, 7), None, LOADED)]
    moves = [("T1", "ST", "S1", "B1", 5, None, t(1, 8), LOADED)]
    facts = build_model(raw_tables(spark, src_orders=rows, src_inventory_transitions=moves,
                                   src_inventory_counts=[])).facts
    got = ledger.stock_ledger(facts).orderBy("event_at").select("current_stock").collect()
    assert [r[0] for r in got] == [None, 5]


def test_simultaneous_counts_larger_wins(spark):
    counts = [("C1", "S1", "B1", 3, None, t(2, 9), LOADED), ("C2", "S1", "B1", 5, None, t(2, 9), LOADED)]
    facts = build_model(raw_tables(spark, src_inventory_counts=counts)).facts
    led = ledger.stock_ledger(facts).where("product_item_supplier_batch_id = 'B1' AND location_name = 'North'")
    assert led.where(F.col("event_at") == t(2, 9)).count() == 2
    got = stock.batch_stock_as_of(led, "2024-03-02 09:00:00").collect()
    assert [(r.current_stock) for r in got] == [5]


def test_stage_type_is_case_sensitive(spark):
    stages = [("S1", "L1", None, "Sale"), ("S2", "L2", None, "Sale"), ("ST", None, "D1", "transit"),
              ("SW", None, None, "waste"), ("SD", None, None, "donation")]
    facts = build_model(raw_tables(spark, src_inventory_stages=stages)).facts
    assert ledger.inflow_events(facts.transitions).count() == 0
    assert ledger.outflow_events(facts.transitions).count() == 0
    assert ledger.inflow_events(facts.transitions, sale_stage="Sale").count() > 0


def test_equal_counts_share_one_reconciliation_row(spark):
    batches = [("B1", "P1", t(1, 6), t(4, 6)), ("B2", "P1", t(2, 6), t(5, 6))]
    moves = [("T1", "ST", "S1", "B1", 6, None, t(1, 8), LOADED),
             ("T2", "ST", "S1", "B2", 6, None, t(2, 8), LOADED)]
    counts = [("C1", "S1", "B1", 5, None, t(3, 8), LOADED), ("C2", "S1", "B2", 5, None, t(3, 8), LOADED)]
    facts = build_model(raw_tables(spark, src_product_item_supplier_batches=batches,
                                   src_inventory_transitions=moves, src_orders=[],
                                   src_inventory_counts=counts)).facts
    per_batch = reconciliation.batch_reconciliation(facts, "North", "2024-03-04")
    got = reconciliation.location_reconciliation(per_batch).collect()
    assert [(r.product_name, r.manually_counted, r.final_stock) for r in got] == [("Soup", 5, 10)]


def test_primary_key_rule_matches_concat_semantics(spark):
    raw = raw_tables(spark).orders
    keys = {r.primary_key for r in stage_orders(raw).collect()}
    assert "O6L1" in keys and None not in {k for k in keys if k is not None}
    assert dt.datetime(2024, 3, 1) < t(1, 8)
