"""The worked example, checked row by row."""

from example import raw_tables, t

from larder.operators import ledger, quality, reconciliation, stock
from larder.plans.model import build_model


def rows(df, cols=None):
    return sorted((tuple(r[c] for c in (cols or df.columns)) for r in df.collect()), key=repr)


def test_staging_sizes(spark):
    m = build_model(raw_tables(spark))
    assert m.staged.batches.count() == 3
    assert m.staged.transitions.count() == 8
    assert m.staged.orders.count() == 5
    assert m.staged.counts.count() == 3
    assert m.facts.orders.count() == 5
    assert m.facts.transitions.count() == 8
    assert m.facts.counts.count() == 3


def test_primary_keys(spark):
    m = build_model(raw_tables(spark))
    keys = {r[0] for r in m.staged.orders.select("primary_key").collect()}
    assert {"O1B1L1", "O6L1"} <= keys


def test_ledger(spark):
    led = ledger.stock_ledger(build_model(raw_tables(spark)).facts)
    got = rows(led, ["location_name", "product_item_supplier_batch_id", "product_id",
                     "product_name", "event_at", "last_transition_type", "stock_change",
                     "current_stock"])
    expected = sorted([
        ("North", "B1", "P1", "Soup", t(1, 8), "stock added", 10, 10),
        ("North", "B1", "P1", "Soup", t(1, 12), "sold", -2, 8),
        ("North", "B1", "P1", "Soup", t(1, 18), "manual adjustment", 7, 7),
        ("North", "B1", "P1", "Soup", t(2, 12), "sold", -1, 6),
        ("North", "B1", "P1", "Soup", t(3, 9), "waste", -1, 5),
        ("North", "B1", "P1", "Soup", t(3, 18), "manual adjustment", 4, 4),
        ("North", "B2", "P1", "Soup", t(2, 8), "stock added", 5, 5),
        ("North", "B2", "P1", "Soup", t(3, 10), "sale", -2, 3),
        ("South", "B2", "P1", "Soup", t(3, 10), "stock added", 2, 2),
        ("South", "B3", "P2", "Juice", t(1, 8), "stock added", 8, 8),
        ("South", "B3", "P2", "Juice", t(2, 8), "donation", -1, 7),
        ("South", "B3", "P2", "Juice", t(2, 18), "sold", -1, 6),
        ("South", "B3", "P2", "Juice", t(2, 18), "manual adjustment", 0, 0),
        ("South", "B3", "P2", "Juice", t(3, 12), "sold", -1, -1),
    ], key=repr)
    assert got == expected


def test_stock_as_of(spark):
    led = ledger.stock_ledger(build_model(raw_tables(spark)).facts)
    assert [tuple(r) for r in stock.stock_as_of(led, "2024-03-03").collect()] == [
        ("North", "Soup", 11), ("South", "Juice", 0)]
    assert [tuple(r) for r in stock.stock_as_of(led, "2024-03-04").collect()] == [
        ("North", "Soup", 7), ("South", "Juice", -1), ("South", "Soup", 2)]


def test_stock_as_of_prefiltered_ledger_agrees(spark):
    facts = build_model(raw_tables(spark)).facts
    full = stock.stock_as_of(ledger.stock_ledger(facts), "2024-03-03")
    early = stock.stock_as_of(ledger.stock_ledger(facts, until="2024-03-03"), "2024-03-03")
    assert full.collect() == early.collect()


def test_location_reconciliation(spark):
    facts = build_model(raw_tables(spark)).facts
    per_batch = reconciliation.batch_reconciliation(facts, "North", "2024-03-04")
    got = [tuple(r) for r in reconciliation.location_reconciliation(per_batch).collect()]
    assert got == [("Soup", 11, 10, 3, 1, 6, 11, True), ("Soup", None, 5, 0, 2, 3, 3, False)]


def test_batch_trace(spark):
    facts = build_model(raw_tables(spark)).facts
    assert rows(reconciliation.batch_trace(facts, "B1")) == sorted([
        ("North", 18, 3, 15, 11, "one missing,recount"),
        ("South", 10, None, None, None, None),
        (None, 2, None, None, None, None)], key=repr)
    assert rows(reconciliation.batch_trace(facts, "B1", scope_received=True)) == sorted([
        ("North", 10, 3, 7, 11, "one missing,recount"),
        (None, 1, None, None, None, None)], key=repr)


def test_quality_checks_pass(spark):
    report = quality.quality_report(build_model(raw_tables(spark)).staged)
    assert report.count() == 20
    assert {r.failures for r in report.collect()} == {0}
