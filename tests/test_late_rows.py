"""Rows that arrive late: month ends restated, skipped rows added to the stored tables."""

import datetime as dt

from pyspark.sql import functions as F

from larder.operators.ledger import stock_ledger
from larder.operators.stock import month_starts, stock_as_of
from larder.plans import build, jobs
from larder.plans.model import build_model
from larder.sources.raw import read_raw
from larder.sources.storage import Warehouse


def _known_at(raw, moment):
    """The raw tables with only the event rows loaded by a moment."""
    loaded = F.col("LoadedAt") <= F.lit(str(moment)).cast("timestamp_ntz")
    return raw.replace(orders=raw.orders.where(loaded), transitions=raw.transitions.where(loaded), counts=raw.counts.where(loaded))


def test_restated_month_ends(spark, data_dir):
    for folder, first, last in (("sf0.01", "2024-05-01", "2024-08-01"), ("odd", "2024-05-01", "2024-07-01")):
        raw = read_raw(spark, f"{data_dir}/{folder}")
        stock = lambda tables, m: {(r.location_name, r.product_name): r.current_stock for r in stock_as_of(
            stock_ledger(build_model(tables).facts, until=m, latest=True), m).collect()}
        expected = set()
        for m in month_starts(first, last):
            then, now = stock(_known_at(raw, m), m), stock(raw, m)
            expected |= {(m, *pair, then.get(pair), now.get(pair)) for pair in then.keys() | now.keys()
                         if then.get(pair) != now.get(pair)}
        found = [tuple(r) for r in jobs.month_end_restatement(spark, f"{data_dir}/{folder}", first, last).collect()]
        assert len(found) == len(set(found)) and set(found) == expected


def test_backfill_completes_the_stored_tables(spark, data_dir, scratch):
    raw = read_raw(spark, f"{data_dir}/sf0.01")
    part, whole = Warehouse(spark, f"{scratch}/part"), Warehouse(spark, f"{scratch}/whole")
    build.build(_known_at(raw, dt.datetime(2024, 7, 1)), part)
    build.build(raw, part)
    added = {r.table_name: r for r in build.backfill(raw, part).collect()}
    build.build(raw, whole)
    assert set(added) == build.INCREMENTAL_TABLES and sum(r.rows_added for r in added.values()) > 0
    assert all(r.rows_before + r.rows_added == r.row_count for r in added.values())
    for name in build.ALL_TABLES:
        a, b = part.read(name), whole.read(name)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), name
    assert all(r.rows_added == 0 for r in build.backfill(raw, part).collect())


def test_missing_rows_are_found_by_narrow_fingerprints(spark, scratch):
    schema = "a string, b string, created_at timestamp_ntz"
    at = dt.datetime(2024, 5, 1)
    stored = [("x", None, at), ("x", "y", at), ("x", "y", at), ("gone", "y", at)]
    source = [("x", None, at), (None, "x", at), ("x", "y", at), ("x", "y", at), ("x", "y", at), ("x", "y", None), (None, None, None)]
    wh, rows = Warehouse(spark, scratch), lambda found: sorted(map(repr, map(tuple, found.collect())))
    build.load_missing(wh, "t", spark.createDataFrame(stored, schema))
    build.load_missing(wh, "t", spark.createDataFrame(source, schema))
    added = [(None, "x", at), ("x", "y", at), ("x", "y", None), (None, None, None)]
    assert rows(wh.read("t")) == sorted(map(repr, stored + added))
    # Only these were compared as whole rows.
    lacking = wh.read("t_lacking")
    assert lacking.count() == len(added) and not {"a", "b"} & set(lacking.columns)
