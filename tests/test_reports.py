"""Stored answers equal those from raw rows; turnover equals a mean over daily snapshots."""

from calendar import monthrange
from collections import defaultdict

from pyspark.sql import functions as F

from larder.operators.stock import daily_stock
from larder.plans import build, jobs, reports
from larder.sources.raw import read_raw
from larder.sources.storage import Warehouse


def test_stored_model_answers_like_raw_rows(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    wh = Warehouse(spark, scratch)
    build.build(read_raw(spark, root), wh)
    reports.store_reports(wh, jobs.RECON_LOCATION, jobs.RECON_AS_OF)
    rows = lambda df: sorted(map(repr, df.collect()))
    assert rows(reports.stock_as_of(wh, jobs.AS_OF)) == rows(jobs.stock_as_of(spark, root))
    assert rows(wh.read(reports.TRACE_REPORT)) == rows(jobs.batch_trace(spark, root))
    assert rows(wh.read(reports.RECONCILIATION_REPORT)) == rows(jobs.location_reconciliation(spark, root))


def test_turnover_is_the_mean_of_daily_stock(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    found = {(r.product_name, r.month): r for r in jobs.stock_turnover_by_product_month(spark, root).collect()}
    months = [r.month for r in found.values()]
    days = daily_stock(jobs._ledger(spark, root, with_next=True), min(months), "2025-01-31")
    stock = defaultdict(int)
    for r in days.groupBy("product_name", F.trunc("snapshot_date", "month").alias("m")).agg(F.sum("current_stock").alias("s")).collect():
        stock[r.product_name, r.m] = r.s or 0
    for (product, month), row in found.items():
        length = monthrange(month.year, month.month)[1]
        assert abs(row.avg_units_on_hand - stock[product, month] / length) < 1e-9
        assert (row.turnover is None) == (row.avg_units_on_hand <= 0)
    assert sum(r.units_sold for r in found.values()) == -(jobs._ledger(spark, root).where(
        "last_transition_type = 'sold' and event_at is not null").agg(F.sum("stock_change")).first()[0])
