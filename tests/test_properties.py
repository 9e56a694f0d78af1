"""Properties: order and partitioning do not matter; split loads equal one load;
stored snapshots agree with the point-in-time report."""

import datetime as dt

from pyspark.sql import functions as F

from larder.operators import ledger, stock
from larder.operators.star import Facts
from larder.plans import build as builder
from larder.plans.model import load_model
from larder.plans.snapshots import read_daily_snapshots, write_daily_snapshots
from larder.sources.storage import Warehouse


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ledger_ignores_input_order_and_partitioning(spark, data_dir):
    facts = load_model(spark, f"{data_dir}/sf0.001").facts
    shuffled = Facts(
        orders=facts.orders.repartition(7, "order_id").sortWithinPartitions(F.col("created_at").desc()),
        transitions=facts.transitions.repartition(3).sortWithinPartitions(F.col("amount").desc()),
        counts=facts.counts.coalesce(1))
    assert _rows(ledger.stock_ledger(shuffled)) == _rows(ledger.stock_ledger(facts))


def test_split_loads_equal_one_load(spark, data_dir, scratch):
    rows = load_model(spark, f"{data_dir}/sf0.001").staged.orders.where(F.col("created_at").isNotNull())
    split_at = dt.datetime(2024, 6, 1)
    once = Warehouse(spark, scratch + "-once")
    builder.load_incremental(once, "stg_orders", rows)
    twice = Warehouse(spark, scratch + "-twice")
    builder.load_incremental(twice, "stg_orders", rows.where(F.col("created_at") <= split_at))
    builder.load_incremental(twice, "stg_orders", rows.where(F.col("created_at") > split_at))
    builder.load_incremental(twice, "stg_orders", rows)
    assert _rows(once.read("stg_orders")) == _rows(twice.read("stg_orders"))


def test_snapshots_agree_with_stock_as_of(spark, data_dir, scratch):
    facts = load_model(spark, f"{data_dir}/sf0.001").facts
    led = ledger.stock_ledger(facts, with_next=True)
    wh = Warehouse(spark, scratch)
    write_daily_snapshots(wh, led, "2024-02-27", "2024-03-02")
    stored = read_daily_snapshots(wh)
    for day in ["2024-02-27", "2024-02-29", "2024-03-02"]:
        snap = stored.where(F.col("snapshot_date") == F.lit(day).cast("date")).select(
            "location_name", "product_name", "current_stock")
        assert _rows(snap) == _rows(stock.stock_as_of(led, day))
