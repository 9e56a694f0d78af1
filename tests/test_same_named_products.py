"""A batch listed under two products of one name counts once, at every cutoff."""

import datetime as dt

import example
from pyspark.sql import functions as F

from larder.operators import ledger, stock, turnover
from larder.operators.restatement import month_end_restatement
from larder.operators.staging import stage_all
from larder.operators.star import build_dims, build_facts


def _raw(spark):
    # Made up for this test: batch B1 was sent again under P3, another product called "Soup".
    return example.raw_tables(spark, src_products=[*example.PRODUCTS, ("P3", "Soup", "Meals", 3)],
                              src_product_item_supplier_batches=[*example.BATCHES, ("B1", "P3", example.t(1, 6), example.t(4, 6))])


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_stock_at_many_cutoffs_equals_stock_as_of(spark):
    staged = stage_all(_raw(spark))
    rows = ledger.stock_ledger(build_facts(staged, build_dims(staged)))
    assert rows.where(f"{stock.BATCH} = 'B1'").select("product_id").distinct().count() == 2
    days = stock.daily_stock(rows, "2024-03-01", "2024-03-08").collect()
    for day in range(1, 9):
        at = dt.date(2024, 3, day)
        expected = {(r.location_name, r.product_name): r.current_stock for r in stock.stock_as_of(rows, at).collect()}
        assert {(r.location_name, r.product_name): r.current_stock for r in days if r.snapshot_date == at} == expected
    months = stock.stock_as_of_month_ends(rows, "2024-04-01", "2024-05-01").where("as_of = timestamp_ntz'2024-05-01'")
    assert _rows(months.drop("as_of")) == _rows(stock.stock_as_of(rows, "2024-05-01"))
    whole = stock.daily_stock(rows, "2024-03-01", "2024-03-31").groupBy("product_name").agg((F.sum("current_stock") / 31).alias("mean"))
    means = {r.product_name: r.avg_units_on_hand for r in turnover.stock_turnover_by_product_month(rows).collect()}
    assert {r.product_name: round(r.mean, 9) for r in whole.collect()} == {p: round(m, 9) for p, m in means.items()}


def test_restated_month_end_counts_the_batch_once(spark):
    raw = _raw(spark)
    # The last count arrived only in April.
    late = F.when(F.col("InventoryCountId") == "C2", F.lit("2024-04-02").cast("timestamp_ntz")).otherwise(F.col("LoadedAt"))
    staged = stage_all(raw.replace(counts=raw.counts.withColumn("LoadedAt", late)), with_loaded_at=True)
    found = month_end_restatement(build_facts(staged, build_dims(staged)), "2024-04-01", "2024-05-01").collect()
    # B1 ended at 5 (7 counted, 1 sold, 1 wasted) before the recount of 4; B2 has 3 left in that fridge.
    assert [(r.location_name, r.product_name, r.reported_stock, r.restated_stock) for r in found] == [("North", "Soup", 8, 7)]
