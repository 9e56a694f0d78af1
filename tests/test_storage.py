"""Stored tables: complete loads only, renewed keys, and builds that crashed at some write."""

import datetime as dt

import example
import pytest
from pyspark.sql import functions as F

from larder.plans import build, upsert
from larder.plans.snapshots import SNAPSHOT_TABLE, read_daily_snapshots, refresh_daily_snapshots
from larder.sources.storage import Warehouse


def _df(spark, rows):
    return spark.createDataFrame(rows, "k int, v string")


def _rows(df):
    return sorted(map(repr, df.collect()))


class Crash(Exception):
    pass


class CrashingWarehouse(Warehouse):
    """Stops in its n-th write, before Spark marks the files as complete."""

    def __init__(self, spark, root, crash_at):
        super().__init__(spark, root)
        self.left = crash_at

    def _write(self, rows, folder, *layout):
        self.left -= 1
        if self.left == 0:
            rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(folder)
            raise Crash
        super()._write(rows, folder, *layout)


def test_unfinished_loads_are_passed_over(spark, scratch):
    wh = Warehouse(spark, scratch)
    with pytest.raises(Crash):
        CrashingWarehouse(spark, scratch, 1).append("t", _df(spark, [(0, "z")]))
    assert not wh.exists("t")
    wh.overwrite("t", _df(spark, [(1, "a")]))
    for write in (Warehouse.append, Warehouse.overwrite):
        with pytest.raises(Crash):
            write(CrashingWarehouse(spark, scratch, 1), "t", _df(spark, [(2, "b")]))
        assert [tuple(r) for r in wh.read("t").collect()] == [(1, "a")]
    wh.append("t", _df(spark, [(3, "c")]))
    assert sorted(r.k for r in wh.read("t").collect()) == [1, 3]
    wh.overwrite("t", _df(spark, [(4, "d")]))
    assert [r.k for r in wh.read("t").collect()] == [4]


def test_named_append_happens_once(spark, scratch):
    wh = Warehouse(spark, scratch)
    with pytest.raises(Crash):
        CrashingWarehouse(spark, scratch, 1).append("t", _df(spark, [(1, "a")]), once="batch1")
    assert wh.append("t", _df(spark, [(1, "a")]), once="batch1")
    assert wh.append("t", _df(spark, [(2, "b")]), once="batch11")
    wh.overwrite("t", wh.read("t"))
    assert not wh.append("t", _df(spark, [(1, "a")]), once="batch1")
    assert wh.read("t").count() == 2


def test_newest_rows_of_each_key(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.overwrite("t", _df(spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")]))
    assert wh.read_newest("t", ["k"]).count() == 4
    wh.append("t", _df(spark, [(1, "A"), (None, "D")]))
    wh.append("t", _df(spark, [(3, "E"), (1, "AA"), (1, "AA")]))
    assert sorted((r.k or 0, r.v) for r in wh.read_newest("t", ["k"]).collect()) == [(0, "D"), (1, "AA"), (1, "AA"), (2, "c"), (3, "E")]


def test_high_water_mark(spark, scratch):
    wh = Warehouse(spark, scratch)
    assert wh.high_water_mark("t", "ts") is None
    wh.overwrite("t", spark.createDataFrame([(dt.datetime(2024, 1, 1),)], "ts timestamp_ntz"))
    assert wh.high_water_mark("t", "ts") == dt.datetime(2024, 1, 1)


def test_merge_stores_only_lines_that_win(spark, scratch):
    wh, schema = Warehouse(spark, scratch), "primary_key string, created_at timestamp_ntz, amount bigint, loaded_at timestamp_ntz"
    merge = lambda rows: upsert.merge_by_key(wh, "o", spark.createDataFrame(rows, schema), columns=["primary_key", "created_at", "amount"])
    t = example.t
    merge([("a", t(1, 1), 1, t(2, 1)), ("b", t(1, 1), 1, t(2, 1)), ("b", t(1, 1), 2, t(2, 1)), (None, t(1, 1), 1, t(2, 1))])
    merge([("a", t(1, 1), 1, t(2, 1)), ("b", t(1, 1), None, t(1, 1)), ("a", t(1, 2), 5, t(3, 1)), ("c", t(1, 1), None, t(3, 1))])
    found = upsert.read_merged(wh, "o", columns=["primary_key", "amount"])
    assert sorted(map(tuple, found.collect())) == [("a", 5), ("b", 2), ("c", None)]
    assert wh.read("o").count() == 4


def test_refresh_stores_only_changed_dates(spark, scratch):
    wh = Warehouse(spark, scratch)
    schema = ("location_name string, product_item_supplier_batch_id string, product_id string, product_name string, "
              "event_at timestamp_ntz, last_transition_type string, stock_change bigint, current_stock bigint")
    row = lambda day, stock: ("North", "B1", "P1", "Soup", example.t(day, 8), "stock added", 1, stock)
    ledger = lambda rows: spark.createDataFrame(rows, schema)
    refresh = lambda rows: sorted(r[0].day for r in refresh_daily_snapshots(wh, ledger(rows), "2024-03-01", "2024-03-06").collect())
    refresh([])
    assert read_daily_snapshots(wh).count() == 0
    assert refresh([row(1, 1), row(4, 2)]) == [2, 3, 4, 5, 6]
    assert refresh([row(1, 1), row(3, 7), row(4, 2)]) == [4]
    last = spark.read.parquet(wh.loads(SNAPSHOT_TABLE)[-1])
    assert last.count() == 1
    assert [(r.snapshot_date.day, r.current_stock) for r in read_daily_snapshots(wh).orderBy("snapshot_date").collect()] == [
        (2, 1), (3, 1), (4, 7), (5, 2), (6, 2)]
    assert refresh([row(4, 2)]) == [2, 3, 4] and read_daily_snapshots(wh).count() == 2


def _until(raw, day):
    early = lambda rows: rows.where(F.col("CreatedAt") < F.lit(f"2024-03-0{day}").cast("timestamp_ntz"))
    return raw.replace(orders=early(raw.orders), transitions=early(raw.transitions), counts=early(raw.counts))


def test_a_refresh_that_crashed_again_and_again_is_finished(spark, scratch):
    raw = example.raw_tables(spark)
    whole, crashed = Warehouse(spark, f"{scratch}/a"), Warehouse(spark, f"{scratch}/b")
    for wh in (whole, crashed):
        build.build(_until(raw, 3), wh)
    build.build(raw, whole)
    for crash_at in (2, 13, 16):  # staged movements, order facts, the ledger
        with pytest.raises(Crash):
            build.build(raw, CrashingWarehouse(spark, crashed.root, crash_at))
    build.build(raw, crashed)
    for name in build.ALL_TABLES:
        assert _rows(crashed.read(name)) == _rows(whole.read(name)), name


def test_large_partition_is_written_by_several_tasks(spark, scratch):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    try:
        rows = spark.range(0, 200_000, 1, 8).selectExpr("id", "sha2(cast(id as string), 256) as text", "1 as part")
        Warehouse(spark, scratch).overwrite("t", rows, partition_by="part")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(Warehouse(spark, scratch).read("t").inputFiles()) > 1
