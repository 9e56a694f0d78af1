"""Hourly sums take every line, however late it comes and whatever times other lines have."""

import datetime as dt

from larder.sources.schemas import ORDERS
from larder.sources.storage import Warehouse
from larder.streaming.hourly import HOURLY_TABLE, read_hourly_sales, start_hourly_sales, sum_up


def test_late_and_far_future_lines_count(spark, scratch):
    # Order lines made up for this test; one is dated 2099, and one arrives a month late.
    arrivals = [
        [("A", dt.datetime(2024, 5, 1, 9, 10), 2), ("B", dt.datetime(2099, 1, 1), 1)],
        [("C", dt.datetime(2024, 5, 1, 9, 50), 3), ("D", dt.datetime(2024, 4, 1, 9), 5)],
    ]
    locations = spark.createDataFrame([("L", "Lobby")], "location_id string, location_name string")
    wh = Warehouse(spark, f"{scratch}/tables")
    for lines in arrivals:
        rows = [{"OrderId": o, "ProductItemSupplierBatchId": "P", "LocationId": "L", "CreatedAt": t, "Amount": n}
                for o, t, n in lines]
        spark.createDataFrame([tuple(r.get(f.name) for f in ORDERS) for r in rows], ORDERS).write.mode(
            "append").parquet(f"{scratch}/landing")
        start_hourly_sales(spark, f"{scratch}/landing", locations, wh, f"{scratch}/checkpoint").awaitTermination()
        sum_up(wh)
    assert len(wh.loads(HOURLY_TABLE)) == 1
    found = {(r.hour_start, r.units, r.lines) for r in read_hourly_sales(wh).collect()}
    assert found == {(dt.datetime(2024, 5, 1, 9), 5, 2), (dt.datetime(2099, 1, 1), 1, 1), (dt.datetime(2024, 4, 1, 9), 5, 1)}
