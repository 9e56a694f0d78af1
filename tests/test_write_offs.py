"""The write-off forecast equals a day-by-day walk, and beats a forecast of no write-offs."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from larder.operators import freshness, ledger, stock
from larder.operators.staging import BATCH
from larder.plans import jobs
from larder.plans.model import load_model

CUT = dt.date(2024, 12, 1)


def test_stock_is_sold_in_order_of_expiry(spark):
    day = lambda n: CUT + dt.timedelta(days=n)
    # Made up for the test: location, batch, product, units, days until expiry.
    lots = [("A", "1", "soup", 5, 0), ("A", "2", "soup", 4, 2), ("A", "3", "soup", 9, 2), ("A", "4", "soup", 3, 5),
            ("A", "5", "pie", 7, 1), (None, "6", "soup", 2, 3), ("A", "7", "soup", 0, 4), ("A", "8", "pie", 6, 9), ("A", "9", "soup", 8, -1)]
    wanted = {("A", "soup"): [2.0, 0.5, 3.0, 1.0, 9.0, 0.0, 0.0]}
    on_hand = spark.createDataFrame([x[:4] for x in lots], f"location_name string, {BATCH} string, product_name string, current_stock bigint")
    batches = spark.createDataFrame([(x[1], day(x[4])) for x in lots] + [("1", day(-3))], f"{BATCH} string, expiry_date date")
    demand = spark.createDataFrame([(*pair, day(n), u) for pair, units in wanted.items() for n, u in enumerate(units)],
                                   "location_name string, product_name string, day date, predicted_units double")
    expected = defaultdict(lambda: [0, 0.0])
    for pair in {(x[0], x[2]) for x in lots}:
        left = sorted([x[4], float(x[3]), x[3]] for x in lots if (x[0], x[2]) == pair and x[3] > 0 and x[4] >= 0)
        for n in range(7):
            demanded = wanted.get(pair, [0.0] * 7)[n]
            for lot in (lot for lot in left if lot[0] >= n):
                taken = min(lot[1], demanded)
                lot[1], demanded = lot[1] - taken, demanded - taken
            for lot in (lot for lot in left if lot[0] == n):
                expected[pair[0], day(n)][0] += lot[2]
                expected[pair[0], day(n)][1] += lot[1]
    found = freshness.expiry_write_off_forecast(on_hand, batches, demand, CUT.isoformat())
    assert {(r.location_name, r.day): [r.expiring_units, round(r.write_off_units, 9)] for r in found.collect()} == dict(expected)


def test_forecast_beats_no_write_offs(spark, data_dir):
    root, cut = f"{data_dir}/sf0.1", CUT.isoformat()
    found = jobs.expiry_write_off_forecast(spark, root).collect()
    m = load_model(spark, root)
    lots = stock.batch_stock_as_of(ledger.stock_ledger(m.facts, until=cut, latest=True), cut).where("current_stock > 0")
    expiry = m.dims.batches.groupBy(BATCH).agg(F.max("expiry_date").alias("day"))
    sold = m.facts.orders.where(F.col("created_at") > F.lit(cut).cast("timestamp_ntz")).select(
        F.col("location_name").alias("at"), F.col(BATCH).alias("lot"), "amount", F.to_date("created_at").alias("on"))
    lots = lots.join(expiry, BATCH)
    unsold = (lots.join(sold, F.col("location_name").eqNullSafe(F.col("at")) & (F.col(BATCH) == F.col("lot")) & (F.col("on") <= F.col("day")), "left")
              .groupBy("location_name", BATCH, "product_name", "day", "current_stock").agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("sold"))
              .groupBy("location_name", "day").agg(F.sum(F.greatest(F.col("current_stock") - F.col("sold"), F.lit(0))).alias("units")))
    truth = {(r.location_name, r.day): r.units for r in unsold.collect()}
    assert len(found) >= 20 and all(0 <= r.write_off_units <= r.expiring_units for r in found)
    error = sum(abs(r.write_off_units - truth[r.location_name, r.day]) for r in found)
    assert error < sum(truth[r.location_name, r.day] for r in found), (error, sum(truth[r.location_name, r.day] for r in found))
