"""The delivery list equals a day-by-day walk through the stock of each fridge."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from larder.operators import restocking
from larder.operators.staging import BATCH
from larder.plans import jobs

CUT = dt.date(2024, 12, 1)
DAYS = 3


def test_delivery_covers_what_stock_leaves_unmet(spark):
    rnd = random.Random(4)
    # Made up for the test: location, batch, product, units, days until expiry (None: the batch is unknown).
    lots = [(rnd.choice("ABC"), str(i), rnd.choice(["soup", "Soup", "pie"]), rnd.choice([None, -2, 0, 1, 2, 5, 9]),
             rnd.choice([-1, 0, 0, 1, 1, 2, 3, 30, None])) for i in range(60)]
    wanted = {(place, food): [rnd.choice([0.0, 0.5, 2.0, 7.5]) for _ in range(DAYS)]
              for place in "ABCD" for food in ("soup", "Soup", "pie")}
    on_hand = spark.createDataFrame([x[:4] for x in lots],
                                    f"location_name string, {BATCH} string, product_name string, current_stock bigint")
    known = [(x[1], CUT + dt.timedelta(days=x[4])) for x in lots if x[4] is not None]
    batches = spark.createDataFrame(known + [(known[0][0], CUT - dt.timedelta(days=9))], f"{BATCH} string, expiry_date date")
    demand = spark.createDataFrame([(*pair, CUT + dt.timedelta(days=n), u) for pair, units in wanted.items() for n, u in enumerate(units)],
                                   "location_name string, product_name string, day date, predicted_units double")
    expected = {}
    for pair, units in wanted.items():
        left = sorted([x[4], float(x[3])] for x in lots
                      if (x[0], x[2]) == pair and x[4] is not None and x[4] >= 0 and (x[3] or 0) > 0)
        held, unmet = sum(lot[1] for lot in left), 0.0
        for n, still in enumerate(units):
            for lot in (lot for lot in left if lot[0] >= n):
                taken = min(lot[1], still)
                lot[1], still = lot[1] - taken, still - taken
            unmet += still
        expected[pair] = (held, sum(units), math.ceil(unmet))
    found = restocking.restocking_plan(on_hand, batches, demand, CUT.isoformat(), DAYS).collect()
    assert {(r.location_name, r.product_name): (r.stock_units, r.forecast_units, r.deliver_units) for r in found} == expected


@pytest.mark.parametrize("average", [False, True])
def test_plan_on_given_tables(spark, data_dir, average):
    """One row for each forecast pair, and deliveries between what stock lacks and the whole demand."""
    root = f"{data_dir}/sf0.1"
    rows = jobs.restocking_plan(spark, root, average=average).collect()
    pairs = jobs.demand_forecast(spark, root).select("location_name", "product_name").distinct().collect()
    assert sorted((r.location_name, r.product_name) for r in rows) == sorted(map(tuple, pairs))
    for r in rows:
        assert max(0, r.forecast_units - r.stock_units - 0.001) <= r.deliver_units <= math.ceil(r.forecast_units), r
    assert any(r.stock_units for r in rows) and (any(r.deliver_units for r in rows) or not average)


def test_no_ledger_no_lost_sales(spark):
    ledger = spark.createDataFrame([], f"location_name string, {BATCH} string, product_id string, product_name string, event_at timestamp_ntz, "
                                       "last_transition_type string, stock_change bigint, current_stock bigint, next_event_at timestamp_ntz")
    batches = ledger.select(BATCH, F.to_date("event_at").alias("expiry_date"))
    assert restocking.lost_sales_estimate(ledger, batches).collect() == []
