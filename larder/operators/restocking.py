"""What to bring to each fridge, and what it failed to sell while a product was sold out."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import SOLD_TYPE, ts_literal
from larder.operators.freshness import latest_expiry
from larder.operators.staging import BATCH

PAIR = ["location_name", "product_name"]
_NEGLIGIBLE = 0.001   # of a unit


def restocking_plan(batch_stock: DataFrame, batches: DataFrame, forecast: DataFrame, cut: str | _dt.datetime,
                    days: int = 3) -> DataFrame:
    """Units of each product to bring to each fridge at ``cut``, so that it lasts for ``days`` days.

    ``forecast`` holds the units that a location and product will sell on each of these days, and
    ``batch_stock`` the stock of each batch at ``cut``.  Customers take what expires first, and a batch sells
    up to its expiry date.  From any day on, the stock that lasts until that day or longer is all that
    can serve the demand still to come; the day on which it falls short the most sets the delivery.
    Expired stock counts for nothing, and neither do batches without an expiry date.
    """
    first = F.to_date(ts_literal(cut))
    lasting = (batch_stock.where(F.col("current_stock") > 0).join(latest_expiry(batches), BATCH)
               .where(F.col("expiry_date") >= first)
               .groupBy(*PAIR, F.least("expiry_date", F.date_add(first, days - 1)).alias("day")).agg(F.sum("current_stock").alias("stock")))
    from_day_on = Window.partitionBy(*PAIR).orderBy(F.desc("day"))
    to_come = F.sum("predicted_units").over(from_day_on)
    stock = F.coalesce(F.sum("stock").over(from_day_on), F.lit(0))
    return (forecast.join(lasting, [*PAIR, "day"], "left")
            .select(*PAIR, to_come.alias("wanted"), stock.alias("held"))
            .groupBy(*PAIR)
            .agg(F.max("held").alias("stock_units"), F.max("wanted").alias("forecast_units"),
                 F.greatest(F.ceil(F.max(F.col("wanted") - F.col("held")) - _NEGLIGIBLE), F.lit(0)).alias("deliver_units")))


def lost_sales_estimate(ledger_with_next: DataFrame, batches: DataFrame) -> DataFrame:
    """Units that each fridge failed to sell of a product while it was sold out.

    A product is in stock at a sale if any of its unexpired batches has stock just before it, sold out if
    it has such batches but no stock in any, and not on offer otherwise.  Its share of the sales while
    in stock, over all fridges, tells what it would have sold of what a fridge sold while it was out.

    A product's state changes only when one of its balances starts, ends or expires.  What a fridge sold
    during a state is what it sold after the state began less what it sold after the state ended, so
    each change needs one running sum of the fridge's sales, taken within a day and carried from later days,
    and no sale is compared with every product.
    """
    sold = F.col("last_transition_type") == SOLD_TYPE
    units = F.coalesce(-F.col("stock_change"), F.lit(0))
    # A balance counts for sales after its event, up to the next one or the last instant of the expiry date.
    last_instant = F.date_add("expiry_date", 1).cast("timestamp_ntz") - F.expr("interval 0.000001 second")
    until = F.least("next_event_at", last_instant)
    counts = F.col("expiry_date").isNotNull() & (F.col("event_at") < until)
    stocked = F.coalesce((F.col("current_stock") > 0).cast("long"), F.lit(0))
    moment = lambda at, sales, units, offered, stocked: F.struct(
        F.col(at).alias("at"), F.lit(sales).cast("long").alias("sales"), units.cast("long").alias("units"),
        F.lit(offered).cast("long").alias("offered"), stocked.cast("long").alias("stocked"))
    none = F.lit(0)
    moments = F.array(F.when(sold, moment("event_at", 1, units, 0, none)),
                      F.when(counts, moment("event_at", 0, none, 1, stocked)),
                      F.when(counts, moment("_until", 0, none, -1, -stocked)))
    rows = (ledger_with_next.where(F.col("event_at").isNotNull() & F.col("location_name").isNotNull())
            .join(latest_expiry(batches), BATCH, "left").withColumn("_until", until)
            .select(*PAIR, F.explode(F.filter(moments, lambda m: m.isNotNull())).alias("m")).select(*PAIR, "m.*"))

    # The product's state after each moment; a sale comes before the changes of its instant.
    walk = Window.partitionBy(*PAIR).orderBy("at", F.desc("sales"))
    so_far = walk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (rows.withColumns({"_offered": F.sum("offered").over(so_far), "_stocked": F.sum("stocked").over(so_far)})
            .withColumns({"_in": (F.col("_stocked") > 0).cast("long"),
                          "_out": ((F.col("_offered") > 0) & (F.col("_stocked") == 0)).cast("long")})
            .withColumns({"_in_change": F.col("_in") - F.lag("_in", 1, 0).over(walk),
                          "_out_change": F.col("_out") - F.lag("_out", 1, 0).over(walk)})
            .where((F.col("sales") > 0) | (F.col("_in_change") != 0) | (F.col("_out_change") != 0)))

    # What the fridge sells after each change: the rest of the day, then the later days.
    day = F.datediff(F.to_date("at"), F.lit("1970-01-01").cast("date"))
    rest = (Window.partitionBy("location_name", "_day").orderBy(F.desc("at"), "sales")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    later = Window.partitionBy("location_name").orderBy(F.desc("_day")).rangeBetween(Window.unboundedPreceding, -1)
    states, sums = ("in", "out"), ("sales", "units")
    daily = (rows.withColumn("_day", day).withColumns({f"_{s}_after": F.sum(s).over(rest) for s in sums})
             .groupBy(*PAIR, "_day")
             .agg(*[F.sum(s).alias(s) for s in sums],
                  *[F.sum(F.col("units") * F.col(f"_{state}")).alias(f"own_{state}") for state in states],
                  *[F.sum(f"_{state}_change").alias(f"_{state}_change") for state in states],
                  *[F.sum(F.col(f"_{state}_change") * F.col(f"_{s}_after")).alias(f"{s}_{state}") for state in states for s in sums])
             .withColumns({f"_{s}_later": F.coalesce(F.sum(s).over(later), F.lit(0)) for s in sums}))
    pairs = (daily.groupBy(*PAIR)
             .agg(*[F.sum(F.col(f"{s}_{state}") + F.col(f"_{state}_change") * F.col(f"_{s}_later")).alias(f"{s}_{state}")
                    for state in states for s in sums],
                  *[F.sum(f"own_{state}").alias(f"own_{state}") for state in states])
             .where((F.col("sales_in") > 0) | (F.col("sales_out") > 0)))

    everywhere = Window.partitionBy("product_name")
    offered = F.sum("units_in").over(everywhere)
    missed = F.sum("own_in").over(everywhere) / offered * F.col("units_out") - F.col("own_out")
    return pairs.select(*PAIR, F.col("units_in").alias("fridge_units_in_stock"), F.col("units_out").alias("fridge_units_sold_out"),
                        F.col("own_in").alias("units_in_stock"), F.col("own_out").alias("units_sold_out"),
                        F.when(offered > 0, F.greatest(missed, F.lit(0.0))).alias("lost_units"))
