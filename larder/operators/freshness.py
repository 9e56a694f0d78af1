"""Stock and its expiry: fresher batches sold first, and units about to be written off."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import SOLD_TYPE, ts_literal
from larder.operators.staging import BATCH


def latest_expiry(batches: DataFrame) -> DataFrame:
    """The latest expiry date of each batch."""
    return batches.groupBy(BATCH).agg(F.max("expiry_date").alias("expiry_date"))


def newer_batch_sold_first(ledger_with_next: DataFrame, batches: DataFrame) -> DataFrame:
    """Units sold per location and product, and those sold while an older batch was in the fridge.

    A balance above zero holds from just after its event to the next one.  It is listed under each
    day that it covers before the batch expires, so a sale meets only the stock of its own
    fridge, product and day, and one older batch is enough to settle it.
    """
    rows = ledger_with_next.where(F.col("event_at").isNotNull()).join(latest_expiry(batches), BATCH)
    sales = (rows.where(F.col("last_transition_type") == SOLD_TYPE)
             .select("location_name", "product_id", "product_name", "event_at", "expiry_date",
                     F.to_date("event_at").alias("day"), (-F.col("stock_change")).alias("units")))
    end = F.least(F.to_date("next_event_at"), "expiry_date")
    held = (rows.where((F.col("current_stock") > 0) & (F.to_date("event_at") <= end)
                       & (F.col("next_event_at").isNull() | (F.col("next_event_at") > F.col("event_at"))))
            .select(F.col("location_name").alias("at"), F.col("product_id").alias("of"), F.col("event_at").alias("since"),
                    F.col("next_event_at").alias("until"), F.col("expiry_date").alias("expires"),
                    F.explode(F.sequence(F.to_date("event_at"), end)).alias("on")))
    older = (F.col("location_name").eqNullSafe(F.col("at")) & (F.col("product_id") == F.col("of")) & (F.col("day") == F.col("on"))
             & (F.col("expires") < F.col("expiry_date")) & (F.col("since") < F.col("event_at"))
             & (F.col("until").isNull() | (F.col("until") >= F.col("event_at"))))
    sold = sales.select("*", F.col("units").alias("sold"), F.lit(None).cast("bigint").alias("passed"))
    passed = sales.join(held, older, "left_semi").select("*", F.lit(None).cast("bigint").alias("sold"), F.col("units").alias("passed"))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0))
    return (sold.unionByName(passed).groupBy("location_name", "product_id")
            .agg(F.max("product_name").alias("product_name"), total("sold").alias("units_sold"),
                 total("passed").alias("passed_over_units"))
            .withColumn("passed_over_share", F.when(F.col("units_sold") > 0, F.col("passed_over_units") / F.col("units_sold"))))


def expiry_write_off_forecast(batch_stock: DataFrame, batches: DataFrame, forecast: DataFrame,
                              cut: str | _dt.datetime, days: int = 7) -> DataFrame:
    """Units that expire per location and day from ``cut`` on, and those that demand will leave unsold.

    ``batch_stock`` is the stock of each batch at ``cut`` and ``forecast`` the units that a location
    and product sell on each day after it.  Customers take the stock that expires first.  What they
    have taken of it by an expiry date is then the least of all they wanted by then, and of what they
    had taken by an earlier date plus the stock that expired since: a running sum and a running minimum.
    """
    first = F.to_date(ts_literal(cut))
    pair = ["location_name", "product_name"]
    expiring = (batch_stock.where(F.col("current_stock") > 0).join(latest_expiry(batches), BATCH)
                .where(F.col("expiry_date").between(first, F.date_add(first, days - 1)))
                .groupBy(*pair, F.col("expiry_date").alias("day")).agg(F.sum("current_stock").alias("stock")))
    to_date = Window.partitionBy(*pair).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wanted = forecast.select(*pair, "day", F.sum("predicted_units").over(to_date).alias("wanted"))
    stock_so_far = F.sum("stock").over(to_date)
    taken = F.col("so_far") + F.least(F.min(F.col("wanted") - F.col("so_far")).over(to_date), F.lit(0.0))
    left = F.col("stock") - (F.col("taken") - F.coalesce(F.lag("taken").over(Window.partitionBy(*pair).orderBy("day")), F.lit(0.0)))
    return (expiring.join(wanted, [*pair, "day"], "left").fillna(0.0, ["wanted"])
            .withColumn("so_far", stock_so_far).withColumn("taken", taken)
            .withColumn("left", F.least(F.greatest(left, F.lit(0.0)), F.col("stock")))
            .groupBy("location_name", "day")
            .agg(F.sum("stock").alias("expiring_units"), F.sum("left").alias("write_off_units")))
