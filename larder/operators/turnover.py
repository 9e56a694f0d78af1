"""Stock turnover: how often a month's sales would have emptied the average shelf."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import SOLD_TYPE, month_start
from larder.operators.stock import settled


def _first_midnight(time: str) -> F.Column:
    """The first day whose 00:00 is at or after a time."""
    day = F.to_date(time)
    return F.when(F.col(time) > day.cast("timestamp_ntz"), F.date_add(day, 1)).otherwise(day)


def stock_turnover_by_product_month(ledger: DataFrame) -> DataFrame:
    """Average units on hand at 00:00, units sold and their ratio, per product name and month.

    A balance counts once for each midnight from its event to the batch's next one, so the average
    needs the number of those midnights in a month and no table of days.  Months run from a
    product's first event to its last; the ratio is NULL unless the average is above zero.
    """
    rows = settled(ledger)
    months = (rows.groupBy("product_name")
              .agg(month_start(F.min("event_at")).alias("_first"), month_start(F.max("event_at")).alias("_last")))
    each = lambda first, last: F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month")

    end = F.coalesce(F.date_sub(_first_midnight("next_event_at"), 1), F.last_day("_last"))
    held = (rows.join(months, "product_name")
            .select("product_name", "current_stock", _first_midnight("event_at").alias("_from"), end.alias("_to"))
            .where(F.col("_from") <= F.col("_to"))
            .select("*", each(F.trunc("_from", "month"), F.trunc("_to", "month"))))
    days = F.datediff(F.least("_to", F.last_day("month")), F.greatest("_from", "month")) + 1
    stock_days = held.groupBy("product_name", "month").agg(F.sum(F.col("current_stock") * days).alias("_stock_days"))
    sold = (rows.where(F.col("last_transition_type") == SOLD_TYPE)
            .groupBy("product_name", month_start("event_at").alias("month"))
            .agg((-F.sum("stock_change")).alias("_sold")))
    average = F.coalesce("_stock_days", F.lit(0)) / F.day(F.last_day("month"))
    return (months.select("product_name", each(F.col("_first"), F.col("_last")))
            .join(stock_days, ["product_name", "month"], "left").join(sold, ["product_name", "month"], "left")
            .select("product_name", "month", average.cast("double").alias("avg_units_on_hand"),
                    F.coalesce("_sold", F.lit(0)).cast("bigint").alias("units_sold"))
            .withColumn("turnover", F.when(F.col("avg_units_on_hand") > 0, F.col("units_sold") / F.col("avg_units_on_hand"))))
