"""Daily demand forecast per location and product.

The forecast for a day is the median of the pair's sales on the same weekday over the
last few weeks before the cut (days without sales count as 0).  The median minimises the
absolute error for the noisy, mostly small daily counts of one fridge and product, and
pooling several weeks makes it steadier than repeating last week's figure.  Everything is
a grouped aggregate over (pair, weekday); the grid of pair-days is generated with
``sequence`` so missing days are real zeros.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import ts_literal

PAIR = ["location_name", "product_name"]


def demand_forecast(order_facts: DataFrame, cut: str | _dt.datetime = "2024-12-01",
                    horizon_days: int = 14, history_weeks: int = 8,
                    active_days: int = 28, average: bool = False) -> DataFrame:
    """Predicted units per (location, product, day) for ``horizon_days`` from ``cut``.

    Only order lines before ``cut`` are read.  Pairs are those with a sale in the
    ``active_days`` before the cut.  ``average`` predicts the mean instead of the median: further off on most
    days, but right in sum for products that sell in bursts, whose median is often 0.
    """
    c = ts_literal(cut)
    cut_day = F.to_date(c)
    train = order_facts.where((F.col("created_at") < c) & F.col("location_name").isNotNull()
                              & F.col("product_name").isNotNull())
    history_start = F.date_sub(cut_day, 7 * history_weeks)
    pairs = (train.where(F.col("created_at") >= F.date_sub(cut_day, active_days).cast("timestamp_ntz"))
             .select(*PAIR).distinct())
    daily = (train.where(F.col("created_at") >= history_start.cast("timestamp_ntz"))
             .groupBy(*PAIR, F.to_date("created_at").alias("day"))
             .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("units")))
    grid = pairs.select(*PAIR, F.explode(F.sequence(history_start, F.date_sub(cut_day, 1)))
                        .alias("day"))
    history = (grid.join(daily, on=[*PAIR, "day"], how="left")
               .withColumn("units", F.coalesce(F.col("units"), F.lit(0)).cast("double")))
    profile = (history.groupBy(*PAIR, F.dayofweek("day").alias("_dow"))
               .agg((F.avg if average else F.median)("units").alias("predicted_units")))
    targets = pairs.select(*PAIR, F.explode(F.sequence(cut_day, F.date_add(cut_day, horizon_days - 1)))
                           .alias("day"))
    return (targets.withColumn("_dow", F.dayofweek("day"))
            .join(profile, on=[*PAIR, "_dow"], how="left")
            .select(*PAIR, "day", F.greatest(F.coalesce("predicted_units", F.lit(0.0)), F.lit(0.0))
                    .cast("double").alias("predicted_units")))
