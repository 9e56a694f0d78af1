"""How often to refresh stored snapshots: the age of their figures against the work of renewing them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import micros_between, ts_literal
from larder.operators.staging import Staged

_HOUR = 3_600_000_000   # microseconds


def snapshot_refresh_rates(staged: Staged, interval_hours: Sequence[int] = (1, 6, 24, 168),
                           start: str = "2023-01-01") -> DataFrame:
    """Refreshes, dates recomputed and mean delay for each interval between refreshes.

    Refreshes happen at ``start`` and whole multiples of the interval before and after it.  An event enters
    at the first refresh at or after its load, and makes every snapshot from its own time to that refresh
    outdated.  ``staged`` holds the event tables with their load times.  Events come in loads, so they are
    summed up once for each load time, and only these sums are repeated for each interval.  An
    interval without any event has no refreshes, and no mean delay.
    """
    events = None
    for table in (staged.orders, staged.transitions, staged.counts):
        part = table.where(F.col("created_at").isNotNull()).select("created_at", "loaded_at")
        events = part if events is None else events.unionByName(part)
    loads = (events.groupBy("loaded_at")
             .agg(F.min("created_at").alias("earliest"), F.count(F.lit(1)).alias("events"),
                  F.sum(micros_between("loaded_at", "created_at").cast("decimal(20,0)")).alias("waited")))
    origin = ts_literal(start)
    step = F.col("interval_hours") * F.lit(_HOUR)
    loaded = micros_between(F.col("loaded_at"), origin)
    at = loaded + F.pmod(-loaded, step)   # the refresh, in microseconds from the start
    entered = (loads.withColumn("interval_hours", F.explode(F.array(*[F.lit(h) for h in interval_hours])))
               .withColumns({"refresh": at, "held": (at - loaded).cast("decimal(20,0)") * F.col("events")})
               .groupBy("interval_hours", "refresh")
               .agg(F.min("earliest").alias("earliest"), F.sum("events").alias("events"), F.sum("waited").alias("waited"),
                    F.sum("held").alias("held")))
    midnights = F.floor(F.col("refresh") / (24 * _HOUR)) - F.ceil(micros_between(F.col("earliest"), origin) / (24 * _HOUR)) + 1
    rates = (entered.groupBy("interval_hours")
             .agg(F.count(F.lit(1)).alias("refreshes"), F.sum(F.greatest(midnights, F.lit(0))).alias("dates_recomputed"),
                  ((F.sum("waited") + F.sum("held")).cast("double") / F.sum("events") / _HOUR).alias("mean_delay_hours")))
    asked = events.sparkSession.createDataFrame([(h,) for h in interval_hours], "interval_hours int")
    return asked.join(rates, "interval_hours", "left").fillna(0, ["refreshes", "dates_recomputed"])
