"""Transfers that nobody recorded: units missing at one fridge that turn up at another.

A count that finds fewer units than the ledger expects is a shortfall, one that finds more a surplus, and so is a balance
that ends below zero: more was sold than ever came.  If a shortfall and a surplus of the same batch can have happened
at one time, somebody may have carried the units over.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import COUNT_TYPE
from larder.operators.ledger import KEY
from larder.operators.staging import BATCH

LOT = [BATCH, "product_id"]
_PROPOSALS = (f"{BATCH} string, product_id string, product_name string, from_location_name string, to_location_name string, "
              "short_at timestamp_ntz, surplus_at timestamp_ntz, moved_after timestamp_ntz, moved_by timestamp_ntz, units bigint")


def stock_differences(ledger: DataFrame) -> DataFrame:
    """Units found beyond (above zero) or below the expected balance, one row for each key and instant.

    ``ledger`` has the balance before each row and the time of the next one.  ``since`` is the time of the key's
    count before, since when the units may have come or gone; it is NULL if there is none.
    """
    known = lambda column: F.coalesce(F.col(column), F.lit(0))
    # Several counts at one instant follow each other, so their differences add up to that of the instant.
    counted = F.when(F.col("last_transition_type") == COUNT_TYPE, known("current_stock") - known("prior_stock"))
    oversold = F.when(F.col("next_event_at").isNull() & (F.col("current_stock") < 0), -F.col("current_stock"))
    before = F.lag("event_at").over(Window.partitionBy(*KEY).orderBy("event_at"))
    return (ledger.where(F.col("location_name").isNotNull() & F.col(BATCH).isNotNull() & F.col("event_at").isNotNull())
            .withColumn("_units", F.coalesce(counted, oversold)).where(F.col("_units").isNotNull())
            .groupBy(*KEY, "product_name", "event_at").agg(F.sum("_units").alias("units"))
            .withColumn("since", before).where(F.col("units") != 0))


def missing_transfers(ledger: DataFrame) -> DataFrame:
    """Proposed transfers: the closest shortfall and surplus of a batch first, each unit explained once.

    ``moved_after`` and ``moved_by`` bound the time of the transfer.
    """
    lot = Window.partitionBy(*LOT)
    both = (F.min("units").over(lot) < 0) & (F.max("units").over(lot) > 0)
    found = stock_differences(ledger).withColumn("_both", both).where("_both").drop("_both")
    return found.groupBy(*LOT).applyInPandas(_paired, _PROPOSALS)


def _paired(rows: pd.DataFrame) -> pd.DataFrame:
    """The proposals for one batch, whose differences are as few as the fridges that it reached and their counts."""
    short, over = rows[rows.units < 0].reset_index(drop=True), rows[rows.units > 0].reset_index(drop=True)
    pairs = short.merge(over, how="cross", suffixes=("", "_over"))
    after, by = pairs[["since", "since_over"]].max(axis=1), pairs[["event_at", "event_at_over"]].min(axis=1)
    pairs = pairs.assign(
        moved_after=after, moved_by=by, apart=(pairs.event_at - pairs.event_at_over).abs(),
        i=np.repeat(np.arange(len(short)), len(over)), j=np.tile(np.arange(len(over)), len(short)))
    pairs = pairs[(pairs.location_name != pairs.location_name_over) & (after.isna() | (after < by))]
    pairs = pairs.sort_values(["apart", "event_at", "event_at_over", "location_name", "location_name_over"])
    missing, spare, units = (-short.units).tolist(), over.units.tolist(), []
    for i, j in zip(pairs.i, pairs.j):
        units.append(min(missing[i], spare[j]))
        missing[i], spare[j] = missing[i] - units[-1], spare[j] - units[-1]
    pairs = pairs.assign(units=np.array(units, np.int64)).query("units > 0").rename(columns={
        "location_name": "from_location_name", "location_name_over": "to_location_name", "event_at": "short_at", "event_at_over": "surplus_at"})
    return pairs[[field.split()[0] for field in _PROPOSALS.split(", ")]]
