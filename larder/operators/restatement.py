"""How rows that arrived late changed the stock of past month ends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.ledger import (events_until, event_rows, key_id, ledger_from_events, merge_event_rows,
                                     stock_ledger)
from larder.operators.star import Facts
from larder.operators.stock import GROUP, Cutoff, first_cutoff, last_balances, month_starts, stock_at_cutoffs

PAIR = ["location_name", "product_name"]


def month_end_restatement(facts: Facts, first: Cutoff, last: Cutoff) -> DataFrame:
    """Stock per month end, location and product as reported then and as known now, where they differ.

    ``facts`` carry their load times.  A month end can differ only for the lots (one batch in one
    fridge) with a row that happened before it and arrived after it.  Only those lots get a second
    ledger without such rows; the change of their balances, taken from today's totals, gives what
    was reported.
    """
    months = month_starts(first, last)
    start, end = (F.lit(m.date()) for m in (months[0], months[-1]))
    rows = events_until(event_rows(facts).where(F.col("product_name").isNotNull()), last)

    since = F.greatest(F.coalesce(first_cutoff("event_at", "month"), start), start)
    until = F.least(F.trunc(F.to_date(F.col("loaded_at") - F.expr("interval 1 microsecond")), "month"), end)
    missed = (rows.select(key_id(GROUP).alias("_lot"), since.alias("_since"), until.alias("_until"))
              .where(F.col("_since") <= F.col("_until")).distinct()
              .select("_lot", F.explode(F.sequence("_since", "_until", F.expr("interval 1 month"))).alias("_month")).distinct()
              .select("_lot", F.col("_month").cast("timestamp_ntz").alias("as_of")))

    seen = F.when(F.col("loaded_at") <= F.col("as_of"), F.array(F.lit(1), F.lit(-1))).otherwise(F.array(F.lit(-1)))
    versions = ["as_of", "sign"]   # 1: as reported, -1: as known now
    lots = (rows.withColumn("_lot", key_id(GROUP)).join(missed, "_lot").drop("_lot")
            .where(F.col("event_at").isNull() | (F.col("event_at") <= F.col("as_of")))
            .withColumn("sign", F.explode(seen)))
    balances = ledger_from_events(merge_event_rows(lots, versions=versions), latest=True, versions=versions)
    changes = (last_balances(balances.where(F.col("event_at").isNotNull()), versions)
               .where(F.col("current_stock").isNotNull())
               .groupBy("as_of", *[F.col(c).alias(f"_{c}") for c in PAIR])
               .agg(F.sum(F.col("current_stock") * F.col("sign")).alias("_units"), F.sum("sign").alias("_balances"))
               .withColumnRenamed("as_of", "_as_of"))

    now = stock_at_cutoffs(stock_ledger(facts, until=last), months, "month")
    same = (F.col("as_of") == F.col("_as_of")) & F.col("location_name").eqNullSafe(F.col("_location_name")) \
        & (F.col("product_name") == F.col("_product_name"))
    reported = F.when(F.col("balances") + F.col("_balances") > 0, F.coalesce("current_stock", F.lit(0)) + F.col("_units"))
    return (now.join(changes, same)
            .select("as_of", *PAIR, reported.cast("bigint").alias("reported_stock"), F.col("current_stock").alias("restated_stock"))
            .where(~F.col("reported_stock").eqNullSafe(F.col("restated_stock"))))
