"""Reports read off the stock ledger: receipts, sales, movements, ageing and expiry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import (COUNT_TYPE, DONATION_TYPE, SALE_TYPE, SOLD_TYPE,
                                      STOCK_ADDED_TYPE, WASTE_TYPE, event_kind, hours_between,
                                      ts_literal)
from larder.operators.ledger import KEY, key_id
from larder.operators.staging import BATCH
from larder.operators.stock import Cutoff


def missing_receipts(ledger: DataFrame) -> DataFrame:
    """Keys sold or counted but never received: movements that are missing."""
    t = F.col("last_transition_type")
    return (ledger.groupBy(*KEY)
            .agg(F.max("product_name").alias("product_name"),
                 F.count(F.when(t == STOCK_ADDED_TYPE, 1)).alias("_added"),
                 F.count(F.when(t == SOLD_TYPE, 1)).alias("_sold_rows"),
                 F.coalesce(-F.sum(F.when(t == SOLD_TYPE, F.col("stock_change"))), F.lit(0))
                 .alias("sold_units"),
                 F.count(F.when(t == COUNT_TYPE, 1)).alias("counts"),
                 F.min("event_at").alias("first_event_at"))
            .where((F.col("_added") == 0) & ((F.col("_sold_rows") > 0) | (F.col("counts") > 0)))
            .select(*KEY, "product_name", "sold_units", "counts",
                    "first_event_at"))


def first_sale_latency(ledger: DataFrame) -> DataFrame:
    """Hours from a batch's first receipt in a fridge to its first sale there after it.

    Built from aggregates and joins on the key rather than a window over each key, so a
    key with very many sales is split by adaptive skew-join handling.
    """
    t = F.col("last_transition_type")
    led = ledger.where(F.col("event_at").isNotNull()).withColumn("_kid", key_id())
    firsts = (led.where(t == STOCK_ADDED_TYPE).groupBy("_kid", *KEY)
              .agg(F.min("event_at").alias("first_added_at")))
    sold = led.where(t == SOLD_TYPE).select("_kid", F.col("event_at").alias("_sold_at"))
    first_sold = (sold.join(firsts.select("_kid", "first_added_at"), on="_kid", how="inner")
                  .where(F.col("_sold_at") >= F.col("first_added_at"))
                  .groupBy("_kid").agg(F.min("_sold_at").alias("first_sold_at")))
    return (firsts.join(first_sold, on="_kid", how="left")
            .select(*KEY, "first_added_at", "first_sold_at",
                    hours_between("first_sold_at", "first_added_at").alias("latency_hours")))


def sell_through_by_placement(ledger: DataFrame) -> DataFrame:
    """Units received and sold per fridge, batch and product, and the share sold."""
    t = F.col("last_transition_type")
    out = (ledger.groupBy(*KEY)
           .agg(F.max("product_name").alias("product_name"),
                F.coalesce(F.sum(F.when(t == STOCK_ADDED_TYPE, F.col("stock_change"))), F.lit(0))
                .alias("received"),
                F.coalesce(-F.sum(F.when(t == SOLD_TYPE, F.col("stock_change"))), F.lit(0))
                .alias("sold")))
    return out.select(*KEY, "product_name", "received", "sold",
                      F.when(F.col("received") != 0,
                             F.col("sold").cast("double") / F.col("received")).alias("sell_through"))


def daily_movement_summary(ledger: DataFrame) -> DataFrame:
    """Units added, sold, wasted, donated and transferred out, and counts, per day."""
    t = F.col("last_transition_type")

    def units(label: str, sign: int) -> F.Column:
        total = F.sum(F.when(t == label, F.col("stock_change")))
        return F.coalesce(total if sign > 0 else -total, F.lit(0))

    return (ledger.where(F.col("event_at").isNotNull())
            .groupBy("location_name", F.to_date("event_at").alias("day"))
            .agg(units(STOCK_ADDED_TYPE, 1).alias("units_added"),
                 units(SOLD_TYPE, -1).alias("units_sold"),
                 units(WASTE_TYPE, -1).alias("units_wasted"),
                 units(DONATION_TYPE, -1).alias("units_donated"),
                 units(SALE_TYPE, -1).alias("units_transferred_out"),
                 F.count(F.when(t == COUNT_TYPE, 1)).alias("counts")))


def _latest_batch_dates(batches: DataFrame) -> DataFrame:
    """One row per batch id: its latest expiry and latest production date."""
    return batches.groupBy(BATCH).agg(F.max("expiry_date").alias("expiry_date"),
                                      F.max("production_date").alias("production_date"))


def expired_stock_on_hand(batch_stock: DataFrame, batches: DataFrame, as_of: Cutoff) -> DataFrame:
    """Positive balances at ``as_of`` of batches whose expiry date is already past."""
    day = F.to_date(ts_literal(as_of))
    return (batch_stock.where(F.col("current_stock") > 0)
            .join(_latest_batch_dates(batches), on=BATCH, how="inner")
            .where(F.col("expiry_date") < day)
            .select("location_name", "product_name", BATCH, "expiry_date", "current_stock"))


def batches_near_expiry(batch_stock: DataFrame, batches: DataFrame, as_of: Cutoff,
                        horizon_days: int = 2) -> DataFrame:
    """Positive balances of batches expiring within ``horizon_days`` of ``as_of``'s date."""
    day = F.to_date(ts_literal(as_of))
    return (batch_stock.where(F.col("current_stock") > 0)
            .join(_latest_batch_dates(batches), on=BATCH, how="inner")
            .where((F.col("expiry_date") >= day)
                   & (F.col("expiry_date") <= F.date_add(day, horizon_days)))
            .select("location_name", "product_name", BATCH, "expiry_date",
                    F.datediff("expiry_date", day).alias("days_left"), "current_stock"))


def stock_age_on_hand(batch_stock: DataFrame, batches: DataFrame, as_of: Cutoff) -> DataFrame:
    """Unit-weighted mean age (days since production) of the stock on hand."""
    day = F.to_date(ts_literal(as_of))
    on_hand = (batch_stock.where(F.col("current_stock") > 0)
               .join(_latest_batch_dates(batches), on=BATCH, how="inner"))
    age = F.datediff(day, "production_date")
    return (on_hand.groupBy("location_name", "product_name")
            .agg(F.sum("current_stock").alias("units"),
                 (F.sum(F.col("current_stock") * age) / F.sum("current_stock")).cast("double")
                 .alias("avg_age_days"),
                 F.min("production_date").alias("oldest_production_date")))


def stock_before_each_sale(order_facts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each order line with the balance of its key just before the sale (as-of lookup).

    Order lines and ledger rows are merged into one stream per key; at one instant the
    order line sorts before the ledger rows, so ``last`` over the rows before it sees only
    ledger rows strictly earlier.  Lines without a product have no ledger rows at all;
    they are spread over many tasks by a salt instead of forming one huge key.
    """
    sales = order_facts.where(F.col("created_at").isNotNull())
    salt = F.when(F.col("product_name").isNull(),
                  F.pmod(F.xxhash64("primary_key", "created_at", "amount"), F.lit(4096))
                  ).otherwise(F.lit(0))
    lines = sales.select("primary_key", "order_id", "location_name", BATCH, "product_id",
                         "created_at", "amount", salt.alias("_salt"),
                         F.col("created_at").alias("_t"), F.lit(0).alias("_src"),
                         F.lit(None).cast("int").alias("_k"),
                         F.lit(None).cast("string").alias("_y"),
                         F.lit(None).cast("bigint").alias("_c"),
                         F.lit(None).cast("struct<s:bigint>").alias("_bal"))
    led = ledger.where(F.col("event_at").isNotNull()).select(
        F.lit(None).cast("string").alias("primary_key"), F.lit(None).cast("string").alias("order_id"),
        "location_name", BATCH, "product_id", F.lit(None).cast("timestamp_ntz").alias("created_at"),
        F.lit(None).cast("bigint").alias("amount"), F.lit(0).cast("bigint").alias("_salt"),
        F.col("event_at").alias("_t"), F.lit(1).alias("_src"),
        event_kind("last_transition_type").alias("_k"), F.col("last_transition_type").alias("_y"),
        F.col("stock_change").alias("_c"), F.struct(F.col("current_stock").alias("s")).alias("_bal"))
    w = (Window.partitionBy(*KEY, "_salt")
         .orderBy("_t", "_src", "_k", F.col("_y").asc_nulls_first(), F.col("_c").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, -1))
    merged = lines.unionByName(led).withColumn("_before", F.last("_bal", ignorenulls=True).over(w))
    return (merged.where(F.col("_src") == 0)
            .select("primary_key", "order_id", "location_name", BATCH, "product_id", "created_at",
                    "amount", F.col("_before.s").alias("stock_before")))


def days_of_cover(stock_now: DataFrame, order_facts: DataFrame, as_of: Cutoff,
                  window_days: int = 28) -> DataFrame:
    """How many days the stock on hand lasts at the recent rate of sale.

    ``stock_now`` is :func:`larder.operators.stock.stock_as_of` at ``as_of``.  The rate is
    units sold per day over the ``window_days`` days before ``as_of`` (sales with a NULL
    amount add nothing).  ``days_of_cover`` = current stock / daily rate; NULL when nothing
    sold.  Pairs with stock but no sales keep a NULL rate, so they stand out for markdown.
    """
    cut = ts_literal(as_of)
    recent = (order_facts.where((F.col("created_at") < cut)
                                & (F.col("created_at") >= cut - F.expr(f"INTERVAL {int(window_days)} DAYS")))
              .groupBy("location_name", "product_name")
              .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("units_sold")))
    rate = (F.col("units_sold") / F.lit(float(window_days))).cast("double")
    # NULL names form their own group, as in the stock report, so they match null-safely.
    s, r = stock_now.alias("s"), recent.alias("r")
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"r.{c}")) for c in ("location_name", "product_name")]
    return (s.join(r, on=same, how="left")
            .select("s.location_name", "s.product_name", "current_stock",
                    F.coalesce(F.col("units_sold"), F.lit(0)).cast("bigint").alias("units_sold"),
                    rate.alias("daily_rate"),
                    F.when(rate > 0, F.col("current_stock") / rate).alias("days_of_cover")))
