"""Approximate statistics: sketches that merge map-side and never hold a group in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import micros_between
from larder.sources.raw import RawTables

# Rank accuracy of percentile_approx: the returned value's rank is within 1/ACCURACY.
QUANTILE_ACCURACY = 10_000
# log2 of the HyperLogLog register count: relative standard error ~ 1.04 / sqrt(2^14),
# under 1%; small sets are kept as exact hash lists by the sketch.
HLL_LG_K = 14


def approx_orders_per_location_day(named_orders: DataFrame) -> DataFrame:
    """Order lines (exact) and distinct orders (HLL sketch) per location and day.

    Colliding hashes only lower a sketch's estimate of a small set, so the larger of two sketches
    over differently salted ids is the count itself there.
    """
    sketched = lambda ids: F.hll_sketch_estimate(F.hll_sketch_agg(ids, HLL_LG_K))
    return (named_orders.where(F.col("order_id").isNotNull())
            .groupBy("location_name", F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.greatest(sketched(F.col("order_id")), sketched(F.concat("order_id", F.lit("+"))))
                 .cast("bigint").alias("distinct_orders")))


def _seconds_between(later: str, earlier: str) -> F.Column:
    return F.floor(micros_between(later, earlier) / 1_000_000).cast("bigint")


def load_lag_quantiles(raw: RawTables) -> DataFrame:
    """Arrival delay (load time - event time, seconds) per raw event table: p50/p90/p99."""
    def one(name: str, df: DataFrame) -> DataFrame:
        lag = df.where(F.col("CreatedAt").isNotNull()).select(
            _seconds_between("LoadedAt", "CreatedAt").alias("lag"))
        q = F.percentile_approx("lag", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
        return (lag.agg(F.count(F.lit(1)).alias("lagged_rows"), q.alias("_q"),
                        F.max("lag").alias("max_lag"))
                .select(F.lit(name).alias("table_name"), "lagged_rows",
                        F.col("_q")[0].cast("bigint").alias("p50"),
                        F.col("_q")[1].cast("bigint").alias("p90"),
                        F.col("_q")[2].cast("bigint").alias("p99"), "max_lag"))

    return (one("src_orders", raw.orders)
            .unionByName(one("src_inventory_transitions", raw.transitions))
            .unionByName(one("src_inventory_counts", raw.counts)))


def shelf_life_at_sale_quantiles(order_facts: DataFrame) -> DataFrame:
    """Share of shelf life elapsed at sale, per food category: quartiles."""
    life = F.datediff("expiry_date", "production_date")
    elapsed = (F.datediff(F.to_date("created_at"), "production_date") / life).cast("double")
    rows = (order_facts.where(F.col("production_date").isNotNull() & F.col("expiry_date").isNotNull()
                              & (F.col("expiry_date") > F.col("production_date")))
            .select("food_category", elapsed.alias("elapsed")))
    q = F.percentile_approx("elapsed", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (rows.groupBy("food_category")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("food_category", "lines", F.col("_q")[0].alias("p25"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")))
