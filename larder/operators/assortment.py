"""Which products customers buy in the same purchase, for choosing what a fridge holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def products_bought_together(order_facts: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of products held by at least one purchase, with their lift over chance.

    A purchase becomes one sorted set of product ids, never larger than the range of products.  It
    then counts once for each of its products and each pair of them, in one aggregate that is summed
    before its shuffle.
    """
    baskets = (order_facts.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
               .groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("held")))
    first = baskets.select("held", F.posexplode("held").alias("at", "a"))
    pairs = first.select("a", F.explode(F.slice("held", F.col("at") + 1, F.size("held"))).alias("b"))
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    single = counts.where(F.col("a") == F.col("b"))
    names = products.groupBy("product_id").agg(F.max("product_name").alias("name"))

    def side(key: str) -> DataFrame:
        held = single.select(F.col("a").alias(key), F.col("n").alias(f"purchases_{key}"))
        named = names.select(F.col("product_id").alias(key), F.col("name").alias(f"product_name_{key}"))
        return held.join(named, key, "left")

    purchases = baskets.agg(F.count(F.lit(1)).alias("purchases"))
    together = counts.where(F.col("a") < F.col("b")).join(side("a"), "a").join(side("b"), "b")
    lift = F.col("n").cast("double") * F.col("purchases") / (F.col("purchases_a").cast("double") * F.col("purchases_b"))
    return (together.join(F.broadcast(purchases))   # one row
            .select(F.col("a").alias("product_id_a"), F.col("b").alias("product_id_b"), "product_name_a", "product_name_b",
                    F.col("n").alias("purchases_together"), "purchases_a", "purchases_b", lift.alias("lift")))
