"""Lookups of fact rows in a dimension too large to send to every task."""

import pytest
from pyspark.sql import functions as F

from larder.functions.joins import left_lookup


@pytest.fixture()
def shuffled(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _sales(spark, rows):
    return spark.range(rows).select("id", F.when(F.col("id") % 2 == 0, F.concat(F.lit("lot "), F.col("id") % 50)).alias("lot"))


def _lots(spark):
    names = [(f"lot {n}", n) for n in range(0, 40)] + [("", -1), (None, -2), ("lot 4", 104)]
    return spark.createDataFrame(names, "_b string, made int")


def test_rows_without_a_key_spread_and_partitions_stay_apart(shuffled):
    found = left_lookup(_sales(shuffled, 4000), _lots(shuffled), "lot", "_b", ["id"])
    sizes = found.where("lot is null").groupBy(F.spark_partition_id().alias("part")).count().collect()
    assert len(sizes) == 8 and max(r["count"] for r in sizes) < 500
    assert found.rdd.getNumPartitions() == 8


def test_lookup_equals_a_plain_left_join(shuffled):
    sales, lots = _sales(shuffled, 400), _lots(shuffled)
    found = left_lookup(sales, lots, "lot", "_b", ["id"])
    plain = sales.join(lots, F.col("lot") == F.col("_b"), "left").drop("_b")
    assert found.columns == plain.columns and sorted(map(repr, found.collect())) == sorted(map(repr, plain.collect()))
