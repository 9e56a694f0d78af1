"""Join helpers that keep fact-to-dimension lookups balanced across tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NULL_KEY_SHARES = 4096


def key_share(key: str, salt: list[str] | None = None) -> Column:
    """A number from the key for a row with one; for a row without, one of many below 0.

    A NULL key never matches in an equi-join, but a shuffle would still send every NULL row to
    the same task.  Joined on this number too, such rows spread out, and as a dimension's numbers
    are all 0 or more they match none.  It comes from the row's own columns, so a rerun task gets it again.
    It must differ between the dimension's rows: Spark turns a constant into a filter and spreads nothing.
    """
    share = F.pmod(F.xxhash64(key), F.lit(_NULL_KEY_SHARES))
    if salt is None:
        return share
    return F.when(F.col(key).isNull(), -1 - F.pmod(F.xxhash64(*salt), F.lit(_NULL_KEY_SHARES))).otherwise(share)


def left_lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                salt: list[str] | None = None) -> DataFrame:
    """``fact LEFT JOIN dim ON fact_key = dim_key``; the dimension key is dropped.

    Which side is broadcast is left to Spark's size check
    (``spark.sql.autoBroadcastJoinThreshold``, re-checked at run time by adaptive
    execution).  For a dimension that grows with the data, and so may be joined by a
    shuffle, pass ``salt``: NULL fact keys are then spread over many partitions instead of
    one.  Such a join keeps as many partitions as the session asks for: adaptive execution would
    merge them up to 64 MB of shuffled data, and sorting that takes some 15 times the memory in one task.
    Without ``salt``, a hot key on the fact side is split by adaptive skew-join handling.
    """
    if salt is None:
        return fact.join(dim, F.col(fact_key) == F.col(dim_key), how="left").drop(dim_key)
    left = fact.withColumns({"_key": F.coalesce(F.col(fact_key), F.lit("")), "_share": key_share(fact_key, salt)})
    parts = int(dim.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    right = dim.withColumnRenamed(dim_key, "_key").withColumn("_share", key_share("_key")).repartition(parts, "_key", "_share")
    return left.join(right, on=["_key", "_share"], how="left").drop("_key", "_share")
