"""Hourly units sold per location, by event time, from streamed order lines.

Order lines are staged, named through the location dimension (a stream-static join) and summed
per hour within each micro-batch.  The sums of a micro-batch are appended once, under its batch
id, and summed up on reading.  No line is ever too late, and none is dropped because another one
is dated far ahead: there is no watermark and no state to expire.  :func:`sum_up`, run once a day, replaces the
sums of all micro-batches so far by one row for each location and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.functions.columns import hour_start
from larder.operators.staging import stage_orders
from larder.sources.schemas import ORDERS
from larder.sources.storage import Warehouse

HOURLY_TABLE = "hourly_sales_parts"
HOURLY_COLUMNS = ["location_name", "hour_start", "units", "lines"]


def hourly_sums(lines: DataFrame) -> DataFrame:
    """Units and lines per location and hour of named order lines with a time."""
    return (lines.where(F.col("created_at").isNotNull())
            .groupBy("location_name", hour_start("created_at").alias("hour_start"))
            .agg(F.sum("amount").alias("units"), F.count(F.lit(1)).alias("lines")))


def named_order_lines(spark: SparkSession, landing: str, locations: DataFrame,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The stream of staged order lines with their location names."""
    reader = spark.readStream.schema(ORDERS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return stage_orders(reader.parquet(landing)).join(
        locations.select("location_id", "location_name"), on="location_id", how="left")


def start_hourly_sales(spark: SparkSession, landing: str, locations: DataFrame, wh: Warehouse,
                       checkpoint: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Store each micro-batch's sums; a batch that runs again after a failure is stored once."""
    def store(lines: DataFrame, batch_id: int) -> None:
        wh.append(HOURLY_TABLE, hourly_sums(lines), once=f"batch{batch_id}")

    writer = (named_order_lines(spark, landing, locations, max_files_per_trigger)
              .writeStream.foreachBatch(store).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_hourly_sales(wh: Warehouse) -> DataFrame:
    """The sums of all micro-batches so far."""
    return (wh.read(HOURLY_TABLE).groupBy("location_name", "hour_start")
            .agg(F.sum("units").alias("units"), F.sum("lines").alias("lines")).select(*HOURLY_COLUMNS))


def sum_up(wh: Warehouse) -> None:
    """Store the sums so far as one load, while the stream is stopped."""
    wh.overwrite(HOURLY_TABLE, read_hourly_sales(wh))
