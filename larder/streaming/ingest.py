"""Stream raw order lines into the staged orders table, exactly once.

Files landing in a folder are read with the declared raw schema, staged exactly like the
batch load, and appended through Spark's file sink, whose commit log makes every micro-
batch visible once and only once, across any number of stops and restarts.  No high-water
mark is applied, so late rows are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from larder.operators.staging import stage_orders
from larder.sources.schemas import ORDERS


def start_order_ingest(spark: SparkSession, landing: str, target: str, checkpoint: str,
                       available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(ORDERS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (stage_orders(reader.parquet(landing)).writeStream.format("parquet")
              .option("path", target).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The ingested rows; the file sink's log hides files of unfinished batches."""
    return spark.read.parquet(target)
