"""Stored tables as plain Parquet: one folder for each load, complete once Spark has written its ``_SUCCESS`` file.

``<root>/<table>/version=<v>/load=<n>`` holds what one Spark job wrote.  Replacing a table starts a new version;
appending adds a load to the newest one.  Readers take the complete loads of the newest version, so they see
a replacement or an append as a whole or not at all, and what a crashed job left behind is passed over.  Nothing is
deleted or written twice: older versions stay until their owner removes them.

Tables whose rows are renewed by key (or by day) are appended too.  :meth:`Warehouse.read_newest` gives, for each key,
the rows of the last load that holds it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_work_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh folder for one run, under the cluster's ``spark.checkpoint.dir``.

    The checkpoint folder is the storage every executor shares.  Only a session running in
    local mode without that setting gets one set to a new local temporary folder; on a
    cluster the setting is required, since a machine-local folder would not be shared.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="larder-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


class Warehouse:
    """A folder of stored tables.  Each table has one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
            spark.sparkContext.setCheckpointDir(f"{self.root}/_checkpoints")

    def _folders(self, name: str, inside: str = "") -> list[tuple[int, str]]:
        """(version, load) of the load folders, or of those that hold a file called ``inside``."""
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}/version=*/load=*{inside}")
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        parts = [str(status.getPath()).removesuffix(inside).split("/")[-2:] for status in found or []]
        return sorted((int(version.split("=")[1]), load.split("=")[1]) for version, load in parts)

    def loads(self, name: str) -> list[str]:
        """The folders that make up the table now, oldest first."""
        complete = self._folders(name, "/_SUCCESS")
        return [f"{self.root}/{name}/version={v}/load={n}" for v, n in complete if v == complete[-1][0]]

    def exists(self, name: str) -> bool:
        return bool(self.loads(name))

    def read(self, name: str, schema: str | None = None, numbered: bool = False) -> DataFrame:
        """The table; a column that a later load added is NULL in the older rows.

        ``schema`` is needed only for a partitioned table that may have no rows.  ``numbered`` keeps the column ``load``.
        """
        loads = self.loads(name)
        if not loads:
            raise FileNotFoundError(f"table {name!r} has no complete load under {self.root}")
        reader = self.spark.read.option("basePath", loads[0].rsplit("/", 1)[0]).option("mergeSchema", len(loads) > 1)
        rows = (reader.schema(schema) if schema else reader).parquet(*loads)
        return rows if numbered else rows.drop("load")

    def read_newest(self, name: str, keys: list[str], schema: str | None = None) -> DataFrame:
        """For each value of ``keys`` the rows of the last load that holds it.

        Only the keys of the later loads are compared, not the whole table with itself.
        """
        loads = self.loads(name)
        if len(loads) < 2:
            return self.read(name, schema)
        rows = self.read(name, schema and f"{schema}, load string", numbered=True)
        renewed = (rows.where(F.col("load") > F.lit(loads[0].rsplit("=", 1)[1]).cast(rows.schema["load"].dataType))
                   .groupBy(*[F.col(key).alias(f"_{key}") for key in keys]).agg(F.max("load").alias("_load")))
        same = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
        return (rows.join(renewed, same, "left").where(F.col("_load").isNull() | (F.col("_load") == F.col("load")))
                .select(*[c for c in rows.columns if c != "load"]))

    def high_water_mark(self, name: str, column: str):
        """Largest value of ``column`` in the stored table; None if empty or absent."""
        return self.read(name).agg(F.max(column)).first()[0] if self.exists(name) else None

    def _write(self, rows: DataFrame, folder: str, partition_by: str | None, sort_within: list[str] | None) -> None:
        if partition_by:
            # Rows of one partition together, but a large partition in several tasks and files.
            rows = rows.hint("rebalance", F.col(partition_by))
        if sort_within:
            rows = rows.sortWithinPartitions(*sort_within)
        writer = rows.write.partitionBy(partition_by) if partition_by else rows.write
        writer.parquet(folder)

    def overwrite(self, name: str, rows: DataFrame, partition_by: str | None = None, sort_within: list[str] | None = None) -> None:
        """Replace the whole table."""
        version = max((v for v, _ in self._folders(name)), default=0) + 1
        self._write(rows, f"{self.root}/{name}/version={version}/load={0:08d}", partition_by, sort_within)

    def append(self, name: str, rows: DataFrame, once: str | None = None, partition_by: str | None = None,
               sort_within: list[str] | None = None) -> bool:
        """Add rows; with a name for ``once``, an append of that name is made at most once.  Returns whether it was made."""
        if once and any(load.endswith(f"-{once}") for _, load in self._folders(name, "/_SUCCESS")):
            return False
        complete = self._folders(name, "/_SUCCESS")
        version = complete[-1][0] if complete else max((v for v, _ in self._folders(name)), default=0) + 1
        number = max((int(load.split("-")[0]) for v, load in self._folders(name) if v == version), default=-1) + 1
        load = f"{number:08d}" + (f"-{once}" if once else "")
        self._write(rows, f"{self.root}/{name}/version={version}/load={load}", partition_by, sort_within)
        return True
