"""Data-quality checks: declared not-null and unique checks, references, name clashes.

Each check returns a DataFrame, so the caller decides whether a failure stops a build.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import name_key
from larder.operators.staging import BATCH, Staged
from larder.sources.raw import RawTables

# The declared checks on the staged tables: (table, id column reported, [(column, checks)]).
DECLARED_CHECKS = [
    ("stg_orders", "primary_key", [("primary_key", ("not_null", "unique")),
                                   ("order_id", ("not_null",)),
                                   ("created_at", ("not_null",))]),
    ("stg_product_item_supplier_batches", BATCH, [(BATCH, ("not_null", "unique"))]),
    ("stg_products", "product_id", [("product_id", ("not_null", "unique"))]),
    ("stg_inventory_stages", "inventory_stage_id", [("inventory_stage_id", ("not_null", "unique"))]),
    ("stg_locations", "location_id", [("location_id", ("not_null", "unique"))]),
    ("stg_inventory_transitions", "inventory_transition_id",
     [("inventory_transition_id", ("not_null", "unique")), ("amount", ("not_null",)),
      ("created_at", ("not_null",))]),
    ("stg_inventory_counts", "inventory_count_id",
     [("inventory_count_id", ("not_null", "unique")), ("amount", ("not_null",)),
      ("created_at", ("not_null",))]),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_violations(staged: Staged) -> DataFrame:
    """Every staged row failing a not-null check: table, column and the row's id."""
    tables = staged.by_table()
    frames = []
    for table, id_col, columns in DECLARED_CHECKS:
        for column, checks in columns:
            if "not_null" in checks:
                frames.append(tables[table].where(F.col(column).isNull()).select(
                    F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col(id_col).cast("string").alias("record_id")))
    return _union(frames)


def duplicate_keys(staged: Staged) -> DataFrame:
    """Values of unique-checked columns found in two or more staged rows, with counts."""
    tables = staged.by_table()
    frames = []
    for table, _, columns in DECLARED_CHECKS:
        for column, checks in columns:
            if "unique" in checks:
                frames.append(tables[table].where(F.col(column).isNotNull())
                              .groupBy(F.col(column).cast("string").alias("key_value"))
                              .agg(F.count(F.lit(1)).alias("occurrences"))
                              .where(F.col("occurrences") > 1)
                              .select(F.lit(table).alias("table_name"),
                                      F.lit(column).alias("column_name"), "key_value",
                                      "occurrences"))
    return _union(frames)


def quality_report(staged: Staged) -> DataFrame:
    """One row per declared check with its number of failures (0 = pass).

    not_null failures are rows with a NULL; unique failures are distinct non-NULL values
    occurring more than once.  Each table is scanned once for its not-null checks and once
    per unique column (an aggregate that Spark combines map-side).
    """
    tables = staged.by_table()
    frames = []
    for table, _, columns in DECLARED_CHECKS:
        df = tables[table]
        nn = [c for c, checks in columns if "not_null" in checks]
        counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in nn])
        frames.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.lit("not_null").alias("check_name"), F.col(c).cast("bigint").alias("failures"))
            for c in nn])).alias("r")).select("r.*"))
        for c, checks in columns:
            if "unique" in checks:
                dup = (df.where(F.col(c).isNotNull()).groupBy(c).count()
                       .where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("failures")))
                frames.append(dup.select(F.lit(table).alias("table_name"),
                                         F.lit(c).alias("column_name"),
                                         F.lit("unique").alias("check_name"), "failures"))
    return _union(frames)


# References between staged tables: (child table, column, parent table, parent column).
REFERENCES = [
    ("stg_orders", BATCH, "stg_product_item_supplier_batches", BATCH),
    ("stg_inventory_transitions", BATCH, "stg_product_item_supplier_batches", BATCH),
    ("stg_inventory_counts", BATCH, "stg_product_item_supplier_batches", BATCH),
    ("stg_orders", "location_id", "stg_locations", "location_id"),
    ("stg_inventory_stages", "location_id", "stg_locations", "location_id"),
    ("stg_inventory_transitions", "from_inventory_stage_id", "stg_inventory_stages",
     "inventory_stage_id"),
    ("stg_inventory_transitions", "to_inventory_stage_id", "stg_inventory_stages",
     "inventory_stage_id"),
    ("stg_inventory_counts", "inventory_stage_id", "stg_inventory_stages", "inventory_stage_id"),
    ("stg_product_item_supplier_batches", "product_id", "stg_products", "product_id"),
]


def foreign_key_violations(staged: Staged) -> DataFrame:
    """Per reference: child rows whose non-NULL id has no parent row, and distinct ids."""
    tables = staged.by_table()
    frames = []
    for child, column, parent, parent_col in REFERENCES:
        parents = tables[parent].select(F.col(parent_col).alias(column)).where(
            F.col(column).isNotNull()).distinct()
        orphans = (tables[child].select(column).where(F.col(column).isNotNull())
                   .join(parents, on=column, how="left_anti"))
        frames.append(orphans.agg(F.count(F.lit(1)).alias("orphans"),
                                  F.countDistinct(column).alias("orphan_values"))
                      .select(F.lit(child).alias("table_name"), F.lit(column).alias("column_name"),
                              F.lit(parent).alias("parent_table"), "orphans", "orphan_values"))
    return _union(frames)


def _name_clashes(df: DataFrame, id_col: str, name_col: str, extra: dict | None = None) -> DataFrame:
    named = df.where(F.col(name_col).isNotNull()).withColumn("name_key", name_key(name_col))
    per_exact = (named.groupBy(name_col).agg(F.countDistinct(id_col).alias("_ids"))
                 .where(F.col("_ids") > 1).select(name_key(name_col).alias("name_key"))
                 .distinct().withColumn("exact_clash", F.lit(True)))
    aggs = [F.countDistinct(id_col).alias("_n"), F.countDistinct(name_col).alias("variants")]
    aggs += [expr.alias(alias) for alias, expr in (extra or {}).items()]
    grouped = named.groupBy("name_key").agg(*aggs).where(F.col("_n") > 1)
    return (grouped.join(per_exact, on="name_key", how="left")
            .withColumn("exact_clash", F.coalesce("exact_clash", F.lit(False))))


def duplicate_location_names(raw: RawTables) -> DataFrame:
    """Names held by several locations, exactly or after trimming and lower-casing."""
    return _name_clashes(raw.locations, "LocationId", "LocationName").select(
        "name_key", F.col("_n").alias("locations"), "variants", "exact_clash")


def product_name_collisions(raw: RawTables) -> DataFrame:
    """Names held by several products, exactly or after trimming and lower-casing."""
    return _name_clashes(raw.products, "ProductId", "ProductName",
                         {"categories": F.countDistinct("FoodCategory")}).select(
        "name_key", F.col("_n").alias("products"), "variants", "categories", "exact_clash")


def dropped_batch_impact(raw: RawTables, staged: Staged) -> DataFrame:
    """Batches staging rejected, and how many staged facts refer to them."""
    dropped = (raw.batches.select(F.col("ProductItemSupplierBatchId").alias(BATCH))
               .where(F.col(BATCH).isNotNull()).distinct()
               .join(staged.batches.select(BATCH), on=BATCH, how="left_anti"))
    orders = staged.orders.groupBy(BATCH).agg(F.count(F.lit(1)).alias("order_lines"),
                                              F.sum("amount").alias("order_units"))
    moves = staged.transitions.groupBy(BATCH).agg(F.count(F.lit(1)).alias("transitions"))
    counts = staged.counts.groupBy(BATCH).agg(F.count(F.lit(1)).alias("counts"))
    out = (dropped.join(orders, on=BATCH, how="left").join(moves, on=BATCH, how="left")
           .join(counts, on=BATCH, how="left"))
    return out.select(BATCH, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                               for c in ["order_lines", "order_units", "transitions", "counts"]])


def late_row_audit(raw: RawTables) -> DataFrame:
    """Rows a high-water-mark load loses when rows arrive late, per incremental table.

    Loads are replayed one per distinct load time.  The mark before load i is the largest
    event time among rows loaded earlier; a row skipped by an earlier load lies at or below
    that load's mark, so the mark equals the largest event time among *all* rows of earlier
    loads.  The replay is therefore a running max over the distinct load times, taken within each
    day and carried over from the days before, joined back to the rows.
    """
    def audit(table: str, kept: DataFrame) -> DataFrame:
        day = F.to_date("loaded_at").alias("_day")
        per_load = kept.groupBy("loaded_at", day).agg(F.max("created_at").alias("_max"))
        before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
        days = kept.groupBy(day).agg(F.max("created_at").alias("_max")).select(   # one row for each day
            "_day", F.max("_max").over(before(Window.orderBy("_day"))).alias("_carried"))
        same_day = F.max("_max").over(before(Window.partitionBy("_day").orderBy("loaded_at")))
        marks = (per_load.withColumn("_same_day", same_day).join(days, "_day")
                 .select("loaded_at", F.greatest("_carried", "_same_day").alias("_mark")))
        t, m = F.col("created_at"), F.col("_mark")
        rows = kept.join(marks, on="loaded_at", how="left")
        return rows.agg(
            F.count(F.lit(1)).alias("rows_kept"),
            F.count(F.when(m.isNull() | (t > m), 1)).alias("rows_loaded"),
            F.count(F.when(t < m, 1)).alias("rows_skipped_earlier"),
            F.count(F.when(t == m, 1)).alias("rows_skipped_equal"),
            F.count(F.when(m.isNotNull() & t.isNull(), 1)).alias("rows_skipped_null_time"),
        ).select(F.lit(table).alias("table_name"), "*")

    def times(df: DataFrame) -> DataFrame:
        return df.select(F.col("CreatedAt").alias("created_at"), F.col("LoadedAt").alias("loaded_at"))

    return (audit("stg_orders", times(raw.orders.where(F.col("CreatedAt").isNotNull())))
            .unionByName(audit("stg_inventory_transitions",
                               times(raw.transitions.where(F.col("Amount") > 0))))
            .unionByName(audit("stg_inventory_counts",
                               times(raw.counts.where(F.col("Amount") >= 0)))))
