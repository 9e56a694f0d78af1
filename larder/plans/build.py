"""Build the stored model: staging, dimensions, facts and ledger, in dependency order.

Four tables load incrementally by a high-water mark on ``created_at``: staged orders,
movements and counts, and the order facts.  A load appends only rows strictly newer than
the target's largest stored time (all rows when the target is empty or its mark is NULL);
nothing is updated or deduplicated, so rows arriving late or at the mark's exact time are
skipped (see the late-row audit).  The other eleven tables are replaced in full, each step
reading the stored result of the step before.

Every write is complete or not there at all (:mod:`larder.sources.storage`).  A run that stops part-way
can simply be started again: what it left unfinished is passed over, and re-running an incremental load
appends nothing twice because its mark is read again from the stored target.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.ledger import stock_ledger
from larder.operators.quality import quality_report
from larder.operators.staging import (Staged, stage_batches, stage_counts, stage_locations,
                                      stage_orders, stage_products, stage_stages,
                                      stage_transitions)
from larder.operators.star import (Dims, Facts, batch_dim, count_facts, location_dim,
                                   order_facts, product_dim, stage_dim, transition_facts)
from larder.functions.columns import ts_literal
from larder.sources.raw import RawTables
from larder.sources.storage import Warehouse

STAGED_TABLES = ["stg_orders", "stg_inventory_transitions", "stg_inventory_counts",
                 "stg_product_item_supplier_batches", "stg_products", "stg_inventory_stages",
                 "stg_locations"]
DIM_TABLES = ["dim_products", "dim_locations", "dim_inventory_stages",
              "dim_product_item_supplier_batches"]
FACT_TABLES = ["fct_orders", "fct_inventory_transitions", "fct_inventory_counts"]
LEDGER_TABLE = "fct_inventory_events"
ALL_TABLES = [*STAGED_TABLES, *DIM_TABLES, *FACT_TABLES, LEDGER_TABLE]
INCREMENTAL_TABLES = {"stg_orders", "stg_inventory_transitions", "stg_inventory_counts",
                      "fct_orders"}
QUALITY_TABLE = "quality_report"
Load = Callable[[Warehouse, str, DataFrame], None]


def load_incremental(wh: Warehouse, name: str, rows: DataFrame, time_col: str = "created_at") -> None:
    """Append rows newer than the target's high-water mark (all rows if it has none)."""
    mark = wh.high_water_mark(name, time_col)
    if mark is not None:
        rows = rows.where(F.col(time_col) > ts_literal(mark))
    wh.append(name, rows)


def _with_print(rows: DataFrame) -> DataFrame:
    """Add 128 bits that equal rows share.  NULLs are numbered too, as the hash passes over them."""
    names = rows.columns
    nulls = F.concat(*[F.when(F.col(name).isNull(), "1").otherwise("0") for name in names])
    return rows.withColumns({"_print": F.xxhash64(nulls, *names), "_print2": F.xxhash64(*reversed(names), nulls)})


def load_missing(wh: Warehouse, name: str, rows: DataFrame, time_col: str = "created_at") -> None:
    """Append the rows that the target lacks, counting copies; its stored rows stay in place.

    Fingerprints of all rows are compared first, since whole rows are many times wider.  Those that the target has
    too few of are stored, so that Spark knows how few they are, and only their rows are compared as a whole.
    """
    if not wh.exists(name):
        wh.append(name, rows)
        return
    prints = ["_print", "_print2"]
    source, stored = _with_print(rows), _with_print(wh.read(name).select(*rows.columns))
    count = lambda some, sign: some.select(*prints, F.col(time_col).alias("_at"), F.lit(sign).alias("_n"))
    wh.overwrite(f"{name}_lacking", count(source, 1).unionByName(count(stored, -1)).groupBy(*prints, "_at").agg(F.sum("_n").alias("_n"))
                 .where("_n > 0").drop("_n"))
    lacking = wh.read(f"{name}_lacking")
    # The times alone go first: Spark filters by them before it looks up dimensions.
    times = lacking.select("_at").distinct()
    short = lambda some: (some.join(times, F.col(time_col).eqNullSafe(F.col("_at")), "left_semi")
                          .join(lacking, prints, "left_semi").drop(*prints))
    wh.append(name, short(source).exceptAll(short(stored)))


def _store(wh: Warehouse, name: str, rows: DataFrame, load: Load) -> DataFrame:
    if name in INCREMENTAL_TABLES:
        load(wh, name, rows)
    else:
        wh.overwrite(name, rows)
    return wh.read(name)


def build(raw: RawTables, wh: Warehouse, load: Load = load_incremental) -> DataFrame:
    """Run the whole build into ``wh``; returns the stored quality report of staging.

    ``load`` adds rows to the four incremental tables: those newer than the mark, or with
    :func:`load_missing` all that are not stored yet.
    Failed quality checks are reported, not raised: the caller decides what to stop.
    """
    staged_rows = {
        "stg_orders": stage_orders(raw.orders),
        "stg_inventory_transitions": stage_transitions(raw.transitions),
        "stg_inventory_counts": stage_counts(raw.counts),
        "stg_product_item_supplier_batches": stage_batches(raw.batches),
        "stg_products": stage_products(raw.products),
        "stg_inventory_stages": stage_stages(raw.stages),
        "stg_locations": stage_locations(raw.locations),
    }
    stored = {name: _store(wh, name, rows, load) for name, rows in staged_rows.items()}
    staged = Staged(orders=stored["stg_orders"], transitions=stored["stg_inventory_transitions"],
                    counts=stored["stg_inventory_counts"],
                    batches=stored["stg_product_item_supplier_batches"],
                    products=stored["stg_products"], stages=stored["stg_inventory_stages"],
                    locations=stored["stg_locations"])
    wh.overwrite(QUALITY_TABLE, quality_report(staged))

    dims = Dims(products=_store(wh, "dim_products", product_dim(staged.products), load),
                locations=_store(wh, "dim_locations", location_dim(staged.locations), load),
                stages=_store(wh, "dim_inventory_stages", stage_dim(staged.stages), load),
                batches=_store(wh, "dim_product_item_supplier_batches",
                               batch_dim(staged.batches), load))
    facts = Facts(
        orders=_store(wh, "fct_orders", order_facts(staged.orders, dims), load),
        transitions=_store(wh, "fct_inventory_transitions",
                           transition_facts(staged.transitions, dims), load),
        counts=_store(wh, "fct_inventory_counts", count_facts(staged.counts, dims), load))
    _store(wh, LEDGER_TABLE, stock_ledger(facts), load)
    return wh.read(QUALITY_TABLE)


def table_counts(wh: Warehouse, tables: list[str] | None = None) -> DataFrame:
    """Row count of each stored table, as one small DataFrame (one job, no collect)."""
    frames = [wh.read(t).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(t).alias("table_name"), "row_count") for t in tables or ALL_TABLES]
    return reduce(lambda a, b: a.unionByName(b), frames)


def backfill(raw: RawTables, wh: Warehouse) -> DataFrame:
    """Add the rows that the high-water marks skipped and renew the tables that depend on them.

    One row for each incremental table: rows stored before, rows added, rows stored now.
    """
    tables = sorted(INCREMENTAL_TABLES)
    before = table_counts(wh, tables).withColumnRenamed("row_count", "rows_before").checkpoint()
    build(raw, wh, load=load_missing)
    return (before.join(table_counts(wh, tables), "table_name")
            .select("table_name", "rows_before", (F.col("row_count") - F.col("rows_before")).alias("rows_added"), "row_count"))
