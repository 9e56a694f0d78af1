"""The stock ledger: every stock event of a fridge, batch and product with its balance.

Events come from four sources: receipts into a sale stage (+), exits from a sale stage
(-, typed by the destination stage), sales (-) and manual counts (the absolute quantity
found).  Walking one key K = (location name, batch id, product id) in the pinned event
order (:func:`larder.functions.ledger_order`), a count sets the balance and every other
event adds its change.  The balance is NULL until K has seen a count or a non-NULL change;
it may go negative, and expiry removes nothing.

A key with a product is one production lot in one fridge, so the ledger walks each key in one
window.  Events without a product share keys that grow with the data; the ledger leaves them out,
and only the reset groups, which keep them, use a two-level count: rows are counted in chunks of one
key and one day, and the total of each chunk is carried over to the next days.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import (COUNT_TYPE, SALE_TYPE, SOLD_TYPE, STOCK_ADDED_TYPE,
                                      event_kind, ledger_order, ts_literal)
from larder.operators.staging import BATCH
from larder.operators.star import Facts

EVENT_COLUMNS = ["location_name", "event_at", BATCH, "product_id", "product_name",
                 "transition_type", "stock_change"]
KEY = ["location_name", BATCH, "product_id"]
LEDGER_COLUMNS = ["location_name", BATCH, "product_id", "product_name", "event_at",
                  "last_transition_type", "stock_change", "current_stock"]


# ------------------------------------------------------------------- events
def inflow_events(transition_facts: DataFrame, sale_stage: str = SALE_TYPE) -> DataFrame:
    """Moves into a sale stage, summed per destination, instant, batch and product."""
    return (transition_facts.where(F.col("to_stage") == sale_stage)
            .groupBy(F.col("to_location_name").alias("location_name"),
                     F.col("created_at").alias("event_at"), BATCH, "product_id", "product_name")
            .agg(F.sum("amount").alias("stock_change"))
            .select("location_name", "event_at", BATCH, "product_id", "product_name",
                    F.lit(STOCK_ADDED_TYPE).alias("transition_type"), "stock_change"))


def outflow_events(transition_facts: DataFrame, sale_stage: str = SALE_TYPE) -> DataFrame:
    """Moves out of a sale stage, negated, typed by the destination stage (may be NULL).

    Transfers between fridges appear here typed 'sale' and as a receipt at the other end.
    """
    return (transition_facts.where(F.col("from_stage") == sale_stage)
            .groupBy(F.col("from_location_name").alias("location_name"),
                     F.col("created_at").alias("event_at"), BATCH, "product_id", "product_name",
                     F.col("to_stage").alias("transition_type"))
            .agg((-F.sum("amount")).alias("stock_change"))
            .select(*EVENT_COLUMNS))


def sale_events(order_facts: DataFrame) -> DataFrame:
    """All order lines, negated and summed per location, instant, batch and product.

    A refund (amount -1) adds a unit; NULL amounts are skipped, all-NULL gives NULL.
    """
    return (order_facts
            .groupBy("location_name", F.col("created_at").alias("event_at"), BATCH,
                     "product_id", "product_name")
            .agg((-F.sum("amount")).alias("stock_change"))
            .select("location_name", "event_at", BATCH, "product_id", "product_name",
                    F.lit(SOLD_TYPE).alias("transition_type"), "stock_change"))


def count_events(count_facts: DataFrame) -> DataFrame:
    """Every count row (not merged) carrying the absolute counted quantity."""
    return count_facts.select("location_name", F.col("created_at").alias("event_at"), BATCH,
                              "product_id", "product_name",
                              F.lit(COUNT_TYPE).alias("transition_type"),
                              F.col("amount").alias("stock_change"))


def stock_events(facts: Facts, sale_stage: str = SALE_TYPE) -> DataFrame:
    """Bag union of the four event kinds."""
    return (inflow_events(facts.transitions, sale_stage)
            .unionByName(outflow_events(facts.transitions, sale_stage))
            .unionByName(sale_events(facts.orders))
            .unionByName(count_events(facts.counts)))


def key_id(columns: list[str] | None = None) -> Column:
    """A NULL-free struct identifying K, or other ``columns`` (NULLs kept distinct from empty text).

    Equi-joins and semi-joins on it match a NULL key part with NULL, as the ledger's
    grouping does.
    """
    columns = columns or KEY
    return F.struct(*[F.coalesce(F.col(k), F.lit("")).alias(f"v{i}") for i, k in enumerate(columns)],
                    *[F.col(k).isNull().alias(f"n{i}") for i, k in enumerate(columns)])


# ------------------------------------------------------------ running scan
_NO_DAY = -(2 ** 31)   # stand-in day number for NULL times: sorts before every real day


def _chunk_key_exprs(keys: list[str]) -> dict[str, Column]:
    """NULL-free columns encoding K (values plus a NULL mask) and the day of ``event_at``.

    Equi-joins never match NULLs, so K and the day are encoded as NULL-free columns that
    the merge, the windows and the chunk join all partition on (one shuffle serves all).
    """
    cols = {f"_k{i}": F.coalesce(F.col(k).cast("string"), F.lit("")) for i, k in enumerate(keys)}
    cols["_kn"] = sum((F.col(k).isNull().cast("int") * (1 << i) for i, k in enumerate(keys)),
                      F.lit(0))
    cols["_kd"] = F.coalesce(F.datediff(F.to_date("event_at"), F.lit("1970-01-01").cast("date")),
                             F.lit(_NO_DAY))
    return cols


def _key_columns(events: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str], str]:
    """Add the chunk key columns unless the events already carry them."""
    cols = _chunk_key_exprs(keys)
    if not set(cols) <= set(events.columns):
        events = events.withColumns(cols)
    return events, [*cols][:-1], "_kd"


def running_count(rows: DataFrame, flag_col: str, out_col: str = "_seq",
                  type_col: str = "last_transition_type") -> DataFrame:
    """Add the number of rows with ``flag_col`` true at or before each row, per key.

    Rows are walked in ledger order.  The count is taken per (key, day) chunk and carried across
    days through per-chunk totals, so one key's rows are spread over many tasks; the totals come
    from an aggregate, not a second sort.
    """
    df, kcols, dcol = _key_columns(rows.withColumn("_kind", event_kind(type_col)), KEY)
    flag = F.coalesce(F.col(flag_col), F.lit(False)).cast("long")
    chunk = (Window.partitionBy(*kcols, dcol)
             .orderBy(*ledger_order(type_col, "_kind"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = Window.partitionBy(*kcols).orderBy(dcol).rowsBetween(Window.unboundedPreceding, -1)
    totals = (df.groupBy(*kcols, dcol).agg(F.sum(flag).alias("_n"))
              .select(*kcols, dcol, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    return (df.withColumn("_local", F.sum(flag).over(chunk))
            .join(totals, on=[*kcols, dcol], how="inner")
            .withColumn(out_col, F.col("_before") + F.col("_local"))
            .drop(*kcols, dcol, "_kind", "_local", "_before"))


def reset_groups(events: DataFrame) -> DataFrame:
    """Stock events numbered by how many counts of their key came at or before them.

    A count without an amount resets nothing and is not counted.
    """
    manual = F.when(F.col("transition_type") == COUNT_TYPE, F.col("stock_change"))
    rows = events.withColumn("manual_stock", manual).withColumn("_resets", F.col("manual_stock").isNotNull())
    return (running_count(rows, "_resets", "reset_group", "transition_type")
            .select(*EVENT_COLUMNS, "manual_stock", "reset_group"))


def events_until(events: DataFrame, until) -> DataFrame:
    """Events that can affect balances at or before ``until`` (NULL times come first)."""
    return events.where((F.col("event_at") <= ts_literal(until)) | F.col("event_at").isNull())


def event_rows(facts: Facts, sale_stage: str = SALE_TYPE) -> DataFrame:
    """Unmerged stock event rows of all kinds, tagged by kind, with signed amounts.

    A movement may give both a receipt (into a sale stage) and an outflow (out of one).  Facts with
    a load time give event rows with one.
    """
    tr = facts.transitions
    more = [c for c in tr.columns if c == "loaded_at"]
    inflow = F.when(tr["to_stage"] == sale_stage, F.struct(
        F.lit("in").alias("_tag"), tr["to_location_name"].alias("location_name"),
        F.lit(STOCK_ADDED_TYPE).alias("transition_type"), tr["amount"].alias("_amount")))
    outflow = F.when(tr["from_stage"] == sale_stage, F.struct(
        F.lit("out").alias("_tag"), tr["from_location_name"].alias("location_name"),
        tr["to_stage"].alias("transition_type"), (-tr["amount"]).alias("_amount")))
    moves = (tr.select(F.col("created_at").alias("event_at"), BATCH, "product_id", "product_name", *more,
                       F.explode(F.filter(F.array(inflow, outflow), lambda e: e.isNotNull()))
                       .alias("_e"))
             .select("_e._tag", "_e.location_name", "event_at", BATCH, "product_id",
                     "product_name", "_e.transition_type", "_e._amount", *more))
    sales = facts.orders.select(F.lit("sold").alias("_tag"), "location_name",
                                F.col("created_at").alias("event_at"), BATCH, "product_id",
                                "product_name", F.lit(SOLD_TYPE).alias("transition_type"),
                                (-F.col("amount")).alias("_amount"), *more)
    counts = facts.counts.select(F.lit("count").alias("_tag"), "location_name",
                                 F.col("created_at").alias("event_at"), BATCH, "product_id",
                                 "product_name", F.lit(COUNT_TYPE).alias("transition_type"),
                                 F.col("amount").alias("_amount"), *more)
    return moves.unionByName(sales).unionByName(counts)


def merge_event_rows(rows: DataFrame, by_day: bool = False, versions: Sequence[str] = ()) -> DataFrame:
    """Merge tagged event rows into stock events, partitioned for the scan that follows.

    The rows are hash-partitioned once by location and batch, or with ``by_day`` by K and day; merging
    receipts, outflows and sales per instant is then a grouped sum within each partition, and the
    windows over K, or over the batches of one product name, need no further exchange.  Counts are not merged: they are grouped with their multiplicity
    and expanded again, so identical counts stay separate rows.  Rows that differ in a column of
    ``versions`` belong to different ledgers.
    """
    keys = _chunk_key_exprs(KEY) if by_day else {}
    # With a number given, adaptive execution does not merge the partitions: sorting and summing take some 15 times
    # the memory of the shuffled bytes, so merged ones would fill a task.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumns(keys).repartition(parts, *(keys or ["location_name", BATCH]))
    is_count = F.col("_tag") == "count"
    grouped = (rows.withColumn("_count_amount", F.when(is_count, F.col("_amount")))
               .groupBy(*keys, *versions, "_tag", "location_name", "event_at", BATCH, "product_id",
                        "product_name", "transition_type", "_count_amount")
               .agg(F.sum("_amount").alias("_sum"), F.count(F.lit(1)).alias("_n")))
    copies = F.when(F.col("_tag") == "count", F.col("_n")).otherwise(F.lit(1))
    return grouped.select(
        *keys, *versions, "location_name", "event_at", BATCH, "product_id", "product_name",
        "transition_type",
        F.when(F.col("_tag") == "count", F.col("_count_amount")).otherwise(F.col("_sum"))
        .alias("stock_change"),
        F.explode(F.array_repeat(F.lit(0), copies.cast("int"))).alias("_copy")).drop("_copy")


def merged_events(facts: Facts, until: str | _dt.datetime | None = None,
                  sale_stage: str = SALE_TYPE) -> DataFrame:
    """The rows of :func:`stock_events`, partitioned for the chunked scan with one shuffle."""
    rows = event_rows(facts, sale_stage)
    if until is not None:
        rows = events_until(rows, until)
    return merge_event_rows(rows, by_day=True)


def stock_ledger(facts: Facts, until: str | _dt.datetime | None = None,
                 sale_stage: str = SALE_TYPE, with_prior: bool = False,
                 with_next: bool = False, latest: bool = False, location: str | None = None,
                 product: str | None = None) -> DataFrame:
    """The ledger: one row per event with a product name, with its running balance.

    ``until`` drops events after that instant before the scan; balances of the remaining
    rows are unchanged, since a balance depends only on earlier events.  ``location`` and
    ``product`` (names) are part of a key or fixed by it, so they too filter the events.
    ``latest`` keeps only the last row of each key, which is all that a question about one
    moment needs.
    """
    rows = event_rows(facts, sale_stage).where(F.col("product_name").isNotNull())
    if until is not None:
        rows = events_until(rows, until)
    if location is not None:
        rows = rows.where(F.col("location_name") == location)
    if product is not None:
        rows = rows.where(F.col("product_name") == product)
    return ledger_from_events(merge_event_rows(rows), with_prior, with_next, latest)


def ledger_from_events(events: DataFrame, with_prior: bool = False,
                       with_next: bool = False, latest: bool = False, versions: Sequence[str] = ()) -> DataFrame:
    """Ledger rows from stock events, one ledger for each value of ``versions``; ``with_prior`` keeps ``prior_stock``, ``with_next`` keeps
    ``next_event_at`` and ``latest`` keeps only each key's last row.

    With the changes summed along a key, a count's amount less the sum so far is an offset that
    holds until the next count.  All windows share one sort.
    """
    walk = Window.partitionBy(*KEY, *versions).orderBy(*ledger_order(kind_col="_kind"))
    so_far = walk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_count = F.coalesce(F.col("transition_type") == COUNT_TYPE, F.lit(False))
    total, counted = F.coalesce("_total", F.lit(0)), F.when(is_count, F.col("stock_change"))
    # A count changes nothing by itself; one without an amount still shows that stock is known.
    change = F.when(~is_count, F.col("stock_change")).when(F.col("stock_change").isNull(), F.lit(0))
    rows = (events.where(F.col("product_name").isNotNull())
            .withColumn("_kind", event_kind())
            .withColumn("_total", F.sum(change).over(so_far))
            .withColumn("_offset", F.last(counted - total, ignorenulls=True).over(so_far))
            .withColumn("current_stock", F.coalesce(F.col("_offset") + total, "_total").cast("bigint")))
    extra = {}
    if with_prior:
        extra["prior_stock"] = F.lag("current_stock").over(walk)
    if with_next:
        extra["next_event_at"] = F.lead("event_at").over(walk)
    if latest:
        extra["_followed"] = F.lead(F.lit(True)).over(walk)
    rows = rows.withColumns(extra) if extra else rows
    rows = rows.where(F.col("_followed").isNull()) if latest else rows
    return rows.select("location_name", BATCH, "product_id", "product_name", "event_at",
                       F.col("transition_type").alias("last_transition_type"), "stock_change",
                       "current_stock", *[name for name in extra if name != "_followed"], *versions)
