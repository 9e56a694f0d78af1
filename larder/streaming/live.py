"""Live stock per location and product, and low-stock alerts, from streamed raw events.

The three raw event tables arrive as files and are read as streams with declared schemas; the reference
tables (locations, products, batches, stages) are static.  Staging and the dimension lookups turn the
rows into stock events, and Spark keeps the events of each lot, one batch in one fridge, as keyed state.  A micro-batch
walks only the lots it brings rows for.  Each is walked again from its first event, because a
late row changes every balance after it, and a lot is small: it is delivered once and expires within days.

Lots share a state by the production day of their batch and a hash, since handing a state to Python costs far more
than walking a lot.  New rows concern recent days, so the states of older days stay as they are.

What comes out is a list of revisions: a balance or an alert that holds from now on (+1) or no longer (-1).  Spark's file
sink stores them exactly once, across stops and restarts, and shows a micro-batch as a whole.  Summed, they give the
stock and the alerts as they stand.
"""

from __future__ import annotations

import json
import zlib
from base64 import b64decode, b64encode
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from larder.functions.columns import COUNT_TYPE, SOLD_TYPE, STOCK_ADDED_TYPE
from larder.operators.ledger import event_rows
from larder.operators.staging import BATCH, stage_all
from larder.operators.star import build_dims, build_facts
from larder.sources.raw import RawTables
from larder.sources.schemas import COUNTS, ORDERS, TRANSITIONS

ALERT_COLUMNS = ["location_name", BATCH, "product_id", "product_name", "event_at", "last_transition_type", "current_stock"]
REVISIONS = (f"kind string, location_name string, {BATCH} string, product_id string, product_name string, event_at timestamp_ntz, "
             "last_transition_type string, current_stock bigint, revision int")
_REVISION_COLUMNS = ["kind", "location_name", BATCH, "product_id", "product_name", "at", "last_transition_type", "current_stock", "revision"]
SHARES = 64  # states of one production day
_KINDS = {STOCK_ADDED_TYPE: 0, SOLD_TYPE: 2, COUNT_TYPE: 3}


def _walk_order(row: tuple) -> tuple:
    """Ledger order within a lot, one product after the other; missing values come first."""
    product, _, at, kind, change = row
    return (product is not None, product or "", at is not None, at or 0, _KINDS.get(kind, 1), kind is not None, kind or "",
            change is not None, change or 0)


def balances(events: Iterable[list]) -> Iterator[tuple]:
    """(product id, product name, at, type, change, balance before, balance) of one lot's events in ledger order."""
    merged: dict[tuple, int | None] = {}
    for number, (product, name, at, tag, kind, amount) in enumerate(events):
        key = product, name, at, kind, tag, number if tag == "count" else None  # counts stay separate rows
        known = merged.get(key)
        merged[key] = amount if known is None else known if amount is None else known + amount
    rows = [(*key[:4], change) for key, change in merged.items()]
    rows.sort(key=_walk_order)
    product = stock = before = None
    for row in rows:
        if row[0] != product:
            product, stock, before = row[0], None, None
        change = row[4]
        if row[3] == COUNT_TYPE:
            stock = (stock or 0) if change is None else change
        elif change is not None:
            stock = (stock or 0) + change
        yield (*row, before, stock)
        before = stock


def _last_order(row: tuple) -> tuple:
    """Which of the rows of one product name and instant is the last."""
    product, _, _, kind, change, _, stock = row
    return (_KINDS.get(kind, 1), kind is not None, kind or "", change is not None, change or 0, product, stock is not None, stock or 0)


def standing(events: list[list]) -> Counter:
    """What holds after a lot's events: the last balance of each product name, and the alerts, with how often."""
    found, last = Counter(), {}
    for row in balances(events):
        product, name, at, kind, _, before, stock = row
        if stock is not None and stock <= 0 and (before is None or before > 0):
            found["alert", product, name, at, kind, stock] += 1
        if at is not None:
            known = last.get(name)
            if known is None or at > known[2] or at == known[2] and _last_order(row) > _last_order(known):
                last[name] = row
    for product, name, at, kind, _, _, stock in last.values():
        found["stock", product, name, at, kind, stock] += 1
    return found


def pack(lots: dict[tuple, list]) -> str:
    """The events of some lots as short text: Spark keeps the states of all lots in memory."""
    return b64encode(zlib.compress(json.dumps([*lots.items()], separators=(",", ":")).encode(), 1)).decode()


def unpack(text: str) -> dict[tuple, list]:
    """The lots of :func:`pack`, or of a checkpoint that holds them as plain JSON."""
    return {tuple(lot): events for lot, events in json.loads(text if text.startswith("[") else zlib.decompress(b64decode(text)))}


def revise(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add a micro-batch's events to their lots, and say what holds now and what no longer does."""
    lots = unpack(state.get[0]) if state.exists else {}
    new: dict[tuple, list] = {}
    for rows in batches:
        for location, batch, product, name, at, tag, kind, amount in json.loads(f"[{','.join(rows['event'])}]"):
            event = [product, name, at and int(at), tag, kind, amount and int(amount)]
            new.setdefault((location, batch), []).append(event)
    revisions = []
    for lot, events in new.items():
        known = lots.get(lot, [])
        lots[lot] = known + events
        changes = standing(lots[lot])
        if known:
            changes.subtract(standing(known))
        for (kind, *row), times in changes.items():
            revisions += [(kind, *lot, *row, 1 if times > 0 else -1)] * abs(times)
    state.update((pack(lots),))
    if revisions:
        columns = dict(zip(_REVISION_COLUMNS, map(list, zip(*revisions))))
        yield pd.DataFrame(columns | {name: pd.array(columns[name], "Int64") for name in ("at", "current_stock")})


def stock_revisions(spark: SparkSession, landing: dict[str, str], reference: RawTables,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The stream of revisions; ``landing`` gives the folder that each raw event table arrives in."""
    def arriving(name: str, schema) -> DataFrame:
        reader = spark.readStream.schema(schema)
        return (reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader).parquet(landing[name])

    raw = reference.replace(orders=arriving("src_orders", ORDERS), transitions=arriving("src_inventory_transitions", TRANSITIONS),
                            counts=arriving("src_inventory_counts", COUNTS))
    staged = stage_all(raw)
    dims = build_dims(staged)
    events = event_rows(build_facts(staged, dims)).where(F.col("product_name").isNotNull())
    made = dims.batches.groupBy(BATCH).agg(F.min("production_date").alias("made"))  # an event with a product has a batch
    at = F.unix_micros(F.col("event_at").cast("timestamp"))
    event = F.array("location_name", BATCH, "product_id", "product_name", at.cast("string"), "_tag", "transition_type",
                    F.col("_amount").cast("string"))
    share = F.pmod(F.xxhash64("location_name", BATCH), F.lit(SHARES))
    found = (events.join(made, BATCH)
             .select("made", share.alias("share"), F.to_json(event).alias("event"))
             .groupBy("made", "share")
             .applyInPandasWithState(revise, REVISIONS.replace("event_at timestamp_ntz", "at bigint"), "events string", "append",
                                     GroupStateTimeout.NoTimeout))
    return found.withColumn("event_at", F.timestamp_micros("at").cast("timestamp_ntz")).drop("at")


def start_live_stock(spark: SparkSession, landing: dict[str, str], reference: RawTables, target: str, checkpoint: str,
                     available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the revisions in the folder ``target``; progress and state are kept in ``checkpoint`` across restarts."""
    writer = (stock_revisions(spark, landing, reference, max_files_per_trigger).writeStream.format("parquet")
              .option("path", target).option("checkpointLocation", checkpoint).outputMode("append"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _revisions(spark: SparkSession, target: str, kind: str) -> DataFrame:
    return spark.read.schema(REVISIONS).parquet(target).where(F.col("kind") == kind)


def live_stock(spark: SparkSession, target: str) -> DataFrame:
    """Stock per location and product after the last micro-batch."""
    known = F.sum(F.when(F.col("current_stock").isNotNull(), F.col("revision")))
    return (_revisions(spark, target, "stock").groupBy("location_name", "product_name")
            .agg(F.sum("revision").alias("_lots"), F.when(known > 0, F.sum(F.col("current_stock") * F.col("revision"))).alias("current_stock"))
            .where(F.col("_lots") > 0).drop("_lots"))


def low_stock_alerts(spark: SparkSession, target: str) -> DataFrame:
    """The events that brought a balance to zero or below, as known after the last micro-batch."""
    holding = _revisions(spark, target, "alert").groupBy(*ALERT_COLUMNS).agg(F.sum("revision").cast("int").alias("_n")).where("_n > 0")
    return holding.select(*ALERT_COLUMNS, F.explode(F.array_repeat(F.lit(0), F.col("_n"))).alias("_copy")).drop("_copy")
