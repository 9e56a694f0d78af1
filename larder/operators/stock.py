"""Point-in-time stock: balances at a cutoff, at many cutoffs, and over intervals.

All cutoffs are inclusive; a bare date means 00:00 at the start of that day.  A question about one
moment needs only the last ledger row of each key (``stock_ledger(..., latest=True)``); it also
takes a whole ledger, such as a stored one.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.columns import COUNT_TYPE, SOLD_TYPE, event_kind, hours_between, ts_literal
from larder.operators.ledger import KEY, running_count
from larder.operators.staging import BATCH

GROUP = ["location_name", "product_name", BATCH]
Cutoff = str | _dt.datetime | _dt.date


def _last_row_struct() -> F.Column:
    """Struct ordered like the ledger order (ties broken by product id)."""
    return F.struct(F.col("event_at").alias("t"),
                    event_kind("last_transition_type").alias("k"),
                    F.col("last_transition_type").alias("y"),
                    F.col("stock_change").alias("c"),
                    F.col("product_id").alias("p"),
                    F.col("current_stock").alias("s"))


def _filtered(ledger: DataFrame, location: str | None, product: str | None) -> DataFrame:
    if location is not None:
        ledger = ledger.where(F.col("location_name") == location)
    if product is not None:
        ledger = ledger.where(F.col("product_name") == product)
    return ledger


def last_balances(rows: DataFrame, versions: Sequence[str] = ()) -> DataFrame:
    """The last ledger row per (location name, product name, batch), for each value of ``versions``."""
    last = rows.groupBy(*GROUP, *versions).agg(F.max(_last_row_struct()).alias("_m"))
    return last.select("location_name", BATCH, "product_name", F.col("_m.t").alias("event_at"),
                       F.col("_m.s").alias("current_stock"), *versions)


def batch_stock_as_of(ledger: DataFrame, as_of: Cutoff, location: str | None = None,
                      product: str | None = None) -> DataFrame:
    """Latest ledger row at or before ``as_of`` per (location name, product name, batch)."""
    return last_balances(_filtered(ledger, location, product).where(F.col("event_at") <= ts_literal(as_of)))


def stock_as_of(ledger: DataFrame, as_of: Cutoff, location: str | None = None,
                product: str | None = None) -> DataFrame:
    """Stock per (location name, product name) at ``as_of``, summed over batches.

    Zero and negative totals stay; pairs with no event yet are absent.  Sorted by both
    names, NULLs first.
    """
    return (batch_stock_as_of(ledger, as_of, location, product)
            .groupBy("location_name", "product_name")
            .agg(F.sum("current_stock").alias("current_stock"))
            .orderBy(F.col("location_name").asc_nulls_first(),
                     F.col("product_name").asc_nulls_first()))


def stock_by_category_as_of(ledger: DataFrame, products: DataFrame, as_of: Cutoff) -> DataFrame:
    """Stock per (location name, food category) at ``as_of``, and how many batches."""
    rows = ledger.where(F.col("event_at") <= ts_literal(as_of))
    last = (rows.groupBy("location_name", "product_id", BATCH)
            .agg(F.max(_last_row_struct()).alias("_m"))
            .select("location_name", "product_id", F.col("_m.s").alias("current_stock")))
    cats = products.select("product_id", "food_category")
    return (last.join(cats, on="product_id", how="left")
            .groupBy("location_name", "food_category")
            .agg(F.sum("current_stock").alias("current_stock"),
                 F.count(F.lit(1)).alias("batches")))


def _as_datetime(c: Cutoff) -> _dt.datetime:
    if isinstance(c, _dt.datetime):
        return c
    if isinstance(c, _dt.date):
        return _dt.datetime(c.year, c.month, c.day)
    return _dt.datetime.fromisoformat(str(c))


def first_cutoff(time: str, step: str) -> F.Column:
    """The first start of a day or month at or after a time, as a date."""
    start = F.to_date(time) if step == "day" else F.trunc(F.to_date(time), "month")
    after = F.date_add(start, 1) if step == "day" else F.to_date(F.add_months(start, 1))
    return F.when(F.col(time) > start.cast("timestamp_ntz"), after).otherwise(start)


def settled(ledger: DataFrame) -> DataFrame:
    """Ledger rows with a time, and as ``next_event_at`` the time from which another row counts.

    Of a batch in one fridge the last row counts, as in :func:`batch_stock_as_of`, even if the batch
    is listed under two products of one name and so has two balances.
    """
    order = [F.col("event_at"), event_kind("last_transition_type"),
             *[F.col(c).asc_nulls_first() for c in ("last_transition_type", "stock_change", "product_id", "current_stock")]]
    following = F.lead("event_at").over(Window.partitionBy(*GROUP).orderBy(*order))
    return ledger.where(F.col("event_at").isNotNull()).withColumn("next_event_at", following)


def stock_at_cutoffs(ledger: DataFrame, cutoffs: list[_dt.datetime], step: str) -> DataFrame:
    """Stock per (as_of, location name, product name) at 00:00 of every day or month in a row.

    The last row of a batch before a cutoff holds from there until the cutoff after the batch's next
    row.  It adds its balance at the one and takes it away at the other, so the stock of all
    cutoffs is a running sum over the cutoffs of one location and product.  ``balances`` counts the
    known balances in a sum; without any, the stock is NULL.
    """
    first, last = (F.lit(c.date()) for c in (min(cutoffs), max(cutoffs)))
    holding = (
        settled(ledger)
        .withColumns({"_from": F.greatest(first_cutoff("event_at", step), first),
                      "_to": F.when(F.col("next_event_at").isNotNull(),
                             F.greatest(first_cutoff("next_event_at", step), first))})
        .where((F.col("_from") <= last) & (F.col("_to").isNull() | (F.col("_to") > F.col("_from")))))
    known = F.col("current_stock").isNotNull().cast("int")
    change = lambda at, sign: F.struct(F.col(at).alias("at"), (F.col("current_stock") * sign).alias("stock"),
                                       (known * sign).alias("known"))
    changes = (
        holding.select("location_name", "product_name", F.explode(F.array(change("_from", 1), change("_to", -1))).alias("c"))
        .where(F.col("c.at") <= last)
        .groupBy("location_name", "product_name", "c.at").agg(F.sum("c.stock").alias("stock"), F.sum("c.known").alias("known")))
    over = Window.partitionBy("location_name", "product_name").orderBy("at")
    so_far = over.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.date_sub(F.lead("at").over(over), 1), last)
    every = F.expr("interval 1 day" if step == "day" else "interval 1 month")
    dates = F.transform(F.sequence("at", "_until", every), lambda date: date.cast("timestamp_ntz"))
    return (
        changes.withColumns({"_stock": F.sum("stock").over(so_far), "_known": F.sum("known").over(so_far), "_until": until})
        .select(F.explode(dates).alias("as_of"), "location_name",
                "product_name", F.when(F.col("_known") > 0, F.col("_stock")).alias("current_stock"),
                F.col("_known").alias("balances")))


def month_starts(first: Cutoff, last: Cutoff) -> list[_dt.datetime]:
    """00:00 on the first day of each month from ``first`` to ``last``, inclusive."""
    a, b = _as_datetime(first), _as_datetime(last)
    out, y, m = [], a.year, a.month
    while _dt.datetime(y, m, 1) <= b:
        if _dt.datetime(y, m, 1) >= a:
            out.append(_dt.datetime(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def day_starts(start: Cutoff, end: Cutoff) -> list[_dt.datetime]:
    a, b = _as_datetime(start), _as_datetime(end)
    a = _dt.datetime(a.year, a.month, a.day)
    return [a + _dt.timedelta(days=i) for i in range((b - a).days + 1)]


def stock_as_of_month_ends(ledger: DataFrame, first: Cutoff = "2023-02-01",
                           last: Cutoff = "2025-01-01") -> DataFrame:
    """Stock per location and product at 00:00 on the first day of every month."""
    return stock_at_cutoffs(ledger, month_starts(first, last), "month").select(
        "as_of", "location_name", "product_name", "current_stock")


def daily_stock(ledger: DataFrame, start: Cutoff, end: Cutoff) -> DataFrame:
    """Stock per (snapshot_date, location name, product name) at 00:00 of each date."""
    return stock_at_cutoffs(ledger, day_starts(start, end), "day").select(
        F.to_date("as_of").alias("snapshot_date"), "location_name", "product_name",
        "current_stock")


# ------------------------------------------------------------ per-row views
def stock_validity_intervals(ledger_with_next: DataFrame) -> DataFrame:
    """Each balance with the interval [valid_from, valid_to) during which it holds.

    ``valid_to`` is the key's next event time, which the chunked ledger scan provides
    (``stock_ledger(..., with_next=True)``), so no per-key window is needed here.
    """
    return ledger_with_next.select("location_name", BATCH, "product_id", "product_name",
                                   F.col("event_at").alias("valid_from"),
                                   F.col("next_event_at").alias("valid_to"), "current_stock")


def stockout_hours(intervals: DataFrame) -> DataFrame:
    """Hours per key at zero or negative stock, over intervals with both ends known."""
    iv = intervals.where(F.col("valid_from").isNotNull() & F.col("valid_to").isNotNull())
    out_of_stock = F.col("current_stock") <= 0
    hours = hours_between("valid_to", "valid_from")
    return (iv.groupBy("location_name", BATCH, "product_id")
            .agg(F.coalesce(F.sum(F.when(out_of_stock, hours)), F.lit(0.0)).alias("stockout_hours"),
                 F.count(F.when(out_of_stock & (F.col("valid_to") > F.col("valid_from")), 1))
                 .alias("intervals")))


def count_discrepancies(ledger_with_prior: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Counts that disagree with the balance just before them, and negative balances."""
    led = ledger_with_prior
    if batch_id is not None:
        led = led.where(F.col(BATCH) == batch_id)
    cols = ["location_name", BATCH, "product_id", "product_name", "event_at"]
    is_count = F.col("last_transition_type") == COUNT_TYPE
    mismatch = led.where(is_count & (F.col("prior_stock").isNull()
                                     | (F.col("prior_stock") != F.col("current_stock"))))
    negative = led.where(F.col("current_stock") < 0)
    return (mismatch.select(*cols, F.lit("count_mismatch").alias("issue"), "prior_stock",
                            "current_stock")
            .unionByName(negative.select(*cols, F.lit("negative_balance").alias("issue"),
                                         "prior_stock", "current_stock")))


def _checked_counts(ledger_with_prior: DataFrame) -> DataFrame:
    return ledger_with_prior.where((F.col("last_transition_type") == COUNT_TYPE)
                                   & F.col("prior_stock").isNotNull())


def count_accuracy_by_location(ledger_with_prior: DataFrame) -> DataFrame:
    """Share of counts equal to the expected balance, and the mean absolute miss."""
    c = _checked_counts(ledger_with_prior)
    exact = F.col("current_stock") == F.col("prior_stock")
    return (c.groupBy("location_name")
            .agg(F.count(F.lit(1)).alias("counts"), F.count(F.when(exact, 1)).alias("exact_counts"),
                 F.avg(F.abs(F.col("current_stock") - F.col("prior_stock")).cast("double"))
                 .alias("mean_abs_error"))
            .select("location_name", "counts", "exact_counts",
                    (F.col("exact_counts") / F.col("counts")).cast("double").alias("accuracy"),
                    "mean_abs_error"))


def shrinkage_by_location_month(ledger_with_prior: DataFrame) -> DataFrame:
    """Units found missing (positive) or extra at counts, per location and month."""
    c = _checked_counts(ledger_with_prior).where(F.col("event_at").isNotNull())
    diff = F.col("prior_stock") - F.col("current_stock")
    return (c.groupBy("location_name", F.trunc(F.to_date("event_at"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("counts"), F.sum(diff).alias("shrinkage_units"),
                 F.count(F.when(F.col("current_stock") < F.col("prior_stock"), 1)).alias("short_counts"),
                 F.count(F.when(F.col("current_stock") > F.col("prior_stock"), 1)).alias("over_counts")))


def oversold_sales(ledger: DataFrame) -> DataFrame:
    """Sales that leave a negative balance."""
    return (ledger.where((F.col("last_transition_type") == SOLD_TYPE) & (F.col("current_stock") < 0))
            .select("location_name", BATCH, "product_id", "product_name", "event_at",
                    "stock_change", "current_stock"))


def negative_stock_episodes(ledger_with_prior: DataFrame) -> DataFrame:
    """Maximal runs of consecutive negative balances per key, with depth and length.

    From each row's own and prior balance: a run starts at a negative row whose prior
    balance is not negative (or NULL), and the first later row that is not negative (a
    NULL balance included) ends it.  Runs are numbered by a running count of starts
    (chunked by day, see :func:`larder.operators.ledger.running_count`) and summarised by a
    grouped aggregate, so no key has to be walked in one task.  A run reaching the key's
    last row has no end.
    """
    neg = F.coalesce(F.col("current_stock") < 0, F.lit(False))
    was_neg = F.coalesce(F.col("prior_stock") < 0, F.lit(False))
    flagged = ledger_with_prior.withColumns({"_neg": neg, "_start": neg & ~was_neg,
                                             "_end": ~neg & was_neg})
    # Starts are negative rows, so counting them over negative and end rows only is exact.
    runs = running_count(flagged.where(F.col("_neg") | F.col("_end")), "_start")
    return (runs
            .groupBy("location_name", BATCH, "product_id", "product_name", "_seq")
            .agg(F.max(F.when(F.col("_start"), F.struct(F.col("event_at").alias("v")))).alias("_s"),
                 F.max(F.when(F.col("_end"), F.struct(F.col("event_at").alias("v")))).alias("_e"),
                 F.min(F.when(F.col("_neg"), F.col("current_stock"))).alias("min_stock"),
                 F.count(F.when(F.col("_neg"), 1)).alias("events"))
            .select("location_name", BATCH, "product_id", "product_name",
                    F.col("_s.v").alias("start_at"), F.col("_e.v").alias("end_at"),
                    "min_stock", "events"))
