"""Column expressions shared by several operators.

The ledger event order is defined here once.  Within one fridge, batch and product the
events are walked by time, NULL times first; at one instant receipts come first, then
other outflows, then sales, then manual counts, so a count has the last word; remaining
ties are broken by the type label and then the change (NULLs first), which makes the
larger of two simultaneous counts win.  Rows still tied are identical.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stage type and event type labels used by the ledger (matched exactly, case-sensitive).
SALE_TYPE = "sale"
TRANSIT_TYPE = "transit"
WASTE_TYPE = "waste"
DONATION_TYPE = "donation"
STOCK_ADDED_TYPE = "stock added"
SOLD_TYPE = "sold"
COUNT_TYPE = "manual adjustment"


def event_kind(type_col: str | Column = "transition_type") -> Column:
    """Rank of an event type at one instant: added 0, other outflows 1, sold 2, count 3."""
    t = F.col(type_col) if isinstance(type_col, str) else type_col
    return (F.when(t == STOCK_ADDED_TYPE, 0).when(t == SOLD_TYPE, 2)
            .when(t == COUNT_TYPE, 3).otherwise(1))


def ledger_order(type_col: str = "transition_type", kind_col: str | None = None,
                 time_col: str = "event_at", change_col: str = "stock_change") -> list[Column]:
    """Sort expressions of the pinned ledger order (ascending).

    ``kind_col`` names a column already holding :func:`event_kind`; windows that order by
    a plain column share one sort, where a repeated expression would be sorted again.
    """
    kind = F.col(kind_col) if kind_col else event_kind(type_col)
    return [F.col(time_col).asc_nulls_first(), kind.asc(),
            F.col(type_col).asc_nulls_first(), F.col(change_col).asc_nulls_first()]


def name_key(col: str | Column) -> Column:
    """Name with leading and trailing spaces removed, lower-cased: how names get confused.

    Every character becomes one character, wherever it stands: Spark alone would give a dotted I two
    characters and a sigma at the end of a word another form.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.translate(F.btrim(c, F.lit(" ")), "\u0130\u03a3", "i\u03c3"))


def ts_literal(value: str | _dt.datetime | _dt.date) -> Column:
    """A zone-less timestamp literal; a bare date means 00:00 at the start of that day."""
    # As text, since a literal from a Python datetime would pass through two time zones.
    text = value.isoformat() if isinstance(value, _dt.date) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def micros_between(later: str | Column, earlier: str | Column) -> Column:
    """(later - earlier) in microseconds, between zone-less timestamps: every day has 24 hours."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    seconds = (a - b).cast("interval second").cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """(later - earlier) in hours as double."""
    return micros_between(later, earlier) / 3.6e9


def hour_start(col: str) -> Column:
    """The full hour of a zone-less timestamp."""
    day = F.to_date(col).cast("timestamp_ntz")
    return day + F.make_dt_interval(F.lit(0), F.hour(col))


def month_start(col: str | Column) -> Column:
    """First day of the month of a timestamp, as a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(F.to_date(c), "month")
