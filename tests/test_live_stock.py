"""The live view and alerts are right after each arrival, late rows included, across restarts."""

import json

import pandas as pd
from pyspark.sql import functions as F

from larder.operators.ledger import stock_ledger
from larder.operators.stock import stock_as_of
from larder.plans.model import build_model
from larder.sources.raw import read_raw
from larder.streaming import live


def _loaded(raw, since, until):
    at = F.col("LoadedAt")
    within = (at >= F.lit(since).cast("timestamp_ntz")) & (at < F.lit(until).cast("timestamp_ntz"))
    return raw.replace(orders=raw.orders.where(within), transitions=raw.transitions.where(within), counts=raw.counts.where(within))


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_view_and_alerts_after_each_arrival(spark, data_dir, scratch):
    raw = read_raw(spark, f"{data_dir}/odd")
    landing = {name: f"{scratch}/landing/{name}" for name in ("src_orders", "src_inventory_transitions", "src_inventory_counts")}
    bounds = ["2000-01-01", "2024-03-01", "2024-03-02", "2100-01-01"]
    for since, until in zip(bounds, bounds[1:]):
        new = _loaded(raw, since, until)
        for rows, folder in zip((new.orders, new.transitions, new.counts), landing.values()):
            rows.write.mode("append").parquet(folder)
        live.start_live_stock(spark, landing, raw, f"{scratch}/revisions", f"{scratch}/checkpoint").awaitTermination()
        ledger = stock_ledger(build_model(_loaded(raw, bounds[0], until)).facts, with_prior=True).checkpoint()
        columns = ["location_name", "product_name", "current_stock"]
        assert _rows(live.live_stock(spark, f"{scratch}/revisions").select(columns)) == _rows(stock_as_of(ledger, "9999-12-31").select(columns))
        expected = ledger.where("current_stock <= 0 and (prior_stock is null or prior_stock > 0)").select(live.ALERT_COLUMNS)
        assert _rows(live.low_stock_alerts(spark, f"{scratch}/revisions")) == _rows(expected)


class Kept:
    """A group's state, without a stream."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_lots_of_one_day_share_a_state():
    def arrive(*events):
        rows = pd.DataFrame({"event": [json.dumps(["fridge", lot, "p", "soup", str(at), tag, kind, str(n)]) for lot, at, tag, kind, n in events]})
        return [[*zip(found["kind"], found[live.BATCH], found["current_stock"], found["revision"])]
                for found in live.revise(("day", 0), iter([rows]), state)]

    state = Kept()
    assert arrive(("a", 1, "in", "stock added", 5), ("b", 1, "in", "stock added", 2)) == [[("stock", "a", 5, 1), ("stock", "b", 2, 1)]]
    (found,) = arrive(("b", 2, "sold", "sold", -2))
    assert sorted(found) == [("alert", "b", 0, 1), ("stock", "b", 0, 1), ("stock", "b", 2, -1)]
    (found,) = arrive(("a", 3, "sold", "sold", -1))
    assert sorted(found) == [("stock", "a", 4, 1), ("stock", "a", 5, -1)]


def test_states_are_stored_packed():
    """Spark keeps the states of all lots in memory, so they must be far smaller than their events."""
    sales = [["p", "soup", at, "sold", "sold", -1] for at in range(1000)]
    plain = json.dumps([[["fridge", "a"], sales]])
    state = Kept()
    state.update((plain,))  # as in a checkpoint that holds plain JSON
    rows = pd.DataFrame({"event": [json.dumps(["fridge", "a", "p", "soup", "1000", "sold", "sold", "-1"])]})
    (found,) = live.revise(("day", 0), iter([rows]), state)
    assert sorted(zip(found["kind"], found["current_stock"], found["revision"])) == [("stock", -1001, 1), ("stock", -1000, -1)]
    assert len(state.get[0]) < len(plain) / 4
    assert live.unpack(state.get[0]) == {("fridge", "a"): [*sales, ["p", "soup", 1000, "sold", "sold", -1]]}
