"""The ledger and the day-chunked reset groups equal a plain sequential fold."""

import datetime as dt
import random

import brute
import pytest

from pyspark.sql import functions as F

from larder.operators.ledger import EVENT_COLUMNS, ledger_from_events, merge_event_rows, reset_groups

TYPES = ["stock added", "sold", "manual adjustment", "waste", "donation", "sale", None]


def _random_events(seed: int, n: int = 1500):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    out = []
    for _ in range(n):
        at = None if rnd.random() < 0.03 else base + dt.timedelta(hours=rnd.randrange(0, 24 * 20, 3))
        typ = rnd.choice(TYPES)
        change = None if rnd.random() < 0.05 else rnd.randint(-5, 9)
        if typ == "manual adjustment" and change is not None:
            change = abs(change)
        out.append(dict(location_name=rnd.choice(["N", "S", None]), event_at=at,
                        batch=rnd.choice(["B1", "B2", None]), product_id=rnd.choice(["P1", None]),
                        product_name="Soup", transition_type=typ, stock_change=change))
    return out


def _as_tuples(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_events_match_fold(spark, seed):
    events = _random_events(seed)
    df = spark.createDataFrame(
        [(e["location_name"], e["event_at"], e["batch"], e["product_id"], e["product_name"],
          e["transition_type"], e["stock_change"]) for e in events],
        "location_name string, event_at timestamp_ntz, product_item_supplier_batch_id string, "
        "product_id string, product_name string, transition_type string, stock_change bigint")
    renamed = ["last_transition_type" if c == "transition_type" else c for c in EVENT_COLUMNS]
    got = ledger_from_events(df, with_prior=True, with_next=True).select(
        *renamed, "current_stock", "prior_stock", "next_event_at")
    folded = brute.ledger(events)
    plain = lambda e, *more: tuple(e[c] for c in ("location_name", "event_at", "batch", "product_id", "product_name",
                                                  "transition_type", "stock_change", *more))
    assert _as_tuples(got.collect()) == _as_tuples(
        plain(e, "current_stock", "prior_stock", "next_event_at") for e in folded)
    groups = reset_groups(df).select(*EVENT_COLUMNS, "reset_group")
    assert _as_tuples(groups.collect()) == _as_tuples(plain(e, "reset_group") for e in folded)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_tables_match_fold(spark, data_dir, folder):
    from larder.plans.model import load_model
    from larder.operators.ledger import stock_events
    root = f"{data_dir}/{folder}"
    facts = load_model(spark, root).facts
    got = ledger_from_events(stock_events(facts), with_prior=True)
    cols = ["location_name", "product_item_supplier_batch_id", "product_id", "product_name",
            "event_at", "last_transition_type", "stock_change", "current_stock", "prior_stock"]
    m = brute.model(root)
    expected = [(e["location_name"], e["batch"], e["product_id"], e["product_name"], e["event_at"],
                 e["transition_type"], e["stock_change"], e["current_stock"], e["prior_stock"])
                for e in brute.ledger(brute.events(m)) if e["product_name"] is not None]
    got_rows = [tuple(r[c] for c in cols) for r in got.collect()]
    assert _as_tuples(got_rows) == _as_tuples(expected)


def test_hot_key_spread_over_days(spark):
    """Counts of one key holding all rows are carried from day to day."""
    rows = [("N", dt.datetime(2024, 1, 1) + dt.timedelta(hours=h), "B1", "P1", "Soup",
             "sold" if h % 5 else "manual adjustment", 1) for h in range(24 * 30)]
    df = spark.createDataFrame(rows, ",".join(
        ["location_name string", "event_at timestamp_ntz", "product_item_supplier_batch_id string",
         "product_id string", "product_name string", "transition_type string", "stock_change bigint"]))
    found = [r.reset_group for r in reset_groups(df).orderBy("event_at").collect()]
    assert found == [h // 5 + 1 for h in range(24 * 30)]


def test_partitions_of_the_ledger_are_not_merged_into_large_tasks(spark):
    """Made-up lots, few enough to fit one partition, still spread over all that the session asks for."""
    rows = spark.createDataFrame(
        [("sold", "N", None, f"B{i}", "P", "Soup", "sold", -1) for i in range(500)],
        "_tag string, location_name string, event_at timestamp_ntz, product_item_supplier_batch_id string, "
        "product_id string, product_name string, transition_type string, _amount bigint")
    ledger = ledger_from_events(merge_event_rows(rows))
    wanted = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert ledger.rdd.getNumPartitions() == wanted > 1
