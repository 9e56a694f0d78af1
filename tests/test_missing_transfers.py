"""Unrecorded transfers: planted ones are found, and all proposals equal a pairing done row by row."""

from collections import defaultdict

import brute
import example

from larder.operators.ledger import stock_ledger
from larder.operators.transfers import missing_transfers
from larder.plans import jobs
from larder.plans.model import build_model


def test_planted_transfers_are_found(spark):
    t, loaded = example.t, example.LOADED
    # Made up for this test: 3 of the 10 units of B1 went from North to South between two counts, and one more was sold there uncounted.
    moves = [("T1", "ST", "S1", "B1", 10, None, t(1, 8), loaded), ("T2", "ST", "S2", "B1", 2, None, t(1, 8), loaded)]
    counts = [("C1", "S1", "B1", 10, None, t(1, 18), loaded), ("C2", "S1", "B1", 6, None, t(2, 18), loaded), ("C3", "S2", "B1", 5, None, t(2, 12), loaded)]
    orders = [("O1", "B1", "L2", t(3, 12), 6, loaded)]
    raw = example.raw_tables(spark, src_inventory_transitions=moves, src_inventory_counts=counts, src_orders=orders)
    found = missing_transfers(stock_ledger(build_model(raw).facts, with_prior=True, with_next=True)).collect()
    assert sorted((r.from_location_name, r.to_location_name, r.short_at, r.surplus_at, r.moved_after, r.moved_by, r.units) for r in found) == [
        ("North", "South", t(2, 18), t(2, 12), t(1, 18), t(2, 12), 3), ("North", "South", t(2, 18), t(3, 12), t(2, 12), t(2, 18), 1)]


def _plain(root):
    keys = defaultdict(list)
    for row in brute.ledger(brute.events(brute.model(root))):
        if row["product_name"] is not None and row["location_name"] is not None and row["batch"] is not None:
            keys[row["location_name"], row["batch"], row["product_id"], row["product_name"]].append(row)
    lots = defaultdict(list)
    for (place, batch, product, name), rows in keys.items():
        stock, since, at = None, None, {}
        for row in rows:
            if row["transition_type"] == "manual adjustment" and row["event_at"] is not None:
                at.setdefault(row["event_at"], [stock or 0, 0])[1] = row["current_stock"] or 0
            stock = row["current_stock"]
        for instant, (before, after) in sorted(at.items()):
            lots[batch, product, name].append((instant, since, after - before, place))
            since = instant
        if stock is not None and stock < 0 and rows[-1]["event_at"] is not None:
            lots[batch, product, name].append((rows[-1]["event_at"], since, -stock, place))
    found = []
    for lot, differences in lots.items():
        rest = [abs(d[2]) for d in differences]
        pairs = []
        for i, short in enumerate(differences):
            for j, over in enumerate(differences):
                starts = [d[1] for d in (short, over) if d[1] is not None]
                if short[2] < 0 < over[2] and short[3] != over[3] and (not starts or max(starts) < min(short[0], over[0])):
                    pairs.append((abs(short[0] - over[0]), short[0], over[0], short[3], over[3], i, j, max(starts, default=None)))
        for _, short_at, over_at, source, target, i, j, after in sorted(pairs, key=lambda p: p[:7]):
            units = min(rest[i], rest[j])
            rest[i], rest[j] = rest[i] - units, rest[j] - units
            if units:
                found.append((*lot, source, target, short_at, over_at, after, min(short_at, over_at), units))
    return found


def test_proposals_equal_a_plain_pairing(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        found = [tuple(r) for r in jobs.missing_transfers(spark, f"{data_dir}/{folder}").collect()]
        assert sorted(found, key=repr) == sorted(_plain(f"{data_dir}/{folder}"), key=repr)
        assert found or folder == "odd"
