"""Plain pandas versions of the model, written independently of the Spark code.

They walk the rows one by one (a sequential fold for the ledger), so they are slow but
obviously right; tests compare the Spark results with them on the small test tables.
"""

from __future__ import annotations

import math

import pandas as pd

NULL = None


def read(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{root}/{name}.parquet")


def _v(x):
    """Plain Python values: None for missing, datetime for timestamps, int for integers."""
    if x is None or x is pd.NaT:
        return None
    if isinstance(x, float) and math.isnan(x):
        return None
    if isinstance(x, pd.Timestamp):
        return x.to_pydatetime()
    if hasattr(x, "item"):
        return x.item()
    return x


def rows(df: pd.DataFrame) -> list[dict]:
    return [{k: _v(v) for k, v in r.items()} for r in df.to_dict("records")]


def model(root: str) -> dict[str, list[dict]]:
    orders = rows(read(root, "src_orders"))
    trans = rows(read(root, "src_inventory_transitions"))
    counts = rows(read(root, "src_inventory_counts"))
    batches = rows(read(root, "src_product_item_supplier_batches"))
    products = rows(read(root, "src_products"))
    stages = rows(read(root, "src_inventory_stages"))
    locations = rows(read(root, "src_locations"))

    stg_orders = []
    for r in orders:
        if r["CreatedAt"] is None:
            continue
        pk = None if r["OrderId"] is None else (
            r["OrderId"] + (r["ProductItemSupplierBatchId"] or "") + (r["LocationId"] or ""))
        stg_orders.append(dict(primary_key=pk, order_id=r["OrderId"],
                               batch=r["ProductItemSupplierBatchId"],
                               location_id=r["LocationId"], created_at=r["CreatedAt"],
                               amount=r["Amount"]))
    stg_trans = [dict(id=r["InventoryTransitionId"], frm=r["FromInventoryStageId"],
                      to=r["ToInventoryStageId"], batch=r["ProductItemSupplierBatchId"],
                      amount=r["Amount"], created_at=r["CreatedAt"])
                 for r in trans if r["Amount"] is not None and r["Amount"] > 0]
    stg_counts = [dict(id=r["InventoryCountId"], stage=r["InventoryStageId"],
                       batch=r["ProductItemSupplierBatchId"], amount=r["Amount"],
                       comment=r["Comment"], created_at=r["CreatedAt"])
                  for r in counts if r["Amount"] is not None and r["Amount"] >= 0]
    stg_batches = [dict(batch=r["ProductItemSupplierBatchId"], product_id=r["ProductId"],
                        production_date=r["ProductionDate"].date(),
                        expiry_date=r["ExpiryDate"].date())
                   for r in batches
                   if r["ProductionDate"] is not None and r["ExpiryDate"] is not None
                   and r["ProductionDate"] <= r["ExpiryDate"]]

    prod = {}
    for p in products:
        prod.setdefault(p["ProductId"], []).append(p)
    loc = {}
    for lrow in locations:
        loc.setdefault(lrow["LocationId"], []).append(lrow["LocationName"])
    stage = {}
    for s in stages:
        stage.setdefault(s["InventoryStageId"], []).append(s)
    bat = {}
    for b in stg_batches:
        bat.setdefault(b["batch"], []).append(b)

    def batch_attrs(batch_id):
        out = []
        for b in bat.get(batch_id, []) if batch_id is not None else []:
            ps = prod.get(b["product_id"], []) if b["product_id"] is not None else []
            if not ps:
                out.append(dict(b, product_name=None, food_category=None))
            for p in ps:
                out.append(dict(b, product_name=p["ProductName"], food_category=p["FoodCategory"]))
        return out or [dict(product_id=None, product_name=None, food_category=None,
                            production_date=None, expiry_date=None)]

    def names(location_id):
        return (loc.get(location_id) if location_id is not None else None) or [None]

    def stage_attrs(stage_id):
        out = []
        for s in stage.get(stage_id, []) if stage_id is not None else []:
            for n in names(s["LocationId"]):
                out.append(dict(type=s["Discriminator"], location_id=s["LocationId"], name=n))
        return out or [dict(type=None, location_id=None, name=None)]

    fct_orders = []
    for o in stg_orders:
        for b in batch_attrs(o["batch"]):
            for n in names(o["location_id"]):
                fct_orders.append(dict(o, product_id=b["product_id"], product_name=b["product_name"],
                                       food_category=b["food_category"],
                                       production_date=b["production_date"],
                                       expiry_date=b["expiry_date"], location_name=n))
    fct_trans = []
    for t in stg_trans:
        for b in batch_attrs(t["batch"]):
            for f in stage_attrs(t["frm"]):
                for d in stage_attrs(t["to"]):
                    fct_trans.append(dict(t, product_id=b["product_id"],
                                          product_name=b["product_name"],
                                          from_stage=f["type"], to_stage=d["type"],
                                          from_location_name=f["name"],
                                          to_location_name=d["name"]))
    fct_counts = []
    for c in stg_counts:
        for b in batch_attrs(c["batch"]):
            for s in stage_attrs(c["stage"]):
                fct_counts.append(dict(c, product_id=b["product_id"],
                                       product_name=b["product_name"],
                                       location_name=s["name"], inventory_stage=s["type"]))
    return dict(stg_orders=stg_orders, fct_orders=fct_orders, fct_trans=fct_trans,
                fct_counts=fct_counts, stg_batches=stg_batches)


def events(m: dict) -> list[dict]:
    merged: dict[tuple, list] = {}

    def add(key, amount):
        merged.setdefault(key, []).append(amount)

    for t in m["fct_trans"]:
        if t["to_stage"] == "sale":
            add((t["to_location_name"], t["created_at"], t["batch"], t["product_id"],
                 t["product_name"], "stock added", +1), t["amount"])
        if t["from_stage"] == "sale":
            add((t["from_location_name"], t["created_at"], t["batch"], t["product_id"],
                 t["product_name"], t["to_stage"], -1), t["amount"])
    for o in m["fct_orders"]:
        add((o["location_name"], o["created_at"], o["batch"], o["product_id"],
             o["product_name"], "sold", -1), o["amount"])
    out = []
    for (loc, at, batch, pid, pname, typ, sign), amounts in merged.items():
        vals = [a for a in amounts if a is not None]
        change = sign * sum(vals) if vals else None
        out.append(dict(location_name=loc, event_at=at, batch=batch, product_id=pid,
                        product_name=pname, transition_type=typ, stock_change=change))
    for c in m["fct_counts"]:
        out.append(dict(location_name=c["location_name"], event_at=c["created_at"],
                        batch=c["batch"], product_id=c["product_id"],
                        product_name=c["product_name"], transition_type="manual adjustment",
                        stock_change=c["amount"]))
    return out


def _order_key(e):
    t = e["transition_type"]
    kind = 0 if t == "stock added" else 2 if t == "sold" else 3 if t == "manual adjustment" else 1
    at = e["event_at"]
    return ((at is not None, at if at is not None else 0), kind,
            (t is not None, t or ""), (e["stock_change"] is not None, e["stock_change"] or 0))


def ledger(evs: list[dict]) -> list[dict]:
    """Sequential fold: a count sets the balance, other events add their change."""
    groups: dict[tuple, list] = {}
    for e in evs:
        groups.setdefault((e["location_name"], e["batch"], e["product_id"]), []).append(e)
    out = []
    for _, rs in groups.items():
        rs.sort(key=_order_key)
        bal = None
        counts = 0
        for i, e in enumerate(rs):
            prior = bal
            following = rs[i + 1]["event_at"] if i + 1 < len(rs) else None
            if e["transition_type"] == "manual adjustment" and e["stock_change"] is not None:
                bal = e["stock_change"]
                counts += 1
            elif e["transition_type"] == "manual adjustment":
                bal = (bal or 0)
            elif e["stock_change"] is not None:
                bal = (bal or 0) + e["stock_change"]
            out.append(dict(e, current_stock=bal, prior_stock=prior, reset_group=counts,
                            next_event_at=following))
    return out
