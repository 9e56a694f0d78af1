"""Sketch-based answers stay within their stated error of the exact answers."""

import collections
import datetime as dt
import math

from compare import duck

from larder.plans import jobs


def exact_quantile(values, q):
    values = sorted(values)
    return values[max(1, math.ceil(q * len(values))) - 1]


def within_rank(values, q, got, slack=0.01):
    return exact_quantile(values, max(q - slack, 1e-12)) <= got <= exact_quantile(values, min(q + slack, 1.0))


def test_distinct_orders_per_location_day(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {(r[0], r[1]): (r[2], r[3]) for r in jobs.approx_orders_per_location_day(spark, root).collect()}
    exact = duck(root).execute("""
        SELECT l.LocationName, CAST(o.CreatedAt AS DATE), count(*), count(DISTINCT o.OrderId)
        FROM src_orders o LEFT JOIN src_locations l ON o.LocationId = l.LocationId
        WHERE o.CreatedAt IS NOT NULL AND o.OrderId IS NOT NULL GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for loc, day, lines, distinct in exact:
        g_lines, g_distinct = got[(loc, day)]
        assert g_lines == lines
        assert abs(g_distinct - distinct) <= 0.05 * distinct
        if distinct <= 100:
            assert g_distinct == distinct


def test_load_lag_quantiles(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    con = duck(root)
    for r in jobs.load_lag_quantiles(spark, root).collect():
        lags = [x[0] for x in con.execute(
            f"SELECT CAST(floor(epoch_us(LoadedAt - CreatedAt) / 1e6) AS BIGINT) FROM {r.table_name} "
            "WHERE CreatedAt IS NOT NULL").fetchall()]
        assert r.lagged_rows == len(lags) and r.max_lag == max(lags)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert within_rank(lags, q, r[col])


def test_shelf_life_at_sale_quantiles(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    values = collections.defaultdict(list)
    for cat, e in duck(root).execute("""
        WITH s AS (SELECT o.CreatedAt, b.ProductId, CAST(b.ProductionDate AS DATE) pd,
                          CAST(b.ExpiryDate AS DATE) ed
                   FROM src_orders o JOIN src_product_item_supplier_batches b
                     ON o.ProductItemSupplierBatchId = b.ProductItemSupplierBatchId
                    AND b.ProductionDate <= b.ExpiryDate
                   WHERE o.CreatedAt IS NOT NULL)
        SELECT p.FoodCategory, datediff('day', pd, CAST(CreatedAt AS DATE)) / datediff('day', pd, ed)
        FROM s LEFT JOIN src_products p ON s.ProductId = p.ProductId WHERE ed > pd""").fetchall():
        values[cat].append(e)
    rows = jobs.shelf_life_at_sale_quantiles(spark, root).collect()
    assert {r.food_category for r in rows} == set(values)
    for r in rows:
        v = values[r.food_category]
        assert r.lines == len(v)
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            assert within_rank(v, q, r[col])


def _actuals(root):
    rows = duck(root).execute("""
        SELECT l.LocationName, p.ProductName, CAST(o.CreatedAt AS DATE), coalesce(sum(o.Amount), 0)
        FROM src_orders o
        LEFT JOIN src_product_item_supplier_batches b
          ON o.ProductItemSupplierBatchId = b.ProductItemSupplierBatchId AND b.ProductionDate <= b.ExpiryDate
        LEFT JOIN src_products p ON b.ProductId = p.ProductId
        LEFT JOIN src_locations l ON o.LocationId = l.LocationId
        WHERE o.CreatedAt IS NOT NULL AND l.LocationName IS NOT NULL AND p.ProductName IS NOT NULL
        GROUP BY ALL""").fetchall()
    return {(a, b, c): float(v) for a, b, c, v in rows}


def test_forecast_beats_last_same_weekday(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    actual = _actuals(root)
    for cut in ["2024-12-01", "2024-10-15"]:
        start = dt.date.fromisoformat(cut)
        pred = jobs.demand_forecast(spark, root, cut=cut).collect()
        assert pred and all(r.predicted_units >= 0 for r in pred)
        model = baseline = 0.0
        for r in pred:
            a = actual.get((r.location_name, r.product_name, r.day), 0.0)
            weeks = (r.day - start).days // 7 + 1
            last = actual.get((r.location_name, r.product_name, r.day - dt.timedelta(days=7 * weeks)), 0.0)
            model += abs(r.predicted_units - a)
            baseline += abs(last - a)
        assert model <= baseline
