"""One job per question: each takes a session and the folder of raw tables, and returns
the answer as a DataFrame.  Jobs that store tables write them into a fresh folder under
the cluster's shared ``spark.checkpoint.dir`` and return what they stored.

Default arguments are the ones the business asks most often; every operator underneath
takes them as parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import (approx, assortment, deliveries, forecast, freshness, ledger,
                              ledger_reports, quality, recall, reconciliation, refresh_rates, restatement,
                              restocking, sales, stock, transfers, turnover)
from larder.operators import staging as stg
from larder.operators.star import build_dims, build_facts
from larder.plans import build as builder
from larder.plans.model import Model, load_model
from larder.plans.snapshots import read_daily_snapshots, write_daily_snapshots
from larder.sources.raw import read_raw
from larder.sources.storage import Warehouse, shared_work_dir

AS_OF = "2024-10-08"
RECON_LOCATION = "Central Atrium Campus"
RECON_AS_OF = "2024-12-01 20:00:00"
SNAPSHOT_START, SNAPSHOT_END = "2024-01-01", "2024-03-31"
FORECAST_CUT = "2024-12-01"


def _model(spark: SparkSession, root: str) -> Model:
    return load_model(spark, root)


def _warehouse(spark: SparkSession, prefix: str) -> Warehouse:
    return Warehouse(spark, shared_work_dir(spark, prefix))


def _stored(spark: SparkSession, name: str, rows: DataFrame, incremental: bool = False) -> DataFrame:
    """Write ``rows`` as table ``name`` in a fresh folder and read it back."""
    wh = _warehouse(spark, name)
    if incremental:
        builder.load_incremental(wh, name, rows)
    else:
        wh.overwrite(name, rows)
    return wh.read(name)


# ------------------------------------------------------------------ staging
def staged_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with a time and a line key, loaded as an append-only target."""
    return _stored(spark, "stg_orders", stg.stage_orders(read_raw(spark, root).orders), True)


def staged_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Movements with a positive amount, loaded as an append-only target."""
    return _stored(spark, "stg_inventory_transitions",
                   stg.stage_transitions(read_raw(spark, root).transitions), True)


def staged_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts with a non-negative amount, loaded as an append-only target."""
    return _stored(spark, "stg_inventory_counts", stg.stage_counts(read_raw(spark, root).counts),
                   True)


def staged_batches(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, "stg_product_item_supplier_batches",
                   stg.stage_batches(read_raw(spark, root).batches))


def staged_products(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, "stg_products", stg.stage_products(read_raw(spark, root).products))


def staged_stages(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, "stg_inventory_stages", stg.stage_stages(read_raw(spark, root).stages))


def staged_locations(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, "stg_locations", stg.stage_locations(read_raw(spark, root).locations))


def quarantine_rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows staging rejects, with the reason, stored beside the staged tables."""
    raw = read_raw(spark, root)
    wh = _warehouse(spark, "staging")
    staged = stg.stage_all(raw)
    for name, rows in staged.by_table().items():
        wh.overwrite(name, rows)
    wh.overwrite("quarantine", stg.rejected_rows(raw))
    return wh.read("quarantine")


# --------------------------------------------------------------- dimensions
def product_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, "dim_products", _model(spark, root).dims.products)


def location_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, "dim_locations", _model(spark, root).dims.locations)


def stage_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, "dim_inventory_stages", _model(spark, root).dims.stages)


def batch_dimension(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, "dim_product_item_supplier_batches", _model(spark, root).dims.batches)


def batch_shelf_life(spark: SparkSession, root: str) -> DataFrame:
    return sales.batch_shelf_life(_model(spark, root).dims.batches)


# -------------------------------------------------------------------- facts
def order_facts(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, "fct_orders", _model(spark, root).facts.orders, True)


def transition_facts(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, "fct_inventory_transitions", _model(spark, root).facts.transitions)


def count_facts(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, "fct_inventory_counts", _model(spark, root).facts.counts)


# ------------------------------------------------------------------- ledger
def inflow_events(spark: SparkSession, root: str) -> DataFrame:
    return ledger.inflow_events(_model(spark, root).facts.transitions)


def outflow_events(spark: SparkSession, root: str) -> DataFrame:
    return ledger.outflow_events(_model(spark, root).facts.transitions)


def sale_events(spark: SparkSession, root: str) -> DataFrame:
    return ledger.sale_events(_model(spark, root).facts.orders)


def count_events(spark: SparkSession, root: str) -> DataFrame:
    return ledger.count_events(_model(spark, root).facts.counts)


def stock_events(spark: SparkSession, root: str) -> DataFrame:
    return ledger.stock_events(_model(spark, root).facts)


def reset_groups(spark: SparkSession, root: str) -> DataFrame:
    return ledger.reset_groups(ledger.merged_events(_model(spark, root).facts))


def stock_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The full ledger, stored (replacing the ledger table) and read back."""
    return _stored(spark, "fct_inventory_events", ledger.stock_ledger(_model(spark, root).facts))


def _ledger(spark: SparkSession, root: str, **options) -> DataFrame:
    return ledger.stock_ledger(_model(spark, root).facts, **options)


# --------------------------------------------------------- point-in-time stock
def batch_stock_as_of(spark: SparkSession, root: str, as_of=AS_OF, location=None,
                      product=None) -> DataFrame:
    latest = _ledger(spark, root, until=as_of, latest=True, location=location, product=product)
    return stock.batch_stock_as_of(latest, as_of)


def stock_as_of(spark: SparkSession, root: str, as_of=AS_OF, location=None,
                product=None) -> DataFrame:
    """Stock of each product at each location at ``as_of``: the flagship question."""
    latest = _ledger(spark, root, until=as_of, latest=True, location=location, product=product)
    return stock.stock_as_of(latest, as_of)


def stock_by_category_as_of(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    m = _model(spark, root)
    return stock.stock_by_category_as_of(ledger.stock_ledger(m.facts, until=as_of, latest=True),
                                         m.dims.products, as_of)


def stock_as_of_month_ends(spark: SparkSession, root: str, first="2023-02-01",
                           last="2025-01-01") -> DataFrame:
    return stock.stock_as_of_month_ends(_ledger(spark, root, until=last), first, last)


def daily_stock_snapshots(spark: SparkSession, root: str, start=SNAPSHOT_START,
                          end=SNAPSHOT_END) -> DataFrame:
    """Daily snapshots written partitioned by date and clustered by location, product."""
    wh = _warehouse(spark, "snapshots")
    write_daily_snapshots(wh, _ledger(spark, root, until=end), start, end)
    return read_daily_snapshots(wh)


def stock_validity_intervals(spark: SparkSession, root: str) -> DataFrame:
    return stock.stock_validity_intervals(_ledger(spark, root, with_next=True))


def stockout_hours(spark: SparkSession, root: str) -> DataFrame:
    return stock.stockout_hours(stock.stock_validity_intervals(_ledger(spark, root, with_next=True)))


def expired_stock_on_hand(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    m = _model(spark, root)
    bs = stock.batch_stock_as_of(ledger.stock_ledger(m.facts, until=as_of, latest=True), as_of)
    return ledger_reports.expired_stock_on_hand(bs, m.dims.batches, as_of)


def batches_near_expiry(spark: SparkSession, root: str, as_of=AS_OF, horizon_days: int = 2) -> DataFrame:
    m = _model(spark, root)
    bs = stock.batch_stock_as_of(ledger.stock_ledger(m.facts, until=as_of, latest=True), as_of)
    return ledger_reports.batches_near_expiry(bs, m.dims.batches, as_of, horizon_days)


def stock_age_on_hand(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    m = _model(spark, root)
    bs = stock.batch_stock_as_of(ledger.stock_ledger(m.facts, until=as_of, latest=True), as_of)
    return ledger_reports.stock_age_on_hand(bs, m.dims.batches, as_of)


# --------------------------------------------------------- ledger analyses
def count_discrepancies(spark: SparkSession, root: str, batch_id=None) -> DataFrame:
    return stock.count_discrepancies(_ledger(spark, root, with_prior=True), batch_id)


def missing_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Transfers nobody recorded, from units missing at one fridge and found at another."""
    return transfers.missing_transfers(_ledger(spark, root, with_prior=True, with_next=True))


def count_accuracy_by_location(spark: SparkSession, root: str) -> DataFrame:
    return stock.count_accuracy_by_location(_ledger(spark, root, with_prior=True))


def shrinkage_by_location_month(spark: SparkSession, root: str) -> DataFrame:
    return stock.shrinkage_by_location_month(_ledger(spark, root, with_prior=True))


def oversold_sales(spark: SparkSession, root: str) -> DataFrame:
    return stock.oversold_sales(_ledger(spark, root))


def negative_stock_episodes(spark: SparkSession, root: str) -> DataFrame:
    return stock.negative_stock_episodes(_ledger(spark, root, with_prior=True))


def missing_receipts(spark: SparkSession, root: str) -> DataFrame:
    return ledger_reports.missing_receipts(_ledger(spark, root))


def first_sale_latency(spark: SparkSession, root: str) -> DataFrame:
    return ledger_reports.first_sale_latency(_ledger(spark, root))


def sell_through_by_placement(spark: SparkSession, root: str) -> DataFrame:
    return ledger_reports.sell_through_by_placement(_ledger(spark, root))


def daily_movement_summary(spark: SparkSession, root: str) -> DataFrame:
    return ledger_reports.daily_movement_summary(_ledger(spark, root))


def days_of_cover(spark: SparkSession, root: str, as_of=AS_OF, window_days: int = 28) -> DataFrame:
    """Days the stock on hand lasts at the last four weeks' rate of sale."""
    m = _model(spark, root)
    now = stock.stock_as_of(ledger.stock_ledger(m.facts, until=as_of, latest=True), as_of)
    return ledger_reports.days_of_cover(now, m.facts.orders, as_of, window_days)


def stock_turnover_by_product_month(spark: SparkSession, root: str) -> DataFrame:
    """Average units on hand against units sold, per product and month."""
    return turnover.stock_turnover_by_product_month(_ledger(spark, root))


def stock_before_each_sale(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return ledger_reports.stock_before_each_sale(m.facts.orders, ledger.stock_ledger(m.facts))


def newer_batch_sold_first(spark: SparkSession, root: str) -> DataFrame:
    """Units sold from a fresher batch while one expiring sooner was in the fridge."""
    m = _model(spark, root)
    return freshness.newer_batch_sold_first(ledger.stock_ledger(m.facts, with_next=True), m.dims.batches)


def month_end_restatement(spark: SparkSession, root: str, first="2023-02-01", last="2025-01-01") -> DataFrame:
    """Month-end stock as it was known then against what is known now, where they differ."""
    staged = stg.stage_all(read_raw(spark, root), with_loaded_at=True)
    return restatement.month_end_restatement(build_facts(staged, build_dims(staged)), first, last)


# ----------------------------------------------------------- reconciliation
def batch_trace(spark: SparkSession, root: str, batch_id=None) -> DataFrame:
    m = _model(spark, root)
    b = batch_id or reconciliation.busiest_batch(m.staged.orders)
    return reconciliation.batch_trace(m.facts, b)


def batch_trace_scoped(spark: SparkSession, root: str, batch_id=None) -> DataFrame:
    m = _model(spark, root)
    b = batch_id or reconciliation.busiest_batch(m.staged.orders)
    return reconciliation.batch_trace(m.facts, b, scope_received=True)


def batch_reconciliation(spark: SparkSession, root: str, location=RECON_LOCATION,
                         as_of=RECON_AS_OF) -> DataFrame:
    return reconciliation.batch_reconciliation(_model(spark, root).facts, location, as_of)


def location_reconciliation(spark: SparkSession, root: str, location=RECON_LOCATION,
                            as_of=RECON_AS_OF) -> DataFrame:
    per_batch = reconciliation.batch_reconciliation(_model(spark, root).facts, location, as_of)
    return reconciliation.location_reconciliation(per_batch)


# ------------------------------------------------------------------ quality
def quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_report(_model(spark, root).staged)


def null_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_violations(_model(spark, root).staged)


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_keys(_model(spark, root).staged)


def foreign_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.foreign_key_violations(_model(spark, root).staged)


def duplicate_location_names(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_location_names(read_raw(spark, root))


def product_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    return quality.product_name_collisions(read_raw(spark, root))


def dropped_batch_impact(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return quality.dropped_batch_impact(m.raw, m.staged)


def late_row_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_row_audit(read_raw(spark, root))


# ---------------------------------------------------------- sales, movement
def daily_sales_by_location(spark: SparkSession, root: str) -> DataFrame:
    return sales.daily_sales_by_location(_model(spark, root).facts.orders)


def top_products_per_location_month(spark: SparkSession, root: str) -> DataFrame:
    return sales.top_products_per_location_month(_model(spark, root).facts.orders)


def hourly_sales_profile(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return sales.hourly_sales_profile(sales.named_orders(m.staged.orders, m.dims.locations))


def order_basket_stats(spark: SparkSession, root: str) -> DataFrame:
    return sales.order_basket_stats(_model(spark, root).staged.orders)


def waste_rate_by_product_month(spark: SparkSession, root: str) -> DataFrame:
    return sales.waste_rate_by_product_month(_model(spark, root).facts.transitions)


def transfer_matrix(spark: SparkSession, root: str) -> DataFrame:
    return sales.transfer_matrix(_model(spark, root).facts.transitions)


def delivery_contents(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return sales.delivery_contents(m.facts.transitions, m.dims.stages)


def delivery_shortfall(spark: SparkSession, root: str) -> DataFrame:
    """Delivery runs whose deliveries a first count found short."""
    return deliveries.delivery_shortfall(_model(spark, root).staged)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products in the same purchase, and how much more often than chance."""
    m = _model(spark, root)
    return assortment.products_bought_together(m.facts.orders, m.dims.products)


def approx_orders_per_location_day(spark: SparkSession, root: str) -> DataFrame:
    m = _model(spark, root)
    return approx.approx_orders_per_location_day(sales.named_orders(m.staged.orders, m.dims.locations))


def load_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.load_lag_quantiles(read_raw(spark, root))


def shelf_life_at_sale_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.shelf_life_at_sale_quantiles(_model(spark, root).facts.orders)


def demand_forecast(spark: SparkSession, root: str, cut=FORECAST_CUT) -> DataFrame:
    return forecast.demand_forecast(_model(spark, root).facts.orders, cut)


def expiry_write_off_forecast(spark: SparkSession, root: str, cut=FORECAST_CUT, days: int = 7) -> DataFrame:
    """Units expected to expire unsold per location and day over the next week."""
    m = _model(spark, root)
    on_hand = stock.batch_stock_as_of(ledger.stock_ledger(m.facts, until=cut, latest=True), cut)
    demand = forecast.demand_forecast(m.facts.orders, cut, horizon_days=days)
    return freshness.expiry_write_off_forecast(on_hand, m.dims.batches, demand, cut, days)


def restocking_plan(spark: SparkSession, root: str, cut=FORECAST_CUT, days: int = 3, average: bool = False) -> DataFrame:
    """What to bring to each fridge so that stock meets demand until the next delivery.

    Demand is that of :func:`demand_forecast`; ``average`` plans for mean sales, which also covers rare sellers.
    """
    m = _model(spark, root)
    on_hand = stock.batch_stock_as_of(ledger.stock_ledger(m.facts, until=cut, latest=True), cut)
    demand = forecast.demand_forecast(m.facts.orders, cut, horizon_days=days, average=average)
    return restocking.restocking_plan(on_hand, m.dims.batches, demand, cut, days)


def lost_sales_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Units that fridges failed to sell of products that were sold out."""
    m = _model(spark, root)
    return restocking.lost_sales_estimate(ledger.stock_ledger(m.facts, with_next=True), m.dims.batches)


def snapshot_refresh_rates(spark: SparkSession, root: str, hours=(1, 6, 24, 168)) -> DataFrame:
    """How stale stored snapshots get, and how much is recomputed, at several refresh intervals."""
    return refresh_rates.snapshot_refresh_rates(stg.stage_all(read_raw(spark, root), with_loaded_at=True), hours)


def recall_reach(spark: SparkSession, root: str, product_id=None) -> DataFrame:
    m = _model(spark, root)
    shared_work_dir(spark, "recall")
    p = product_id or recall.most_batched_product(m.staged.batches)
    return recall.recall_reach(m.facts.transitions, m.dims.batches, p)


# -------------------------------------------------------------------- builds
def full_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Build all fifteen tables from scratch; row count per stored table."""
    wh = _warehouse(spark, "build")
    builder.build(read_raw(spark, root), wh)
    return builder.table_counts(wh)
