"""Entry points: one function per job or report, each taking a Spark session
and the folder of landed tables (``<root>/<table>.parquet``) and returning a
DataFrame.

Without an explicit ``cfg`` a job reports as of the data's own clock -- the
creation time of the newest landed order -- over the whole landed history
and for all brands, so the same call gives the same answer on any copy of
the data.  Pass a RunConfig to report at another moment, for one brand, or
to run an incremental window.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import RunConfig
from tillroll.operators.store import TableStore
from tillroll.plans import accounting, alerts, customers, finance, forecast, fulfilment, health, integrity, ledger, marketing, merchandising
from tillroll.plans import orders as orders_plan
from tillroll.plans import payments, profit, refresh, returns
from tillroll.plans.warehouse import Warehouse
from tillroll.sources import sheets
from tillroll.sources.landed import Landed


def data_clock(spark: SparkSession, root: str) -> datetime:
    """Creation time of the newest landed order (one pass over that column)."""
    value = Landed(spark, root).table("shop_orders").agg(F.max("created_at")).first()[0]
    if value is None:
        return datetime.now(timezone.utc)
    return value.replace(tzinfo=timezone.utc) if value.tzinfo is None else value.astimezone(timezone.utc)


def default_config(spark: SparkSession, root: str) -> RunConfig:
    return RunConfig(as_of=data_clock(spark, root), full_history=True)


_WAREHOUSES: dict[tuple, Warehouse] = {}


def warehouse(spark: SparkSession, root: str, cfg: RunConfig | None = None, fresh: bool = False) -> Warehouse:
    """The warehouse of ``root`` for this session and config.

    Within one session the derived tables are built once and shared by every
    report, the way reports read the tables a nightly run has written.  Pass
    ``fresh=True`` after the landed files have changed.
    """
    key = (spark.sparkContext.applicationId, root.rstrip("/"), cfg)
    if fresh or key not in _WAREHOUSES:
        _WAREHOUSES[key] = Warehouse(spark, root, cfg or default_config(spark, root))
    return _WAREHOUSES[key]


# The tables that a nightly run keeps, and how each follows from its stored version and what landed.
STORED = {
    "orders": lambda w: w.orders,
    "line_items": lambda w: w.line_items,
    "order_transactions": lambda w: w.order_transactions,
    "customers": lambda w: w.customers,
    "product_catalogue": lambda w: w.catalogue,
    "fulfilments": lambda w: w.fulfilments,
    "payout_lines": lambda w: w.payout_lines,
    "payouts": lambda w: w.payouts,
    "paypal_transactions": lambda w: w.paypal,
    "klarna_transactions": lambda w: w.klarna,
    "klarna_payouts": lambda w: payments.klarna_payouts(w.klarna),
    "returns": lambda w: w.returns,
    "bank_ledger": lambda w: _bank(w),
    "card_ledger": lambda w: _card(w),
    "quarantine": lambda w: _violations(w),
}


def nightly_run(spark: SparkSession, root: str, tables: str, cfg: RunConfig | None = None) -> DataFrame:
    """Brings the tables kept in folder ``tables`` up to date with the landed rows, and returns the orders.

    Every table starts from its stored version, so locks, manual categories and known values survive.  All change in
    one step: a run that fails leaves all as they were.  Statement files are logged in ``statement_imports`` and never loaded twice.
    """
    store = TableStore(spark, tables)
    names = [*STORED, "statement_imports"]
    w = Warehouse(spark, root, cfg or default_config(spark, root), {n: store.read(n) for n in names if store.exists(n)})
    with store.step() as step:
        for name, build in STORED.items():
            step.replace(name, build(w))
        lines = w.raw("card_statement_lines")
        step.append("statement_imports", ledger.statement_imports(lines, w.stored.get("statement_imports"), w.stored.get("card_ledger")))
    merchandising.record_tag_run(store, *_tag_run(w))
    return store.read("orders")


def warehouse_refresh(spark: SparkSession, root: str, cfg: RunConfig | None = None, tables: str | None = None) -> DataFrame:
    """Loads all but the last days into stored tables, locks what the hand-made mapping names, then refreshes them with
    the last days' landings; returns what this refresh changed in each table."""
    w = warehouse(spark, root, cfg)
    store = TableStore(spark, tables or _run_folder(spark, "warehouse_refresh"))
    start = w.cfg.as_of - w.cfg.lookback
    window = w.cfg.with_(full_history=False, since=datetime(1970, 1, 1, tzinfo=timezone.utc), until=start - timedelta(microseconds=1))
    landed = w.raw("shop_orders"), w.raw("fulfilment_orders")
    refresh.refresh(store, *landed, window)
    refresh.lock_by_hand(store, sheets.cogs_mapping(w.raw("hand_sheets")), w.cfg)
    return refresh.refresh(store, *landed, window.with_(since=start, until=w.cfg.as_of))


# --- shared derived inputs (cached per warehouse) ------------------------------------

def _rules(w: Warehouse) -> DataFrame:
    return w.raw("category_rules")


def _bank(w: Warehouse) -> DataFrame:
    return ledger.bank_ledger(w.raw("bank_transactions"), _rules(w), w.stored.get("bank_ledger"))


def _card(w: Warehouse) -> DataFrame:
    return ledger.card_ledger(w.raw("card_statement_lines"), _rules(w), w.stored.get("card_ledger"), w.stored.get("statement_imports"))


def _ads(w: Warehouse) -> DataFrame:
    return marketing.ad_insights(w.raw("ad_insights"))


def _ad_products(w: Warehouse) -> DataFrame:
    return marketing.ad_products(w.raw("ad_insights"), w.catalogue)


def _channels(w: Warehouse) -> DataFrame:
    return marketing.channels(w.raw("traffic_rows"))


def _email(w: Warehouse) -> DataFrame:
    return marketing.email(w.raw("email_daily"))


def _audits(w: Warehouse) -> DataFrame:
    return marketing.page_audits(w.raw("page_audits"))


def _sales(w: Warehouse) -> DataFrame:
    return merchandising.variant_sales(w.line_items, w.orders, w.catalogue)


def _pl(w: Warehouse) -> DataFrame:
    return finance.pl_monthly(w.orders, _sales(w), _card(w), _bank(w), _ads(w), w.payouts, w.cfg)


def _scheduled(w: Warehouse) -> DataFrame:
    return marketing.scheduled_snapshot(w.raw("email_daily"), w.cfg.brand)


def _tag_run(w: Warehouse):
    return merchandising.best_seller_diff(_sales(w), w.catalogue, w.cfg)


# --- orders ------------------------------------------------------------------------

def orders_ingest(spark, root, cfg=None):
    """The typed orders table after merging the run's landed versions."""
    cols = [c.split(" ")[0] for c in orders_plan.ORDER_COLUMNS.split(", ")]
    return warehouse(spark, root, cfg).orders_ingested.select(*cols)


def line_items_ingest(spark, root, cfg=None):
    return warehouse(spark, root, cfg).line_items


def order_transactions_ingest(spark, root, cfg=None):
    return warehouse(spark, root, cfg).order_transactions


def customers_sync(spark, root, cfg=None):
    return warehouse(spark, root, cfg).customers


def catalogue_sync(spark, root, cfg=None):
    return warehouse(spark, root, cfg).catalogue


def utm_attribution(spark, root, cfg=None):
    return warehouse(spark, root, cfg).newest_orders.select(
        "order_id", *orders_plan.UTM_KEYS)


def refund_extraction(spark, root, cfg=None):
    return warehouse(spark, root, cfg).newest_orders.select(
        "order_id", "refund_amount_gbp", "refund_by_gateway", "refunded_at",
        F.col("refund_foreign_only").alias("foreign_only"))


def fulfilment_status_derivation(spark, root, cfg=None):
    return warehouse(spark, root, cfg).newest_orders.select("order_id", "shopify_fulfillment_status")


def gateway_fee_estimate(spark, root, cfg=None):
    return warehouse(spark, root, cfg).newest_orders.select(
        "order_id", "payment_gateway", "primary_gateway", "shopify_fee_gbp", "shopify_fee_pct")


def landed_orders_validation(spark, root, cfg=None):
    return orders_plan.quarantine(warehouse(spark, root, cfg).raw("shop_orders"))


def new_customer_flags(spark, root, cfg=None):
    return orders_plan.new_customer_flags(warehouse(spark, root, cfg).orders_ingested)


def reconciled_orders(spark, root, cfg=None):
    return warehouse(spark, root, cfg).orders.select(
        "order_id", "revenue_gbp", "financial_status", "primary_gateway", "shopify_fee_gbp", "fee_source",
        "paypal_fee_amount", "klarna_fee_gbp", "total_payment_fees", "cogs_gbp", "cogs_status",
        "refund_amount_gbp", "is_new_customer")


# --- fulfilment --------------------------------------------------------------------

def fulfilment_ingest(spark, root, cfg=None):
    return warehouse(spark, root, cfg).fulfilments.select(*fulfilment.COLUMNS)


def cogs_reconciliation(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    return fulfilment.reconcile_cogs(w.orders_ingested, w.fulfilments, w.cfg)


def manual_cogs_override(spark, root, cfg=None):
    """What the hand-made COGS mapping does to each order that it names."""
    w = warehouse(spark, root, cfg)
    return fulfilment.apply_manual_cogs(w.orders, sheets.cogs_mapping(w.raw("hand_sheets")), w.fulfilments, w.cfg)


def fulfilment_timings(spark, root, cfg=None):
    return fulfilment.timings(warehouse(spark, root, cfg).fulfilments)


def fulfilment_status(spark, root, cfg=None):
    return warehouse(spark, root, cfg).fulfilment_status.select(
        "order_id", "order_name", "provider", "provider_order_id", "fulfilment_status", "dispatched_at",
        "delivered_at", "days_since_dispatch", "is_late", "status_summary", "override_flag")


def refresh_worklist(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    return orders_plan_worklist(w)


def orders_plan_worklist(w: Warehouse) -> DataFrame:
    """Keys an incremental run must refetch."""
    from tillroll.plans.worklist import refresh_worklist as build
    return build(w.orders_ingested, w.fulfilments, w.order_transactions, _ad_products(w), w.cfg)


# --- payments ----------------------------------------------------------------------

def payouts_ingest(spark, root, cfg=None):
    return warehouse(spark, root, cfg).payout_lines


def payout_fee_settlement(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    return payments.settle_card_fees(w.orders_ingested, w.payout_lines)


def paypal_ingest(spark, root, cfg=None):
    return warehouse(spark, root, cfg).paypal


def paypal_fee_reconciliation(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    return payments.paypal_fees(w.orders_ingested, w.paypal, w.order_transactions)


def klarna_ingest(spark, root, cfg=None):
    return warehouse(spark, root, cfg).klarna


def klarna_fee_reconciliation(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    return payments.klarna_fees(w.orders_ingested, w.klarna, w.order_transactions)


def fees_by_gateway(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    return finance.fees_by_gateway(w.orders_with_fees, w.cfg)


def payout_summary(spark, root, cfg=None):
    return finance.payout_summary(warehouse(spark, root, cfg).payouts)


def paypal_summary(spark, root, cfg=None):
    return finance.paypal_summary(warehouse(spark, root, cfg).paypal)


def klarna_summary(spark, root, cfg=None):
    return finance.klarna_summary(warehouse(spark, root, cfg).klarna)


# --- ledgers -----------------------------------------------------------------------

def bank_ingest(spark, root, cfg=None):
    return _bank(warehouse(spark, root, cfg))


def card_statement_ingest(spark, root, cfg=None):
    return _card(warehouse(spark, root, cfg)).select(
        "transaction_hash", "card", "transaction_date", "description", "merchant_name", "amount_gbp",
        "transaction_type", "our_category", "needs_review", "source_file")


def statement_import_log(spark, root, cfg=None):
    """Which statement files were loaded or skipped, and what they brought."""
    return ledger.statement_imports(warehouse(spark, root, cfg).raw("card_statement_lines"))


def statement_line_fingerprint(spark, root, cfg=None):
    return ledger.fingerprints(warehouse(spark, root, cfg).raw("card_statement_lines")).select(
        "file_name", "card", "loaded_at", "line_no", "repeat_index", "transaction_hash")


def recategorize_transactions(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    report, _, _ = ledger.recategorize(_bank(w), _card(w), _rules(w))
    return report


def review_patterns(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    return ledger.review_patterns(_bank(w), _card(w), w.cfg)


def bank_monthly(spark, root, cfg=None):
    return ledger.bank_monthly(_bank(warehouse(spark, root, cfg)))


def card_monthly(spark, root, cfg=None):
    return ledger.card_monthly(_card(warehouse(spark, root, cfg)))


def bank_needs_review(spark, root, cfg=None):
    return ledger.bank_needs_review(_bank(warehouse(spark, root, cfg)))


def card_needs_review(spark, root, cfg=None):
    return ledger.card_needs_review(_card(warehouse(spark, root, cfg)))


def expenses_breakdown(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    return finance.expenses_breakdown(_card(w), _bank(w), w.orders_ingested, w.cfg)


# --- profit and loss ----------------------------------------------------------------

def pl_monthly(spark, root, cfg=None):
    return _pl(warehouse(spark, root, cfg))


def pl_statement(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    return finance.pl_statement(_pl(w), w.cfg)


def pl_current_month(spark, root, cfg=None):
    """The current month's profit and loss as one wide row."""
    w = warehouse(spark, root, cfg)
    return finance.current_month(_pl(w), w.cfg)


def pl_trends(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    return finance.pl_trends(_pl(w), w.orders, _email(w), w.cfg)


def product_profit(spark, root, cfg=None):
    """Monthly profit of each product after all costs that can be laid to it."""
    w = warehouse(spark, root, cfg)
    return profit.product_profit(_sales(w), w.orders, w.returns, _ad_products(w), w.cfg)


def revenue_restatement(spark, root, cfg=None):
    """How far each closed month's revenue has moved since."""
    w = warehouse(spark, root, cfg)
    return profit.revenue_restatement(w.raw("shop_orders"), w.cfg)


def sales_forecast(spark, root, cfg=None):
    """Orders expected on each of the next 28 days, with a backtest."""
    w = warehouse(spark, root, cfg)
    return forecast.sales_forecast(w.orders_ingested, w.cfg)


def cash_reconciliation(spark, root, cfg=None):
    return finance.cash_reconciliation(_pl(warehouse(spark, root, cfg)))


def pl_daily(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    return finance.pl_daily(w.orders, _ads(w), w.cfg)


def cogs_by_region(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    return finance.cogs_by_region(w.orders, w.cfg)


def cogs_breakdown(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    matched = fulfilment.match(w.orders.select("order_id", "order_name"), w.fulfilments)
    return finance.cogs_breakdown(w.orders, matched, w.cfg)


def unique_customers(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    return finance.unique_customers(w.orders_ingested, w.cfg)


# --- merchandising -----------------------------------------------------------------

def variant_sales(spark, root, cfg=None):
    return _sales(warehouse(spark, root, cfg)).select(*merchandising.SALES_COLUMNS)


def product_sales(spark, root, cfg=None):
    return merchandising.product_sales(_sales(warehouse(spark, root, cfg)))


def best_sellers(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    return merchandising.best_sellers(_sales(w), w.catalogue, w.cfg)


def product_performance(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    return merchandising.product_performance(_sales(w), w.catalogue, w.cfg)


def colour_trends(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    return merchandising.colour_trends(_sales(w), w.cfg)


def regional_heroes(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    return merchandising.regional_heroes(_sales(w), w.cfg)


def culling_report(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    return merchandising.culling_report(_sales(w), w.catalogue, w.cfg)


def best_seller_tag_diff(spark, root, cfg=None, tables: str | None = None):
    """Runs the best-seller tagging, logs the run in folder ``tables`` (default: one of the session) and returns its effect."""
    w = warehouse(spark, root, cfg)
    return merchandising.record_tag_run(TableStore(spark, tables or w.tables), *_tag_run(w))


def expired_discovery_products(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    return merchandising.expired_discovery(w.catalogue, w.cfg)


def catalogue_testing(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    return merchandising.catalogue_testing(_sales(w), w.catalogue, _ad_products(w), w.cfg)


def _new_designs(w: Warehouse) -> DataFrame:
    ga4 = marketing.products(w.raw("traffic_rows"))
    return merchandising.new_design_testing(_sales(w), w.catalogue, _ad_products(w), ga4, w.cfg)


def new_design_testing(spark, root, cfg=None):
    return _new_designs(warehouse(spark, root, cfg))


def designs_testable(spark, root, cfg=None):
    from tillroll.plans.designs import testable
    w = warehouse(spark, root, cfg)
    return testable(_new_designs(w), _ad_products(w), w.catalogue, w.cfg)


def designs_hidden(spark, root, cfg=None):
    from tillroll.plans.designs import hidden
    w = warehouse(spark, root, cfg)
    return hidden(_new_designs(w), _ad_products(w), w.catalogue, w.cfg)


def designs_organic(spark, root, cfg=None):
    from tillroll.plans.designs import organic
    return organic(_new_designs(warehouse(spark, root, cfg)))


def designs_watch(spark, root, cfg=None):
    from tillroll.plans.designs import watch
    return watch(_new_designs(warehouse(spark, root, cfg)))


# --- customers ----------------------------------------------------------------------

def bought_together(spark, root, cfg=None):
    return customers.bought_together(_sales(warehouse(spark, root, cfg)))


def product_recommendations(spark, root, cfg=None):
    """Up to five products to offer each customer next."""
    w = warehouse(spark, root, cfg)
    sales = w.keep("sales", _sales(w))
    pairs = w.keep("bought_together", customers.bought_together(sales))
    return customers.product_recommendations(sales, w.orders_ingested, pairs, w.catalogue)


def customer_cohorts(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    return customers.customer_cohorts(w.orders_ingested, w.cfg)


def customer_segments(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    return customers.customer_segments(w.orders_ingested, w.customers, w.cfg)


def campaign_attribution(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    return customers.campaign_attribution(w.orders, _channels(w), w.cfg)


def sales_tax_report(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    return customers.sales_tax_report(w.orders_ingested, w.cfg)


def provider_scorecard(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    return customers.provider_scorecard(w.fulfilments, fulfilment.timings(w.fulfilments))


# --- marketing ---------------------------------------------------------------------

def ad_insights_ingest(spark, root, cfg=None):
    return _ads(warehouse(spark, root, cfg))


def ad_products_ingest(spark, root, cfg=None):
    return _ad_products(warehouse(spark, root, cfg))


def ad_destination_class(spark, root, cfg=None):
    return marketing.ad_destinations(warehouse(spark, root, cfg).raw("ad_insights"))


def ad_daily_metrics(spark, root, cfg=None):
    return marketing.ad_daily_metrics(_ads(warehouse(spark, root, cfg)))


def traffic_channels_ingest(spark, root, cfg=None):
    return _channels(warehouse(spark, root, cfg))


def traffic_products_ingest(spark, root, cfg=None):
    return marketing.products(warehouse(spark, root, cfg).raw("traffic_rows"))


def traffic_pages_ingest(spark, root, cfg=None):
    return marketing.pages(warehouse(spark, root, cfg).raw("traffic_rows"))


def search_console_ingest(spark, root, cfg=None):
    return marketing.search_console(warehouse(spark, root, cfg).raw("traffic_rows"))


def search_landing_pages(spark, root, cfg=None):
    """Search results of each page beside its visits and sales."""
    w = warehouse(spark, root, cfg)
    traffic = w.raw("traffic_rows")
    return marketing.search_landing_pages(marketing.search_console(traffic), marketing.pages(traffic), _sales(w), w.cfg)


def funnel_daily(spark, root, cfg=None):
    return marketing.funnel_daily(_channels(warehouse(spark, root, cfg)))


def sessions_daily(spark, root, cfg=None, history: DataFrame | None = None):
    return marketing.sessions_daily(history, _channels(warehouse(spark, root, cfg)))


def email_ingest(spark, root, cfg=None):
    return _email(warehouse(spark, root, cfg)).drop("send_time")


def email_daily_rates(spark, root, cfg=None):
    return marketing.email_rates(_email(warehouse(spark, root, cfg)))


def scheduled_campaigns_sync(spark, root, cfg=None, current: DataFrame | None = None):
    w = warehouse(spark, root, cfg)
    snap = _scheduled(w)
    if current is None:
        return snap
    return marketing.sync_scheduled(current, snap, w.cfg.brand, w.raw("email_daily"))


def page_audits_ingest(spark, root, cfg=None):
    return _audits(warehouse(spark, root, cfg))


def pagespeed_report(spark, root, cfg=None):
    return marketing.pagespeed_report(_audits(warehouse(spark, root, cfg)))


def session_sheet_backfill(spark, root, cfg=None):
    """The session history of the hand-kept sheet, up to the day of the report."""
    w = warehouse(spark, root, cfg)
    return sheets.session_history(w.raw("hand_sheets"), w.cfg.as_of.date())


def session_sheet_rejects(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    return sheets.session_rejects(w.raw("hand_sheets"), w.cfg.as_of.date())


# --- health ------------------------------------------------------------------------

def _health_daily(w: Warehouse) -> DataFrame:
    return health.health_daily(w.orders, _ads(w), _channels(w), _email(w), w.catalogue, w.cfg)


def health_daily(spark, root, cfg=None):
    return _health_daily(warehouse(spark, root, cfg))


def health_averages(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    return health.health_averages(_health_daily(w), w.cfg)


def health_snapshot(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    ch = _channels(w)
    return health.health_snapshot(w.orders, _ads(w), marketing.sessions_daily(None, ch), ch, w.catalogue,
                                  _email(w), w.cfg)


def category_signals(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    return health.category_signals(w.catalogue, _ads(w), _scheduled(w), w.cfg)


def priority_tasks(spark, root, cfg=None):
    """The team's active tasks, most urgent first."""
    w = warehouse(spark, root, cfg)
    tasks = w.raw("task_list").withColumn("due_date", F.try_to_date("due_date", "yyyy-MM-dd"))
    return health.priority_tasks(tasks, health.pace_bonuses(w.catalogue, _ads(w), _email(w), _scheduled(w), w.cfg), w.cfg)


def account_balances_flatten(spark, root, cfg=None):
    return accounting.flatten_balances(warehouse(spark, root, cfg).raw("balance_reports"))


# --- checks and returns --------------------------------------------------------------

def _violations(w: Warehouse) -> DataFrame:
    return integrity.violations(w.orders_ingested, w.line_items, w.order_transactions, w.payout_lines, w.fulfilments, w.returns, w.catalogue, w.customers)


def integrity_violations(spark, root, cfg=None):
    """Every record of the built tables that breaks a key or reference, also kept as the table ``quarantine``."""
    w = warehouse(spark, root, cfg)
    store = TableStore(spark, w.tables)
    store.write("quarantine", _violations(w))
    return store.read("quarantine")


def return_costs(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    return returns.return_costs(w.returns, w.orders_ingested, w.cfg)


# --- alerts ------------------------------------------------------------------------

def alert_unmatched(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    return alerts.alert_unmatched(w.orders, w.cfg)


def alert_returned(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    return alerts.alert_returned(w.fulfilment_status, w.cfg)


def alert_late(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    return alerts.alert_late(w.fulfilment_status, w.cfg)


def alert_unlogged_refunds(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    return alerts.alert_unlogged_refunds(w.orders, w.returns, w.cfg)


def alert_partially_paid(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    return alerts.alert_partially_paid(w.orders_ingested, w.cfg)


def alert_speed_regression(spark, root, cfg=None):
    return marketing.speed_regressions(_audits(warehouse(spark, root, cfg)))


def alert_tag_changes(spark, root, cfg=None, tables: str | None = None):
    """Reads the runs logged in folder ``tables``.  Without one, it reads those of the session, after a run if there is none yet."""
    if tables is None:
        w = warehouse(spark, root, cfg)
        tables = w.tables
        if not TableStore(spark, tables).exists("best_seller_runs"):
            best_seller_tag_diff(spark, root, cfg)
    store = TableStore(spark, tables)
    as_of = cfg or warehouse(spark, root, cfg).cfg
    return alerts.alert_tag_changes(store.read("best_seller_changes"), store.read("best_seller_runs"), as_of)


def late_deliveries(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    return alerts.with_placeholder(w.keep("late_deliveries", alerts.late_deliveries(w.fulfilment_status, w.cfg)), "order_name")


def unmatched_orders(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    return alerts.with_placeholder(w.keep("unmatched_orders", alerts.unmatched_orders(w.orders, w.cfg)), "order_name")


def nightly_alert_digest(spark, root, cfg=None):
    w = warehouse(spark, root, cfg)
    return alerts.digest(spark, {
        "alert_unmatched": lambda: alerts.alert_unmatched(w.orders, w.cfg),
        "alert_returned": lambda: alerts.alert_returned(w.fulfilment_status, w.cfg),
        "alert_late": lambda: alerts.alert_late(w.fulfilment_status, w.cfg),
        "alert_unlogged_refunds": lambda: alerts.alert_unlogged_refunds(w.orders, w.returns, w.cfg),
        "alert_partially_paid": lambda: alerts.alert_partially_paid(w.orders_ingested, w.cfg),
        "alert_speed_regression": lambda: marketing.speed_regressions(_audits(w)),
        "alert_tag_changes": lambda: alert_tag_changes(spark, root, cfg),
    })


# --- live ----------------------------------------------------------------------------

def live_sales_snapshot(spark, root, cfg=None):
    """Streams the landed order file through the snapshot job into a fresh
    folder under the session's checkpoint directory and returns the table."""
    from tillroll.streaming.live import run_live_snapshot
    from tillroll.operators.store import TableStore
    w = warehouse(spark, root, cfg)
    base = _run_folder(spark, "live_sales_snapshot")
    store = TableStore(spark, f"{base}/tables")
    return run_live_snapshot(spark, w.landed.root, _ads(w), w.cfg, store, f"{base}/checkpoint",
                             glob="shop_orders.parquet")


def latest_snapshot(spark, root, cfg=None):
    from tillroll.plans.snapshot import latest_cards
    from tillroll.streaming.live import live_snapshot_batch
    w = warehouse(spark, root, cfg)
    return latest_cards(live_snapshot_batch(w.raw("shop_orders"), _ads(w), w.cfg), w.cfg)


def orders_stream_ingest(spark, root, cfg=None):
    from tillroll.streaming.live import run_orders_stream, stream_columns
    from tillroll.operators.store import TableStore
    w = warehouse(spark, root, cfg)
    base = _run_folder(spark, "orders_stream_ingest")
    store = TableStore(spark, f"{base}/tables")
    out = run_orders_stream(spark, w.landed.root, w.cfg, store, f"{base}/checkpoint", glob="shop_orders.parquet")
    return stream_columns(out)


def _run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one streaming run under the shared checkpoint directory."""
    import uuid
    from tillroll.session import checkpoint_root
    return f"{checkpoint_root(spark).rstrip('/')}/{name}/{uuid.uuid4().hex}"
