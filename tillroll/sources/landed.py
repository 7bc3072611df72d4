"""Declared schemas of the landed tables and the incremental reader.

Feeds land as Parquet (or JSON with the same shape).  Schemas are declared so
that a new or malformed landing can never change column types by inference.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_ACTIONS = "ARRAY<STRUCT<action_type: STRING, value: STRING>>"
_CELLS = "ARRAY<STRUCT<value: STRING, attributes: ARRAY<STRUCT<id: STRING, value: STRING>>>>"

LANDED_SCHEMAS: dict[str, str] = {
    "shop_orders": (
        "id BIGINT, brand_id STRING, name STRING, created_at TIMESTAMP, updated_at TIMESTAMP, "
        "cancelled_at TIMESTAMP, cancel_reason STRING, financial_status STRING, fulfillment_status STRING, "
        "currency STRING, total_price STRING, subtotal_price STRING, total_tax STRING, total_discounts STRING, "
        "total_price_set STRUCT<presentment_money: STRUCT<amount: STRING, currency_code: STRING>>, "
        "landing_site STRING, referring_site STRING, payment_gateway_names ARRAY<STRING>, "
        "customer STRUCT<id: BIGINT, email: STRING, first_name: STRING, last_name: STRING, orders_count: INT, "
        "accepts_marketing: BOOLEAN, sms_consent: BOOLEAN, total_spent: STRING>, "
        "shipping_address STRUCT<country_code: STRING, country: STRING, province: STRING, zip: STRING>, "
        "shipping_lines ARRAY<STRUCT<price: STRING, title: STRING>>, "
        "discount_codes ARRAY<STRUCT<code: STRING, type: STRING, amount: STRING>>, "
        "fulfillments ARRAY<STRUCT<id: BIGINT, status: STRING, created_at: TIMESTAMP, tracking_number: STRING>>, "
        "line_items ARRAY<STRUCT<id: BIGINT, product_id: BIGINT, variant_id: BIGINT, title: STRING, "
        "variant_title: STRING, price: STRING, quantity: INT, sku: STRING>>, "
        "refunds ARRAY<STRUCT<id: BIGINT, processed_at: TIMESTAMP, transactions: ARRAY<STRUCT<kind: STRING, "
        "status: STRING, currency: STRING, amount: STRING, gateway: STRING>>>>, "
        "transactions ARRAY<STRUCT<id: BIGINT, kind: STRING, gateway: STRING, status: STRING, "
        "authorization: STRING, amount: STRING, currency: STRING, created_at: TIMESTAMP, "
        "processed_at: TIMESTAMP, receipt: STRING>>"
    ),
    "catalogue_variants": (
        "product_id BIGINT, variant_id BIGINT, brand_id STRING, handle STRING, title STRING, "
        "product_type STRING, tags STRING, status STRING, variant_title STRING, sku STRING, price STRING, "
        "created_at TIMESTAMP, updated_at TIMESTAMP, synced_at TIMESTAMP"
    ),
    "fulfilment_orders": (
        "provider_order_id STRING, provider STRING, order_reference STRING, status STRING, currency STRING, "
        "created_at TIMESTAMP, updated_at TIMESTAMP, shipped_at TIMESTAMP, delivered_at TIMESTAMP, "
        "receipts ARRAY<STRUCT<total_incl_vat: STRING, total: STRING, products_price: STRING, "
        "shipping_price: STRING, total_vat: STRING>>, "
        "line_costs ARRAY<STRUCT<cost: INT, shipping_cost: INT>>, total_tax_pence INT, tax_included BOOLEAN, "
        "shipments ARRAY<STRUCT<carrier: STRING, tracking_code: STRING>>, ship_country STRING"
    ),
    "ad_insights": (
        "ad_id BIGINT, date_start STRING, level STRING, brand_id STRING, campaign_id BIGINT, "
        "campaign_name STRING, ad_name STRING, product_id STRING, spend STRING, impressions STRING, "
        f"clicks STRING, reach STRING, actions {_ACTIONS}, action_values {_ACTIONS}, "
        f"video_3s_views {_ACTIONS}, video_thruplay {_ACTIONS}, link_url STRING, product_set_id BIGINT, "
        "fetched_at TIMESTAMP"
    ),
    "traffic_rows": (
        "report STRING, property_id STRING, dimensions ARRAY<STRUCT<name: STRING, value: STRING>>, "
        "metrics ARRAY<STRUCT<name: STRING, value: STRING>>, fetched_at TIMESTAMP"
    ),
    "payout_lines": (
        "line_id BIGINT, payout_id BIGINT, payout_date STRING, payout_status STRING, type STRING, "
        "source_order_id BIGINT, amount STRING, fee STRING, net STRING, currency STRING, processed_at TIMESTAMP"
    ),
    "wallet_transactions": (
        "provider STRING, transaction_id STRING, event_code STRING, detailed_type STRING, status STRING, "
        "currency STRING, amount STRING, fee STRING, initiated_at TIMESTAMP, klarna_order_id STRING, "
        "merchant_reference1 STRING, merchant_reference2 STRING, invoice_id STRING, payment_reference STRING"
    ),
    "bank_transactions": (
        "id STRING, account_id STRING, created TIMESTAMP, settled TIMESTAMP, amount BIGINT, currency STRING, "
        "description STRING, category STRING, merchant STRUCT<id: STRING, name: STRING, category: STRING>, "
        "counterparty STRUCT<name: STRING, account_number: STRING>, notes STRING, declined_reason STRING"
    ),
    "card_statement_lines": (
        "file_name STRING, card STRING, line_no INT, date STRING, description STRING, amount STRING, "
        "loaded_at TIMESTAMP"
    ),
    "category_rules": (
        "id INT, ledger STRING, card STRING, pattern STRING, match_field STRING, match_type STRING, "
        "our_category STRING"
    ),
    "email_daily": (
        "record_kind STRING, date STRING, object_id STRING, message_id STRING, name STRING, status STRING, "
        "send_time TIMESTAMP, delivered BIGINT, unique_opens BIGINT, unique_clicks BIGINT, conversions BIGINT, "
        "conversion_value STRING, form_views BIGINT, form_submits BIGINT, brand_id STRING"
    ),
    "page_audits": (
        "page_url STRING, strategy STRING, fetched_at TIMESTAMP, "
        "categories ARRAY<STRUCT<id: STRING, score: DOUBLE>>, "
        "audits ARRAY<STRUCT<id: STRING, numeric_value: DOUBLE>>"
    ),
    "return_log": (
        "return_id BIGINT, brand_id STRING, order_id BIGINT, date_reported STRING, date_resolved STRING, reason STRING, "
        "status STRING, refund_amount STRING, wallet_credit STRING, reorder_cost STRING, handling_cost STRING, "
        "is_exchange BOOLEAN, notes STRING"
    ),
    "task_list": (
        "task_id BIGINT, brand_id STRING, title STRING, category STRING, priority STRING, impact STRING, task_type STRING, "
        "effort STRING, due_date STRING, status STRING, notes STRING, updated_at TIMESTAMP"
    ),
    "balance_reports": (
        "tenant_id STRING, brand_id STRING, fetched_at TIMESTAMP, "
        "reports ARRAY<STRUCT<report_name: STRING, `rows`: ARRAY<STRUCT<row_type: STRING, title: STRING, "
        f"cells: {_CELLS}, `rows`: ARRAY<STRUCT<row_type: STRING, cells: {_CELLS}>>>>>>"
    ),
    "hand_sheets": (
        "file_name STRING, sheet STRING, property_id STRING, line_no INT, cells ARRAY<STRING>"
    ),
}


def read_landed(spark: SparkSession, path: str, table: str, fmt: str = "parquet",
                since: datetime | None = None, until: datetime | None = None,
                time_column: str = "updated_at") -> DataFrame:
    """Scan one landed table with its declared schema.

    ``since``/``until`` bound ``time_column`` (inclusive both ends); the
    predicate reaches the Parquet scan as a pushed filter, so an incremental
    run reads only row groups that can hold recent versions.
    """
    reader = spark.read.schema(LANDED_SCHEMAS[table])
    df = reader.format(fmt).load(path)
    cond: Column | None = None
    if since is not None:
        cond = F.col(time_column) >= F.lit(since)
    if until is not None:
        upper = F.col(time_column) <= F.lit(until)
        cond = upper if cond is None else cond & upper
    return df if cond is None else df.filter(cond)


class Landed:
    """The landed tables of one data set: ``<root>/<table>.parquet``."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.{self.fmt}"

    def table(self, name: str, since: datetime | None = None, until: datetime | None = None,
              time_column: str = "updated_at") -> DataFrame:
        return read_landed(self.spark, self.path(name), name, self.fmt, since, until, time_column)

    def __getattr__(self, name: str) -> DataFrame:
        if name in LANDED_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
