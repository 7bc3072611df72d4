"""Storefront orders: normalisation, validation, merge and per-order enrichments.

Every function is a projection over the newest landed version of each order
or a keyed merge, so the work is one shuffle on the order id at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import RunConfig
from tillroll.functions import MONEY, blank_to_null, first_of, id_text, money, newest, round_money
from tillroll.operators.merge import upsert

UTM_KEYS = ["utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term"]
VALID_STATUSES = ["paid", "pending", "authorized", "partially_paid", "partially_refunded", "refunded", "voided"]

ORDER_COLUMNS = (
    "order_id string, brand_id string, order_name string, created_at timestamp, updated_at timestamp, "
    "financial_status string, revenue_gbp decimal(18,4), subtotal_gbp decimal(18,4), "
    "total_tax_gbp decimal(18,4), discount_amount_gbp decimal(18,4), shipping_charged_gbp decimal(18,4), "
    "customer_id string, customer_email string, discount_code string, shipping_country_code string, "
    "line_items_count int, cogs_gbp decimal(18,4), cogs_status string, fulfillment_match_status string, "
    "override_flag boolean"
)


def window(raw: DataFrame, cfg: RunConfig) -> DataFrame:
    """Landed versions whose updated_at falls in the run's window."""
    since, until = cfg.window
    if since is not None:
        raw = raw.filter(F.col("updated_at") >= F.lit(since))
    if until is not None:
        raw = raw.filter(F.col("updated_at") <= F.lit(until))
    return raw


# Landed order fields the typed order row is built from; the transaction list
# and presentment totals are left out so scans and shuffles do not carry them.
ORDER_FIELDS = [
    "id", "brand_id", "name", "created_at", "updated_at", "cancelled_at", "cancel_reason", "financial_status",
    "fulfillment_status", "currency", "total_price", "subtotal_price", "total_tax", "total_discounts", "landing_site",
    "payment_gateway_names", "customer", "shipping_address", "shipping_lines", "discount_codes", "fulfillments",
    "line_items", "refunds",
]


def newest_versions(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One landed row per order id: the greatest updated_at (copies count once).
    ``columns`` limits the carried fields, so the scan reads only those."""
    rows = raw if columns is None else raw.select(*columns)
    return newest(rows, ["id"], ["updated_at"])


# --- per-order enrichments -------------------------------------------------

def utm_columns(landing_site: Column) -> list[Column]:
    """The five UTM values from the landing URL's query string.

    Per key: the first value that is non-blank after percent/plus decoding;
    a value that cannot be decoded yields NULL rather than failing the job.
    """
    after_q = F.when(F.instr(landing_site, "?") > 0,
                     F.substring_index(F.substring(landing_site, F.instr(landing_site, "?") + 1, 1 << 30), "#", 1))
    pairs = F.filter(F.split(after_q, "&"), lambda p: F.instr(p, "=") > 0)
    kv = F.transform(pairs, lambda p: F.struct(
        F.substring_index(p, "=", 1).alias("k"),
        F.substring(p, F.instr(p, "=") + 1, 1 << 30).alias("v")))
    def has_key(key: str):
        return lambda x: x["k"] == F.lit(key)

    out = []
    for key in UTM_KEYS:
        decoded = F.transform(F.filter(kv, has_key(key)),
                              lambda x: F.struct(F.try_url_decode(x["v"]).alias("d")))
        usable = F.filter(decoded, lambda y: y["d"].isNull() | (F.trim(y["d"]) != ""))
        out.append(first_of(usable)["d"].alias(key))
    return out


def refund_columns(refunds: Column) -> list[Column]:
    """Successful refund transactions summed in shop currency (GBP), in total
    and by gateway; the first refund dates the refund.  Foreign-currency-only
    refunds leave the amount at 0 and are flagged."""
    txns = F.filter(F.flatten(F.transform(refunds, lambda r: F.coalesce(r["transactions"], F.array()))),
                    lambda t: (t["kind"] == "refund") & (t["status"] == "success"))
    gbp = F.filter(txns, lambda t: t["currency"] == "GBP")
    zero = F.lit(0).cast(MONEY)

    def total(arr):
        return F.aggregate(arr, zero, lambda acc, t: (acc + F.coalesce(money(t["amount"]), zero)).cast(MONEY))

    gateways = F.array_distinct(F.transform(gbp, lambda t: F.coalesce(t["gateway"], F.lit("unknown"))))
    by_gateway = F.map_from_arrays(gateways, F.transform(
        gateways, lambda g: total(F.filter(gbp, lambda t: F.coalesce(t["gateway"], F.lit("unknown")) == g))))
    return [
        F.coalesce(total(gbp), zero).alias("refund_amount_gbp"),
        F.when(F.size(gbp) > 0, by_gateway).alias("refund_by_gateway"),
        first_of(refunds)["processed_at"].alias("refunded_at"),
        F.coalesce((F.size(txns) > 0) & (F.size(gbp) == 0), F.lit(False)).alias("refund_foreign_only"),
    ]


def fulfillment_status_column(fulfillments: Column, top_level: Column) -> Column:
    """Storefront fulfilment status from the fulfilment records; the top-level
    field is only a fallback because it is unreliable."""
    fallback = F.when(top_level.isNull() | (top_level == ""), F.lit("unfulfilled")).otherwise(top_level)
    has = F.coalesce(F.size(fulfillments), F.lit(0)) > 0
    all_ok = F.forall(fulfillments, lambda f: F.coalesce(f["status"] == "success", F.lit(False)))
    any_ok = F.exists(fulfillments, lambda f: F.coalesce(f["status"] == "success", F.lit(False)))
    return (F.when(has & all_ok, "fulfilled").when(has & any_ok, "partial")
            .otherwise(fallback).alias("shopify_fulfillment_status"))


def primary_gateway(joined: Column) -> Column:
    """Collapse comma-joined gateway names: klarna > paypal > shopify_payments > manual > as is."""
    low = F.lower(joined)
    return (F.when(low.contains("klarna"), "klarna").when(low.contains("paypal"), "paypal")
            .when(low.contains("shopify_payments"), "shopify_payments").when(low.contains("manual"), "manual")
            .otherwise(joined))


def gateway_columns(gateway_names: Column, total_price: Column, cfg: RunConfig) -> list[Column]:
    joined = F.array_join(gateway_names, ",")
    own = joined == F.lit("shopify_payments")
    fee = round_money(money(total_price) * F.lit(cfg.card_fee_rate) + F.lit(cfg.card_fee_fixed), 4)
    return [
        joined.alias("payment_gateway"),
        primary_gateway(joined).alias("primary_gateway"),
        F.when(own, fee).cast(MONEY).alias("shopify_fee_gbp"),
        F.when(own, F.lit(cfg.card_fee_rate * 100)).cast(MONEY).alias("shopify_fee_pct"),
    ]


# --- validation -----------------------------------------------------------

def violation_reasons(row_prefix: str = "") -> Column:
    """Broken rules of one landed order row, in a fixed order, each once."""
    def c(name: str) -> Column:
        return F.col(f"{row_prefix}{name}")

    lines = F.coalesce(c("line_items"), F.array())
    checks = [
        ("bad_total", money(c("total_price")).isNull()),
        ("bad_status", ~F.coalesce(c("financial_status").isin(VALID_STATUSES), F.lit(False))),
        ("line_without_product", F.exists(lines, lambda l: l["product_id"].isNull() | l["variant_id"].isNull())),
        ("bad_line", F.exists(lines, lambda l: F.coalesce(l["quantity"] < 1, F.lit(True))
                              | money(l["price"]).isNull())),
        ("bad_times", F.coalesce(c("updated_at") < c("created_at"), F.lit(False))),
    ]
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())


def quarantine(raw: DataFrame) -> DataFrame:
    """One row per landed version (copies once) that breaks a rule, with its reasons."""
    distinct = raw.dropDuplicates(["id", "updated_at"])
    return (distinct.select(id_text("id").alias("order_id"), "updated_at", violation_reasons().alias("reasons"))
            .filter(F.size("reasons") > 0))


# --- normalisation ----------------------------------------------------------

def normalize(newest_rows: DataFrame, cfg: RunConfig, *more: Column) -> DataFrame:
    """Typed order rows from landed versions (one per id), and what ``more`` says about the landed rows."""
    zero = F.lit(0).cast(MONEY)
    shipping = F.aggregate(F.coalesce(F.col("shipping_lines"), F.array()), zero,
                           lambda acc, s: (acc + F.coalesce(money(s["price"]), zero)).cast(MONEY))
    email = blank_to_null(F.lower(F.trim(F.col("customer.email"))))
    units = F.aggregate(F.coalesce(F.col("line_items"), F.array()), F.lit(0).cast("bigint"),
                        lambda acc, l: acc + F.coalesce(l["quantity"], F.lit(0)).cast("bigint"))
    return newest_rows.select(
        id_text("id").alias("order_id"), "brand_id", F.col("name").alias("order_name"),
        "created_at", "updated_at", "cancelled_at", "cancel_reason", "financial_status", "currency",
        money("total_price").alias("revenue_gbp"), money("subtotal_price").alias("subtotal_gbp"),
        money("total_tax").alias("total_tax_gbp"), money("total_discounts").alias("discount_amount_gbp"),
        shipping.alias("shipping_charged_gbp"),
        id_text("customer.id").alias("customer_id"), email.alias("customer_email"),
        F.col("customer.first_name").alias("customer_first_name"),
        F.col("customer.last_name").alias("customer_last_name"),
        first_of("discount_codes")["code"].alias("discount_code"),
        F.col("shipping_address.country_code").alias("shipping_country_code"),
        F.col("shipping_address.country").alias("shipping_country_name"),
        F.coalesce(F.size("line_items"), F.lit(0)).cast("int").alias("line_items_count"),
        units.alias("units_count"),
        F.col("landing_site"),
        *utm_columns(F.col("landing_site")),
        *refund_columns(F.coalesce(F.col("refunds"), F.array())),
        fulfillment_status_column(F.col("fulfillments"), F.col("fulfillment_status")),
        *gateway_columns(F.col("payment_gateway_names"), F.col("total_price"), cfg), *more,
    )


# Columns an order merge refreshes; enrichment columns (COGS, settled fees,
# new-customer flag, lock) keep their stored values.
_ENRICHED = {
    "cogs_gbp": "decimal(18,4)", "cogs_status": "string", "fulfillment_match_status": "string",
    "fulfillment_provider": "string", "fulfillment_order_id": "string", "fee_source": "string",
    "paypal_transaction_id": "string", "paypal_fee_amount": "decimal(18,4)",
    "paypal_settle_amount": "decimal(18,4)", "klarna_fee_gbp": "decimal(18,4)",
    "is_new_customer": "boolean", "override_flag": "boolean",
}


def empty_orders(spark, cfg: RunConfig) -> DataFrame:
    """An empty stored orders table with every column the merge writes."""
    proto = normalize(spark.createDataFrame([], _landed_schema()), cfg)
    for name, typ in _ENRICHED.items():
        proto = proto.withColumn(name, F.lit(None).cast(typ))
    return proto.limit(0)


def _landed_schema():
    from pyspark.sql.types import StructType
    from tillroll.sources.landed import LANDED_SCHEMAS
    return StructType.fromDDL(LANDED_SCHEMAS["shop_orders"])


def first_load(raw: DataFrame, cfg: RunConfig) -> DataFrame:
    """``ingest`` into an empty table: the passing newest versions with the
    defaults of inserted rows, without the merge join."""
    latest = newest_versions(window(raw, cfg), ORDER_FIELDS)
    return inserted(normalize(latest.filter(F.size(violation_reasons()) == 0), cfg))


INSERTED = {"cogs_status": "pending", "fulfillment_match_status": "unmatched", "override_flag": False}


def inserted(batch: DataFrame) -> DataFrame:
    """A batch as rows of a table that was empty before."""
    defaults = {name: F.lit(value) for name, value in INSERTED.items()}
    return batch.select("*", *[(defaults[n] if n in defaults else F.lit(None)).cast(t).alias(n)
                               for n, t in _ENRICHED.items()])


def ingest(raw: DataFrame, current: DataFrame, cfg: RunConfig) -> DataFrame:
    """Merge the run's landed order versions into the stored orders table.

    Newest windowed version per id; a newest version that breaks a rule is
    held back (the stored order stays as it was); locked orders are untouched;
    inserted orders start with pending, unmatched COGS and no lock.
    """
    latest = newest_versions(window(raw, cfg), ORDER_FIELDS)
    return merge(current, normalize(latest.filter(F.size(violation_reasons()) == 0), cfg))


def merge(current: DataFrame, batch: DataFrame) -> DataFrame:
    refreshed = [c for c in batch.columns if c != "order_id"]
    defaults = {name: F.lit(value) for name, value in INSERTED.items()}
    return upsert(current, batch, ["order_id"], update=refreshed, lock="override_flag",
                  insert_defaults=defaults)


def line_items(raw: DataFrame, cfg: RunConfig) -> DataFrame:
    """Typed line rows of the newest windowed version of each order; a line id
    found in several orders belongs to the order with the newest version."""
    latest = newest_versions(window(raw, cfg), ["id", "brand_id", "updated_at", "line_items"])
    lines = latest.select("id", "brand_id", "updated_at", F.explode("line_items").alias("l"))
    lines = lines.select(
        id_text("l.id").alias("line_item_id"), id_text("id").alias("order_id"), "brand_id",
        id_text("l.product_id").alias("product_id"), id_text("l.variant_id").alias("variant_id"),
        F.col("l.title").alias("product_title"), F.col("l.variant_title").alias("variant_title"),
        F.col("l.quantity").alias("quantity"), money("l.price").alias("unit_price_gbp"),
        round_money(money("l.price") * F.col("l.quantity"), 4).alias("line_total_gbp"),
        F.lit(None).cast(MONEY).alias("line_cogs_gbp"), "updated_at")
    picked = newest(lines, ["line_item_id"], ["updated_at", "order_id"])
    return picked.drop("updated_at")


def merge_line_items(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert and update by line id, never delete; stored line COGS are kept."""
    update = [c for c in batch.columns if c not in ("line_item_id", "line_cogs_gbp")]
    return upsert(current, batch, ["line_item_id"], update=update)


def order_transactions(raw: DataFrame) -> DataFrame:
    """One row per payment event; a transaction seen on several versions takes
    the element of the newest version.  Receipts stay JSON text."""
    ev = raw.select("id", "updated_at", F.explode("transactions").alias("t"))
    ev = ev.select(
        id_text("t.id").alias("transaction_id"), id_text("id").alias("order_id"),
        F.col("t.kind").alias("kind"), F.col("t.gateway").alias("gateway"), F.col("t.status").alias("status"),
        F.col("t.authorization").alias("authorization_code"), money("t.amount").alias("amount"),
        F.col("t.currency").alias("currency"),
        F.coalesce("t.processed_at", "t.created_at").alias("processed_at"), F.col("t.receipt").alias("receipt"),
        "updated_at")
    return newest(ev, ["transaction_id"], ["updated_at", "order_id"]).drop("updated_at")


def customers(raw: DataFrame) -> DataFrame:
    """Customer rows from the customer records on landed orders.

    Versions apply in updated_at order (ties: larger order id last); contact
    and consent fields take the last non-NULL value, counters the last value.
    One aggregate per (customer, brand) -- ``max_by`` over non-NULL values --
    so a reseller customer with a large share of all orders is combined
    map-side instead of being gathered into one task.  Exact repeats of a
    version need no separate pass: they tie on the ordering and carry the
    same values, so they cannot change any of these aggregates.
    """
    rows = (raw.filter(F.col("customer").isNotNull())
            .select(id_text("customer.id").alias("customer_id"), "brand_id", "created_at",
                    F.struct("updated_at", "id").alias("_o"),
                    blank_to_null(F.lower(F.trim(F.col("customer.email")))).alias("customer_email"),
                    F.col("customer.first_name").alias("first_name"), F.col("customer.last_name").alias("last_name"),
                    F.col("customer.accepts_marketing").alias("accepts_marketing"),
                    F.col("customer.sms_consent").alias("sms_consent"),
                    F.col("customer.orders_count").alias("total_orders"),
                    money("customer.total_spent").alias("revenue_ltv")))

    def last_non_null(c: str) -> Column:
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("_o"))).alias(c)

    return rows.groupBy("customer_id", "brand_id").agg(
        last_non_null("customer_email"), last_non_null("first_name"), last_non_null("last_name"),
        last_non_null("accepts_marketing"), last_non_null("sms_consent"),
        F.max_by("total_orders", "_o").alias("total_orders"),
        F.max_by("revenue_ltv", "_o").alias("revenue_ltv"),
        F.min("created_at").alias("first_seen_at"), F.max("created_at").alias("last_seen_at"))


def merge_customers(current: DataFrame, batch: DataFrame) -> DataFrame:
    keep = ["customer_email", "first_name", "last_name", "accepts_marketing", "sms_consent"]
    return upsert(current, batch, ["customer_id", "brand_id"], keep_non_null=keep)


def first_orders(orders: DataFrame) -> DataFrame:
    """The earliest (created_at, order_id) of every customer: one ``min`` aggregate, so partial aggregation absorbs a hot customer."""
    known = orders.filter(F.col("customer_id").isNotNull())
    return known.groupBy("customer_id", "brand_id").agg(
        F.min(F.struct("created_at", "order_id")).alias("_first")).select(
        F.col("_first.order_id").alias("order_id"), F.lit(True).alias("_is_first"))


def apply_new_customer(orders: DataFrame, first: DataFrame) -> DataFrame:
    """Orders with ``is_new_customer`` set from their ``first_orders``.  Guests keep their stored flag; locked orders are ranked but not changed."""
    stored = F.col("is_new_customer") if "is_new_customer" in orders.columns else F.lit(None).cast("boolean")
    locked = F.coalesce(F.col("override_flag"), F.lit(False)) if "override_flag" in orders.columns else F.lit(False)
    flag = F.when(F.col("customer_id").isNull() | locked, stored).otherwise(F.coalesce("_is_first", F.lit(False)))
    return orders.join(first, "order_id", "left").select(*[c for c in orders.columns if c != "is_new_customer"], flag.alias("is_new_customer"))


def new_customer_flags(orders: DataFrame) -> DataFrame:
    """Earliest order per (customer, brand) is new, others returning."""
    return apply_new_customer(orders, first_orders(orders)).select("order_id", "customer_id", "brand_id", "is_new_customer")
