"""Print-provider sub-orders: normalisation, matching to storefront orders,
cost-of-goods reconciliation and the fulfilment status summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import RunConfig
from tillroll.functions import MONEY, first_of, hours_between, money, round_money, whole_days
from tillroll.operators.merge import upsert

TERMINAL = ["cancelled", "canceled", "returned", "not_connected"]

# Country names one provider sends instead of ISO codes; unknown names are kept.
COUNTRY_CODES = {
    "United Kingdom": "GB", "United States": "US", "Germany": "DE", "France": "FR", "Netherlands": "NL",
    "Australia": "AU", "Canada": "CA", "Sweden": "SE", "Norway": "NO", "Denmark": "DK", "Ireland": "IE",
    "Belgium": "BE", "Spain": "ES", "Italy": "IT", "Poland": "PL", "Finland": "FI", "Portugal": "PT",
    "Austria": "AT", "Switzerland": "CH", "New Zealand": "NZ", "Japan": "JP", "Singapore": "SG",
    "Hong Kong": "HK", "Mexico": "MX",
}

COLUMNS = ["provider", "provider_order_id", "order_reference", "fulfilment_status", "cogs_gbp_incl_vat", "products_price", "shipping_price",
           "vat_amount", "tracking_number", "carrier", "order_placed_at", "dispatched_at", "delivered_at", "is_cancelled", "country_code"]
KEEP_LAST_NON_NULL = ["tracking_number", "carrier", "dispatched_at", "delivered_at"]


def _pence(c: Column) -> Column:
    return (c.cast("decimal(18,4)") / F.lit(100)).cast(MONEY)


def normalize_landing(raw: DataFrame) -> DataFrame:
    """Typed fields of each landing of a sub-order, for either provider."""
    gelato = F.col("provider") == "gelato"
    receipt = first_of("receipts")
    zero = F.lit(0)
    costs = F.coalesce(F.col("line_costs"), F.array())
    product_p = F.aggregate(costs, zero, lambda a, x: a + F.coalesce(x["cost"], zero))
    shipping_p = F.aggregate(costs, zero, lambda a, x: a + F.coalesce(x["shipping_cost"], zero))
    tax_p = F.coalesce(F.col("total_tax_pence"), zero)
    mapping = F.create_map(*[F.lit(x) for kv in COUNTRY_CODES.items() for x in kv])
    shipment = first_of("shipments")
    status_low = F.lower("status")
    delivered = F.coalesce(F.col("delivered_at"),
                           F.when(status_low == "delivered", F.col("updated_at")))
    return raw.select(
        "provider", "provider_order_id", "order_reference", F.col("status").alias("fulfilment_status"),
        "created_at", "updated_at",
        F.when(gelato, money(receipt["total_incl_vat"])).otherwise(_pence(product_p + shipping_p + tax_p))
        .alias("cogs_gbp_incl_vat"),
        F.when(gelato, money(receipt["products_price"])).otherwise(_pence(product_p)).alias("products_price"),
        F.when(gelato, money(receipt["shipping_price"])).otherwise(_pence(shipping_p)).alias("shipping_price"),
        F.when(gelato, money(receipt["total_vat"])).otherwise(_pence(tax_p)).alias("vat_amount"),
        shipment["tracking_code"].alias("tracking_number"), shipment["carrier"].alias("carrier"),
        F.col("created_at").alias("order_placed_at"), F.col("shipped_at").alias("dispatched_at"),
        delivered.alias("delivered_at"),
        F.coalesce(status_low.isin(TERMINAL), F.lit(False)).alias("is_cancelled"),
        F.when(gelato, F.col("ship_country"))
        .otherwise(F.coalesce(F.element_at(mapping, F.col("ship_country")), F.col("ship_country")))
        .alias("country_code"),
    )


def ingest(raw: DataFrame) -> DataFrame:
    """One row per (provider, provider_order_id): newest landing, except that
    tracking and delivery fields keep their last non-NULL value."""
    rows = normalize_landing(raw)
    keys = ["provider", "provider_order_id"]
    rest = [c for c in rows.columns if c not in keys + KEEP_LAST_NON_NULL]
    order = F.col("updated_at")
    aggs = [F.max_by(F.struct(*rest), order).alias("_v")]
    aggs += [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in KEEP_LAST_NON_NULL]
    out = rows.groupBy(*keys).agg(*aggs).select(*keys, "_v.*", *KEEP_LAST_NON_NULL)
    return out.select(*keys, "order_reference", "fulfilment_status", "cogs_gbp_incl_vat", "products_price",
                      "shipping_price", "vat_amount", "tracking_number", "carrier", "order_placed_at",
                      "dispatched_at", "delivered_at", "is_cancelled", "country_code", "created_at", "updated_at")


def merge(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert with keep-non-NULL tracking columns; locked fulfilments untouched."""
    return upsert(current, batch, ["provider", "provider_order_id"], lock="override_flag",
                  keep_non_null=KEEP_LAST_NON_NULL, insert_defaults={"override_flag": F.lit(False)})


def _digits(c: Column) -> Column:
    d = F.regexp_replace(c, "[^0-9]", "")
    return F.when(d != "", d)


def match(orders: DataFrame, fulfilments: DataFrame) -> DataFrame:
    """Sub-orders matched to storefront orders.

    Gelato references match on the digits of the order name (they arrive with
    or without '#' and prefix); Printify references match the name exactly.
    Both become one equi-join on (provider, match_key).  Both sides grow with the shop, so neither is copied to every task.
    """
    subs = fulfilments.withColumn(
        "match_key", F.when(F.col("provider") == "gelato", _digits(F.col("order_reference")))
        .otherwise(F.col("order_reference"))).filter(F.col("match_key").isNotNull())
    keys = orders.select("order_id", F.explode(F.array(
        F.struct(F.lit("gelato").alias("provider"), _digits(F.col("order_name")).alias("match_key")),
        F.struct(F.lit("printify").alias("provider"), F.col("order_name").alias("match_key")))).alias("k"))
    keys = keys.select("order_id", "k.provider", "k.match_key").filter(F.col("match_key").isNotNull())
    return keys.hint("merge").join(subs, on=["provider", "match_key"], how="inner").drop("match_key")


def sub_order_costs(orders: DataFrame, fulfilments: DataFrame) -> DataFrame:
    """Per order, what its matched sub-orders say about its cost: the first of Gelato and the sum of those that count, and the newest of Printify."""
    m = match(orders.select("order_id", "order_name"), fulfilments)
    gelato = F.col("provider") == "gelato"
    status_low = F.lower("fulfilment_status")
    terminal = status_low.isin(TERMINAL)
    counted = gelato & (status_low != "pending_approval") & ~terminal
    return m.groupBy("order_id").agg(
        F.min_by(F.struct("fulfilment_status", "provider_order_id"),
                 F.when(gelato, F.struct("created_at", "provider_order_id"))).alias("g_first"),
        F.sum(F.when(counted, F.col("cogs_gbp_incl_vat"))).alias("g_sum"),
        F.max_by(F.struct("fulfilment_status", "provider_order_id", "cogs_gbp_incl_vat"),
                 F.when(~gelato, F.struct("updated_at", "provider_order_id"))).alias("p_last"))


def cogs_columns(stored_columns: list[str], cfg: RunConfig) -> dict[str, Column]:
    """COGS and status of an order row that has its ``sub_order_costs`` beside it.

    Gelato: the first sub-order (earliest created_at) sets the status --
    pending_approval gives an estimate at the configured rate, a terminal state
    gives 0 -- otherwise the sum over placed, non-terminal sub-orders is final.
    Printify (only without a Gelato match): the newest sub-order, no summing.
    Unmatched or locked orders keep their stored values.
    """
    has_g = F.col("g_first").isNotNull()
    has_p = F.col("p_last").isNotNull()
    g_status = F.lower(F.col("g_first.fulfilment_status"))
    p_status = F.lower(F.col("p_last.fulfilment_status"))
    estimate = round_money(F.col("revenue_gbp") * F.lit(cfg.cogs_estimate_rate), 2)
    zero = F.lit(0).cast(MONEY)
    new_cogs = (F.when(has_g & (g_status == "pending_approval"), estimate)
                .when(has_g & g_status.isin(TERMINAL), zero)
                .when(has_g, F.coalesce(F.col("g_sum"), zero))
                .when(has_p & p_status.isin("canceled", "cancelled"), zero)
                .when(has_p, F.col("p_last.cogs_gbp_incl_vat")))
    new_status = (F.when(has_g & (g_status == "pending_approval"), "estimated")
                  .when(has_g & g_status.isin(TERMINAL), "cancelled")
                  .when(has_g, "final")
                  .when(has_p & p_status.isin("canceled", "cancelled"), "cancelled")
                  .when(has_p, "final"))
    locked = F.coalesce(F.col("override_flag"), F.lit(False))
    change = (has_g | has_p) & ~locked

    def stored(c: str, typ: str) -> Column:
        return F.col(c) if c in stored_columns else F.lit(None).cast(typ)

    return {
        "cogs_gbp": F.when(change, new_cogs).otherwise(stored("cogs_gbp", MONEY)).cast(MONEY),
        "cogs_status": F.when(change, new_status).otherwise(stored("cogs_status", "string")),
        "fulfillment_match_status": F.when(change, F.lit("matched")).otherwise(stored("fulfillment_match_status", "string")),
        "fulfillment_provider": F.when(change, F.when(has_g, "gelato").otherwise("printify"))
        .otherwise(stored("fulfillment_provider", "string")),
        "fulfillment_order_id": F.when(change, F.when(has_g, F.col("g_first.provider_order_id")).otherwise(F.col("p_last.provider_order_id")))
        .otherwise(stored("fulfillment_order_id", "string")),
    }


def reconcile_cogs(orders: DataFrame, fulfilments: DataFrame, cfg: RunConfig) -> DataFrame:
    """COGS and status per order from its matched sub-orders."""
    return orders.join(sub_order_costs(orders, fulfilments), "order_id", "left").select(
        "order_id", *[c.alias(name) for name, c in cogs_columns(orders.columns, cfg).items()])


def apply_cogs(orders: DataFrame, costs: DataFrame, cfg: RunConfig) -> DataFrame:
    """Orders table with the COGS columns replaced by what ``sub_order_costs`` found."""
    new = cogs_columns(orders.columns, cfg)
    return orders.join(costs, "order_id", "left").select(*[c for c in orders.columns if c not in new], *[c.alias(name) for name, c in new.items()])


def timings(fulfilments: DataFrame) -> DataFrame:
    return fulfilments.select(
        "provider", "provider_order_id",
        hours_between("dispatched_at", "order_placed_at").alias("hours_to_dispatch"),
        hours_between("delivered_at", "order_placed_at").alias("hours_to_delivery"))


_NOT_LATE_STATUS = ["returned", "not_connected", "canceled", "cancelled", "delivered", "fulfilled",
                    "shipment_delivered"]
_DELIVERED_STATUS = ["delivered", "fulfilled", "shipment_delivered"]
_PRODUCTION_STATUS = ["in_production", "printed", "passed", "pending_approval"]


def status_summary(orders: DataFrame, fulfilments: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per order and matched fulfilment (or one row without), a single status
    summary and whether delivery is late (over 7 whole days since dispatch)."""
    m = match(orders.select("order_id", "order_name"), fulfilments)
    f_cols = m.select("order_id", "provider", "provider_order_id", "fulfilment_status", "dispatched_at",
                      "delivered_at", "tracking_number", "carrier", "is_cancelled",
                      F.col("override_flag").alias("f_override_flag") if "override_flag" in m.columns
                      else F.lit(None).cast("boolean").alias("f_override_flag"))
    o = orders.select("order_id", "order_name", "cancelled_at", "financial_status", "fulfillment_match_status",
                      "brand_id", "shipping_country_name", "created_at")
    j = o.join(f_cols, "order_id", "left")
    as_of = F.lit(cfg.as_of).cast("timestamp")
    days = whole_days(as_of, F.col("dispatched_at"))
    st = F.col("fulfilment_status")
    not_late = (F.col("cancelled_at").isNotNull()
                | F.coalesce(F.col("financial_status").isin("refunded", "voided"), F.lit(False))
                | F.coalesce(F.col("is_cancelled"), F.lit(False))
                | F.coalesce(st.isin(_NOT_LATE_STATUS), F.lit(False))
                | F.col("delivered_at").isNotNull() | F.col("dispatched_at").isNull())
    summary = (F.when(F.col("cancelled_at").isNotNull() | F.coalesce(F.col("is_cancelled"), F.lit(False)), "cancelled")
        .when(st == "returned", "returned")
        .when(st == "returned_resolved", "returned_resolved")
        .when(st == "not_connected", "not_connected")
        .when(F.col("delivered_at").isNotNull() | F.coalesce(st.isin(_DELIVERED_STATUS), F.lit(False)), "delivered")
        .when(F.col("dispatched_at").isNotNull(), "in_transit")
        .when(F.coalesce(st.isin(_PRODUCTION_STATUS), F.lit(False)), st)
        .when(st == "sent_to_production", "in_production")
        .when(F.col("fulfillment_match_status") == "unmatched", "unmatched")
        .otherwise(F.coalesce(st, F.lit("unknown"))))
    return j.select(
        "order_id", "order_name", "provider", "provider_order_id", "fulfilment_status", "dispatched_at",
        "delivered_at",
        F.when(F.col("dispatched_at").isNotNull() & F.col("delivered_at").isNull()
               & ~F.coalesce(st.isin(_DELIVERED_STATUS), F.lit(False)) & F.col("cancelled_at").isNull(), days)
        .alias("days_since_dispatch"), F.when(not_late, False).otherwise(days > 7).alias("is_late"),
        summary.alias("status_summary"), F.col("f_override_flag").alias("override_flag"),
        "tracking_number", "carrier", "brand_id", "shipping_country_name")


def apply_manual_cogs(orders: DataFrame, mapping: DataFrame, fulfilments: DataFrame, cfg: RunConfig) -> DataFrame:
    """What a hand-made mapping of orders to provider orders does, one row per mapped order name.

    ``mapping`` has line (its place in the file), order_name, provider and provider_order_id.  A line without an id, or for the
    providers 'manual' and 'other', sets COGS 0 with status manual_override.  Others take that sub-order's cost:
    pending_approval is estimated at the configured rate, cancelled gives 0, anything else is final.  A line that names an
    unknown sub-order changes nothing.  Of several lines for an order the last that can be applied counts, as later ones correct earlier ones.
    Applied orders are matched 'manual' and locked.
    """
    manual = F.col("provider_order_id").isNull() | F.col("provider").isin("manual", "other")
    subs = fulfilments.select("provider", "provider_order_id", F.lower("fulfilment_status").alias("_status"), "is_cancelled",
                              "cogs_gbp_incl_vat", F.lit(True).alias("_found"))
    lines = mapping.select("line", "order_name", "provider", "provider_order_id", manual.alias("_manual")).join(
        subs, ["provider", "provider_order_id"], "left").join(orders.select("order_id", "order_name", "revenue_gbp").hint("merge"), "order_name", "left")
    zero, cancelled = F.lit(0).cast(MONEY), F.coalesce("is_cancelled", F.lit(False))
    pending = F.coalesce(F.col("_status") == "pending_approval", F.lit(False))
    cost = (F.when(F.col("_manual"), zero).when(pending, round_money(F.col("revenue_gbp") * F.lit(cfg.cogs_estimate_rate), 2))
            .when(cancelled, zero).otherwise(F.col("cogs_gbp_incl_vat")))
    kind = F.when(F.col("_manual"), "manual_override").when(pending, "estimated").when(cancelled, "cancelled").otherwise("final")
    applied = F.col("order_id").isNotNull() & (F.col("_manual") | F.coalesce("_found", F.lit(False)))
    last = F.struct("provider", F.when(~F.col("_manual"), F.col("provider_order_id")).alias("id"), cost.alias("cost"), kind.alias("kind"))
    found = lines.groupBy("order_name").agg(F.max("order_id").alias("order_id"), F.max_by(last, F.when(applied, F.col("line"))).alias("last"))
    ok = F.col("last").isNotNull()
    return found.select(
        "order_id", "order_name", F.col("last.cost").cast(MONEY).alias("cogs_gbp"), F.col("last.kind").alias("cogs_status"),
        F.when(ok, F.lit("manual")).alias("fulfillment_match_status"), F.col("last.provider").alias("fulfillment_provider"),
        F.col("last.id").alias("fulfillment_order_id"), ok.alias("override_flag"),
        F.when(F.col("order_id").isNull(), "order_not_found").when(~ok, "fulfilment_not_found").otherwise("applied").alias("result"))
