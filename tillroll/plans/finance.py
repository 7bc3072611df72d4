"""Profit and loss, cash reconciliation, overheads, COGS by region and the
payment-provider summaries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import RunConfig
from tillroll.functions import MONEY, local_date, local_month, pct, ratio, region_of, round_money, utc_month

# Card categories that are not overheads: repayments, drawings, ads and
# fulfilment (counted as COGS and ad spend instead).
CARD_NOT_OVERHEAD = ["CARD_REPAYMENT", "DRAWINGS", "ADS_META", "FULFILMENT", "AMEX_PAYMENT_RECEIVED"]
# Bank categories that are not overheads: income, card repayments, drawings and tax.
BANK_NOT_OVERHEAD = ["Income", "CARD_REPAYMENT", "DRAWINGS", "Tax"]

def _valid() -> Column:
    """financial_status not voided or refunded; NULL status is excluded."""
    return F.coalesce(~F.col("financial_status").isin("voided", "refunded"), F.lit(False))


def _brand(df: DataFrame, cfg: RunConfig) -> DataFrame:
    return df if cfg.brand is None or "brand_id" not in df.columns else df.filter(F.col("brand_id") == cfg.brand)


def _as_of(cfg: RunConfig) -> Column:
    return F.lit(cfg.as_of).cast("timestamp")


def _sum0(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


# --- monthly P&L -----------------------------------------------------------------------

def pl_monthly(orders: DataFrame, sales: DataFrame, card: DataFrame, bank: DataFrame, ads: DataFrame,
               payouts: DataFrame, cfg: RunConfig) -> DataFrame:
    """Month spine over seven aggregates, each reduced to one row per month
    before the join so no join multiplies rows.  Refunds are dated by the
    sale's month; percentages divide by gross revenue."""
    tz = cfg.local_tz
    o = _brand(orders, cfg)
    sales_m = o.filter(_valid()).groupBy(local_month("created_at", tz).alias("month")).agg(
        F.count("*").alias("orders"), F.avg("revenue_gbp").alias("aov"), _sum0(F.col("revenue_gbp")).alias("gross_revenue"),
        _sum0(F.coalesce("total_payment_fees", F.lit(0))).alias("payment_fees"))
    refunds_m = o.filter(F.col("financial_status").isin("refunded", "partially_refunded")
                         & F.col("refunded_at").isNotNull()).groupBy(
        local_month("created_at", tz).alias("month")).agg(_sum0(F.col("refund_amount_gbp")).alias("refunds"))
    cogs_m = _brand(sales, cfg).groupBy(local_month("order_created_at", tz).alias("month")).agg(
        _sum0(F.coalesce("line_cogs_gbp", F.lit(0))).alias("cogs_orders"))
    signed = F.when(F.col("transaction_type") == "credit", -F.abs("amount_gbp")).otherwise(F.col("amount_gbp"))
    cat = F.col("our_category")
    card_m = card.filter(F.col("transaction_type") != "payment").groupBy(
        F.trunc("transaction_date", "month").alias("month")).agg(
        _sum0(F.when(cat == "FULFILMENT", signed)).alias("cogs_card"),
        _sum0(F.when(cat.isNotNull() & ~cat.isin(CARD_NOT_OVERHEAD), signed)).alias("card_overheads"),
        _sum0(F.when((cat == "ADS_META") & (F.col("amount_gbp") > 0), F.col("amount_gbp"))).alias("card_ads"))
    ads_m = _brand(ads, cfg).groupBy(F.trunc("date", "month").alias("month")).agg(
        _sum0(F.col("spend_gbp")).alias("platform_ads"))
    amt = F.col("amount_gbp")
    bank_m = bank.groupBy(local_month("created_at", tz).alias("month")).agg(
        F.abs(_sum0(F.when((amt < 0) & cat.isNotNull() & ~cat.isin(BANK_NOT_OVERHEAD), amt))).alias("bank_overheads"),
        F.abs(_sum0(F.when(cat == "DRAWINGS", amt))).alias("drawings"),
        F.abs(_sum0(F.when(cat == "Tax", amt))).alias("tax"), _sum0(amt).alias("bank_net_movement"))
    pay_m = payouts.filter(F.col("status").isin("in_transit", "scheduled")).groupBy(
        F.trunc(F.date_sub("payout_date", 2), "month").alias("month")).agg(
        _sum0(F.col("amount_gbp")).alias("pending_payouts"))
    parts = [sales_m, refunds_m, cogs_m, card_m, ads_m, bank_m, pay_m]
    # Each column comes from one part, which has a row per month at most, so grouping the stacked parts puts them side by side.
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    base = stacked.where("month IS NOT NULL").groupBy("month").agg(*[F.max(c).alias(c) for c in stacked.columns if c != "month"])
    z = F.lit(0)

    def c(name: str) -> Column:
        return F.coalesce(F.col(name), z)

    gross, refunds, cogs = c("gross_revenue"), c("refunds"), c("cogs_orders")
    ad_spend = F.when(c("card_ads") > 0, c("card_ads")).otherwise(c("platform_ads"))
    fees, card_oh, bank_oh = c("payment_fees"), c("card_overheads"), c("bank_overheads")
    gp = gross - refunds - cogs
    after_ads = gp - ad_spend
    operating = after_ads - fees - card_oh - bank_oh
    net_cash = operating - c("tax") - c("drawings")
    gap = net_cash - c("bank_net_movement")

    def share(x: Column) -> Column:
        return pct(x, F.when(gross != 0, gross), 2)

    return base.select(
        "month", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"), round_money(c("aov"), 2).alias("aov"),
        round_money(gross, 2).alias("gross_revenue"), round_money(refunds, 2).alias("refunds"),
        round_money(gross - refunds, 2).alias("net_revenue"), round_money(cogs, 2).alias("cogs_orders"),
        round_money(c("cogs_card"), 2).alias("cogs_card"), round_money(gp, 2).alias("gross_profit"),
        share(gp).alias("gross_margin_pct"), round_money(ad_spend, 2).alias("ad_spend"),
        ratio(gross, F.when(ad_spend != 0, ad_spend), 2).alias("mer"), round_money(after_ads, 2).alias("after_ads"),
        share(after_ads).alias("after_ads_pct"), round_money(fees, 2).alias("payment_fees"),
        round_money(card_oh, 2).alias("card_overheads"), round_money(bank_oh, 2).alias("bank_overheads"),
        round_money(fees + card_oh + bank_oh, 2).alias("total_overheads"),
        round_money(operating, 2).alias("operating_profit"), share(operating).alias("operating_margin_pct"),
        round_money(c("tax"), 2).alias("tax"), round_money(c("drawings"), 2).alias("drawings"),
        round_money(net_cash, 2).alias("net_cash"), share(net_cash).alias("net_cash_pct"),
        round_money(c("bank_net_movement"), 2).alias("bank_net_movement"),
        share(c("bank_net_movement")).alias("bank_net_pct"), round_money(c("pending_payouts"), 2).alias("pending_payouts"),
        round_money(gap, 2).alias("reconciliation_gap"), share(gap).alias("reconciliation_gap_pct"))


STATEMENT_LINES = [
    ("Gross revenue", "gross_revenue"), ("Refunds", "refunds"), ("Net revenue", "net_revenue"),
    ("Cost of goods", "cogs_orders"), ("Gross profit", "gross_profit"), ("Gross margin %", "gross_margin_pct"),
    ("Ad spend", "ad_spend"), ("MER", "mer"), ("Profit after ads", "after_ads"), ("Payment fees", "payment_fees"),
    ("Card overheads", "card_overheads"), ("Bank overheads", "bank_overheads"), ("Total overheads", "total_overheads"),
    ("Operating profit", "operating_profit"), ("Operating margin %", "operating_margin_pct"), ("Tax", "tax"),
    ("Drawings", "drawings"), ("Net cash", "net_cash"),
]


def current_month(pl: DataFrame, cfg: RunConfig) -> DataFrame:
    month = F.trunc(local_date(_as_of(cfg), cfg.local_tz), "month")
    return pl.filter(F.col("month") == month)


def pl_statement(pl: DataFrame, cfg: RunConfig) -> DataFrame:
    """The current local month as 18 ordered statement lines."""
    wide = current_month(pl, cfg)
    entries = F.array(*[F.struct(F.lit(i + 1).alias("line_no"), F.lit(label).alias("line"),
                                 F.col(col).cast(MONEY).alias("amount"),
                                 F.lit(col.endswith("_pct") or col == "mer").alias("is_ratio"))
                        for i, (label, col) in enumerate(STATEMENT_LINES)])
    return wide.select("month", F.inline(entries)).select(
        "month", "line_no", "line", "amount",
        F.when(~F.col("is_ratio"), pct("amount", F.first("amount").over(
            Window.partitionBy("month").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)), 2))
        .alias("pct_of_revenue"))


def pl_trends(pl: DataFrame, orders: DataFrame, email_rows: DataFrame, cfg: RunConfig) -> DataFrame:
    """Monthly cost shares of gross revenue, returning-order share and email
    revenue counted as flows plus half of campaigns."""
    tz = cfg.local_tz
    o = _brand(orders, cfg).filter(_valid() & F.col("customer_id").isNotNull())
    ret = o.groupBy(local_month("created_at", tz).alias("month")).agg(
        F.count("*").alias("_known"), F.count_if(~F.coalesce("is_new_customer", F.lit(True))).alias("_returning"))
    e = _brand(email_rows, cfg).groupBy(F.trunc("date", "month").alias("month")).agg(
        _sum0(F.when(F.col("record_kind") == "flow", F.col("revenue_attributed"))).alias("_flows"),
        _sum0(F.when(F.col("record_kind") == "campaign", F.col("revenue_attributed"))).alias("_campaigns"))
    j = pl.join(ret, "month", "left").join(e, "month", "left")
    gross = F.when(F.col("gross_revenue") != 0, F.col("gross_revenue"))
    email_rev = F.coalesce("_flows", F.lit(0)) + F.coalesce("_campaigns", F.lit(0)) * F.lit(0.5).cast("decimal(3,2)")
    return j.select(
        "month", "gross_revenue", pct("cogs_orders", gross, 2).alias("cogs_pct"),
        pct("ad_spend", gross, 2).alias("ad_spend_pct"), pct("payment_fees", gross, 2).alias("fees_pct"),
        pct(F.col("card_overheads") + F.col("bank_overheads"), gross, 2).alias("overheads_pct"),
        "operating_margin_pct", pct("_returning", "_known", 2).alias("returning_order_pct"),
        round_money(email_rev, 2).alias("email_revenue"), pct(email_rev, gross, 2).alias("email_revenue_pct"))


def cash_reconciliation(pl: DataFrame, start=None) -> DataFrame:
    """Monthly gap between P&L net cash and bank movement, banded (not in a month without revenue), with
    cumulative profit and bank movement as shares of cumulative revenue.
    The running window spans months only, a handful of rows."""
    p = pl if start is None else pl.filter(F.col("month") >= F.lit(start))
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    gap_pct = F.abs(F.col("reconciliation_gap_pct"))
    band = (F.when(gap_pct > 20, "investigate").when(gap_pct > 10, "review").when(gap_pct > 5, "watch")
            .when(gap_pct.isNotNull(), "ok"))
    cum_rev = F.sum("gross_revenue").over(w)
    return p.select(
        "month", "gross_revenue", "net_cash", "bank_net_movement", "reconciliation_gap", "reconciliation_gap_pct",
        band.alias("band"), F.sum("net_cash").over(w).cast(MONEY).alias("cumulative_net_cash"),
        F.sum("bank_net_movement").over(w).cast(MONEY).alias("cumulative_bank_movement"),
        pct(F.sum("net_cash").over(w), F.when(cum_rev != 0, cum_rev), 2).alias("cumulative_profit_pct"),
        pct(F.sum("bank_net_movement").over(w), F.when(cum_rev != 0, cum_rev), 2).alias("cumulative_bank_pct"))


# --- daily P&L ------------------------------------------------------------------------

def pl_daily(orders: DataFrame, ads: DataFrame, cfg: RunConfig, days: int = 30) -> DataFrame:
    tz = cfg.local_tz
    today = local_date(_as_of(cfg), tz)
    o = _brand(orders, cfg).withColumn("day", local_date("created_at", tz)).filter(
        (F.col("day") >= F.date_sub(today, days)) & (F.col("day") < today))
    yesterday = F.col("day") == F.date_sub(today, 1)
    cogs = F.when(yesterday & (F.col("cogs_gbp") == 0),
                  F.col("revenue_gbp") * F.lit(cfg.cogs_estimate_rate)).otherwise(F.col("cogs_gbp"))
    fees = (F.coalesce("shopify_fee_gbp", F.lit(0)) + F.coalesce("paypal_fee_amount", F.lit(0))
            + F.coalesce("klarna_fee_gbp", F.lit(0)))
    daily = o.groupBy("day").agg(
        F.count("*").alias("orders"), F.sum("line_items_count").cast("bigint").alias("items"),
        _sum0(F.col("revenue_gbp")).alias("revenue"), F.avg("revenue_gbp").alias("aov"), _sum0(cogs).alias("cogs"),
        _sum0(fees).alias("fees"),
        _sum0(F.when(F.col("financial_status").isin("refunded", "partially_refunded"), F.col("refund_amount_gbp")))
        .alias("refunds"))
    spend = _brand(ads, cfg).groupBy(F.col("date").alias("day")).agg(_sum0(F.col("spend_gbp")).alias("ad_spend"))
    j = daily.join(spend, "day", "left")
    ad = F.coalesce("ad_spend", F.lit(0))
    return j.select(
        "day", "orders", "items", round_money("revenue", 2).alias("revenue"), round_money("aov", 2).alias("aov"),
        round_money("cogs", 2).alias("cogs"), round_money("fees", 2).alias("fees"), round_money(ad, 2).alias("ad_spend"),
        round_money("refunds", 2).alias("refunds"), ratio("revenue", F.when(ad != 0, ad), 2).alias("mer"),
        round_money(F.col("revenue") - F.col("cogs") - ad - F.col("fees"), 2).alias("operating_profit"))


# --- overheads ------------------------------------------------------------------------

def expenses_breakdown(card: DataFrame, bank: DataFrame, orders: DataFrame, cfg: RunConfig) -> DataFrame:
    tz = cfg.local_tz
    this_month = F.trunc(local_date(_as_of(cfg), tz), "month")

    def in_range(m: Column) -> Column:
        return (m <= this_month) & (m >= F.add_months(this_month, -2))

    cat = F.col("our_category")
    c = card.filter(F.col("transaction_type").isin("charge", "credit") & cat.isNotNull()
                    & ~cat.isin(CARD_NOT_OVERHEAD)).select(
        F.trunc("transaction_date", "month").alias("month"), cat.alias("category"),
        F.coalesce("merchant_name", "description").alias("merchant"),
        F.when(F.col("transaction_type") == "credit", -F.abs("amount_gbp")).otherwise(F.col("amount_gbp")).alias("amount"))
    b = bank.filter((F.col("amount_gbp") < 0) & cat.isNotNull() & ~cat.isin(BANK_NOT_OVERHEAD)).select(
        local_month("created_at", tz).alias("month"), cat.alias("category"),
        F.coalesce("merchant_name", "counterparty_name", "description").alias("merchant"),
        F.abs("amount_gbp").alias("amount"))
    rows = c.unionByName(b).filter(in_range(F.col("month")))
    rolled = rows.rollup("month", "category", "merchant").agg(
        F.sum("amount").cast(MONEY).alias("amount_gbp"), F.grouping_id().alias("_g"))
    rolled = rolled.filter(F.col("month").isNotNull() & (F.col("_g") < 7)).withColumn(
        "level", F.when(F.col("_g") == 3, "total").when(F.col("_g") == 1, "category").otherwise("merchant"))
    rev = _brand(orders, cfg).filter(_valid()).groupBy(local_month("created_at", tz).alias("month")).agg(
        F.sum("revenue_gbp").alias("_rev"))
    j = rolled.join(rev, "month", "left")
    return j.select("month", "level", "category", "merchant", "amount_gbp",
                    pct("amount_gbp", F.when(F.col("_rev") != 0, F.col("_rev")), 2).alias("pct_of_revenue"))


# --- COGS by region -----------------------------------------------------------------------

def _regional_orders(orders: DataFrame, cfg: RunConfig) -> DataFrame:
    return _brand(orders, cfg).filter(_valid() & (F.col("cogs_status") == "final")).withColumn(
        "month", local_month("created_at", cfg.local_tz)).withColumn("region", region_of(F.col("shipping_country_code")))


def cogs_by_region(orders: DataFrame, cfg: RunConfig) -> DataFrame:
    o = _regional_orders(orders, cfg)
    agg = o.groupBy("month", "region").agg(
        F.count("*").alias("orders"), F.sum("revenue_gbp").alias("_rev"), F.sum("cogs_gbp").alias("_cogs"))
    w = Window.partitionBy("month")
    return agg.select(
        "month", "region", "orders", round_money("_rev", 2).alias("revenue"), round_money("_cogs", 2).alias("cogs"),
        pct("_cogs", F.when(F.col("_rev") != 0, F.col("_rev")), 1).alias("cogs_pct"),
        pct("orders", F.sum("orders").over(w), 1).alias("order_share_pct"),
        pct(F.sum("_cogs").over(w), F.when(F.sum("_rev").over(w) != 0, F.sum("_rev").over(w)), 1)
        .alias("blended_cogs_pct"))


def cogs_breakdown(orders: DataFrame, matched_fulfilments: DataFrame, cfg: RunConfig) -> DataFrame:
    """cogs_by_region with mean product, shipping and VAT cost per priced order;
    fulfilments are summed per order first so an order counts once."""
    o = _regional_orders(orders, cfg)
    priced = matched_fulfilments.filter(~F.coalesce("is_cancelled", F.lit(False)) & (F.col("cogs_gbp_incl_vat") > 0)) \
        .groupBy("order_id").agg(F.sum("products_price").alias("_p"), F.sum("shipping_price").alias("_s"),
                                 F.sum("vat_amount").alias("_v"))
    j = o.join(priced, "order_id", "left")
    has = F.col("_p").isNotNull() | F.col("_s").isNotNull() | F.col("_v").isNotNull()
    agg = j.groupBy("month", "region").agg(
        F.count("*").alias("orders"), F.sum("revenue_gbp").alias("_rev"), F.sum("cogs_gbp").alias("_cogs"),
        F.count_if(has).alias("priced_orders"), F.avg(F.when(has, F.col("_p"))).alias("_ap"),
        F.avg(F.when(has, F.col("_s"))).alias("_as"), F.avg(F.when(has, F.col("_v"))).alias("_av"))
    return agg.select(
        "month", "region", "orders", round_money("_rev", 2).alias("revenue"), round_money("_cogs", 2).alias("cogs"),
        pct("_cogs", F.when(F.col("_rev") != 0, F.col("_rev")), 1).alias("cogs_pct"), "priced_orders",
        round_money("_ap", 2).alias("avg_product_cost"), round_money("_as", 2).alias("avg_shipping_cost"),
        round_money("_av", 2).alias("avg_vat"))


# --- payment providers -----------------------------------------------------------------------

def fees_by_gateway(orders: DataFrame, cfg: RunConfig) -> DataFrame:
    o = _brand(orders, cfg).filter(_valid() & F.col("shopify_fee_gbp").isNotNull()
                                   & F.col("primary_gateway").isNotNull() & (F.col("primary_gateway") != ""))
    return o.groupBy(F.col("primary_gateway").alias("payment_gateway")).agg(
        F.countDistinct("order_id").alias("orders"), round_money(F.sum("revenue_gbp"), 2).alias("gross_revenue"),
        round_money(F.sum("shopify_fee_gbp"), 2).alias("total_fees"),
        round_money(F.avg("shopify_fee_pct"), 4).alias("avg_fee_pct"),
        round_money(F.avg("revenue_gbp"), 2).alias("avg_order_value"))


def payout_summary(payouts: DataFrame) -> DataFrame:
    p = payouts.filter(F.col("status") == "paid")
    agg = p.groupBy(F.trunc("payout_date", "month").alias("month")).agg(
        F.countDistinct("payout_id").alias("payouts"), F.sum("amount_gbp").alias("_net"),
        F.sum("charges_gross").alias("_gross"), F.sum("charges_fees").alias("_fees"),
        F.sum("refunds_gross").alias("_ref"), F.sum("adjustments_gross").alias("_adj"))
    return agg.select(
        "month", "payouts", round_money("_net", 2).alias("net_paid_to_bank"), round_money("_gross", 2).alias("gross_sales"),
        round_money("_fees", 2).alias("total_shopify_fees"), round_money("_ref", 2).alias("total_refunds"),
        round_money("_adj", 2).alias("total_adjustments"),
        pct("_fees", F.when(F.col("_gross") != 0, F.col("_gross")), 3).alias("effective_fee_pct"))


def paypal_summary(txns: DataFrame) -> DataFrame:
    t = txns.filter(F.col("transaction_status") == "S")
    sale = F.col("transaction_type") == "T0006"
    per_sale_pct = F.when(sale & (F.col("transaction_amount") > 0),
                          F.try_divide(F.col("paypal_fee") * 100, F.col("transaction_amount")))
    agg = t.groupBy(utc_month("transaction_initiated").alias("month")).agg(
        F.count_if(sale).alias("sales"), F.count_if(F.col("transaction_type") == "T1107").alias("refunds"),
        F.sum(F.when(sale, F.col("transaction_amount"))).alias("_g"), F.sum(F.when(sale, F.col("paypal_fee"))).alias("_f"),
        F.sum(F.when(sale, F.col("net_amount"))).alias("_n"), F.avg(per_sale_pct).alias("_p"))
    return agg.select("month", "sales", "refunds", round_money("_g", 2).alias("gross_sales"),
                      round_money("_f", 2).alias("total_fees"), round_money("_n", 2).alias("net_received"),
                      round_money("_p", 3).alias("avg_fee_pct"))


def klarna_summary(txns: DataFrame) -> DataFrame:
    t = txns.filter(F.col("currency_code") == "GBP")
    sale, fee = F.col("type") == "SALE", F.col("type") == "FEE"
    agg = t.groupBy(utc_month("sale_date").alias("month")).agg(
        F.countDistinct(F.when(sale, F.col("capture_id"))).alias("captures"),
        F.sum(F.when(sale, F.col("amount"))).alias("_s"), F.sum(F.when(fee, F.col("amount"))).alias("_f"))
    return agg.select("month", "captures", round_money("_s", 2).alias("gross_sales"),
                      round_money("_f", 2).alias("total_fees"),
                      pct("_f", F.when(F.col("_s") != 0, F.col("_s")), 3).alias("effective_fee_pct"))


def unique_customers(orders: DataFrame, cfg: RunConfig) -> DataFrame:
    """Distinct emails and orders per calendar quarter (UTC), for the two full
    quarters before the quarter of as_of; empty quarters give 0."""
    q_now = F.trunc(F.to_date(_as_of(cfg)), "quarter")
    quarters = F.array(F.add_months(q_now, -6), F.add_months(q_now, -3))
    spine = orders.sparkSession.range(1).select(F.explode(quarters).alias("quarter"))
    o = _brand(orders, cfg).withColumn("quarter", F.trunc(F.to_date("created_at"), "quarter"))
    agg = o.join(F.broadcast(spine), "quarter", "left_semi").groupBy("quarter").agg(
        F.countDistinct("customer_email").alias("unique_customers"), F.countDistinct("order_id").alias("orders"))
    return spine.join(agg, "quarter", "left").select(
        "quarter", F.coalesce("unique_customers", F.lit(0)).cast("bigint").alias("unique_customers"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"))
