"""Card-processor payouts, wallet (PayPal) and pay-later (Klarna) settlements,
and the fees they settle on storefront orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import MONEY, id_text, money, newest, ratio


# --- card-processor payouts ---------------------------------------------------

def payout_lines(raw: DataFrame, newest_orders: DataFrame | None = None) -> DataFrame:
    """Balance lines (copies once) with the storefront order name attached."""
    lines = newest(raw, ["line_id"], ["processed_at"]).select(
        id_text("line_id").alias("line_id"), id_text("payout_id").alias("payout_id"),
        F.to_date("payout_date", "yyyy-MM-dd").alias("payout_date"), "payout_status",
        F.col("type").alias("source_type"), id_text("source_order_id").alias("source_order_id"),
        money("amount").alias("amount"), money("fee").alias("fee"), money("net").alias("net"))
    if newest_orders is None:
        return lines.withColumn("order_name", F.lit(None).cast("string"))
    names = newest_orders.select(F.col("order_id").alias("source_order_id"), "order_name")
    return lines.join(names, "source_order_id", "left").select(
        "line_id", "payout_id", "payout_date", "payout_status", "source_type", "source_order_id", "order_name",
        "amount", "fee", "net")


def payouts(lines: DataFrame) -> DataFrame:
    """Per-payout totals: net paid, gross and fees of charges, refunds, adjustments."""
    def by_type(t: str, c: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("source_type") == t, F.col(c))), F.lit(0)).cast(MONEY)

    return lines.groupBy("payout_id").agg(
        F.max("payout_date").alias("payout_date"), F.max("payout_status").alias("status"),
        F.sum("net").cast(MONEY).alias("amount_gbp"),
        by_type("charge", "amount").alias("charges_gross"), by_type("charge", "fee").alias("charges_fees"),
        by_type("refund", "amount").alias("refunds_gross"), by_type("adjustment", "amount").alias("adjustments_gross"))


CARD_FEES = ["shopify_fee_gbp", "shopify_fee_pct", "fee_source"]


def card_charges(lines: DataFrame) -> DataFrame:
    """Per order, the fee of its payout charge line with a fee above 0 (greatest line id when several)."""
    return (lines.filter((F.col("source_type") == "charge") & (F.col("fee") > 0)
                         & F.col("source_order_id").isNotNull())
            .groupBy(F.col("source_order_id").alias("order_id"))
            .agg(F.max_by("fee", F.col("line_id").cast("bigint")).alias("_settled")))


def card_fee_columns() -> dict[str, Column]:
    """The card fees of an order row that has its ``card_charges`` beside it."""
    settled = F.col("_settled").isNotNull()
    return {
        "shopify_fee_gbp": F.when(settled, F.col("_settled")).otherwise(F.col("shopify_fee_gbp")).cast(MONEY),
        "shopify_fee_pct": F.when(settled, ratio("_settled", "revenue_gbp", 4, factor=100))
        .otherwise(F.col("shopify_fee_pct")).cast(MONEY),
        "fee_source": F.when(settled, "settled").when(F.col("shopify_fee_gbp").isNotNull(), "estimated")}


def settle_card_fees(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """A payout charge line with a fee above 0 replaces the estimated fee; pct = fee / revenue x 100."""
    o = orders.select("order_id", "revenue_gbp", "shopify_fee_gbp", "shopify_fee_pct").join(card_charges(lines), "order_id", "left")
    return o.select("order_id", *[c.alias(name) for name, c in card_fee_columns().items()])


def with_fees(orders: DataFrame, lines: DataFrame, wallet: DataFrame, later: DataFrame, order_txns: DataFrame) -> DataFrame:
    """Orders with their settled card, wallet and pay-later fees.  Locked orders keep all stored fees; others keep a stored
    wallet or pay-later fee only where this run found none.

    What is known of an order's fees is joined to the order rows directly, so these are sorted by order once for all of them.
    """
    locked = F.coalesce(F.col("override_flag"), F.lit(False))
    fees = card_fee_columns() | paypal_fee_columns() | klarna_fee_columns()

    def fee(c: str) -> Column:
        new = fees[c]
        if c in orders.columns:
            new = F.when(locked, F.col(c)).otherwise(new if c in CARD_FEES else F.coalesce(new, F.col(c)))
        return new.alias(c)

    rows = orders.join(card_charges(lines), "order_id", "left").join(paypal_sales(wallet, order_txns), "order_id", "left").join(
        klarna_sums(later, order_txns), "order_id", "left")
    return rows.select("order_id", *[c for c in orders.columns if c != "order_id" and c not in fees], *map(fee, fees))


# --- wallet -----------------------------------------------------------------

def paypal(raw: DataFrame) -> DataFrame:
    """Wallet transactions: absolute fee, net = amount + signed fee (or amount)."""
    rows = raw.filter(F.col("provider") == "paypal")
    latest = newest(rows, ["transaction_id"], ["initiated_at", "status", "event_code", "amount", "fee"])
    fee = money("fee")
    return latest.select(
        "transaction_id", F.col("invoice_id").alias("shopify_order_id"),
        F.col("event_code").alias("transaction_type"), F.col("status").alias("transaction_status"), "currency",
        money("amount").alias("transaction_amount"), F.abs(fee).cast(MONEY).alias("paypal_fee"),
        F.when(fee.isNull(), money("amount")).otherwise(money("amount") + fee).cast(MONEY).alias("net_amount"),
        F.col("initiated_at").alias("transaction_initiated"))


def paypal_sales(txns: DataFrame, order_txns: DataFrame) -> DataFrame:
    """Per order, its wallet sale.  The bridge is the order transaction whose authorisation code is the wallet transaction id."""
    bridge = (order_txns.filter((F.col("gateway") == "paypal") & F.col("kind").isin("sale", "capture")
                                & F.col("authorization_code").isNotNull())
              .select("order_id", F.col("authorization_code").alias("transaction_id")).distinct())
    sales = txns.filter((F.col("transaction_type") == "T0006") & (F.col("transaction_status") == "S")
                        & (F.col("transaction_amount") > 0))
    return bridge.join(sales, "transaction_id").groupBy("order_id").agg(
        F.max_by(F.struct("transaction_id", "paypal_fee", "net_amount", "transaction_amount"),
                 F.col("transaction_id")).alias("_wallet"))


def paypal_fee_columns() -> dict[str, Column]:
    """The wallet fees of an order row that has its ``paypal_sales`` beside it, converted to order currency through the ratio
    fee / amount, so no exchange-rate table is needed."""
    def conv(c: str) -> Column:
        return ratio(F.col(f"_wallet.{c}") * F.col("revenue_gbp"), F.col("_wallet.transaction_amount"), 4)

    return {"paypal_transaction_id": F.col("_wallet.transaction_id"), "paypal_fee_amount": conv("paypal_fee"),
            "paypal_settle_amount": conv("net_amount")}


def _found(orders: DataFrame, facts: DataFrame, fees: dict[str, Column]) -> DataFrame:
    """The fees of the orders that have ``facts``; locked orders keep the stored ones."""
    locked = F.coalesce(F.col("override_flag"), F.lit(False)) if "override_flag" in orders.columns else F.lit(False)
    stored = [c for c in ["revenue_gbp", "override_flag", *fees] if c in orders.columns]
    return orders.select("order_id", *stored).join(facts, "order_id").select(
        "order_id", *[F.when(~locked, new).otherwise(F.col(c) if c in stored else F.lit(None)).alias(c) for c, new in fees.items()])


def paypal_fees(orders: DataFrame, txns: DataFrame, order_txns: DataFrame) -> DataFrame:
    """Wallet fees of the orders with a wallet sale, in order currency."""
    return _found(orders, paypal_sales(txns, order_txns), paypal_fee_columns())


# --- pay later ----------------------------------------------------------------

def klarna(raw: DataFrame) -> DataFrame:
    """Settlement rows under (capture or order id, type, detailed type); the
    latest initiated_at wins for a repeated key."""
    rows = raw.filter(F.col("provider") == "klarna").withColumn(
        "_k", F.coalesce("transaction_id", "klarna_order_id"))
    latest = newest(rows, ["_k", "event_code", "detailed_type"],
                    ["initiated_at", "amount", "currency", "payment_reference"])
    return latest.select(
        F.col("transaction_id").alias("capture_id"), "klarna_order_id", F.col("event_code").alias("type"),
        "detailed_type", money("amount").alias("amount"), F.col("currency").alias("currency_code"),
        F.col("initiated_at").alias("sale_date"), "merchant_reference1", "merchant_reference2", "payment_reference")


def klarna_payouts(txns: DataFrame) -> DataFrame:
    def total(t: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("type") == t, F.col("amount"))), F.lit(0)).cast(MONEY)

    return txns.groupBy("payment_reference").agg(
        total("SALE").alias("sales_amount"), total("FEE").alias("fees_amount"), total("RETURN").alias("returns_amount"),
        F.min("sale_date").alias("first_sale_date"), F.max("sale_date").alias("last_sale_date"))


def klarna_sums(txns: DataFrame, order_txns: DataFrame) -> DataFrame:
    """Per order with pay-later sales, their sum and that of the fees, linked through the payment id in the order
    transaction receipt."""
    links = (order_txns.filter((F.col("gateway") == "Klarna") & F.col("kind").isin("sale", "capture"))
             .select("order_id", F.get_json_object("receipt", "$.payment_id").alias("merchant_reference2"))
             .filter(F.col("merchant_reference2").isNotNull()).distinct())
    return links.join(txns.select("merchant_reference2", "type", "amount"), "merchant_reference2").groupBy(
        "order_id").agg(F.sum(F.when(F.col("type") == "SALE", F.col("amount"))).alias("_later_sales"),
                        F.sum(F.when(F.col("type") == "FEE", F.col("amount"))).alias("_later_fees")).filter("_later_sales > 0")


def klarna_fee_columns() -> dict[str, Column]:
    """The pay-later fee of an order row that has its ``klarna_sums`` beside it: |sum FEE| / sum SALE x revenue."""
    return {"klarna_fee_gbp": ratio(F.abs(F.coalesce(F.col("_later_fees"), F.lit(0))) * F.col("revenue_gbp"), F.col("_later_sales"), 4)}


def klarna_fees(orders: DataFrame, txns: DataFrame, order_txns: DataFrame) -> DataFrame:
    """Pay-later fees allocated to the orders with pay-later sales."""
    return _found(orders, klarna_sums(txns, order_txns), klarna_fee_columns())
