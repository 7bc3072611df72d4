"""The returns log: what each return cost, and the monthly cost by reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import RunConfig
from tillroll.functions import MONEY, blank_to_null, id_text, local_month, money, pct

AMOUNTS = ["refund_amount", "wallet_credit", "reorder_cost", "handling_cost"]


def returns(raw: DataFrame) -> DataFrame:
    """Typed returns with their net cost: the refund less the provider's credit, plus reorder and handling."""
    typed = raw.select(id_text("return_id").alias("return_id"), "brand_id", id_text("order_id").alias("order_id"), "date_reported", "date_resolved",
                       "reason", "status", F.coalesce("is_exchange", F.lit(False)).alias("is_exchange"),
                       *[F.coalesce(money(F.trim(c)), F.lit(0)).cast(MONEY).alias(c) for c in AMOUNTS])
    return typed.withColumn("net_cost", F.expr("refund_amount - wallet_credit + reorder_cost + handling_cost").cast(MONEY))


def return_costs(rows: DataFrame, orders: DataFrame, cfg: RunConfig) -> DataFrame:
    """Cost of returns by brand, month of the report and reason, with its share of the brand's revenue of that month.

    Revenue is that of orders neither voided nor refunded, by local month; without any, the share is NULL.
    """
    month = F.trunc(F.try_to_date("date_reported", "yyyy-MM-dd"), "month")
    def total(c: str):
        return F.sum(c).cast(MONEY)

    costs = rows.groupBy("brand_id", month.alias("month"), F.coalesce(blank_to_null("reason"), F.lit("unknown")).alias("reason")).agg(
        F.count("*").alias("returns"), F.count_if("is_exchange").alias("exchanges"), total("refund_amount").alias("refunds"),
        *[total(c).alias(c) for c in AMOUNTS[1:]], total("net_cost").alias("net_cost"))
    revenue = orders.where(~F.col("financial_status").isin("voided", "refunded")).groupBy(
        "brand_id", local_month("created_at", cfg.local_tz).alias("month")).agg(F.sum("revenue_gbp").alias("_revenue"))
    return costs.join(revenue, ["brand_id", "month"], "left").withColumn("net_cost_pct", pct("net_cost", "_revenue")).select(
        "brand_id", "month", "reason", "returns", "exchanges", "refunds", *AMOUNTS[1:], "net_cost", "net_cost_pct")
