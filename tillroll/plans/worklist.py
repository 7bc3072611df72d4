"""Keys an incremental run must refetch from the vendors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import RunConfig


def refresh_worklist(orders: DataFrame, fulfilments: DataFrame, order_txns: DataFrame, ad_products: DataFrame,
                     cfg: RunConfig) -> DataFrame:
    """Pruning work before fetching: semi and anti joins pick only the keys
    whose vendor state can still change."""
    as_of = F.lit(cfg.as_of).cast("timestamp")
    unlocked = ~F.coalesce(F.col("override_flag"), F.lit(False))
    cogs = orders.filter(unlocked & ((F.col("fulfillment_match_status") == "unmatched")
                                     | (F.col("created_at") >= as_of - F.expr("INTERVAL 7 DAYS")))).select(
        F.lit("cogs").alias("kind"), F.col("order_id").alias("key"))
    from tillroll.plans.fulfilment import match
    recent = orders.filter(F.col("created_at") >= as_of - F.expr("INTERVAL 60 DAYS")).select("order_id", "order_name")
    open_subs = fulfilments.filter(F.col("delivered_at").isNull() & ~F.coalesce("is_cancelled", F.lit(False))
                                   & ~F.coalesce(F.lower("fulfilment_status") == "delivered", F.lit(False)))
    tracking = match(recent, open_subs).select(F.lit("tracking").alias("kind"), F.col("provider_order_id").alias("key"))
    missing = orders.join(order_txns.select("order_id"), "order_id", "left_anti").select(
        F.lit("transactions").alias("kind"), F.col("order_id").alias("key"))
    ad_days = ad_products.groupBy("date", "ad_id").agg(
        F.sum("spend_gbp").alias("spend"), F.count_if(F.col("resolution") == "meta_catalog").alias("resolved")
    ).filter((F.col("spend") > 0) & (F.col("resolved") == 0)).select(
        F.lit("ad_day").alias("kind"), F.concat_ws(":", F.col("date").cast("string"), "ad_id").alias("key"))
    return cogs.unionByName(tracking).unionByName(missing).unionByName(ad_days).distinct()
