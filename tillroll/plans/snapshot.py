"""Headline cards from the live sales snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import RunConfig
from tillroll.functions import ratio, round_money


def latest_cards(snapshot: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per brand, the newest (date, hour) row: orders, items, revenue, AOV,
    spend, MER and revenue x net margin - spend."""
    latest = snapshot.groupBy("brand_id").agg(F.max_by(F.struct(
        "snapshot_date", "snapshot_hour", "orders", "items", "revenue", "spend"),
        F.struct("snapshot_date", "snapshot_hour")).alias("s")).select("brand_id", "s.*")
    return latest.select(
        "brand_id", "snapshot_date", "snapshot_hour", "orders", "items", "revenue",
        ratio("revenue", "orders", 2).alias("aov"), "spend", ratio("revenue", "spend", 2).alias("mer"),
        round_money(F.col("revenue") * F.lit(cfg.net_margin_rate) - F.col("spend"), 2).alias("est_net_profit"))
