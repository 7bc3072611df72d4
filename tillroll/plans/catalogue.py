"""Product-variant catalogue from catalogue sync landings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import blank_to_null, id_text, newest
from tillroll.operators.merge import sweep_inactive, upsert

KEYS = ["product_id", "variant_id", "brand_id"]


def sync(raw: DataFrame, run_ok: bool = True) -> DataFrame:
    """One row per (product, variant, brand) from its newest sync row.

    The latest run of a brand starts one hour before its greatest synced_at;
    variants it did not see are swept inactive, unless the run had errors.
    """
    rows = raw.select(id_text("product_id").alias("product_id"), id_text("variant_id").alias("variant_id"),
                      "brand_id", "handle", "title", "product_type", "tags", "status", "variant_title",
                      "created_at", "synced_at")
    latest = newest(rows, KEYS, ["synced_at"])
    run_time = latest.groupBy("brand_id").agg((F.max("synced_at") - F.expr("INTERVAL 1 HOUR")).alias("_run_time"))
    seen = F.col("synced_at") >= F.col("_run_time")
    active = (F.col("status") == "active") & seen if run_ok else (F.col("status") == "active")
    return latest.join(run_time, "brand_id").select(
        "product_id", "variant_id", "brand_id", F.col("handle").alias("product_handle"),
        F.trim("title").alias("product_title"), "product_type", "variant_title",
        blank_to_null(F.col("tags")).alias("product_tags"),
        F.coalesce(active, F.lit(False)).alias("active"),
        F.col("created_at").alias("product_created_at"), "synced_at")


def merge(current: DataFrame, batch: DataFrame, run_ok: bool = True) -> DataFrame:
    """Stored variants with those of this run; what the brand's latest run didn't bring is swept inactive as well."""
    merged = upsert(current, batch, KEYS)
    latest = merged.groupBy("brand_id").agg((F.max("synced_at") - F.expr("INTERVAL 1 HOUR")).alias("_run_time"))
    return sweep_inactive(merged.join(latest, "brand_id"), F.col("synced_at") >= F.col("_run_time"), run_ok).select(*merged.columns)
