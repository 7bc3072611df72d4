"""The seven nightly checks, the placeholder reports and the alert digest."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.config import RunConfig
from tillroll.functions import whole_days, whole_hours


def _brand(df: DataFrame, cfg: RunConfig) -> DataFrame:
    return df if cfg.brand is None or "brand_id" not in df.columns else df.filter(F.col("brand_id") == cfg.brand)


def _as_of(cfg: RunConfig) -> Column:
    return F.lit(cfg.as_of).cast("timestamp")


def _unlocked(c: str = "override_flag") -> Column:
    return ~F.coalesce(F.col(c), F.lit(False))


def alert_unmatched(orders: DataFrame, cfg: RunConfig) -> DataFrame:
    """Unlocked orders still unmatched to a provider order after 48 hours."""
    o = _brand(orders, cfg).filter((F.col("fulfillment_match_status") == "unmatched") & _unlocked()
                                   & (F.col("created_at") < _as_of(cfg) - F.expr("INTERVAL 48 HOURS")))
    return o.select("order_name", "revenue_gbp", F.to_date("created_at").alias("order_date"))


def alert_returned(status_rows: DataFrame, cfg: RunConfig, days: int = 60) -> DataFrame:
    """Unlocked Gelato shipments returned to sender, dispatched within ``days``."""
    f = _brand(status_rows, cfg).filter(
        (F.col("provider") == "gelato") & (F.col("fulfilment_status") == "returned") & _unlocked()
        & (F.col("dispatched_at") >= _as_of(cfg) - F.make_interval(days=F.lit(days))))
    return f.select("provider_order_id", "order_name", "shipping_country_name", "tracking_number", "carrier",
                    F.to_date("dispatched_at").alias("dispatch_date"))


def alert_late(status_rows: DataFrame, cfg: RunConfig) -> DataFrame:
    """Every late delivery, locked or not."""
    return status_rows.filter(F.col("is_late")).select(
        "order_name", "provider", "provider_order_id", "tracking_number", "carrier",
        whole_days(_as_of(cfg), F.col("dispatched_at")).alias("days_since_dispatch"))


def alert_unlogged_refunds(orders: DataFrame, returns: DataFrame, cfg: RunConfig, days: int = 7) -> DataFrame:
    """Orders refunded in the last ``days`` days that have no return record."""
    o = _brand(orders, cfg).filter(
        F.col("financial_status").isin("refunded", "partially_refunded")
        & (F.col("refunded_at") >= _as_of(cfg) - F.make_interval(days=F.lit(days)))
        & (F.col("refunded_at") <= _as_of(cfg)))
    o = o.join(returns.select("order_id"), "order_id", "left_anti")
    name = F.concat_ws(" ", "customer_first_name", "customer_last_name")
    return o.select("order_name", F.when(name != "", name).alias("customer_name"), "shipping_country_name",
                    "refund_amount_gbp", "financial_status", F.to_date("refunded_at").alias("refund_date"))


def alert_partially_paid(orders: DataFrame, cfg: RunConfig) -> DataFrame:
    o = _brand(orders, cfg).filter(F.col("financial_status") == "partially_paid")
    name = F.concat_ws(" ", "customer_first_name", "customer_last_name")
    return o.select("order_name", F.when(name != "", name).alias("customer_name"), "revenue_gbp",
                    F.to_date("created_at").alias("order_date"))


def alert_tag_changes(diff: DataFrame, summary: DataFrame, cfg: RunConfig, hours: int = 24) -> DataFrame:
    """Adds and removals of the newest executed (not refused) best-seller run
    within the last ``hours`` hours; none gives no rows."""
    as_of = _as_of(cfg)
    runs = summary.filter(~F.col("refused") & (F.col("run_at") > as_of - F.make_interval(hours=F.lit(hours)))
                          & (F.col("run_at") <= as_of))
    latest = runs.agg(F.max("run_at").alias("run_at")).filter(F.col("run_at").isNotNull())
    rows = diff if "run_at" in diff.columns else diff.crossJoin(summary.select("run_at"))
    return rows.join(latest, "run_at").filter(F.col("action").isin("add", "remove")).select(
        "run_at", "action", "product_id")


def late_deliveries(status_rows: DataFrame, cfg: RunConfig) -> DataFrame:
    """Late, unlocked deliveries."""
    return status_rows.filter(F.col("is_late") & _unlocked()).select(
        "order_name", "provider", "tracking_number", "carrier", "dispatched_at",
        whole_days(_as_of(cfg), F.col("dispatched_at")).alias("days_since_dispatch"))


def unmatched_orders(orders: DataFrame, cfg: RunConfig) -> DataFrame:
    o = orders.filter((F.col("fulfillment_match_status") == "unmatched") & _unlocked() & F.col("cancelled_at").isNull()
                      & (F.col("created_at") < _as_of(cfg) - F.expr("INTERVAL 48 HOURS")))
    return o.select("order_name", "created_at", "revenue_gbp",
                    whole_hours(_as_of(cfg), F.col("created_at")).alias("hours_waiting"))


def with_placeholder(rows: DataFrame, label_col: str, label: str = "none") -> DataFrame:
    """``rows``, or exactly one row with ``label`` and NULLs when it is empty.  Store rows first that take long to find, as
    they are counted too."""
    spark = rows.sparkSession
    count = rows.agg(F.count("*").alias("_n"))
    fill = [F.lit(label).alias(label_col) if f.name == label_col else F.lit(None).cast(f.dataType).alias(f.name)
            for f in rows.schema.fields]
    placeholder = spark.range(1).crossJoin(count.filter(F.col("_n") == 0)).select(*fill)
    return rows.unionByName(placeholder)


CHECKS = ["alert_unmatched", "alert_returned", "alert_late", "alert_unlogged_refunds", "alert_partially_paid",
          "alert_speed_regression", "alert_tag_changes"]


def digest(spark: SparkSession, checks: dict[str, Callable[[], DataFrame]]) -> DataFrame:
    """Run every check; one row per non-empty check in the fixed order with
    its row count, then a total.  A failing check is reported (n_rows NULL,
    failed true) and does not stop the others.  Each check's rows are
    counted where they are computed; only the counts reach the driver."""
    out = []
    for position, name in enumerate(CHECKS, start=1):
        build = checks.get(name)
        if build is None:
            continue
        try:
            n = build().count()
        except Exception:  # a broken check is reported in the digest, never raised
            out.append((name, position, None, True))
            continue
        if n > 0:
            out.append((name, position, n, False))
    total = sum(n for _, _, n, failed in out if not failed)
    if any(n for _, _, n, failed in out if not failed) or any(failed for *_, failed in out):
        out.append(("total", len(CHECKS) + 1, total, False))
    schema = StructType.fromDDL("section string, position int, n_rows bigint, failed boolean")
    return spark.createDataFrame(out, schema)
