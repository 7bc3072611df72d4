"""The incremental refresh of stored orders, their transactions and fulfilments.

Each run merges the landings of its window into the stored tables and publishes all of them in one step, with the quarantine and a
log entry of what the run changed.  A run that fails leaves the previous versions current.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import RunConfig
from tillroll.functions import id_text
from tillroll.operators.merge import compare_versions, patch, upsert
from tillroll.operators.store import TableStore
from tillroll.plans import fulfilment, orders

ORDER_COLUMNS = [c.split(" ")[0] for c in orders.ORDER_COLUMNS.split(", ")]
TRANSACTION_COLUMNS = ["order_id", "kind", "gateway", "status", "authorization_code", "amount", "currency", "processed_at", "receipt"]
REPORT = ["table_name", "rows_before", "inserted", "changed", "locked", "unchanged", "rejected", "rows_after"]
# What a hand-made mapping sets in an order.
BY_HAND = ["cogs_gbp", "cogs_status", "fulfillment_match_status", "fulfillment_provider", "fulfillment_order_id", "override_flag"]


def refresh(store: TableStore, landed_orders: DataFrame, landed_fulfilments: DataFrame, cfg: RunConfig) -> DataFrame:
    """Merges what landed in the run's window, and reports for each table what that changed.

    Records that break a rule go to ``order_quarantine``, each landing once.
    """
    nothing = F.lit(False)
    raw, subs = orders.window(landed_orders, cfg), orders.window(landed_fulfilments, cfg)
    payments, shipments = orders.order_transactions(raw), fulfilment.ingest(subs)
    before = {"orders": store.read("orders", orders.empty_orders(store.spark, cfg)),
              "order_transactions": store.read("order_transactions", payments.where(nothing)),
              "fulfilments": store.read("fulfilments", shipments.withColumn("override_flag", nothing).where(nothing))}
    landed = {"orders": raw.select(id_text("id").alias("order_id")), "order_transactions": payments, "fulfilments": shipments}
    keys = {"orders": ["order_id"], "order_transactions": ["transaction_id"], "fulfilments": ["provider", "provider_order_id"]}
    columns = {"orders": ORDER_COLUMNS, "order_transactions": TRANSACTION_COLUMNS, "fulfilments": fulfilment.COLUMNS}
    bad = orders.quarantine(raw)
    with store.step() as step:
        after = {"orders": step.replace("orders", orders.ingest(landed_orders, before["orders"], cfg)),
                 "order_transactions": step.replace("order_transactions", upsert(before["order_transactions"], payments, keys["order_transactions"])),
                 "fulfilments": step.replace("fulfilments", fulfilment.merge(before["fulfilments"], shipments))}
        known = store.read("order_quarantine", bad.where(nothing)).select("order_id", "updated_at")
        step.append("order_quarantine", bad.join(known, ["order_id", "updated_at"], "left_anti"))
        rows = [compare_versions(before[t], after[t], landed[t], keys[t], [c for c in columns[t] if c not in keys[t]],
                                 "override_flag" if "override_flag" in before[t].columns else None).withColumn("table_name", F.lit(t)) for t in after]
        rejected = bad.agg(F.count("*").alias("rejected")).withColumn("table_name", F.lit("orders"))
        report = reduce(DataFrame.unionByName, rows).join(rejected, "table_name", "left").withColumn("rejected", F.coalesce("rejected", F.lit(0)).cast("bigint"))
        run = step.number + 1
        log = step.append("run_log", report.select(F.lit(run).alias("run"), F.lit(cfg.as_of).alias("as_of"), *REPORT))
    return log.where(F.col("run") == run).select(*REPORT)


def lock_by_hand(store: TableStore, mapping: DataFrame, cfg: RunConfig) -> None:
    """Applies a hand-made mapping to the stored orders, and locks them and the fulfilments that it names."""
    stored, shipments = store.read("orders"), store.read("fulfilments")
    applied = fulfilment.apply_manual_cogs(stored, mapping, shipments, cfg).where("result = 'applied'")
    named = applied.select(F.col("fulfillment_provider").alias("provider"), F.col("fulfillment_order_id").alias("provider_order_id"), "override_flag")
    with store.step() as step:
        step.replace("orders", patch(stored, applied, ["order_id"], BY_HAND))
        step.replace("fulfilments", patch(shipments, named.where("provider_order_id IS NOT NULL").distinct(), ["provider", "provider_order_id"], ["override_flag"]))
