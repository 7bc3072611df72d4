"""Declared keys and references between the built tables, checked over whole tables.

Spark enforces none of them, so this job finds every record that breaks one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.plans.fulfilment import match

STATUSES = ["open", "in_progress", "done"]
REASONS = ["changed_mind", "shipping_issue", "wrong_item", "wrong_size", "print_quality", "goodwill", "discount"]


def _broken(rows: DataFrame, table: str, key: str | Column, rule: str) -> DataFrame:
    return rows.select(F.lit(table).alias("table_name"), (F.col(key) if isinstance(key, str) else key).cast("string").alias("record_key"), F.lit(rule).alias("rule"))


def violations(orders: DataFrame, line_items: DataFrame, order_transactions: DataFrame, payout_lines: DataFrame, fulfilments: DataFrame,
               returns: DataFrame, catalogue: DataFrame, customers: DataFrame) -> DataFrame:
    """table_name, record_key and rule, one row for each record and rule that it breaks.

    A record without an order id breaks no reference; a fulfilment that matches no order does, also without a reference.
    """
    known = orders.select("order_id")
    orphans = [_broken(t.where(f"{c} IS NOT NULL").withColumn("order_id", F.col(c)).join(known, "order_id", "left_anti"), name, key, "unknown_order")
               for name, t, key, c in [("line_items", line_items, "line_item_id", "order_id"),
                                       ("order_transactions", order_transactions, "transaction_id", "order_id"),
                                       ("payout_lines", payout_lines, "line_id", "source_order_id"), ("returns", returns, "return_id", "order_id")]]
    own = ["provider", "provider_order_id"]
    unmatched = fulfilments.join(match(orders.select("order_id", "order_name"), fulfilments).select(*own), own, "left_anti")
    variants = line_items.join(catalogue, ["product_id", "variant_id", "brand_id"], "left_anti")
    shared = customers.where("customer_email IS NOT NULL").groupBy("brand_id", "customer_email").agg(F.count("*").alias("n")).where("n > 1")
    reported, resolved = (F.try_to_date(c, "yyyy-MM-dd") for c in ("date_reported", "date_resolved"))
    bad_dates = reported.isNull() | F.col("date_resolved").isNotNull() & resolved.isNull() | F.coalesce(resolved < reported, F.lit(False))
    bad_value = ~F.coalesce(F.col("status").isin(STATUSES), F.lit(False)) | F.col("reason").isNotNull() & ~F.col("reason").isin(REASONS)
    return reduce(DataFrame.unionByName, [
        *orphans,
        _broken(unmatched, "fulfilments", F.concat_ws(":", *own), "unknown_order"),
        _broken(variants, "line_items", "line_item_id", "unknown_variant"),
        _broken(customers.join(shared, ["brand_id", "customer_email"], "left_semi"), "customers", F.concat_ws(":", "brand_id", "customer_id"), "duplicate_email"),
        _broken(returns.where(bad_dates), "returns", "return_id", "bad_dates"),
        _broken(returns.where(bad_value), "returns", "return_id", "bad_value")])
