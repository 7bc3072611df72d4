"""The derived tables of one data set, built lazily from the landed tables.

``Warehouse`` wires the jobs together: each property is a DataFrame plan,
built once per instance, so reports compose into one Catalyst plan and only
the columns a report needs are read from the landed files.  When a stored
table exists (``stored``), merges start from it; otherwise from empty.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import RunConfig
from tillroll.functions import MONEY
from tillroll.operators.merge import upsert
from tillroll.plans import catalogue as catalogue_plan
from tillroll.plans import fulfilment as fulfilment_plan
from tillroll.plans import orders as orders_plan
from tillroll.plans import payments as payments_plan
from tillroll.plans import returns as returns_plan
from tillroll.sources.landed import Landed


class Warehouse:
    """``materialize`` writes each core derived table once as Parquet under
    ``work_root`` (default: a new folder in the shared checkpoint directory)
    and reads it back: lineage is cut, reports that share a table do not
    recompute it, and later scans get column pruning and real statistics
    for adaptive join planning."""

    def __init__(self, spark: SparkSession, landed_root: str, cfg: RunConfig,
                 stored: dict[str, DataFrame] | None = None, materialize: bool = True,
                 work_root: str | None = None):
        self.spark = spark
        self.cfg = cfg
        self.landed = Landed(spark, landed_root)
        self.stored = stored or {}
        self.materialize = materialize
        self._work_root = work_root

    def _work(self) -> str | None:
        if self._work_root is None:
            from tillroll.session import checkpoint_root
            base = checkpoint_root(self.spark)
            self._work_root = f"{base.rstrip('/')}/warehouse/{uuid.uuid4().hex}"
        return self._work_root

    @property
    def tables(self) -> str:
        """The folder of the tables and logs that jobs of this session keep."""
        return f"{self._work()}/tables"

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to a new folder under the work folder and continue from the copy."""
        root = self._work() if self.materialize else None
        if root is None:
            return df
        path = f"{root}/{name}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    # --- landed -----------------------------------------------------------
    def raw(self, table: str) -> DataFrame:
        return self.landed.table(table)

    # --- orders -----------------------------------------------------------
    @cached_property
    def newest_orders(self) -> DataFrame:
        """Newest landed version of every order, typed, and whether it passes validation."""
        return self.keep("newest_orders", orders_plan.normalize(
            orders_plan.newest_versions(self.raw("shop_orders"), orders_plan.ORDER_FIELDS), self.cfg, (F.size(orders_plan.violation_reasons()) == 0).alias("passes")))

    @cached_property
    def orders_ingested(self) -> DataFrame:
        current = self.stored.get("orders")
        if self.cfg.full_history:
            batch = self.newest_orders.where("passes").drop("passes")
            return self.keep("orders_ingested", orders_plan.inserted(batch) if current is None else orders_plan.merge(current, batch))
        if current is None:
            return self.keep("orders_ingested", orders_plan.first_load(self.raw("shop_orders"), self.cfg))
        return self.keep("orders_ingested", orders_plan.ingest(self.raw("shop_orders"), current, self.cfg))

    @cached_property
    def line_items(self) -> DataFrame:
        batch = orders_plan.line_items(self.raw("shop_orders"), self.cfg)
        current = self.stored.get("line_items")
        return self.keep("line_items", batch if current is None else orders_plan.merge_line_items(current, batch))

    @cached_property
    def order_transactions(self) -> DataFrame:
        batch = orders_plan.order_transactions(self.raw("shop_orders"))
        current = self.stored.get("order_transactions")
        if current is None:
            return self.keep("order_transactions", batch)
        return self.keep("order_transactions", upsert(current, batch, ["transaction_id"]))

    @cached_property
    def customers(self) -> DataFrame:
        batch = orders_plan.customers(self.raw("shop_orders"))
        current = self.stored.get("customers")
        return batch if current is None else orders_plan.merge_customers(current, batch)

    # --- catalogue and fulfilment ---------------------------------------------

    @cached_property
    def catalogue(self) -> DataFrame:
        batch = catalogue_plan.sync(self.raw("catalogue_variants"), self.cfg.catalogue_run_ok)
        current = self.stored.get("product_catalogue")
        return self.keep("catalogue", batch if current is None else catalogue_plan.merge(current, batch, self.cfg.catalogue_run_ok))

    @cached_property
    def fulfilments(self) -> DataFrame:
        batch = fulfilment_plan.ingest(self.raw("fulfilment_orders"))
        current = self.stored.get("fulfilments")
        if current is None:
            return self.keep("fulfilments", batch.withColumn("override_flag", F.lit(False)))
        return self.keep("fulfilments", fulfilment_plan.merge(current, batch))

    # --- payments -------------------------------------------------------------

    @cached_property
    def payout_lines(self) -> DataFrame:
        batch = payments_plan.payout_lines(self.raw("payout_lines"), self.newest_orders)
        return self.keep("payout_lines", self._merged("payout_lines", batch, ["line_id"], keep_non_null=["order_name"]))

    def _merged(self, name: str, batch: DataFrame, keys: list[str], **options) -> DataFrame:
        current = self.stored.get(name)
        return batch if current is None else upsert(current, batch, keys, **options)

    @cached_property
    def payouts(self) -> DataFrame:
        return payments_plan.payouts(self.payout_lines)

    @cached_property
    def paypal(self) -> DataFrame:
        return self._merged("paypal_transactions", payments_plan.paypal(self.raw("wallet_transactions")), ["transaction_id"])

    @cached_property
    def klarna(self) -> DataFrame:
        return self._merged("klarna_transactions", payments_plan.klarna(self.raw("wallet_transactions")),
                            ["capture_id", "klarna_order_id", "type", "detailed_type"])

    @cached_property
    def returns(self) -> DataFrame:
        return self.keep("returns", returns_plan.returns(self.raw("return_log")))

    # --- reconciled orders ------------------------------------------------------
    @cached_property
    def orders_with_fees(self) -> DataFrame:
        """Orders with the settled card fee, wallet and pay-later fees."""
        return payments_plan.with_fees(self.orders_ingested, self.payout_lines, self.paypal, self.klarna, self.order_transactions)

    @cached_property
    def orders(self) -> DataFrame:
        """The reconciled orders table: fees, then COGS, then new-customer flags.

        No step changes what the next one looks up orders by, so all look-ups start from the stored ``orders_ingested``, and the order rows
        pass through the steps once.
        """
        o = self.orders_ingested
        with_cogs = fulfilment_plan.apply_cogs(self.orders_with_fees, fulfilment_plan.sub_order_costs(o, self.fulfilments), self.cfg)
        total = (F.coalesce("shopify_fee_gbp", F.lit(0)) + F.coalesce("paypal_fee_amount", F.lit(0)) + F.coalesce("klarna_fee_gbp", F.lit(0))).cast(MONEY)
        if "total_payment_fees" in with_cogs.columns:  # locked orders keep the stored total
            total = F.when(F.coalesce("override_flag", F.lit(False)), F.coalesce("total_payment_fees", total)).otherwise(total)
        return self.keep("orders", orders_plan.apply_new_customer(with_cogs, orders_plan.first_orders(o)).withColumn("total_payment_fees", total))

    @cached_property
    def fulfilment_status(self) -> DataFrame:
        return fulfilment_plan.status_summary(self.orders, self.fulfilments, self.cfg)
