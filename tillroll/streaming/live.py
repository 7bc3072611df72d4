"""Live sales snapshot and streaming order ingest.

Landed order versions arrive as files.  Each micro-batch is merged by key into stored state: a late older version never
replaces a newer one, and only those parts of the state are rewritten that hold the batch's orders.  All tables of a batch
change in one step.  So after a stop anywhere the batch finds either none or all of its changes, and
replaying it gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.config import RunConfig
from tillroll.functions import MONEY, money
from tillroll.operators.store import BucketedTable, TableStore
from tillroll.plans import orders as orders_plan
from tillroll.sources.landed import LANDED_SCHEMAS

SNAPSHOT_KEYS = ["brand_id", "snapshot_date", "snapshot_hour"]
# Order fields the live snapshot needs; its state keeps only these.
LIVE_FIELDS = ["id", "brand_id", "created_at", "updated_at", "total_price", "line_items"]
SALES = ["orders", "items", "revenue"]


def order_stream(spark: SparkSession, folder: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Landed order files read as a stream with the declared schema."""
    reader = spark.readStream.schema(LANDED_SCHEMAS["shop_orders"])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


# --- live snapshot ----------------------------------------------------------------------

def order_facts(newest_rows: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per order: brand, local date and hour of creation, units and gross revenue."""
    local = F.from_utc_timestamp("created_at", cfg.local_tz)
    units = F.aggregate(F.coalesce(F.col("line_items"), F.array()), F.lit(0).cast("bigint"),
                        lambda a, x: a + F.coalesce(x["quantity"], F.lit(0)).cast("bigint"))
    return newest_rows.select(
        F.col("id").alias("order_id"), "brand_id", F.to_date(local).alias("snapshot_date"),
        F.hour(local).alias("snapshot_hour"), units.alias("units"),
        F.coalesce(money("total_price"), F.lit(0)).cast(MONEY).alias("revenue"))


def hourly_sales(facts: DataFrame) -> DataFrame:
    """Orders, units and revenue of each hour with orders."""
    return facts.groupBy(*SNAPSHOT_KEYS).agg(F.count("*").alias("orders"), F.sum("units").alias("items"), F.sum("revenue").cast(MONEY).alias("revenue"))


def running_totals(hourly: DataFrame, daily_spend: DataFrame) -> DataFrame:
    """Totals since local midnight per (brand, date, hour) with orders.
    The running window is per brand and day, so at most 24 rows each."""
    w = Window.partitionBy("brand_id", "snapshot_date").orderBy("snapshot_hour").rowsBetween(
        Window.unboundedPreceding, 0)
    running = hourly.select(
        *SNAPSHOT_KEYS, F.sum("orders").over(w).cast("bigint").alias("orders"),
        F.sum("items").over(w).cast("bigint").alias("items"), F.sum("revenue").over(w).cast(MONEY).alias("revenue"))
    spend = daily_spend.select("brand_id", F.col("date").alias("snapshot_date"), "spend")
    return running.join(spend, ["brand_id", "snapshot_date"], "left").select(
        *SNAPSHOT_KEYS, "orders", "items", "revenue", F.coalesce("spend", F.lit(0)).cast(MONEY).alias("spend"))


def daily_spend(ads: DataFrame) -> DataFrame:
    return ads.groupBy("brand_id", "date").agg(F.sum("spend_gbp").cast(MONEY).alias("spend"))


def live_snapshot_batch(raw_orders: DataFrame, ads: DataFrame, cfg: RunConfig) -> DataFrame:
    """The same snapshot computed in one batch over all landed versions."""
    facts = order_facts(orders_plan.newest_versions(raw_orders, LIVE_FIELDS), cfg)
    return running_totals(hourly_sales(facts), daily_spend(ads))


class LiveSnapshotJob:
    """foreachBatch handler that keeps ``order_versions`` (the newest version of every order), ``hourly_sales`` and
    ``live_snapshot`` up to date.  The last two have a row for each hour with orders, however many orders there are."""

    def __init__(self, store: TableStore, ads: DataFrame, cfg: RunConfig):
        self.store = store
        self.cfg = cfg
        self.spend = daily_spend(ads)
        self.versions = BucketedTable(store, "order_versions", "id")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        arrived = orders_plan.newest_versions(batch, LIVE_FIELDS).persist()
        touched = self.versions.touched(arrived)
        if touched:
            stored = self.versions.read(touched, arrived.where(F.lit(False)))
            merged = orders_plan.newest_versions(stored.unionByName(arrived)).select(*LIVE_FIELDS)
            before, after = (hourly_sales(order_facts(x.join(arrived.select("id"), "id", "left_semi"), self.cfg)) for x in (stored, merged))
            less = before.select(*SNAPSHOT_KEYS, *[(-F.col(c)).alias(c) for c in SALES])
            rows = self.store.read("hourly_sales", after.where(F.lit(False))).unionByName(less).unionByName(after)
            totals = rows.groupBy(*SNAPSHOT_KEYS).agg(*[F.sum(c).cast(rows.schema[c].dataType).alias(c) for c in SALES])
            with self.store.step() as step:
                self.versions.replace(step, touched, merged)
                hourly = step.replace("hourly_sales", totals.where("orders > 0"))
                step.replace("live_snapshot", running_totals(hourly, self.spend))
        arrived.unpersist()


def run_live_snapshot(spark: SparkSession, folder: str, ads: DataFrame, cfg: RunConfig, store: TableStore,
                      checkpoint: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Consume every landed order file available now, then return the table."""
    job = LiveSnapshotJob(store, ads, cfg)
    query = (order_stream(spark, folder, glob, max_files).writeStream.foreachBatch(job)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return store.read("live_snapshot", live_snapshot_batch(spark.createDataFrame([], LANDED_SCHEMAS["shop_orders"]), ads, cfg))


# --- streaming order ingest -------------------------------------------------------------

class OrdersStreamJob:
    """foreachBatch handler that merges landed versions into the tables ``orders`` and ``line_items``.

    ``order_clock`` holds when the newest version of each order was made, also of those that validation holds back, so that
    older ones are passed over.  Stored costs, fees and locks stay.  An order whose newest version is held back leaves the
    table, unless another job has completed or locked it: then it stays as stored.
    """

    def __init__(self, store: TableStore, cfg: RunConfig):
        self.store = store
        self.cfg = cfg.with_(full_history=True)
        self.clock = BucketedTable(store, "order_clock", "id")
        self.orders = BucketedTable(store, "orders", "cast(order_id AS bigint)")
        self.lines = BucketedTable(store, "line_items", "cast(line_item_id AS bigint)")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        arrived = orders_plan.newest_versions(batch, orders_plan.ORDER_FIELDS)
        touched = self.clock.touched(arrived)
        if not touched:
            return
        clock = self.clock.read(touched, arrived.select("id", "updated_at").where(F.lit(False)))
        known = clock.select("id", F.col("updated_at").alias("_known"))
        newer = arrived.join(known, "id", "left").where("_known IS NULL OR updated_at >= _known").drop("_known").persist()

        orders = self.orders.read(touched, orders_plan.empty_orders(spark, self.cfg))
        held = newer.where(F.size(orders_plan.violation_reasons()) > 0).select(F.col("id").cast("string").alias("order_id"), F.lit(True).alias("_held"))
        own = (F.col("cogs_status") == "pending") & (F.col("fulfillment_match_status") == "unmatched") & ~F.coalesce("override_flag", F.lit(False))
        merged = orders_plan.ingest(newer, orders, self.cfg).join(held, "order_id", "left").where(F.col("_held").isNull() | ~own).drop("_held")

        fresh = orders_plan.line_items(newer, self.cfg)
        line_buckets = self.lines.touched(fresh)
        lines = orders_plan.merge_line_items(self.lines.read(line_buckets, fresh.where(F.lit(False))), fresh)
        with self.store.step() as step:
            self.clock.replace(step, touched, clock.unionByName(newer.select("id", "updated_at")).groupBy("id").agg(F.max("updated_at").alias("updated_at")))
            self.orders.replace(step, touched, merged)
            self.lines.replace(step, line_buckets, lines)
        newer.unpersist()


def run_orders_stream(spark: SparkSession, folder: str, cfg: RunConfig, store: TableStore, checkpoint: str,
                      glob: str | None = None, max_files: int | None = None) -> DataFrame:
    job = OrdersStreamJob(store, cfg)
    query = (order_stream(spark, folder, glob, max_files).writeStream.foreachBatch(job)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return store.read("orders", orders_plan.empty_orders(spark, cfg))


def stream_columns(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", "updated_at", "financial_status", "revenue_gbp", "customer_email",
                         "line_items_count")
