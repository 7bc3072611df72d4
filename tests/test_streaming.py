"""Streaming jobs equal their batch form for any split and arrival order,
and a restart from the checkpoint neither loses nor double counts."""

import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillroll import checkpoint_root, jobs
from tillroll.operators.store import TableStore
from tillroll.plans import orders as orders_plan
from tillroll.streaming.live import live_snapshot_batch, run_live_snapshot, run_orders_stream, stream_columns


def _split_landing(path, folder, parts, only=None):
    """Write the landed rows as ``parts`` files, newest updates first, so that
    older versions of an order arrive after newer ones.  ``only`` picks which
    of the parts to write now."""
    table = pq.read_table(path).sort_by([("updated_at", "descending")])
    step = -(-table.num_rows // parts)
    for i in range(parts) if only is None else only:
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")


@pytest.fixture()
def run_dir(spark):
    return f"{checkpoint_root(spark).rstrip('/').replace('file:', '')}/stream-test-{uuid.uuid4().hex}"


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_live_snapshot_stream_equals_batch_after_restart(spark, sf001, run_dir):
    import os
    landing = f"{run_dir}/landing"
    os.makedirs(landing)
    w = jobs.warehouse(spark, sf001)
    ads = jobs._ads(w)
    store = TableStore(spark, f"{run_dir}/tables")
    _split_landing(f"{sf001}/shop_orders.parquet", landing, 4, only=[0, 1])
    run_live_snapshot(spark, landing, ads, w.cfg, store, f"{run_dir}/ckpt", max_files=1)
    _split_landing(f"{sf001}/shop_orders.parquet", landing, 4, only=[2, 3])
    run_live_snapshot(spark, landing, ads, w.cfg, store, f"{run_dir}/ckpt", max_files=1)
    # A third run with nothing new changes nothing.
    streamed = run_live_snapshot(spark, landing, ads, w.cfg, store, f"{run_dir}/ckpt", max_files=1)
    batch = live_snapshot_batch(w.raw("shop_orders"), ads, w.cfg)
    assert _sorted(streamed) == _sorted(batch.select(*streamed.columns))


def test_orders_stream_equals_batch(spark, sf001, run_dir):
    import os
    landing = f"{run_dir}/landing"
    os.makedirs(landing)
    _split_landing(f"{sf001}/shop_orders.parquet", landing, 5)
    w = jobs.warehouse(spark, sf001)
    store = TableStore(spark, f"{run_dir}/tables")
    streamed = stream_columns(run_orders_stream(spark, landing, w.cfg, store, f"{run_dir}/ckpt", max_files=1))
    batch = stream_columns(orders_plan.first_load(w.raw("shop_orders"), w.cfg))
    assert _sorted(streamed) == _sorted(batch)
    lines = store.read("line_items")
    assert _sorted(lines) == _sorted(w.line_items.select(*lines.columns))
    assert streamed.filter(F.col("order_id").isNull()).count() == 0


# --- small rows, made up for the tests ---------------------------------------------------

def _job_orders(spark, *rows):
    from datetime import datetime, timezone

    from helpers import landed
    day = lambda d, h=12: datetime(2025, 3, d, h, tzinfo=timezone.utc)
    return landed(spark, "shop_orders", [
        {"id": i, "brand_id": "b", "name": f"#NF{i}", "created_at": day(created), "updated_at": day(updated), "currency": "GBP", "financial_status": "paid",
         "total_price": price, "subtotal_price": price, "payment_gateway_names": [], "line_items": []} for i, created, updated, price in rows])


def _config():
    from datetime import datetime, timezone

    from tillroll import RunConfig
    return RunConfig(as_of=datetime(2025, 3, 30, tzinfo=timezone.utc), full_history=True)


def test_an_order_that_moves_to_another_day_counts_once_after_a_stop(spark, tmp_path, monkeypatch):
    from tillroll.operators.store import Step
    from tillroll.streaming.live import LiveSnapshotJob
    store = TableStore(spark, str(tmp_path))
    ads = spark.createDataFrame([], "brand_id string, date date, spend_gbp decimal(18,4)")
    job = LiveSnapshotJob(store, ads, _config())
    job(_job_orders(spark, (1, 3, 3, "10.00"), (2, 3, 3, "5.00")), 0)
    moved = _job_orders(spark, (1, 4, 5, "12.00"))
    publish = Step._publish
    monkeypatch.setattr(Step, "_publish", lambda self: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        job(moved, 1)
    monkeypatch.setattr(Step, "_publish", publish)
    for _ in range(2):  # the replay, and another one after the batch was stored but not yet marked as done
        job(moved, 1)
        got = sorted((r.snapshot_date.day, r.orders, float(r.revenue)) for r in store.read("live_snapshot").collect())
        assert got == [(3, 1, 5.0), (4, 1, 12.0)]


def test_streamed_orders_keep_stored_costs_and_locks(spark, tmp_path):
    from decimal import Decimal

    from tillroll.operators.store import BucketedTable
    from tillroll.streaming.live import OrdersStreamJob
    store = TableStore(spark, str(tmp_path))
    job = OrdersStreamJob(store, _config())
    far = 10_000_000
    job(_job_orders(spark, (1, 3, 3, "10.00"), (2, 3, 3, "10.00"), (3, 3, 3, "10.00"), (far, 3, 3, "10.00")), 0)
    costs = store.read("orders").withColumns({
        "cogs_gbp": F.when(F.col("order_id") == "1", F.lit(Decimal("5.0000"))).cast("decimal(18,4)"),
        "cogs_status": F.when(F.col("order_id") == "1", "final").otherwise(F.col("cogs_status")), "override_flag": F.col("order_id") == "2"})
    table = BucketedTable(store, "orders", "cast(order_id AS bigint)")
    with store.step() as step:
        table.replace(step, table.touched(costs), costs)
    before = store.contents()[1]["orders"]
    job(_job_orders(spark, (1, 3, 6, "20.00"), (2, 3, 6, "20.00"), (3, 3, 6, None), (1, 3, 4, "15.00")), 1)
    job(_job_orders(spark, (1, 3, 5, "17.00")), 2)  # late: older than what is stored
    rows = {r.order_id: (float(r.revenue_gbp), r.cogs_gbp, r.cogs_status) for r in store.read("orders").collect()}
    assert rows == {"1": (20.0, Decimal("5.0000"), "final"), "2": (10.0, None, "pending"), str(far): (10.0, None, "pending")}
    assert len(set(before) & set(store.contents()[1]["orders"])) == 1  # the far order's files
