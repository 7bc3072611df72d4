"""Stored tables change together or not at all, and only where they have to."""

import pytest

from tillroll.operators.merge import compare_versions
from tillroll.operators.store import BucketedTable, TableStore


def test_a_step_that_stops_half_way_leaves_all_tables_as_they_were(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.step() as step:
        step.replace("a", spark.range(1))
        step.append("log", spark.range(1))
    with pytest.raises(ZeroDivisionError), store.step() as step:
        step.replace("a", spark.range(5))
        step.append("log", spark.range(5))
        1 / 0
    assert store.read("a").count() == 1 and store.read("log").count() == 1
    with store.step() as step:
        assert step.append("log", spark.range(2)).count() == 3
        assert store.read("log").count() == 1
    assert store.read("log").count() == 3 and store.read("a").count() == 1
    with pytest.raises(FileNotFoundError):
        store.read("b")


def test_two_steps_at_once_do_not_lose_each_others_changes(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(RuntimeError), store.step() as one:
        one.replace("a", spark.range(1))
        store.write("a", spark.range(2))
    assert store.read("a").count() == 2


def test_a_change_leaves_the_files_of_other_buckets_alone(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    table = BucketedTable(store, "t", "id", buckets=64, neighbours=10)
    rows = spark.range(500).selectExpr("id", "0 AS n")
    with store.step() as step:
        table.replace(step, table.touched(rows), rows)
    before = store.contents()[1]["t"]
    new = spark.range(495, 505).selectExpr("id", "1 AS n")
    touched = table.touched(new)
    kept = table.read(touched, new).join(new, "id", "left_anti")
    with store.step() as step:
        table.replace(step, touched, kept.unionByName(new))
    after = store.contents()[1]["t"]
    assert 1 <= len(touched) <= 2 and len(set(before) & set(after)) == len(before) - len([b for b in before if int(b.split("=")[1]) in touched])
    assert {r.id: r.n for r in store.read("t").collect()} == {i: int(i >= 495) for i in range(505)}


def test_compare_versions_counts_each_key_once(spark):
    before = spark.createDataFrame([(1, "a", True), (2, "b", False), (3, "c", False), (4, None, True)], "k int, v string, override_flag boolean")
    after = spark.createDataFrame([(1, "a"), (2, "x"), (3, "c"), (4, None), (5, "new")], "k int, v string")
    landed = spark.createDataFrame([(1,), (1,), (2,), (5,)], "k int")
    row = compare_versions(before, after, landed, ["k"], ["v"], lock="override_flag").first()
    assert row.asDict() == {"rows_before": 4, "inserted": 1, "changed": 1, "locked": 1, "unchanged": 2, "rows_after": 5}
