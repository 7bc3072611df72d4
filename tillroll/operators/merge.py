"""Keyed merges on plain Parquet tables.

A merge is a full outer join of the stored table and a batch (one row per
key) followed by a per-column choice, so it is one shuffle on the key and
runs unchanged at any size.  Reruns with the same batch give the same table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _align(df: DataFrame, columns: list[str], types: dict[str, str]) -> DataFrame:
    out = []
    for c in columns:
        out.append(F.col(c) if c in df.columns else F.lit(None).cast(types[c]).alias(c))
    return df.select(*out)


def upsert(target: DataFrame, batch: DataFrame, keys: list[str], update: Iterable[str] | None = None,
           lock: str | None = None, keep_non_null: Iterable[str] = (), sticky: Column | None = None,
           sticky_cols: Iterable[str] = (), insert_defaults: dict[str, Column] | None = None) -> DataFrame:
    """Merge ``batch`` into ``target`` by ``keys``.

    update        -- columns a matched row takes from the batch (default: all batch columns).
    lock          -- boolean column of the target; locked rows stay untouched.
    keep_non_null -- columns where an incoming NULL never erases a stored value.
    sticky        -- condition on the stored row (columns prefixed ``t.``) under which
                     ``sticky_cols`` keep their stored values, e.g. a manual category.
    insert_defaults -- values for target-only columns on inserted rows.
    Columns of the result are the target's columns followed by new batch columns.
    """
    t_types = {f.name: f.dataType.simpleString() for f in target.schema.fields}
    b_types = {f.name: f.dataType.simpleString() for f in batch.schema.fields}
    columns = list(target.columns) + [c for c in batch.columns if c not in target.columns]
    types = {**b_types, **t_types}
    update = set(batch.columns if update is None else update) - set(keys)
    keep_non_null = set(keep_non_null)
    sticky_cols = set(sticky_cols)
    insert_defaults = insert_defaults or {}

    t = _align(target, columns, types).withColumn("_in_t", F.lit(True)).alias("t")
    b = _align(batch, columns, types).withColumn("_in_b", F.lit(True)).alias("b")
    joined = t.join(b, on=[F.col(f"t.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys], how="full")

    in_t = F.coalesce(F.col("t._in_t"), F.lit(False))
    in_b = F.coalesce(F.col("b._in_b"), F.lit(False))
    locked = F.coalesce(F.col(f"t.{lock}"), F.lit(False)) if lock else F.lit(False)
    is_sticky = F.coalesce(sticky, F.lit(False)) if sticky is not None else F.lit(False)

    out = []
    for c in columns:
        tc, bc = F.col(f"t.{c}"), F.col(f"b.{c}")
        if c in keys:
            expr = F.coalesce(tc, bc)
        else:
            if c in update:
                new = F.coalesce(bc, tc) if c in keep_non_null else bc
            else:
                new = tc
            if c in sticky_cols:
                new = F.when(is_sticky, tc).otherwise(new)
            inserted = bc if c in b_types else insert_defaults.get(c, F.lit(None).cast(types[c]))
            if c in insert_defaults and c in b_types:
                inserted = F.coalesce(bc, insert_defaults[c])
            expr = (F.when(~in_t, inserted)
                    .when(~in_b | locked, tc)
                    .otherwise(new))
        out.append(expr.cast(types[c]).alias(c))
    return joined.select(*out)


def insert_new(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """First write wins: batch rows whose key is not stored yet are appended."""
    fresh = batch.join(target.select(*keys), on=keys, how="left_anti")
    return target.unionByName(fresh, allowMissingColumns=True)


def sync_snapshot(target: DataFrame, snapshot: DataFrame, keys: list[str], scope: Column) -> DataFrame:
    """Make the rows of ``target`` within ``scope`` equal to ``snapshot``:
    upsert present keys and drop in-scope keys the snapshot no longer has.
    Rows outside the scope (another brand) are untouched."""
    merged = upsert(target, snapshot, keys)
    outside = merged.filter(~scope)
    inside = merged.filter(scope).join(snapshot.select(*keys), on=keys, how="left_semi")
    return outside.unionByName(inside)


def sync_snapshot_within(target: DataFrame, snapshot: DataFrame, keys: list[str], scope: list[str],
                         covered: DataFrame | None = None) -> DataFrame:
    """``sync_snapshot`` for several scopes at once: a scope value (such as a
    brand) in ``covered`` (default: the snapshot) makes its target rows equal
    to the snapshot's, also where it has none; other scopes are untouched.  Two keyed
    joins, no loop over scope values on the driver."""
    merged = upsert(target, snapshot, keys)
    covered = (snapshot if covered is None else covered).select(*scope).distinct().withColumn("_covered", F.lit(True))
    present = snapshot.select(*keys).distinct().withColumn("_present", F.lit(True))
    joined = merged.join(covered, on=scope, how="left").join(present, on=keys, how="left")
    kept = joined.filter(F.col("_covered").isNull() | F.col("_present").isNotNull())
    return kept.select(*merged.columns)


def patch(target: DataFrame, changes: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Keyed corrections: rows with a change take its values for ``columns``;
    keys without a stored row are ignored."""
    c = changes.select(*keys, *[F.col(x).alias(f"_new_{x}") for x in columns]).withColumn("_hit", F.lit(True))
    joined = target.join(c, on=keys, how="left")
    return joined.select(*[
        (F.when(F.col("_hit"), F.col(f"_new_{x}")).otherwise(F.col(x)).cast(
            target.schema[x].dataType).alias(x) if x in columns else F.col(x))
        for x in target.columns])


def sweep_inactive(catalogue: DataFrame, seen_since: Column, run_ok: bool, flag: str = "active") -> DataFrame:
    """Deactivate rows the latest run did not see, only when that run had no errors."""
    if not run_ok:
        return catalogue
    return catalogue.withColumn(flag, F.col(flag) & seen_since)


def compare_versions(before: DataFrame, after: DataFrame, landed: DataFrame, keys: list[str], columns: list[str],
                     lock: str | None = None) -> DataFrame:
    """What a merge did to a table, as one row of counts.

    ``landed`` holds the keys that the merge brought, ``columns`` those columns whose change counts, and ``lock`` names the
    flag under which ``before`` keeps a row.  rows_before, inserted, changed, locked (brought again, but kept by its lock),
    unchanged and rows_after; a key counts once in one of the four in between.
    """
    held = F.coalesce(F.col(lock), F.lit(False)) if lock else F.lit(False)
    old = before.select(*keys, F.struct(*columns).alias("_old"), held.alias("_held"))
    new = after.select(*keys, F.struct(*columns).alias("_new"))
    brought = landed.select(*keys).distinct().withColumn("_brought", F.lit(True))
    rows = new.join(old, keys, "full").join(brought, keys, "left")
    stored, there = F.col("_old").isNotNull(), F.col("_new").isNotNull()
    locked = stored & F.coalesce("_held", F.lit(False)) & F.coalesce("_brought", F.lit(False))
    differs = ~F.col("_old").eqNullSafe(F.col("_new"))
    return rows.agg(
        F.count_if(stored).alias("rows_before"), F.count_if(~stored).alias("inserted"), F.count_if(stored & ~locked & differs).alias("changed"),
        F.count_if(locked).alias("locked"), F.count_if(stored & ~locked & ~differs).alias("unchanged"), F.count_if(there).alias("rows_after"))
