"""Sharding by a hierarchy of weighted hash draws.

Shards hang in racks and racks in regions.  A document descends: at each level every child draws
-ln(u) / weight, with u from a hash of the document and the child, and the lowest draw wins.  A child wins
in proportion to its weight, and a change of weights only moves documents into or out of the subtrees
that it touches.  A shard that opens a region of its own therefore takes rows only into itself.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.shared import stored, table

SHARDS, RACK, REGION = 40, 4, 8
# Rows of a group within which a single task numbers the slots.
GROUP_ROWS = 20_000

Tree = dict[str, dict[str, dict[int, float]]]


def tree(shards: int, rack: int = RACK, region: int = REGION) -> Tree:
    """Equal shards in racks of ``rack`` and regions of ``region`` shards, filled in order."""
    out: Tree = defaultdict(lambda: defaultdict(dict))
    for s in range(shards):
        out[f"region{s // region}"][f"rack{s // rack}"][s] = 1.0
    return out


def weight(node) -> float:
    return sum(map(weight, node.values())) if isinstance(node, dict) else node


def draw(children: dict, path: str, key: str) -> Column:
    """The child that wins; equal draws go to the smaller name."""
    def drawn(name, node):
        u = (F.shiftrightunsigned(F.xxhash64(F.lit(f"{path}/{name}"), key), 11) + F.lit(1)) / F.lit(float(2**53 + 1))
        return F.struct((-F.log(u) / F.lit(float(weight(node)))).alias("draw"), F.lit(name).alias("name"))

    return F.array_min(F.array(*[drawn(*x) for x in sorted(children.items())]))["name"]


def _of(column: str, choices: dict[str, Column]) -> Column:
    return F.coalesce(*[F.when(F.col(column) == name, choice) for name, choice in choices.items()])


def assign(rows: DataFrame, nodes: Tree, key: str = "doc_id", name: str = "shard") -> DataFrame:
    """Adds the shard of each row, by its key alone; all rows without a key go to the same shard."""
    racks = {region: draw(children, region, key) for region, children in nodes.items()}
    shards = {rack: draw(children, f"{region}/{rack}", key) for region, racks in nodes.items() for rack, children in racks.items()}
    rows = rows.withColumn("_region", draw(nodes, "", key))
    return rows.withColumn("_rack", _of("_region", racks)).withColumn(name, _of("_rack", shards)).drop("_region", "_rack")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Places each row: doc_id, size, text_crc32, shard, slot (from 0 without gaps) and grown_shard, with one more shard.

    ``size`` is the text's UTF-8 bytes plus 16; a missing text has none and counts as empty for its
    checksum.  Rows with the same id share a shard and have slots of their own.  Slots are numbered
    within small groups of a shard, and the groups' counts are summed up before.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = stored(assign(assign(rows, tree(shards)), tree(shards + 1), name="grown_shard"), "placed")
    groups = placed.count() // GROUP_ROWS + 1
    placed = placed.withColumn("group", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(groups)))
    by_shard = Window.partitionBy("shard").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("shard", "group").agg(F.count("*").alias("n")).select(
        "shard", "group", F.coalesce(F.sum("n").over(by_shard), F.lit(0)).alias("before"))
    within = Window.partitionBy("shard", "group").orderBy("doc_id", "text_crc32")
    numbered = placed.withColumn("nth", F.row_number().over(within)).join(before, ["shard", "group"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("nth") - 1).alias("slot"), "grown_shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Places the table ``documents`` in 40 shards by key."""
    return shard_documents(table(spark, folder, "documents")).withColumn("law", F.lit("key"))
