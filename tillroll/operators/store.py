"""Stored Parquet tables whose versions change together.

Data is only ever added: every write goes to a new folder ``<root>/<table>/v<N>``.  What the tables currently consist of
stands in one small file, ``<root>/_steps/<N>``, and the newest such file counts.  A step writes any number of
tables and publishes that file last, so a job never overwrites a path that is being read, and one that stops half-way leaves all
tables as they were.  Paths go through the Hadoop file system, so the root may be any shared store the cluster can reach.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "_bucket"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._path_cls = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_cls(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        path = self._path_cls(f"{self.root}/{folder}")
        return [s.getPath().getName() for s in self._fs.listStatus(path)] if self._fs.exists(path) else []

    def contents(self) -> tuple[int, dict[str, list[str]]]:
        """The number of the newest step, and the folders that make up each table since then."""
        number = max((int(n) for n in self._names("_steps") if n.isdigit()), default=0)
        if not number:
            return 0, {}
        stream = self._fs.open(self._path_cls(f"{self.root}/_steps/{number:08d}"))
        try:
            return number, json.loads(stream.readLine())
        finally:
            stream.close()

    def exists(self, table: str) -> bool:
        return bool(self.contents()[1].get(table))

    def read(self, table: str, empty: DataFrame | None = None) -> DataFrame:
        """The current rows of a table, or ``empty`` if it has never been written."""
        folders = self.contents()[1].get(table)
        if folders:
            return self.spark.read.parquet(*[f"{self.root}/{table}/{f}" for f in folders])
        if empty is None:
            raise FileNotFoundError(f"no table {table} under {self.root}")
        return empty

    def step(self) -> Step:
        return Step(self)

    def write(self, table: str, df: DataFrame) -> None:
        """Replaces one table."""
        with self.step() as step:
            step.replace(table, df)


class Step:
    """Changes to some tables that become visible together, when the ``with`` block ends without an error."""

    def __init__(self, store: TableStore):
        self.store = store

    def __enter__(self) -> Step:
        self.number, self.tables = self.store.contents()
        return self

    def __exit__(self, error: type | None, *_: object) -> None:
        if error is None:
            self._publish()

    def _publish(self) -> None:
        fs, path, root = self.store._fs, self.store._path_cls, self.store.root
        draft = path(f"{root}/_steps/draft-{uuid.uuid4().hex}")
        stream = fs.create(draft, False)
        stream.writeBytes(json.dumps(self.tables))
        stream.close()
        target = path(f"{root}/_steps/{self.number + 1:08d}")
        if fs.exists(target) or not fs.rename(draft, target):
            raise RuntimeError(f"another step has changed the tables under {root} meanwhile")

    def _add(self, table: str, df: DataFrame, split: list[str]) -> str:
        """Writes ``df`` to a new folder; a number that a broken write has left behind isn't used again."""
        number = max((int(n[1:]) for n in self.store._names(table) if n[:1] == "v" and n[1:].isdigit()), default=0) + 1
        writer = df.write.mode("errorifexists")
        (writer.partitionBy(*split) if split else writer).parquet(f"{self.store.root}/{table}/v{number:06d}")
        return f"v{number:06d}"

    def read(self, table: str) -> DataFrame:
        """A table as this step leaves it."""
        return self.store.spark.read.parquet(*[f"{self.store.root}/{table}/{f}" for f in self.tables[table]])

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        self.tables[table] = [self._add(table, df, [])]
        return self.read(table)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Adds rows to a log; what it holds already isn't written again."""
        self.tables[table] = [*self.tables.get(table, []), self._add(table, df, [])]
        return self.read(table)


class BucketedTable:
    """A stored table of which a change rewrites only the buckets that it touches.

    ``number`` is SQL for a whole number that grows from record to record, such as an order's id.  Neighbours share a bucket, so new and
    recently changed records, which most batches bring, lie in a few of the ``buckets``.
    """

    def __init__(self, store: TableStore, name: str, number: str, buckets: int = 1024, neighbours: int = 4096):
        self.store, self.name = store, name
        self.bucket = F.expr(f"pmod(xxhash64(({number}) div {neighbours}), {buckets})").cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets of some records: ``buckets`` numbers at most."""
        return sorted(r[0] for r in rows.select(self.bucket).distinct().collect())

    def read(self, buckets: list[int], empty: DataFrame) -> DataFrame:
        """The rows of some buckets, or ``empty`` if they have none yet."""
        wanted = {f"{BUCKET}={b}" for b in buckets}
        folders = [f for f in self.store.contents()[1].get(self.name, []) if f.split("/")[1] in wanted]
        return self.store.spark.read.parquet(*[f"{self.store.root}/{self.name}/{f}" for f in folders]) if folders else empty

    def replace(self, step: Step, buckets: list[int], rows: DataFrame) -> None:
        """Puts ``rows``, which lie in ``buckets``, in the place of all rows there."""
        folder = step._add(self.name, rows.withColumn(BUCKET, self.bucket).repartition(BUCKET), [BUCKET])
        gone = {f"{BUCKET}={b}" for b in buckets}
        kept = [f for f in step.tables.get(self.name, []) if f.split("/")[1] not in gone]
        step.tables[self.name] = kept + sorted(f"{folder}/{n}" for n in self.store._names(f"{self.name}/{folder}") if n in gone)
