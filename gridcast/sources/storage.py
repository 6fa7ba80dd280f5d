"""Stored tables that are replaced atomically: every write goes to a new folder.

Plain Parquet has no atomic replace, and overwriting a folder that the same job reads deletes the
input first. So each version of a table is written to its own folder, and a version counts only once
Spark has committed it (its ``_SUCCESS`` marker exists). Readers take the newest committed version;
a failed or interrupted write leaves the previous version readable.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _filesystem(spark, path)
    return bool(fs.exists(hpath))


def committed_folders(spark: SparkSession, base: str) -> list[str]:
    """Names of the sub-folders of ``base`` that hold a committed Spark write, sorted by name."""
    fs, hpath = _filesystem(spark, base)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        if not status.isDirectory():
            continue
        child = status.getPath()
        name = child.getName()
        if name.startswith("_") or name.startswith("."):
            continue
        if fs.exists(child.suffix("/_SUCCESS")):
            names.append(name)
    return sorted(names)


class TableStore:
    """Named tables under one root, each a sequence of committed version folders.

    A version folder is ``<root>/<table>/<version>-<number>-<nonce>``; ``version`` is a sortable text
    chosen by the caller (a run key), ``number`` counts the table's writes, so that of two writes of one
    version the later one is read, and the nonce keeps writers apart that start at the same time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        return committed_folders(self.spark, self.table_path(name))

    def latest_version(self, name: str) -> str | None:
        versions = self.versions(name)
        return versions[-1] if versions else None

    def write(self, name: str, df: DataFrame, version: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new version of ``name`` and return its folder."""
        numbers = [int(folder.split("-")[-2]) for folder in self.versions(name)]
        path = f"{self.table_path(name)}/{version}-{max(numbers, default=0) + 1:09d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def read(self, name: str, schema: StructType | None = None) -> DataFrame | None:
        """The newest committed version of ``name``, or None if it was never written."""
        latest = self.latest_version(name)
        if latest is None:
            return None
        return self.read_version(name, latest, schema)

    def read_version(self, name: str, folder: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(f"{self.table_path(name)}/{folder}")

    def has(self, name: str) -> bool:
        return self.latest_version(name) is not None


class MergedTable:
    """A keyed table whose rows merge with an order-independent ``max`` of one struct column.

    Writes append deltas (one folder per batch, already reduced to one row per key), so a batch
    costs in proportion to its own size, never to the whole table. Reading merges the newest base
    with the deltas that it doesn't hold yet in one partial aggregation. ``compact`` folds those deltas
    into a new base, which comes with a list of all deltas that it holds. Because the merge is
    commutative, associative and idempotent, batches may arrive in any order and at any time, and a
    batch written twice changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], rank: str = "_rank", compact_every: int = 8):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.rank = rank
        self.compact_every = compact_every
        self._store = TableStore(spark, self.root)

    def batches(self) -> set[str]:
        """Names of all batches that were ever added."""
        return {delta.split("-")[0] for delta in self._store.versions("deltas")}

    def _folded(self, base: str | None) -> list[str]:
        if base is None:
            return []
        (listed,) = [v for v in self._store.versions("folded") if v.split("-")[0] == base.split("-")[0]]
        return [row["delta"] for row in self._store.read_version("folded", listed).toLocalIterator()]

    def _parts(self) -> tuple[str | None, list[str], list[str]]:
        """The newest base, the deltas that it holds, and those that it doesn't."""
        base = self._store.latest_version("base")
        folded = self._folded(base)
        return base, folded, sorted(set(self._store.versions("deltas")) - set(folded))

    def _reduce(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(F.max(self.rank).alias(self.rank))

    def append(self, df: DataFrame, batch: str) -> None:
        """Add one batch: ``keys`` and the ``rank`` struct. ``batch`` names it, without hyphens."""
        self._store.write("deltas", self._reduce(df.select(*self.keys, self.rank)), batch)
        if len(self._parts()[2]) >= self.compact_every:
            self.compact()

    def _merged(self, base: str | None, pending: list[str]) -> DataFrame | None:
        parts = [self._store.read_version("base", base)] if base else []
        parts += [self._store.read_version("deltas", d) for d in pending]
        if len(parts) < 2:
            return parts[0] if parts else None
        return self._reduce(reduce(DataFrame.unionByName, parts))

    def read(self) -> DataFrame | None:
        base, _, pending = self._parts()
        return self._merged(base, pending)

    def compact(self) -> None:
        """Fold the pending deltas into a new base; the list of its deltas is written before it."""
        base, folded, pending = self._parts()
        if not pending:
            return
        number = int(base.split("x")[0]) + 1 if base else 1
        name = f"{number:09d}x{uuid.uuid4().hex[:8]}"
        deltas = self.spark.createDataFrame([(d,) for d in [*folded, *pending]], "delta string")
        self._store.write("folded", deltas.coalesce(1), name)
        self._store.write("base", self._merged(base, pending), name)
