"""Tables with fixed names, replaced whole and several at a time.

One small file, the manifest, says which folder holds each table now. Tables are written to new folders
first; then a new manifest with the next number takes over in one step. So a reader that opens a manifest
finds all tables as they were together at one moment, never old ones beside new ones, and a write that
breaks off changes nothing for readers.
"""

from __future__ import annotations

import hashlib
import json
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from gridcast.session import shared_root

#: Replaced sets of tables that stay readable, for readers that opened one before it was replaced.
KEPT_SETS = 2

_DIGITS = 12
_LOCK = threading.Lock()
#: Folders that this process made under each root, and the manifest that first did without them.
_MADE: dict[str, dict[str, int | None]] = {}


@dataclass(frozen=True)
class Entry:
    """A table's present folder, the run whose rows it holds, and how often the table was written."""

    folder: str
    run_date: str
    replacements: int


class TableSet:
    """The tables of one manifest."""

    def __init__(self, spark: SparkSession, number: int, entries: dict[str, Entry]):
        self.spark = spark
        self.number = number
        self.entries = entries

    def read(self, name: str) -> DataFrame:
        """The table's rows; a KeyError if it was never written."""
        return self.spark.read.parquet(self.entries[name].folder)


class PublishedTables:
    """Named tables under ``root``. Any number of jobs may read and write them at the same time."""

    def __init__(self, spark: SparkSession, root: str, kept_sets: int = KEPT_SETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.kept_sets = kept_sets
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop
        self._files = self._path("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._hadoop.fs.Path(f"{self.root}/{name}" if name else self.root)

    def _manifest(self, number: int):
        return self._path(f"manifests/{number:0{_DIGITS}d}.json")

    def current(self) -> TableSet:
        """All tables as they are now. What the set holds doesn't change when tables are replaced."""
        folder = self._path("manifests")
        names = [status.getPath().getName() for status in self._files.listStatus(folder)] if self._files.exists(folder) else []
        number = max((int(name[:_DIGITS]) for name in names if name[:_DIGITS].isdigit()), default=0)
        if not number:
            return TableSet(self.spark, 0, {})
        stream = self._files.open(self._manifest(number))
        try:
            text = bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
        return TableSet(self.spark, number, {name: Entry(**entry) for name, entry in json.loads(text).items()})

    def read(self, name: str) -> DataFrame:
        return self.current().read(name)

    def replace(self, tables: dict[str, DataFrame], run_date: str) -> TableSet:
        """Replace all of ``tables`` with the rows of ``run_date``, in one step; other tables stay.

        Folders that were replaced ``kept_sets`` steps ago are removed, if this process made them.
        """
        folders = {name: f"{self.root}/tables/{name}/{run_date}-{uuid.uuid4().hex}" for name in tables}
        with _LOCK:
            made = _MADE.setdefault(self.root, {})
            made.update(dict.fromkeys(folders.values()))
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            for written in [pool.submit(df.write.parquet, folders[name]) for name, df in tables.items()]:
                written.result()
        with _LOCK:
            after = self._take_over(folders, run_date)
            present = {entry.folder for entry in after.entries.values()}
            for name in folders:
                self._remove_unread(f"{self.root}/tables/{name}/", made, present, after.number)
        return after

    def _remove_unread(self, table: str, made: dict[str, int | None], present: set[str], number: int) -> None:
        for folder in [f for f in made if f.startswith(table) and f not in present]:
            since = made[folder]
            if since is None:
                made[folder] = number
            elif number - since >= self.kept_sets:
                self._files.delete(self._hadoop.fs.Path(folder), True)
                del made[folder]

    def _take_over(self, folders: dict[str, str], run_date: str) -> TableSet:
        while True:
            before = self.current()
            entries, number = dict(before.entries), before.number + 1
            for name, folder in folders.items():
                entries[name] = Entry(folder, run_date, before.entries[name].replacements + 1 if name in before.entries else 1)
            draft = self._path(f"manifests/_{uuid.uuid4().hex}")
            stream = self._files.create(draft, False)
            try:
                stream.write(bytearray(json.dumps({name: asdict(entry) for name, entry in entries.items()}), "utf-8"))
            finally:
                stream.close()
            # Renaming fails if another job's manifest got the number first; then begin again from its tables.
            if not self._files.exists(self._manifest(number)) and self._files.rename(draft, self._manifest(number)):
                return TableSet(self.spark, number, entries)
            self._files.delete(draft, False)


def tables_built_from(spark: SparkSession, landed_dir: str) -> PublishedTables:
    """The published tables of a folder of landed responses, the same ones for every job and application."""
    name = hashlib.sha256(landed_dir.rstrip("/").encode()).hexdigest()[:16]
    return PublishedTables(spark, f"{shared_root(spark)}/gridcast/published/{name}")
