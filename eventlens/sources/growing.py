"""A table that a stream appends to and merges while others read it.

Every micro-batch leaves a folder with a few small files. The table's *list* names the folders that belong to it;
each change writes a new version of the list, as one file that appears at once. A reader takes the newest list and
reads the folders on it, which never change, so it sees every stored row exactly once, also while folders are merged:
the new folder takes the old ones' place in a single step.

Folders are merged by levels: as soon as ``FOLDERS`` of one level are on the list, they become one folder of the next. A
row is therefore written again only a few times, however long the stream runs, and folders of the highest level stay
as they are. So do large folders, which have few small files. There must be one writer at a time; there may be any number of readers.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventlens.session import remove_run_dir

FOLDERS = 8
HIGHEST_LEVEL = 4
# Bytes from which on a folder isn't merged.
LARGE_FOLDER = 16_000_000
# Versions for which lists and replaced folders are kept, for readers that have begun with them.
KEPT_VERSIONS = 50


class GrowingTable:
    """The table at ``path``, with rows of ``schema``. ``sort_by`` orders the rows of merged folders."""

    def __init__(self, spark: SparkSession, path: str, schema: str | T.StructType, sort_by: str | None = None):
        self.spark, self.path, self.schema, self.sort_by = spark, path.rstrip("/"), schema, sort_by
        self._jvm = spark.sparkContext._jvm
        # The writer's own newest list: its version, and the name, level and last batch of each folder.
        self._newest: tuple[int, list[list]] | None = None
        # What this object has written, with the version that no longer needs it.
        self._lists: list[int] = []
        self._own: set[str] = set()
        self._replaced: list[tuple[int, str]] = []

    def _at(self, name: str):
        path = self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _load(self) -> tuple[int, list[list]]:
        """The newest version of the list; 0 and nothing if there is none yet."""
        files, folder = self._at("list")
        found = [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
        version = max((int(name) for name in found if name.isdigit()), default=0)
        if not version:
            return 0, []
        stream = files.open(self._at(f"list/{version}")[1])
        try:
            return version, json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def read(self) -> DataFrame:
        """The table as it is now."""
        folders = [f"{self.path}/data/{name}" for name, _, _ in self._load()[1]]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def _write(self, rows: DataFrame) -> str:
        name = uuid.uuid4().hex
        rows.write.parquet(f"{self.path}/data/{name}")
        self._own.add(name)
        return name

    def _commit(self, entries: list[list]) -> None:
        version = self._newest[0] + 1
        # Written under another name, so that the list appears whole.
        files, unfinished = self._at(f"list/{version}-{uuid.uuid4().hex}")
        stream = files.create(unfinished)
        stream.write(json.dumps(entries).encode())
        stream.close()
        if not files.rename(unfinished, self._at(f"list/{version}")[1]):
            raise RuntimeError(f"{self.path} has another writer")
        self._lists.append(version)
        kept = {name for name, _, _ in entries}
        self._replaced += [(version, name) for name, _, _ in self._newest[1] if name not in kept]
        self._newest = version, entries

    def _stored(self, batch: int) -> bool:
        self._newest = self._newest or self._load()
        return any(last >= batch for _, _, last in self._newest[1])

    def _level(self, name: str) -> int:
        """A new folder's level. Tables in some order merge all folders, as this is what puts rows in order."""
        files, folder = self._at(f"data/{name}")
        return 0 if self.sort_by or files.getContentSummary(folder).getLength() < LARGE_FOLDER else HIGHEST_LEVEL

    def append(self, rows: DataFrame, batch: int) -> None:
        """Add the rows of a micro-batch, unless they are stored already: a batch may run again after a failure."""
        if not self._stored(batch):
            name = self._write(rows)
            self._commit([*self._newest[1], [name, self._level(name), batch]])
            self._merge()
            self._clean()

    def replace(self, rows: DataFrame, batch: int) -> None:
        """Let the rows of a micro-batch take the place of all others, unless that has been done already."""
        if not self._stored(batch):
            self._commit([[self._write(rows), 0, batch]])
            self._clean()

    def _merge(self) -> None:
        for level in range(HIGHEST_LEVEL):
            few = [entry for entry in self._newest[1] if entry[1] == level]
            if len(few) < FOLDERS:
                return
            rows = self.spark.read.schema(self.schema).parquet(*(f"{self.path}/data/{name}" for name, _, _ in few))
            # Rebalancing makes files of the usual size out of many small ones.
            rows = rows.hint("rebalance", *[self.sort_by] * bool(self.sort_by))
            merged = self._write(rows.sortWithinPartitions(self.sort_by) if self.sort_by else rows)
            others = [entry for entry in self._newest[1] if entry[1] != level]
            self._commit([*others, [merged, level + 1, max(batch for _, _, batch in few)]])

    def _clean(self) -> None:
        """Remove lists and folders that this object has written, once later versions have long replaced them."""
        old = self._newest[0] - KEPT_VERSIONS
        for version in [v for v in self._lists if v <= old]:
            remove_run_dir(self.spark, f"{self.path}/list/{version}")
            self._lists.remove(version)
        for version, name in [r for r in self._replaced if r[0] <= old]:
            self._replaced.remove((version, name))
            if name in self._own:
                remove_run_dir(self.spark, f"{self.path}/data/{name}")
                self._own.remove(name)
