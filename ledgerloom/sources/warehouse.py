"""The warehouse sink: layered Parquet tables and published views.

A table lives under ``<root>/<layer>/<name>``; ``root`` defaults to the
session's ``spark.sql.warehouse.dir``, which a cluster points at shared storage.
Every write makes a folder of its own there, a version, which counts once Spark
has marked it complete.  Readers take the newest complete version and keep it,
so a rebuild neither disturbs them nor leaves a table half written.  Incrementally
maintained tables also have changes, folders appended after their version.

A build of many tables counts as a whole.  Its last step publishes it: one small
table names the version of every model.  Published tables are read by these names,
so they always come from one build, whatever else was written since.
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import islice, takewhile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


BUILDS = ("published", "builds")


def _name(folder: str) -> str:
    """A folder's own name, which no other folder has, however its path is written."""
    return folder.rsplit("/", 1)[1]


def _written_at(folder: str) -> str:
    return _name(folder).split("-")[1]


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    root: str
    _made: list[str] = field(default_factory=list, compare=False, repr=False)  # folders written through this object

    @classmethod
    def of(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        return cls(spark, (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/"))

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _files(self, path: str):
        """The file system that holds ``path``, and the path as it knows it."""
        where = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return where.getFileSystem(self.spark._jsc.hadoopConfiguration()), where

    def _complete(self, layer: str, name: str, kind: str) -> Iterator[str]:
        """The table's complete folders of this kind, newest first."""
        files, where = self._files(self.path(layer, name))
        if files.exists(where):
            found = (f.getPath() for f in files.listStatus(where))
            for folder in sorted((str(p.toString()) for p in found if p.getName().startswith(kind)), reverse=True):
                if files.exists(self._files(f"{folder}/_SUCCESS")[1]):
                    yield folder

    def _new_folder(self, layer: str, name: str, kind: str) -> str:
        self._made.append(f"{self.path(layer, name)}/{kind}-{time.time_ns():020d}-{uuid4().hex[:8]}")
        return self._made[-1]

    def version(self, layer: str, name: str) -> str | None:
        """The folder of the table's newest complete version."""
        return next(self._complete(layer, name, "version"), None)

    def changes(self, layer: str, name: str) -> list[str]:
        """The folders of the complete changes appended since the newest version."""
        version = self.version(layer, name)
        since = _written_at(version) if version else ""
        return list(takewhile(lambda f: _written_at(f) > since, self._complete(layer, name, "change")))

    def size(self, folder: str) -> int:
        """Bytes stored in a folder."""
        files, where = self._files(folder)
        return files.getContentSummary(where).getLength()

    def append_change(self, layer: str, name: str, df: DataFrame) -> None:
        """Store ``df`` beside the table's newest version, which stays as it is."""
        df.write.parquet(self._new_folder(layer, name, "change"))

    def store(self, layer: str, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Store ``df`` as the new version of ``layer.name``; returns its folder."""
        path = self._new_folder(layer, name, "version")
        writer = df.write.option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def write_table(self, layer: str, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Store ``df`` as the new version of ``layer.name`` and return the stored rows."""
        return self.spark.read.parquet(self.store(layer, name, df, partition_by))

    def read_table(self, layer: str, name: str) -> DataFrame:
        path = self.version(layer, name)
        if path is None:
            raise FileNotFoundError(f"no complete version of {layer}.{name} under {self.root}")
        return self.spark.read.parquet(path)

    def publish(self, folders: dict[str, str]) -> None:
        """Make these versions the ones that ``layer.name`` stands for, all at once.

        Names that this build lacks, those of another target for instance, keep theirs.
        One build publishes at a time.
        """
        named = sorted({**self.published(), **folders}.items())
        self.store(*BUILDS, self.spark.createDataFrame(named, "name string, folder string").coalesce(1))

    def published(self, back: int = 0) -> dict[str, str]:
        """The folder of every published table, in the newest build or one so many builds back."""
        build = next(islice(self._complete(*BUILDS, "version"), back, None), None)
        return {r["name"]: r["folder"] for r in self.spark.read.parquet(build).collect()} if build else {}

    def table(self, name: str) -> DataFrame:
        """The published table of a ``layer.name``, from any session; for other tables the newest version."""
        folder = self.published().get(name)
        return self.spark.read.parquet(folder) if folder else self.read_table(*name.split("."))

    def superseded(self, keep: int = 2) -> list[str]:
        """Folders of published tables that none of the newest ``keep`` builds names.

        Those of unfinished builds are among them, so ask when none is running.
        """
        kept = {folder for back in range(keep) for folder in self.published(back).values()}
        found = []
        for name in self.published():
            files, where = self._files(self.path(*name.split(".")))
            found += [str(f.getPath().toString()) for f in files.listStatus(where)] if files.exists(where) else []
        names = {_name(folder) for folder in kept}
        return sorted(folder for folder in found if _name(folder) not in names)

    def drop_superseded(self, keep: int = 2) -> list[str]:
        """Delete what this object wrote and none of the newest ``keep`` builds names.

        That goes for earlier builds, their intermediates and what stopped builds left.
        Folders of other runs stay: :meth:`superseded` lists those for the storage's own
        clean-up.  Without a published build nothing is deleted.
        """
        builds = list(islice(self._complete(*BUILDS, "version"), keep))
        kept = {_name(folder) for back in range(keep) for folder in self.published(back).values()} | set(map(_name, builds))
        gone = [folder for folder in self._made if _name(folder) not in kept] if builds else []
        for folder in gone:
            files, where = self._files(folder)
            files.delete(where, True)
            self._made.remove(folder)
        return gone

    def exists(self, layer: str, name: str) -> bool:
        return self.version(layer, name) is not None
