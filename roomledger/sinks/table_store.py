"""Tables that last: written as Parquet under one root, and visible only once committed.

Each write puts its tables into a fresh version folder.  Only then does one small
commit file name the version and the tables it holds.  Readers follow the commit
files, so tables written together change together, and a write that stops early
leaves a folder that nobody reads.

Commit files are numbered and never overwritten.  Of two writers that start from
the same state one gets the next number; the other is told and can look again.
The root must be a shared folder that every executor and later job can reach.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

_COMMIT_SCHEMA = StructType(
    [StructField("number", LongType()), StructField("version", StringType()), StructField("tables", ArrayType(StringType()))]
)


class CommitConflict(RuntimeError):
    """Another writer has committed since the state that a write was based on."""


@dataclass(frozen=True)
class Commit:
    number: int
    version: str
    tables: tuple[str, ...]


class TableStore:
    """Versioned Parquet tables under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log = f"{self.root}/_commits"

    def _path(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(name)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def commits(self) -> list[Commit]:
        """All commits in order; one short row for each write."""
        path, files = self._path(self._log)
        if not files.exists(path):
            return []
        rows = self.spark.read.schema(_COMMIT_SCHEMA).json(self._log).where("version is not null").orderBy("number").collect()
        return [Commit(r.number, r.version, tuple(r.tables)) for r in rows]

    def last_number(self) -> int:
        """The number of the last commit file, also of one that was begun and left empty; 0 without any."""
        path, files = self._path(self._log)
        names = [s.getPath().getName() for s in files.listStatus(path)] if files.exists(path) else []
        return max((int(n.removesuffix(".json")) for n in names if n.endswith(".json") and n[0].isdigit()), default=0)

    def read(self, name: str, version: str | None = None) -> DataFrame | None:
        """The table ``name`` as last committed, or as of ``version``; None if it never was."""
        version = version or next((c.version for c in reversed(self.commits()) if name in c.tables), None)
        return None if version is None else self.spark.read.parquet(f"{self.root}/data/{version}/{name}")

    def read_all(self, name: str) -> DataFrame | None:
        """The rows of ``name`` from all commits together; None if it never was committed."""
        paths = [f"{self.root}/data/{c.version}/{name}" for c in self.commits() if name in c.tables]
        return self.spark.read.parquet(*paths) if paths else None

    def write(self, tables: dict[str, DataFrame], after: int | None = None) -> str:
        """Write ``tables`` and commit them together; the version they got.

        With ``after``, the number of the last commit that the tables were based
        on, a commit by someone else in between raises ``CommitConflict``.
        """
        version = uuid.uuid4().hex
        for name, df in tables.items():
            df.write.parquet(f"{self.root}/data/{version}/{name}")
        number = (self.last_number() if after is None else after) + 1
        while not self._commit(Commit(number, version, tuple(tables))):
            if after is not None:
                raise CommitConflict(f"commit {number} of {self.root} was made by another writer")
            number += 1
        return version

    def _commit(self, commit: Commit) -> bool:
        """Create the commit's file; False if its number is taken."""
        path, files = self._path(f"{self._log}/{commit.number:010d}.json")
        try:
            out = files.create(path, False)
        except Py4JJavaError as error:
            if "AlreadyExists" in error.java_exception.getClass().getName():
                return False
            raise
        out.write(bytearray(json.dumps({"number": commit.number, "version": commit.version, "tables": commit.tables}), "utf-8"))
        out.close()
        return True
