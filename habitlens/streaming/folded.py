"""Stored tables that grow by small additions and stay cheap to read.

Every addition is a folder of its own, ``part-<first>-<last>-<id>``, named for the versions
it covers. Whenever enough neighbouring parts have come together they are merged into one,
and those into larger ones, so a table of ``n`` additions has about ``log n`` parts, and no
row is rewritten more often than that. A part counts once Spark has marked it complete. A
crash at any point therefore loses nothing, and adding a version again changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def folder_of(spark: SparkSession, path: str):
    """A Hadoop path and its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def complete_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders in ``root`` that Spark finished writing."""
    p, fs = folder_of(spark, root)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
    return sorted(n for n in names if fs.exists(folder_of(spark, f"{root}/{n}/_SUCCESS")[0]))


class OwnFolders:
    """Folders that this run wrote and newer ones replace. Only these are ever removed.

    The ``keep`` folders replaced last stay, for readers that have just listed them. What an
    earlier run left behind stays too; no reader looks at it.
    """

    def __init__(self, spark: SparkSession, keep: int):
        self.spark, self.keep = spark, keep
        self.written: set[str] = set()
        self.replaced: list[str] = []

    def wrote(self, path: str) -> None:
        self.written.add(path)

    def replace(self, paths: list[str]) -> None:
        self.replaced += [p for p in paths if p in self.written and p not in self.replaced]
        while len(self.replaced) > self.keep:
            path = self.replaced.pop(0)
            self.written.discard(path)
            p, fs = folder_of(self.spark, path)
            fs.delete(p, True)


class FoldedTable:
    """A table at ``root`` whose parts ``merge`` combines.

    ``merge`` takes any rows of ``schema`` and returns fewer or as many that say the same.
    Merging in steps must give what merging all at once gives. Versions are numbered from 0
    without gaps, as the batches of a stream are.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, merge: Callable[[DataFrame], DataFrame], fan_in: int = 16):
        self.spark, self.root, self.schema, self.merge, self.fan_in = spark, root, schema, merge, fan_in
        self.own = OwnFolders(spark, 2 * fan_in)

    def parts(self) -> list[str]:
        """The fewest complete parts that together hold every version once."""
        spans = [(int(n.split("-")[1]), -int(n.split("-")[2]), n) for n in complete_folders(self.spark, self.root) if n.startswith("part-")]
        out, upto = [], -1
        for first, last, name in sorted(spans):
            if first > upto:
                out.append(name)
                upto = -last
        return out

    def read(self) -> DataFrame:
        """All rows of all versions, merged."""
        names = self.parts()
        if not names:
            return self.spark.createDataFrame([], self.schema)
        return self.merge(self.spark.read.schema(self.schema).parquet(*[f"{self.root}/{n}" for n in names]))

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        path = f"{self.root}/part-{first:09d}-{last:09d}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(path)
        self.own.wrote(path)

    def add(self, rows: DataFrame, version: int) -> None:
        """Store ``rows`` as a version. A version that is already there stays as it is."""
        if not any(int(n.split("-")[1]) <= version <= int(n.split("-")[2]) for n in self.parts()):
            self._write(self.merge(rows), version, version)
        size = self.fan_in
        while (version + 1) % (size * self.fan_in) == 0:
            size *= self.fan_in
        first = version + 1 - size
        if (version + 1) % size == 0:
            old = [n for n in self.parts() if first <= int(n.split("-")[1]) and int(n.split("-")[2]) <= version]
            if len(old) > 1:
                whole = self.spark.read.schema(self.schema).parquet(*[f"{self.root}/{n}" for n in old])
                self._write(self.merge(whole), first, version)
                self.own.replace([f"{self.root}/{n}" for n in old])
