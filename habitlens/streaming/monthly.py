"""The check-in log as a stored table that streams append to and compaction keeps quick to read.

Every batch is a folder, ``batch-<n>-<id>``, with one subfolder per month of ``created_at``. A
compaction writes the finished months that have gained rows since they were last merged to a
new folder, ``merged-<n>-<id>``, where ``n`` is the last batch it took in. Readers take each
month from its newest merged folder and add the later batches. Folders count once Spark has
marked them complete, so a stop at any point loses and repeats nothing.
"""

from __future__ import annotations

import uuid
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.functions.expressions import to_instant, utc_day
from habitlens.sources.tables import ACTIVITY_LOGS
from habitlens.streaming.folded import OwnFolders, complete_folders, folder_of

# Large enough for quick scans, and small enough for one task to sort a file's rows in memory.
FILE_BYTES = 96 << 20


def _month() -> Column:
    return F.date_format(utc_day("created_at"), "yyyy-MM")


class MonthlyLog:
    """The log stored at ``root``, a folder on shared storage. One process writes to it at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.own, self.pending = OwnFolders(spark, 0), []
        self.known: set[int] | None = None

    def _folders(self, kind: str) -> dict[tuple[int, str], list[str]]:
        """Complete folders by number and name, in order, with the months they hold."""
        out = {}
        for name in complete_folders(self.spark, self.root):
            if name.startswith(f"{kind}-"):
                p, fs = folder_of(self.spark, f"{self.root}/{name}")
                months = [s.getPath().getName().split("=")[1] for s in fs.listStatus(p) if s.isDirectory()]
                out[int(name.split("-")[1]), name] = months
        return dict(sorted(out.items()))

    def _batches(self) -> dict[int, tuple[str, list[str]]]:
        """One complete folder for each batch; a batch that was stored twice has two equal ones."""
        return {n: (name, months) for (n, name), months in reversed(self._folders("batch").items())}

    def _merged(self) -> dict[str, tuple[int, str]]:
        """Each month's newest merged folder and the last batch in it."""
        return {month: key for key, months in self._folders("merged").items() for month in months}

    def _paths(self) -> dict[str, list[str]]:
        """The folders that together hold each month once."""
        merged = self._merged()
        paths = {m: [f"{self.root}/{name}/month={m}"] for m, (_, name) in merged.items()}
        for n, (name, months) in self._batches().items():
            for m in months:
                if m not in merged or n > merged[m][0]:
                    paths.setdefault(m, []).append(f"{self.root}/{name}/month={m}")
        return paths

    def _open(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], ACTIVITY_LOGS)
        return self.spark.read.schema(ACTIVITY_LOGS).option("recursiveFileLookup", "true").parquet(*paths)

    def _write(self, rows: DataFrame, kind: str, number: int) -> None:
        path = f"{self.root}/{kind}-{number:09d}-{uuid.uuid4().hex[:8]}"
        rows.withColumn("month", _month()).write.partitionBy("month").parquet(path)
        self.own.wrote(path)

    def append(self, rows: DataFrame, batch: int) -> None:
        """Store one batch of log rows, repeats included. A batch that is already there stays as it is."""
        if self.known is None:
            self.known = set(self._batches())
        if batch not in self.known:
            self._write(rows.select(*ACTIVITY_LOGS.names), "batch", batch)
            self.known.add(batch)

    def read(self) -> DataFrame:
        """Every row as often as it was stored. A compaction that ends later changes nothing for this reader."""
        return self._open([p for paths in self._paths().values() for p in paths])

    def files(self) -> DataFrame:
        """For each month: its first day, its check-ins, the files that hold them and their size together."""
        paths = [p for paths in self._paths().values() for p in paths]
        if not paths:
            return self.spark.createDataFrame([], "month date, checkins long, files long, bytes long")
        rows = self._open(paths).select(F.trunc(utc_day("created_at"), "month").alias("month"), "_metadata.file_path", "_metadata.file_size")
        each = rows.groupBy("month", "file_path", "file_size").agg(F.count(F.lit(1)).alias("n"))
        return each.groupBy("month").agg(F.sum("n").alias("checkins"), F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"))

    def compact(self, as_of) -> None:
        """Merge the files of every month that ended before ``as_of`` and gained rows since it was last merged.

        Batches that this run wrote and whose months are all merged are removed by the next
        compaction, so readers that listed them have until then to finish. What earlier runs
        left behind stays, unread.
        """
        self.own.replace(self.pending)
        paths, batches, merged = self._paths(), self._batches(), self._merged()
        now = to_instant(as_of).strftime("%Y-%m")
        due = {m: own for m, own in paths.items() if m < now and (len(own) > 1 or m not in merged)}
        if due:
            size = {m: sum(fs.getContentSummary(p).getLength() for p, fs in (folder_of(self.spark, x) for x in own)) for m, own in due.items()}
            files = {m: max(1, -(-n // FILE_BYTES)) for m, n in size.items()}
            rows = self._open([p for own in due.values() for p in own])
            first = dict(zip(files, accumulate(files.values(), initial=0)))
            of = lambda numbers: F.element_at(F.create_map(*[F.lit(x) for kv in numbers.items() for x in kv]), _month())
            # Each file has a task of its own.
            task = (of(first) + F.pmod(F.xxhash64("log_id", "created_at"), of(files))).cast("int")
            self._write(rows.repartitionById(sum(files.values()), task).sortWithinPartitions(_month(), "created_at"), "merged", max(batches))
        merged = self._merged()
        self.pending = [f"{self.root}/{name}" for n, (name, months) in batches.items() if all(m in merged and merged[m][0] >= n for m in months)]
