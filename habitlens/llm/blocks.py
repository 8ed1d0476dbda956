"""Corpus-wide facts brought back to the text that asked for them.

Several operators must know, for every n-gram of every document, something about the
whole corpus: how often it occurs, or which document had it first. One row per n-gram
would be many times the text. Here documents are stored as blocks of a few megabytes;
a block sends each distinct key once, sorted and compressed, to the bucket that owns
that part of the key space, and the bucket's answer comes back in the same order. A key
that a third of all documents share costs one entry per block, not one per document.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.llm.text import cuts, utf8

NO_ID = np.iinfo(np.int64).max
STORED = ("block", "n_bytes", "ids", "ends", "text")
BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 4 << 20


@dataclass
class Block:
    """Some whole documents: their ids, bytes and ends, and the buckets' answers by question."""

    ids: np.ndarray
    data: np.ndarray
    ends: np.ndarray
    parts: dict[str, dict[int, bytes]]

    def doc_ids(self) -> pa.Array:
        return pa.array(self.ids, mask=self.ids == NO_ID)


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays as compressed bytes, sorted by significance so that equal high bytes meet."""
    out = []
    for a in arrays:
        kind = a.dtype.str.encode()
        out += [np.int64(len(a)).tobytes(), kind.ljust(4), a.view(np.uint8).reshape(len(a), a.itemsize).T.tobytes() if len(a) else b""]
    return zstandard.ZstdCompressor(level=1).compress(b"".join(out))


def unpack(blob: bytes) -> list[np.ndarray]:
    raw, at, out = zstandard.ZstdDecompressor().decompress(blob), 0, []
    while at < len(raw):
        n, kind = int(np.frombuffer(raw, np.int64, 1, at)[0]), np.dtype(raw[at + 8:at + 12].strip().decode())
        size = n * kind.itemsize
        planes = np.frombuffer(raw, np.uint8, size, at + 12).reshape(kind.itemsize, n)
        out.append(np.ascontiguousarray(planes.T).reshape(-1).view(kind) if n else np.zeros(0, kind))
        at += 12 + size
    return out


def write_blocks(docs: DataFrame, folder: str) -> DataFrame:
    """Store ``docs`` (doc_id, text) as blocks under ``folder``. NULL text is empty text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, count = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            data, ends = utf8(batch.column(1))
            ids = batch.column(0).fill_null(NO_ID).to_numpy()
            edges = cuts(ends, BLOCK_BYTES)
            for a, b in zip(edges, edges[1:]):
                at = int(ends[a - 1]) if a else 0
                text = zstandard.ZstdCompressor(level=1).compress(data[at:ends[b - 1]].tobytes())
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([base + count], pa.int64()), "n_bytes": pa.array([int(ends[b - 1]) - at], pa.int64()),
                    "ids": pa.array([pack(ids[a:b])], pa.binary()), "ends": pa.array([pack(ends[a:b] - at)], pa.binary()),
                    "text": pa.array([text], pa.binary())})
                count += 1

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows.mapInArrow(cut, "block long, n_bytes long, ids binary, ends binary, text binary") \
        .write.option("compression", "none").parquet(f"{folder}/blocks")
    return docs.sparkSession.read.parquet(f"{folder}/blocks")


def bucket_count(blocks: DataFrame) -> int:
    """Enough buckets for each to stay a few megabytes, whatever the corpus holds."""
    return max(1, -(-(blocks.agg(F.sum("n_bytes")).first()[0] or 0) // BUCKET_BYTES))


def load(batch: pa.RecordBatch) -> Iterator[tuple[int, Block]]:
    asked = [c for c in batch.schema.names if c not in STORED]
    for i in range(batch.num_rows):
        text = zstandard.ZstdDecompressor().decompress(batch["text"][i].as_py())
        yield batch["block"][i].as_py(), Block(unpack(batch["ids"][i].as_py())[0], np.frombuffer(text, np.uint8),
                                               unpack(batch["ends"][i].as_py())[0], {c: {p["bucket"]: p["data"] for p in batch[c][i].as_py() or ()} for c in asked})


def over_blocks(blocks: DataFrame, make: Callable[[Block], pa.RecordBatch], schema: str) -> DataFrame:
    """``make``'s rows for every block."""
    return blocks.mapInArrow(lambda batches: (make(block) for batch in batches for _, block in load(batch)), schema)


def exchange(blocks: DataFrame, send: Callable[[Block], Iterator[tuple[int, bytes]]],
             answer: Callable[[list[bytes]], list[bytes]], folder: str, name: str) -> DataFrame:
    """Send parts of each block to buckets; return the blocks with the buckets' answers as column ``name``.

    ``answer`` gets all that one bucket was sent and returns one answer for each, or one
    more, which is kept for ``notes``. The answers are stored under ``folder``, so a
    lost executor costs no more than its own tasks.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, block in load(batch):
                sent = list(send(block))
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array([b for b, _ in sent], pa.int32()), "block": pa.array([number] * len(sent), pa.int64()),
                    "data": pa.array([x for _, x in sent], pa.binary())})

    def reply(table: pa.Table) -> pa.Table:
        numbers = table["block"].to_pylist()
        got = answer(table["data"].to_pylist())
        return pa.table({"block": pa.array((numbers + [-1])[:len(got)], pa.int64()),
                         "bucket": pa.array([table["bucket"][0].as_py()] * len(got), pa.int32()), "data": pa.array(got, pa.binary())})

    path = f"{folder}/{name}"
    blocks.mapInArrow(emit, "bucket int, block long, data binary").groupBy("bucket") \
        .applyInArrow(reply, "block long, bucket int, data binary").write.option("compression", "none").parquet(path)
    release(blocks.sparkSession)
    back = blocks.sparkSession.read.parquet(path).where("block >= 0")
    return blocks.join(back.groupBy("block").agg(F.collect_list(F.struct("bucket", "data")).alias(name)), "block", "left")


def notes(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """What each bucket noted beside its answers."""
    return spark.read.parquet(f"{folder}/{name}").where("block < 0").select("data")


def release(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now, not at the driver's next collection."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def by_bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's keys begin in sorted ``keys``; one more entry for the end."""
    bounds = np.array([(i << 64) // buckets for i in range(buckets)], np.uint64)
    return np.concatenate([np.searchsorted(keys, bounds), [len(keys)]])


def send_counts(keys: np.ndarray, counts: np.ndarray, buckets: int) -> Iterator[tuple[int, bytes]]:
    """Sorted distinct keys with a count each, to the buckets that own them."""
    at = by_bucket(keys, buckets)
    for b in range(buckets):
        own = slice(at[b], at[b + 1])
        if at[b + 1] > at[b]:
            yield b, pack(np.diff(keys[own], prepend=np.uint64(0)), counts[own])


def total_counts(sent: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The distinct keys, their totals, and for each part sent where its keys stand among them."""
    parts = [unpack(x) for x in sent]
    keys, where = np.unique(np.concatenate([np.cumsum(k, dtype=np.uint64) for k, _ in parts]), return_inverse=True)
    totals = np.bincount(where, np.concatenate([c for _, c in parts]), len(keys)).astype(np.int64)
    return keys, totals, np.split(where, np.cumsum([len(k) for k, _ in parts])[:-1])


def answers(block: Block, name: str, kind: type = np.int64) -> np.ndarray:
    """The buckets' answers in the order of the block's sorted keys."""
    got = [unpack(data)[0] for _, data in sorted(block.parts[name].items())]
    return np.concatenate(got) if got else np.zeros(0, kind)
