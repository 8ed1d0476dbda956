"""Sharding by balanced label propagation, in DataFrame operations.

Equal texts form one node, so copies move together. Nodes that share a link, such as a
common source, are neighbours. Each starts on a shard of its own choice; then, round by
round, nodes move to the shard that holds most of their neighbours, as far as that shard
has room. Rounds end when they no longer lower the number of cut links much; one that raises
it is taken back. Last, whole nodes change shards to even out what is left of the sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BINS = 1024
# Shards may grow this far beyond an even share while nodes move.
_ROOM = 1.02
# Rounds end once one leaves more than this share of the links that were cut before it.
_GAIN = 0.97


def _places(bins: list, shards: int) -> list[tuple[int, int, int]]:
    """Where each bin of whole groups (shard, bin, size) goes: the largest first, each to its own shard or, if that is full, to the emptiest."""
    load, out = [0] * shards, []
    even = sum(b.size for b in bins) / shards
    for b in sorted(bins, key=lambda b: (-b.size, b.shard, b.bin)):
        to = b.shard if load[b.shard] + b.size <= even else load.index(min(load))
        load[to] += b.size
        out.append((b.shard, b.bin, to))
    return out


def propagate(nodes: DataFrame, links: DataFrame, folder: str, shards: int, rounds: int = 12) -> tuple[DataFrame, list[int]]:
    """Move nodes (node, size, shard) towards their neighbours; also returns the cut links after each round.

    ``links`` (node, link) says which nodes share which link. A link's cut is the number of
    its nodes outside its main shard. Nodes aren't paired: each link passes on how many of its
    nodes every shard has, so one that a third of all nodes share costs no more than others.
    """
    spark, columns, cuts = nodes.sparkSession, [f"w{k}" for k in range(shards)], []
    even = (nodes.agg(F.sum("size")).first()[0] or 0) / shards
    for number in range(rounds + 1):
        held = links.join(nodes.select("node", "shard"), "node").groupBy("link").agg(*[F.count_if(F.col("shard") == k).alias(c) for k, c in enumerate(columns)])
        held.write.parquet(f"{folder}/links-{number}")
        held = spark.read.parquet(f"{folder}/links-{number}")
        most = F.greatest(*columns) if shards > 1 else F.col(columns[0])
        cut = held.agg(F.coalesce(F.sum(sum(map(F.col, columns)) - most), F.lit(0))).first()[0]
        if cuts and cut >= cuts[-1]:
            return before, cuts
        cuts.append(cut)
        if not cut or number == rounds or len(cuts) > 1 and cut > _GAIN * cuts[-2]:
            return nodes, cuts
        near = links.join(held, "link").groupBy("node").agg(*[F.sum(c).alias(c) for c in columns], F.count("*").alias("own"))
        score = F.array(*[F.col(c) - F.when(F.col("shard") == k, F.col("own")).otherwise(0) for k, c in enumerate(columns)])
        wishes = nodes.join(near, "node").withColumn("score", score).withColumn("to", (F.array_position("score", F.array_max("score")) - 1).cast("int")) \
            .where(F.array_max("score") > F.get("score", F.col("shard"))).select("node", "size", "shard", "to")
        wishes.write.parquet(f"{folder}/wishes-{number}")
        wishes = spark.read.parquet(f"{folder}/wishes-{number}")
        load = dict(nodes.groupBy("shard").agg(F.sum("size")).collect())
        asked = {(a, b): n for a, b, n in wishes.groupBy("shard", "to").agg(F.sum("size")).collect()}

        def quota(a: int, b: int) -> float:
            """The share of those who want to go from a to b that may: as many as come the other way, and what b has room for."""
            room = max(0.0, _ROOM * even - load.get(b, 0)) / sum(n for (_, to), n in asked.items() if to == b)
            return min(0.5, asked.get((b, a), 0) / asked[a, b] + room)  # half wait, so neighbours don't swap places

        share = [quota(a, b) if (a, b) in asked else 0.0 for a in range(shards) for b in range(shards)]
        draw = F.pmod(F.xxhash64("node", F.lit(number)), F.lit(1 << 20)) / (1 << 20)
        moves = wishes.where(draw < F.get(F.array(*map(F.lit, share)), F.col("shard") * shards + F.col("to"))).select("node", "to")
        nodes.join(moves, "node", "left").select("node", "size", F.coalesce("to", "shard").alias("shard")).write.parquet(f"{folder}/nodes-{number}")
        before, nodes = nodes, spark.read.parquet(f"{folder}/nodes-{number}")
    return nodes, cuts


def assign_shards(docs: DataFrame, folder: str, shards: int = 8, link: str | None = None) -> DataFrame:
    """Give each row of ``docs`` (doc_id, text) a shard and a gapless slot in it.

    A row's size is the UTF-8 bytes of its text plus 1; NULL counts as empty text. Shards
    come out near equal in size. Copies of a text share a shard; only a group larger than
    an even shard is split, into as few parts as fit. Rows with the same value in the column
    ``link`` are drawn to each other; NULL links nothing. Repeated rows are placed each for
    itself. Intermediate tables go to ``folder``.

    Returns doc_id, size, text_crc32, shard and slot.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    tie = F.xxhash64(F.col(f"`{link}`")) if link else F.lit(None).cast("long")
    linked = F.when(F.col(f"`{link}`").isNotNull(), tie) if link else tie
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"), linked.alias("link"))
    rows.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/start")
    start = spark.read.parquet(f"{folder}/start")
    even = max(1, start.agg(F.sum("size")).first()[0] or 0) / shards
    large = start.groupBy("text_hash", "text_crc32").agg(F.sum("size").alias("all")).where(F.col("all") > even) \
        .select("text_hash", "text_crc32", F.ceil(F.col("all") / even).alias("parts"))  # fewer than there are shards
    own = start.join(F.broadcast(large), ["text_hash", "text_crc32"], "left").withColumn("part", F.coalesce(F.pmod(F.xxhash64("row"), "parts"), F.lit(0)))
    own.withColumn("node", F.xxhash64("text_hash", "text_crc32", "part")).drop("text_hash", "part", "parts").write.parquet(f"{folder}/rows")
    own = spark.read.parquet(f"{folder}/rows")
    own.groupBy("node").agg(F.sum("size").alias("size")).withColumn("shard", F.pmod(F.xxhash64("node", F.lit(1)), F.lit(shards)).cast("int")).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    if link:
        nodes, _ = propagate(nodes, own.where("link IS NOT NULL").select("node", "link").distinct(), folder, shards)
    # A node of more than a bin's even size is a bin of its own; there are at most as many as other bins.
    binned = nodes.select("node", "shard", F.when(F.col("size") > even / _BINS, F.col("node")).otherwise(F.pmod("node", F.lit(_BINS))).alias("bin"), "size")
    places = _places(binned.groupBy("shard", "bin").agg(F.sum("size").alias("size")).collect(), shards)
    to = spark.createDataFrame(places or [(-1, -1, -1)], "shard int, bin long, to int")
    home = binned.join(F.broadcast(to), ["shard", "bin"]).select("node", F.col("to").alias("shard"))
    own.join(home, "node").select("doc_id", "size", "text_crc32", "row", "shard").write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    parts = max(1, placed.count() // 1_000_000) * 8
    placed = placed.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)))
    counts = placed.groupBy("shard", "part").count()
    before = counts.selectExpr("shard", "part", "sum(count) OVER (PARTITION BY shard ORDER BY part) - count AS before")
    return placed.join(F.broadcast(before), ["shard", "part"]).selectExpr(
        "doc_id", "size", "text_crc32", "shard", "before + row_number() OVER (PARTITION BY shard, part ORDER BY doc_id, row) - 1 AS slot")
