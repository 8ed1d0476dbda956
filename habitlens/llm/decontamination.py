"""Finding benchmark passages in training text with a positional index, in DataFrame operations.

The corpus counts of the benchmark's terms choose the rarest two terms of each window.
Only those terms' postings (document and position) are stored. Shifted by their offset in
the window, the two lists must name the same start; what is left is compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Anything in ASCII but letters and digits parts words; other characters belong to them.
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    """Words as written, with an empty one where the text starts or ends with a gap."""
    return F.split(F.coalesce(text, F.lit("")), _GAP)


def _plain(text: Column) -> Column:
    """Words with A to Z in lower case, none of them empty."""
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _GAP), lambda w: w != "")


def _count(words: Column) -> Column:
    return F.size(words) - (words[0] == "").cast("int") - ((F.size(words) > 1) & (F.element_at(words, -1) == "")).cast("int")


def _windows(items: DataFrame, length: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """Every run of ``length`` words of an item, or the whole item if it is shorter.

    Returns each distinct one (window_id, window), and which items hold it (window_id, item_id).
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), _plain(F.col("text").cast("string")).alias("w")).where("size(w) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - length + 1))
    items.select("item_id", "w", F.explode(starts).alias("at")).select("item_id", F.slice("w", F.col("at"), length).alias("window")).distinct().write.parquet(f"{folder}/item-windows")
    held = items.sparkSession.read.parquet(f"{folder}/item-windows")
    held.select("window").distinct().select(F.monotonically_increasing_id().alias("window_id"), "window").write.parquet(f"{folder}/windows")
    windows = items.sparkSession.read.parquet(f"{folder}/windows")
    return windows, held.join(windows, "window").select("window_id", "item_id")


def _occurrences(docs: DataFrame, windows: DataFrame, folder: str, most_bytes: int) -> DataFrame:
    """Every place where a window stands: doc_id, text_hash, window_id, position, n_words."""
    spark = docs.sparkSession
    size = windows.agg(F.sum(F.octet_length(F.concat_ws(" ", "window")) + 32 * F.size("window"))).first()[0] or 0
    passes = max(1, -(-size // most_bytes))
    text = F.col("text").cast("string")
    # lower() would change a capital sigma by what follows it, so only A to Z are lowered, as in the windows.
    tokens = docs.select(F.col("doc_id"), F.xxhash64(text).alias("text_hash"), F.posexplode(_words(F.translate(text, _UPPER, _LOWER))).alias("pos", "term"))
    found = None
    for i in range(passes):
        terms = windows.where(F.pmod("window_id", F.lit(passes)) == i).select("window_id", F.size("window").alias("n_words"), F.posexplode("window").alias("offset", "term"))
        tokens.select("term").join(F.broadcast(terms.select("term").distinct()), "term").groupBy("term").count().write.parquet(f"{folder}/terms-{i}")
        counts = spark.read.parquet(f"{folder}/terms-{i}")
        rarest = terms.join(F.broadcast(counts), "term", "left").groupBy("window_id", "n_words").agg(
            F.slice(F.sort_array(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "offset", "term"))), 1, 2).alias("rare")) \
            .where("rare[0].n > 0").select("window_id", "n_words", F.size("rare").alias("needed"), F.inline("rare"))
        rarest.write.parquet(f"{folder}/rarest-{i}")
        rarest = spark.read.parquet(f"{folder}/rarest-{i}")
        tokens.join(F.broadcast(rarest.select("term").distinct()), "term").write.parquet(f"{folder}/postings-{i}")
        some = spark.read.parquet(f"{folder}/postings-{i}").join(F.broadcast(rarest), "term") \
            .groupBy("doc_id", "text_hash", "window_id", "n_words", "needed", (F.col("pos") - F.col("offset")).alias("start")) \
            .agg(F.count_distinct("offset").alias("met")).where("met = needed AND start >= 0").select("doc_id", "text_hash", "window_id", "n_words", "start")
        found = some if found is None else found.unionByName(some)
    found.write.parquet(f"{folder}/candidates")
    # Each document is brought to its own candidates, so copies of one text spread over the tasks.
    asked = spark.read.parquet(f"{folder}/candidates").groupBy(F.col("doc_id").alias("asked_id"), F.col("text_hash").alias("asked_hash")) \
        .agg(F.collect_list(F.struct("start", "window_id", "n_words")).alias("asked"))
    texts = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text"))
    words = texts.join(asked, F.col("doc_id").eqNullSafe(F.col("asked_id")) & (F.col("text_hash") == F.col("asked_hash"))) \
        .select("doc_id", "text_hash", "asked", _words(F.translate("text", _UPPER, _LOWER)).alias("w"))
    lead = (F.col("w")[0] == "").cast("int")
    read = F.transform("asked", lambda a: F.struct(
        a["window_id"].alias("window_id"), (a["start"] - lead).alias("position"), a["n_words"].alias("n_words"), F.slice("w", a["start"] + 1, a["n_words"]).alias("window")))
    return words.select("doc_id", "text_hash", F.inline(read)).join(windows, ["window_id", "window"]).select("doc_id", "text_hash", "window_id", "position", "n_words").distinct()


def find_matches(docs: DataFrame, items: DataFrame, folder: str, length: int = 10, most_bytes: int = 64 << 20) -> DataFrame:
    """Every place in ``docs`` (doc_id, text) where a window of an item (item_id, text) stands.

    The benchmark's terms are broadcast, about ``most_bytes`` at a time; a larger benchmark takes
    several passes. NULL texts have no words and match nothing. Repeated rows of ``docs``
    give one row for each match. Intermediate tables go to ``folder``.

    Returns doc_id, text_hash (which tells apart texts that share an id), item_id,
    position (of the first word, from 0) and n_words of the match.
    """
    windows, held = _windows(items, length, folder)
    return _occurrences(docs, windows, folder, most_bytes).join(held, "window_id").select("doc_id", "text_hash", "item_id", "position", "n_words").distinct()


def near_matches(docs: DataFrame, pairs: DataFrame, distance: int) -> DataFrame:
    """Where two terms stand at most ``distance`` words apart, in either order.

    ``pairs`` (pair_id, first, second) holds lower-case terms and must be small enough to
    broadcast. Returns doc_id, pair_id and the positions of both terms. Each posting meets only
    those of its own stretch of text and of the next.
    """
    tokens = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(_words(F.translate("text", _UPPER, _LOWER))).alias("pos", "term"))
    side = lambda name: tokens.join(F.broadcast(pairs.select("pair_id", F.col(name).alias("term"))), "term").select("doc_id", "text_hash", "pair_id", F.col("pos").alias(name))
    cell = F.floor(F.col("first") / (distance + 1))
    first = side("first").withColumn("cell", F.explode(F.array(cell - 1, cell, cell + 1)))
    second = side("second").withColumn("cell", F.floor(F.col("second") / (distance + 1)))
    return first.join(second, ["doc_id", "text_hash", "pair_id", "cell"]).where(
        (F.abs(F.col("first") - F.col("second")) <= distance) & (F.col("first") != F.col("second"))).select("doc_id", "pair_id", "first", "second")


def contamination(docs: DataFrame, items: DataFrame, folder: str, length: int = 10, most_bytes: int = 64 << 20) -> DataFrame:
    """Add to each row of ``docs`` its n_words, n_hit (words inside a match) and item_ids (sorted).

    Other columns are kept; columns of those names are replaced. ``most_bytes`` is that of ``find_matches``.
    """
    docs = docs.drop("n_words", "n_hit", "item_ids")
    windows, held = _windows(items, length, folder)
    _occurrences(docs, windows, folder, most_bytes).write.parquet(f"{folder}/matches")
    found = docs.sparkSession.read.parquet(f"{folder}/matches")
    own = [F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash")]
    last = F.col("position") + F.col("n_words") - 1
    covered = found.select(*own, F.explode(F.sequence(F.col("position"), last)).alias("p")).distinct().groupBy("hit_id", "hit_hash").agg(F.count("*").alias("n_hit"))
    named = found.select(*own, "window_id").distinct().join(held, "window_id").groupBy("hit_id", "hit_hash").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    named = named.withColumnsRenamed({"hit_id": "named_id", "hit_hash": "named_hash"})
    covered.join(named, F.col("hit_id").eqNullSafe(F.col("named_id")) & (F.col("hit_hash") == F.col("named_hash"))) \
        .select("hit_id", "hit_hash", "n_hit", "item_ids").write.parquet(f"{folder}/hits")
    text = F.col("text").cast("string")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64(text).alias("text_hash"), _count(_words(text)).cast("long").alias("n_words"))
    hits = docs.sparkSession.read.parquet(f"{folder}/hits")
    return rows.join(hits, F.col("row.doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash")), "left").select(
        "row.*", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
