"""Fingerprints of made-up texts: equal for equal texts, close for edited ones, far for others."""

import random
from collections import Counter

from pyspark.sql import functions as F

from habitlens.llm import fingerprints


def texts(n=60, seed=8):
    draw = random.Random(seed)
    words = ["".join(draw.choice("abcdefghij ñü") for _ in range(draw.randrange(2, 9))) for _ in range(2000)]
    return [" ".join(draw.choice(words) for _ in range(draw.randrange(60, 400))) for _ in range(n)]


def marks(spark, rows):
    frame = spark.createDataFrame(list(enumerate(rows)), "i long, text string").repartition(3)
    return [r[0] for r in frame.select(fingerprints.fingerprint("text"), "i").orderBy("i").collect()]


def by_hand(text):
    """The same digest, counted one triplet at a time."""
    data, tables = (text or "").encode(), fingerprints._TABLES.tolist()
    counts = Counter(tables[0][a] ^ tables[1][b] ^ tables[2][c] for a, b, c in zip(data, data[1:], data[2:]))
    row = [counts[b] for b in range(fingerprints.BUCKETS)]
    marks = [sorted(row)[q * len(row) // 4 - 1] for q in (1, 2, 3)]
    quarters = [sum(n > m for m in marks) for n in row]
    length = 0
    while 2 ** (length / 4) < len(data) + 1:
        length += 1
    packed = [quarters[i] * 64 + quarters[i + 1] * 16 + quarters[i + 2] * 4 + quarters[i + 3] for i in range(0, len(row), 4)]
    return bytes([length, *packed]).hex()


def test_fingerprints_match_a_count_by_hand(spark):
    rows = texts(20) + [None, "", "a", "ab", "abc", "日本語", "x" * 5000, "\x00\x01\x02 \n"]
    assert marks(spark, rows) == [by_hand(t) for t in rows]


def test_a_very_long_text_counts_whole(spark):
    long = "".join(random.Random(1).choices("abcdefgh ", k=5_000_000))
    assert marks(spark, [long, long[:-1_500_000] + "z" * 1_500_000]) == [by_hand(long), by_hand(long[:-1_500_000] + "z" * 1_500_000)]


def test_edits_stay_closer_than_other_texts(spark):
    rows = texts()
    frame = spark.createDataFrame([(a, a[:len(a) * 3 // 4] + b[:len(a) // 4], b) for a, b in zip(rows, rows[1:])], "text string, edited string, other string")
    own, edited, other = (fingerprints.fingerprint(c) for c in frame.columns)
    found = frame.select(fingerprints.likeness(own, edited).alias("near"), fingerprints.likeness(own, other).alias("far"), fingerprints.likeness(own, own).alias("same")).collect()
    assert all(1 > r.near > r.far >= 0 and r.same == 1 for r in found)


def test_missing_fingerprints_have_no_likeness(spark):
    frame = spark.range(1).select(fingerprints.fingerprint(F.lit("abcdef")).alias("a"), F.lit(None).cast("string").alias("b"))
    assert [tuple(r) for r in frame.select(fingerprints.likeness("a", "b"), fingerprints.likeness("a", "a")).collect()] == [(None, 1.0)]
    assert frame.where("b IS NOT NULL").select(fingerprints.likeness("a", "b")).collect() == []
