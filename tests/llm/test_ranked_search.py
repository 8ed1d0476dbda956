"""Ranked search against scoring every document for every item, on made-up texts."""

import math
import random
import re
import uuid
from collections import Counter

import pytest

from habitlens.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def plain(docs, items, k):
    held = [(i, terms(t)) for i, t in docs if terms(t)]
    size = sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in held:
            m = 75 + 25 * sum(c.values()) * len(held) // size
            s = sum(n * math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t, n in terms(text).items() if t in c)
            scores += [(-s, doc is None, doc)] if s else []
        out += [(item, place, doc, -s) for place, (s, _, doc) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:k], 1)]
    return out


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


def corpus(n=400, seed=6):
    draw = random.Random(seed)
    words = [f"{a}{b}" for a in ("Ba", "ke", "lü", "Σo", "n9", "ß") for b in ("ra", "TI", "s", "9", "ñ")]
    weights = [1 / (i + 1) for i in range(len(words))]
    make = lambda k: draw.choice((" ", "-", ". ", "\n")).join(draw.choices(words, weights, k=k))
    texts = [make(draw.randrange(1, 40)) for _ in range(n)]
    texts += texts[:50] + [t.replace(" ", ",") for t in texts[:30]] + [texts[7]] * 70 + [None, "", " .,-", "none known here", make(3000)]
    items = [make(draw.randrange(1, 12)) for _ in range(25)] + [None, "", "unheard", "Ba " * 9]
    return list(zip(draw.sample(range(10 * len(texts)), len(texts)), texts)), list(enumerate(items))


def got(spark, folder, docs, items, **more):
    docs = spark.createDataFrame([(i, t, 5) for i, t in docs], "doc_id long, text string, n int").repartition(3)
    found = ranked_search.rank_documents(docs, spark.createDataFrame(items, "item_id long, text string"), folder, **more)
    return sorted(map(tuple, found.select("item_id", "rank", "doc_id", "score").collect()))


def test_ranks_match_scoring_everything(spark, folder):
    docs, items = corpus()
    assert got(spark, folder, docs, items) == plain(docs, items, 20)


def test_several_passes_and_blocks_change_nothing(spark, folder, monkeypatch):
    docs, items = corpus()
    monkeypatch.setattr(ranked_search, "_ITEMS", 4)
    monkeypatch.setattr(ranked_search, "_CLASSES", 16)
    assert got(spark, folder, docs, items, k=3, most_bytes=300) == plain(docs, items, 3)


def test_repeated_items_and_documents(spark, folder):
    docs = [(4, "red fox"), (4, "red fox"), (2, "red fox"), (None, "red fox"), (9, "blue fox")]
    found = got(spark, folder, docs, [(1, "Red"), (1, "Red"), (1, "fox")])
    assert [(r[1], r[2]) for r in found] == [(1, 2), (2, 4), (3, 4), (4, None), (5, 9)]


def test_empty_tables(spark, folder):
    assert got(spark, folder, [], [(1, "a")]) == []
    assert got(spark, folder + "2", [(1, "a")], []) == []
