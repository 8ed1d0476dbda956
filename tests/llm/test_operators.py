"""The text operators on small made-up corpora with odd rows, against plain Python versions."""

import glob
import math
import os
import random
import tracemalloc
import uuid
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from habitlens.llm import (blocks, decontamination, jaccard_join, language_model, lookup, packing, personal_data, phrase_dedup, quality, repeats,
                           sharding, suffix_dedup, text, toxicity)
from habitlens.llm.run_index import RunIndex
from tests.llm import brute

SCHEMA = "doc_id long, text string, n int, score string, spans string"


def corpus(n=120, seed=3):
    """Random words with copies, edited copies, shared passages and odd texts; made up for the test."""
    draw = random.Random(seed)
    words = [f"{a}{b}" for a in ("ba", "ke", "lü", "Mo", "n.", "ß") for b in ("ra", "ti", "so", "9")]
    passage = [draw.choice(words) + str(i) for i in range(40)]
    texts = [None, "", " \n\t ", "a", "one two", "one two", "x " * 300, "日本語 " * 30, "\x00\x01 b \x00", "no-gap" * 2000]
    for i in range(n):
        own = [draw.choice(words) + str(draw.randrange(500)) for _ in range(draw.randrange(5, 90))]
        kind = i % 6
        if kind == 1:
            own = texts[-1].split(" ")
        elif kind == 2:
            own = texts[-1].split(" ")
            own[draw.randrange(len(own))] = "changed"
        elif kind == 3:
            own[3:3] = passage[draw.randrange(10):draw.randrange(25, 40)]
        texts.append(" ".join(own) + ("\n" if kind == 4 else ""))
    ids = draw.sample(range(10 * len(texts)), len(texts))
    return list(zip(ids, texts))


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, 1, "own", "own") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture
def folder(spark, tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


def got(frame, *columns):
    return sorted((tuple(r) for r in frame.select(*columns).collect()), key=repr)


def test_bytes_of_earlier_documents_go(docs, rows, folder):
    want = []
    for key, data, gone in brute.covered([(i, (t or "").encode()) for i, t in rows], 50):
        spans = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        want.append((key, len(data), sum(gone), spans, bytearray(b for b, g in zip(data, gone) if not g)))
    assert got(suffix_dedup.remove_repeats(docs, folder), "doc_id", "n_bytes", "n_removed", "n_spans", "kept") == sorted(want, key=repr)


def test_words_of_earlier_documents_go(docs, rows, folder):
    want = [(key, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
            for key, words, gone in brute.covered([(i, brute.WORD.findall(t or "")) for i, t in rows], 13)]
    assert got(phrase_dedup.remove_repeats(docs, folder), "doc_id", "n_words", "n_removed", "kept") == sorted(want, key=repr)


@pytest.mark.parametrize("remove, items, length", [
    (suffix_dedup.remove_repeats, lambda t: t.encode(), 50), (phrase_dedup.remove_repeats, brute.WORD.findall, 13)])
def test_a_common_header_spreads_over_buckets(spark, folder, monkeypatch, remove, items, length):
    monkeypatch.setattr(repeats, "_MOST_RUNS", 20, raising=False)
    monkeypatch.setattr(blocks, "BUCKET_BYTES", 10000)
    draw = random.Random(2)
    header = " ".join(f"h{i}" for i in range(30))  # made up for the test, like the texts that follow it
    rows = [(i, header + " " + " ".join(str(draw.randrange(10 ** 6)) for _ in range(20))) for i in range(1500)]
    found = remove(spark.createDataFrame(rows, "doc_id long, text string"), folder)
    want = [(key, sum(gone)) for key, _, gone in brute.covered([(i, items(t)) for i, t in rows], length)]
    assert got(found, "doc_id", "n_removed") == sorted(want, key=repr)
    answers = spark.read.parquet(*glob.glob(f"{folder}/**/owners", recursive=True)).where("block >= 0").collect()
    size = Counter()
    for row in answers:
        size[row.bucket] += len(blocks.unpack(row.data)[0])
    assert max(size.values()) < 0.2 * sum(size.values())


def test_matching_statistics_equal_a_search_in_all_texts():
    draw = random.Random(1)
    texts = ["".join(draw.choice("ab") for _ in range(draw.randrange(1, 40))) for _ in range(12)]
    patterns = ["".join(draw.choice("abc") for _ in range(draw.randrange(1, 30))) for _ in range(40)]
    flat = lambda xs: (np.frombuffer("".join(xs).encode(), np.uint8), np.array([len(x) for x in xs]))
    size, _ = RunIndex(*flat(texts), window=8).stream(*flat(patterns))
    want = [max(n for n in range(9) if any(p[i:i + n] in t for t in texts) and n <= len(p) - i) for p in patterns for i in range(len(p))]
    assert size.tolist() == want


def test_near_duplicates_match_all_pairs(docs, rows, folder):
    assert got(jaccard_join.near_duplicates(docs, folder), "doc_id", "n_shingles", "component_id") == sorted(brute.groups(rows), key=repr)


def test_large_regions_give_the_same_groups(docs, rows, folder, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_TASK_POINTS", 1)
    assert got(jaccard_join.near_duplicates(docs, folder), "doc_id", "n_shingles", "component_id") == sorted(brute.groups(rows), key=repr)


@pytest.mark.parametrize("most", [8192, 12, 1])
def test_chains_of_revisions_stay_whole(spark, folder, monkeypatch, most):
    monkeypatch.setattr(jaccard_join, "_TASK_POINTS", most)
    draw, rows = random.Random(5), []
    for chain in range(12):
        words = [f"c{chain}w{i}" for i in range(800)]  # made up for the test: each text drops 20 words and adds 20
        rows += [" ".join(words[20 * i:20 * i + 200]) for i in range(30)]
    rows = list(zip(draw.sample(range(5000), len(rows)), rows))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert got(jaccard_join.near_duplicates(docs, folder), "doc_id", "n_shingles", "component_id") == sorted(brute.groups(rows), key=repr)


def test_long_texts_that_quote_many_short_ones_stay_out_of_their_regions(spark, folder):
    draw, sent = random.Random(6), []
    for quoted in (40, 80):
        short = [" ".join(str(draw.randrange(10 ** 6)) for _ in range(60)) for _ in range(quoted)]  # made up for the test
        rows = list(enumerate([*short, " ".join(short), " ".join(short[::-1])]))
        found = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), f"{folder}-{quoted}")
        assert got(found, "doc_id", "n_shingles", "component_id") == sorted(brute.groups(rows), key=repr)
        sent.append(spark.read.parquet(f"{folder}-{quoted}/members").agg({"n": "sum"}).first()[0])
    assert sent[1] < 2.2 * sent[0] and sent[1] <= 2 * 80 * 60


@pytest.mark.parametrize("pivots", [1, 3])
def test_points_at_the_border_of_two_pivots_meet(spark, folder, monkeypatch, pivots):
    monkeypatch.setattr(jaccard_join, "_TASK_POINTS", 4)
    monkeypatch.setattr(jaccard_join, "_PIVOTS", pivots)
    draw, rows = random.Random(7), []
    for family in range(3):
        words = [f"f{family}w{i}" for i in range(150)]  # made up for the test: texts of one family differ in up to 8 places
        for _ in range(25):
            own = ["all", "texts", "share", "these", "words", *words]
            for _ in range(draw.randrange(9)):
                own[draw.randrange(5, len(own))] = str(draw.randrange(10 ** 6))
            rows.append(" ".join(own))
    rows = list(enumerate(rows))
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), folder)
    assert got(found, "doc_id", "n_shingles", "component_id") == sorted(brute.groups(rows), key=repr)


@pytest.mark.parametrize("most_bytes", [64 << 20, 4000])
def test_benchmark_passages_are_found(spark, docs, rows, folder, most_bytes):
    long = [t for _, t in rows if t and len(t.split()) > 30]
    items = [(1, " ".join(long[0].split()[5:25])), (2, "ONE, two"), (3, None), (4, "..."), (5, long[3]), (5, long[3])]
    items += [(6, items[0][1]), (7, " ".join(long[0].split()[8:40]))]
    found = decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string"), folder, most_bytes=most_bytes)
    assert got(found, "doc_id", "n_words", "n_hit", "item_ids") == sorted(brute.contamination(rows, items), key=repr)
    assert found.columns[:5] == docs.columns


def test_capital_greek_passages_are_found(spark, folder):
    rows, items = [(1, "x ΟΔΟΣ.ΑΘΗΝΑ y"), (2, "ΟΔΟΣ")], [(1, "ΟΔΟΣ ΑΘΗΝΑ")]
    found = decontamination.contamination(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), folder)
    assert got(found, "doc_id", "n_words", "n_hit", "item_ids") == brute.contamination(rows, items)


def test_terms_near_each_other(spark):
    docs = spark.createDataFrame([(1, "red x x blue x x x x red"), (2, "blue red"), (3, None)], "doc_id long, text string")
    pairs = spark.createDataFrame([(7, "red", "blue")], "pair_id long, first string, second string")
    assert got(decontamination.near_matches(docs, pairs, 3), "doc_id", "first", "second") == [(1, 0, 3), (2, 1, 0)]


def test_scores_add_up_to_a_distribution_and_prefer_known_pairs(spark, folder):
    texts = ["a b a b a b", "a b", "b a", "a b c", None, "Z z"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in language_model.score_documents(docs, folder, held_out=lambda i: i in (1, 2)).collect()}
    # 6 + 3 words and 2 + 0 + 2 more, and an end each, in training
    assert rows[0].train_tokens == 7 + 4 + 1 + 3 and rows[1].n_tokens == 3 and rows[1].held_out
    share = lambda count: math.log10((count + 0.5) / (15 + 0.5 * 6))
    assert rows[1].base_score == pytest.approx(share(4) + share(4) + share(4))
    assert rows[1].score > rows[2].score


def test_rule_counts(docs, rows, spark, folder):
    labels = spark.createDataFrame([(rows[20][0], 1), (rows[6][0], 0), (rows[21][0], None)], "doc_id long, quality int")
    found = quality.filter_documents(docs, labels, folder)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert got(found, "doc_id", *names) == sorted([(i, *brute.rule_counts(t)) for i, t in rows], key=repr)
    assert found.where("base_failed AND kept").count() == 0 and found.where("kept").count() > 0


def test_every_labelled_document_is_learned_from(spark, folder, monkeypatch):
    docs = spark.range(10600).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id >= 100) AS quality")
    read, totals = [], quality.ngram_totals
    monkeypatch.setattr(quality, "ngram_totals", lambda rows: read.append(rows.count()) or totals(rows))
    assert quality.filter_documents(docs, labels, folder).count() == 10600 and read == [10600, 10500]


def test_the_threshold_parts_the_labels_and_spares_the_trusted():
    cut = lambda trusted, poor: quality.best_threshold(np.arange(4.0), np.array(trusted), np.array(poor))
    assert cut([0, 1, 500, 500], [90, 5, 5, 0]) == 1.5 and cut([0, 100, 500, 500], [90, 5, 5, 0]) == 0.5
    assert cut([5, 5, 495, 495], [0, 0, 0, 0]) == 1.5
    assert cut([0, 0, 0, 0], [1, 1, 1, 1]) == -np.inf


def test_toxic_words_are_learned_without_clean_labels(spark):
    draw = random.Random(4)
    rows = [(i, " ".join([f"word{draw.randrange(300)}" for _ in range(30)] + ["vile"] * (i % 8 == 0)), "kept") for i in range(800)]
    docs = spark.createDataFrame(rows + [(900, None, "kept"), (901, "", "kept")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(0, 400)] + [(901, None)], "doc_id long, toxic int")
    scored = toxicity.score_documents(docs, toxicity.train(docs.where("doc_id < 400"), labels))
    assert scored.count() == 802 and dict(scored.dtypes)["score"] == "double"
    assert scored.where("(doc_id % 8 = 0 AND doc_id < 800) <> (score >= 0.5)").count() == 0


def test_every_document_teaches_toxicity(spark, monkeypatch):
    # made up for the test: more documents than one share holds, and a toxic word in one of a hundred
    docs = spark.range(9000).selectExpr("id AS doc_id", "concat('word', id % 90, ' then', id % 70, if(id % 100 = 0, ' vile', '')) AS text").repartition(3)
    labels = docs.selectExpr("doc_id", "int(doc_id % 100 = 0) AS toxic")
    counted, choose = [], toxicity.choose_features
    monkeypatch.setattr(toxicity, "choose_features", lambda *given: counted.append(given[2:4]) or choose(*given))
    scored = toxicity.score_documents(docs, toxicity.train(docs, labels, share_size=2000, least_toxic=60))
    assert counted == [(90, 9000)] and scored.where("(doc_id % 100 = 0) <> (score >= 0.5)").count() == 0


def test_documents_are_found_by_id_without_moving_the_others(spark):
    docs = spark.range(20000).selectExpr("if(id % 50 = 0, NULL, id div 2) AS doc_id", "concat('text ', id) AS text")
    ids = spark.range(0, 12000, 3).selectExpr("id AS doc_id").unionAll(spark.sql("SELECT CAST(NULL AS long)"))
    want = got(docs.join(ids, "doc_id", "left_semi"), "doc_id", "text")
    sure, doubtful = lookup.split_by_ids(docs, ids)(docs)
    assert doubtful.count() < 100 and sure.count() > len(want) - 100
    assert got(lookup.finder(docs, ids)(docs), "doc_id", "text") == want
    # A filter far too small leaves nearly all in doubt, and nothing is lost or added.
    assert lookup.split_by_ids(docs, ids, 16)(docs)[1].count() > 10000
    assert got(lookup.finder(docs, ids, 16)(docs), "doc_id", "text") == want


@pytest.fixture
def peak():
    """The most memory, in bytes, that numpy and Python take in addition while a function runs, and what they keep."""
    def measure(run):
        tracemalloc.start()
        try:
            run()
            kept, most = tracemalloc.get_traced_memory()
            return most, kept
        finally:
            tracemalloc.stop()
    return measure


def test_large_batches_take_little_memory_and_leave_none(peak):
    texts = pa.array(["some words of a text " * 100] * 6000)
    batch = pa.RecordBatch.from_arrays([pa.array(range(6000)), texts], ["doc_id", "text"])
    most, kept = peak(lambda: [toxicity.features(data, ends) and None for _, data, ends in text.slices([batch])])
    assert most < 64 << 20 and kept < 1 << 20
    data = np.frombuffer(b"some words " * 400_000, np.uint8)
    assert peak(lambda: text.Hasher(data).runs(50).sum())[1] < 1 << 20


def test_shingles_of_a_large_block_take_little_memory(peak):
    data, ends = np.frombuffer(b"some words of a text " * 200_000, np.uint8), np.arange(2100, 4_200_001, 2100)
    assert peak(lambda: jaccard_join.shingle_sets(data, ends, 5))[0] < 32 << 20
    short = np.array([0, 0, 2100, 2105, 2105, 4200])
    whole, parts = (jaccard_join.shingle_sets(data[:4200], short, 5, step) for step in (1 << 20, 1))
    assert all((a == b).all() for a, b in zip(whole, parts))


def test_equal_text_has_one_hash_wherever_it_stands():
    data = np.frombuffer(b"some words " * 20_000, np.uint8)
    hashed, start = text.Hasher(data), np.arange(0, 220_000, 11)
    assert len(set(hashed(start, start + 10).tolist())) == 1
    assert (hashed.runs(10)[start] == hashed(start, start + 10)).all() and (hashed.runs(10, 32_760, 98_400) == hashed.runs(10)[32_760:98_400]).all()


def test_adding_by_place_takes_little_memory(peak):
    to, take = np.arange(2_000_000, dtype=np.uint32) % 4096, np.arange(2_000_000, dtype=np.uint32) // 100
    assert peak(lambda: toxicity.adder(to, 4096, take))[0] < 10 * len(to)


def test_values_are_added_by_place():
    to, take = np.array([3, 0, 3, 5, 0, 3]), np.array([1, 1, 0, 2, 2, 2])
    for step in (1, 3, 100):
        add = toxicity.adder(to, 7, take, step)
        for values in (np.array([1.0, 10, 100]), np.array([0.5, 0, 2])):
            assert add(values).tolist() == np.bincount(to, values[take], 7).tolist()
    assert toxicity.adder(to[:0], 2, take[:0])(values).tolist() == [0, 0]


def test_shards_are_even_and_slots_gapless(docs, folder):
    found = sharding.assign_shards(docs, folder, shards=4).toPandas()
    assert len(found) == docs.count()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in found.groupby("shard"))
    rest = found[found["size"] < 5000].groupby("shard")["size"].sum()
    assert rest.max() < 2 * found["size"].sum() / 4


def test_chained_documents_gather_round_by_round(spark, folder):
    # made up for the test: chains of documents, each linked to the next
    nodes = spark.createDataFrame([(i, 100, i * 7919 % 1009 % 4) for i in range(2000)], "node long, size long, shard int")
    links = spark.createDataFrame([(i + j, i) for i in range(1999) if i % 50 < 49 for j in (0, 1)], "node long, link long")
    moved, cuts = sharding.propagate(nodes, links, folder, 4)
    assert len(cuts) > 3 and all(a > b for a, b in zip(cuts, cuts[1:])) and cuts[-1] < 0.75 * cuts[0]
    shard = dict(moved.select("node", "shard").collect())
    assert sum(shard[i] != shard[i + 1] for i in range(1999) if i % 50 < 49) == cuts[-1]
    assert moved.groupBy("shard").count().agg({"count": "max"}).first()[0] < 1.1 * 500


def test_copies_share_a_shard_and_still_even_out(spark, folder):
    # made up for the test: pairs only, and one text too common for a single shard
    rows = [(i, f"text {i // 2} " + "x" * 50) for i in range(8000)] + [(i, "common" * 10) for i in range(8000, 11000)]
    found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), folder, shards=8).toPandas()
    homes = found[found.doc_id < 8000].groupby("text_crc32").shard.nunique()
    assert homes.max() == 1 and found[found.doc_id >= 8000].shard.nunique() == 3
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.02 * sizes.mean() and sizes.min() > 0.98 * sizes.mean()


@pytest.mark.parametrize("most_open", [4096, 3])
def test_packed_pieces_rebuild_every_document(docs, rows, most_open):
    from tokenizers import Tokenizer

    where = os.environ["TOKENIZER_DIR"]
    slow = Tokenizer.from_file(os.path.join(where, "byte_bpe_50k.json"))
    marked = [(-1, "one<|endoftext|> two <|endoftext|>"), (-2, "<|endoftext|")]
    docs = docs.select("doc_id", "text").unionAll(docs.sparkSession.createDataFrame(marked, "doc_id long, text string"))
    added = packing.added_tokens(os.path.join(where, "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, os.path.join(where, "byte_bpe_50k.tiktoken"), size=256, most_open=most_open, added=added).toPandas()
    for doc_id, text in rows + marked:
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == slow.encode(text or "", add_special_tokens=False).ids + [1]
        assert own.start.tolist() == [0, *np.cumsum(own.length)[:-1]] and set(own.doc_tokens) == {len(ids)}
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        assert window.offset.tolist() == [0, *np.cumsum(window.length)[:-1]]
        total = int(window.length.sum())
        assert total <= 256 and total & (total - 1) == 0


def test_personal_data(spark):
    # numbers, addresses and secrets made up for the test
    text = "é mail a.b@c-d.org or +1 (444) 555-0182, ip 10.0.0.256 or 010.1.2.3; card 4111-1111 1111 1111 and 4111111111111112"
    docs = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (3, "", "x")], "doc_id long, text string, spans string")
    found = personal_data.find_spans(docs, None)
    spans = {r.doc_id: [(s.kind, text[s.start:s.stop]) for s in r.spans] for r in found.collect()}
    assert spans == {1: [("email", "a.b@c-d.org"), ("phone", "+1 (444) 555-0182"), ("ip", "010.1.2.3"), ("card", "4111-1111 1111 1111")], 2: [], 3: []}
    masked = {r.doc_id: r.text for r in personal_data.mask(found).collect()}
    assert masked[1].startswith("é mail [EMAIL] or [PHONE], ip 10.0.0.256 or [IP]; card [CARD] and") and masked[2] is None


def test_whatever_follows_a_keyword_is_a_secret(spark):
    # passwords and keys made up for the test
    texts = {"password=hunter2, then": "hunter2", 'x "api_key": "a b, c!" y': "a b, c!", "é Token: p@ss.w0rd!x.": "p@ss.w0rd!x", "secret = " + "aB3/" * 300: "aB3/" * 300,
             "use ghp_" + "a1" * 18 + " here": "ghp_" + "a1" * 18, "passwd='me@here.org'": "me@here.org", "the secret of a token: ": None}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = personal_data.find_spans(docs, personal_data.train(docs)).collect()
    found = {r.text: [r.text[s.start:s.stop] for s in r.spans if s.kind == "secret"] for r in rows}
    assert found == {text: [value] if value else [] for text, value in texts.items()}


def test_prose_after_a_keyword_stays(spark):
    draw = random.Random(2)
    key = lambda: "".join(draw.choice("0123456789abcdef") for _ in range(32))  # made up for the test, as is hunter2
    plain = ["The secret: patience and hard work.", "def f(token: str) -> int", "Password: required"]
    rows = plain + ["password: hunter2 ok"] + [f"averyverylongplainword{'a' * (i % 9)} password={key()}" for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    for model in (None, personal_data.train(docs)):
        masked = {r.doc_id: r.text for r in personal_data.mask(personal_data.find_spans(docs, model)).where("doc_id < 4").collect()}
        assert masked == {**dict(enumerate(plain)), 3: "password: [SECRET] ok"}


def test_secrets_are_found_without_a_keyword(spark):
    draw = random.Random(9)
    key = lambda: "".join(draw.choice("0123456789abcdef") for _ in range(32))  # made up for the test
    rows = [(i, f"some text password={key()} then {'verylongplainword' + 'a' * (i % 9)} ends") for i in range(300)]
    docs = spark.createDataFrame(rows + [(999, f"plain {key()} here")], "doc_id long, text string")
    found = {r.doc_id: len(r.spans) for r in personal_data.find_spans(docs, personal_data.train(docs)).collect()}
    assert set(found.values()) == {1}


def test_rare_secrets_are_learned_from_all_documents(spark):
    draw = random.Random(8)
    key = lambda: "".join(draw.choice("0123456789abcdef") for _ in range(32))  # made up for the test
    word = lambda: "".join(draw.choice("aeioulnrst") for _ in range(20))
    rows = [(i, f"{word()} text " + f"password={key()}" * (i % 100 == 0)) for i in range(4000)] + [(9999, f"plain {key()} here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data.find_spans(docs, personal_data.train(docs)).where("size(spans) > 0")
    assert {r.doc_id for r in found.collect()} == {*range(0, 4000, 100), 9999}


def test_secrets_are_learned_from_every_string(spark, monkeypatch):
    # strings made up for the test, every tenth as a password
    docs = spark.range(50000).selectExpr("id AS doc_id", "concat(if(id % 10 = 0, 'password=', 'see '), md5(string(id)), ' end') AS text")
    learned, trees = [], personal_data.GBTClassifier

    class Counted(trees):
        def fit(self, rows):
            learned.append(rows.agg({"times": "sum"}).first()[0])
            return super().fit(rows)

    monkeypatch.setattr(personal_data, "GBTClassifier", Counted)
    personal_data.train(docs)
    assert learned == [docs.where("pmod(xxhash64(md5(string(doc_id))), 2) = 0").count()]


@pytest.mark.parametrize("run", [
    lambda d, f: suffix_dedup.remove_repeats(d, f), lambda d, f: phrase_dedup.remove_repeats(d, f), lambda d, f: jaccard_join.near_duplicates(d, f),
    lambda d, f: sharding.assign_shards(d, f), lambda d, f: language_model.score_documents(d, f, held_out=lambda i: False),
    lambda d, f: decontamination.contamination(d, d.selectExpr("doc_id AS item_id", "text"), f),
    lambda d, f: quality.filter_documents(d, d.selectExpr("doc_id", "n AS quality"), f),
    lambda d, f: toxicity.score_documents(d, toxicity.train(d, d.selectExpr("doc_id", "n AS toxic"))),
    lambda d, f: personal_data.find_spans(d, personal_data.train(d)),
    lambda d, f: packing.pack_documents(d, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).where("start = 0")])
def test_empty_tables_and_missing_ids(spark, docs, run, tmp_path):
    assert run(docs.limit(0), str(tmp_path / "empty")).count() == 0
    odd = spark.createDataFrame([(None, "some words of a text", None, "s", "s")] * 2 + [(1, None, None, None, None)] * 2, SCHEMA)
    assert run(odd, str(tmp_path / "odd")).count() == 4


def test_matches_of_streamed_texts_decide_what_goes(monkeypatch):
    # made up for the test: two documents hold one text, which is indexed; later ones share only its middle
    draw = random.Random(3)
    noise = lambda n: "".join(draw.choice("abcdefgh") for _ in range(n))
    middle = noise(10)
    texts = [noise(8) + middle + noise(8), noise(4) + middle + noise(4), noise(9) + middle + noise(1)]
    pieces = repeats.Pieces(np.frombuffer("".join(texts).encode(), np.uint8), np.array([len(t) for t in texts]), np.array([5, 2, 9]), np.array([7, 2, 9]))
    windows = [(t[i:i + 8], i) for t in texts for i in range(len(t) - 7)]
    holders = lambda w: [least for t, least in zip(texts, (5, 2, 9)) if w in t]
    shared = [min(holders(w)) for w, _ in windows if len(holders(w)) > 1]
    find = lambda: [o for (w, _), o in zip(windows, suffix_dedup._owners(pieces, 8).tolist()) if len(holders(w)) > 1]
    assert find() == shared and set(shared) == {2}
    monkeypatch.setattr(RunIndex, "stream", lambda self, items, length: (np.zeros(len(items), np.int64), np.zeros(len(items), np.int64)))
    assert find() != shared
