"""Every stage of the corpus pipeline on a few made-up documents, with columns named like the operators' own."""

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, score string, n_words int, spans string, text_hash string, n_chars int"


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory):
    """Labels and a benchmark for the stages to read."""
    where = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{where}/labels.parquet")
    spark.createDataFrame([(1, " ".join(f"item{i}" for i in range(12))), (2, None)], "item_id long, text string").write.parquet(f"{where}/benchmark.parquet")
    return where


def documents(spark, rows):
    return spark.createDataFrame([(i, t, f"s{i}", 7, "own", "hash", len(t or "")) for i, t in rows], SCHEMA)


def prose(seed, n=30):
    draw = random.Random(seed)
    return " ".join(f"word{draw.randrange(900)}" for _ in range(n))


def kept(stage, spark, rows, location):
    docs = documents(spark, rows)
    out = stage(spark, docs, location)
    assert out.columns == docs.columns and out.where("n_words <> 7 OR spans <> 'own' OR text_hash <> 'hash' OR score <> concat('s', doc_id)").count() == 0
    assert stage(spark, docs.limit(0), location).count() == 0
    return sorted((r.doc_id, r.text) for r in out.collect() if r.doc_id is not None)


def test_toxic_documents_go(spark, location):
    rows = [(i, prose(i) + " vile" * (i % 8 == 0)) for i in range(400)]
    assert kept(corpus_pipeline.drop_toxic, spark, rows + [(900, ""), (901, "")], location) == sorted([r for r in rows if r[0] % 8] + [(900, ""), (901, "")])


def test_one_of_each_group_of_near_duplicates_stays(spark, location):
    rows = [(5, prose(1, 90)), (3, prose(1, 90)), (9, prose(1, 90) + " more"), (4, prose(2)), (4, prose(2)), (6, ""), (7, "")]
    assert kept(corpus_pipeline.drop_near_duplicates, spark, rows, location) == [(3, prose(1, 90)), (4, prose(2)), (6, ""), (7, "")]


def test_benchmark_passages_go(spark, location):
    passage = " ".join(f"ITEM{i}" for i in range(1, 11))
    assert kept(corpus_pipeline.drop_benchmark_text, spark, [(1, f"see {passage}!"), (2, passage[:-7]), (3, "")], location) == [(2, passage[:-7]), (3, "")]


def test_personal_data_is_masked_and_counted_anew(spark, location):
    rows = [(1, "write to a.b@c-d.org"), (2, "nothing here"), (3, "")]  # an address made up for the test
    assert kept(corpus_pipeline.mask_personal_data, spark, rows, location) == [(1, "write to [EMAIL]"), (2, "nothing here"), (3, "")]
    masked = corpus_pipeline.mask_personal_data(spark, documents(spark, rows), location)
    assert masked.where("n_chars <> length(text)").count() == 0


def test_the_whole_pipeline_packs_what_is_left(spark, location):
    rows = [(i, prose(i) + " vile" * (i % 8 == 0)) for i in range(400)] + [(500, prose(1)), (501, None)]
    documents(spark, rows).write.parquet(f"{location}/documents.parquet")
    pieces = corpus_pipeline.run(spark, location)
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == {i for i in range(400) if i % 8} | {501}
    assert [name for name, _ in corpus_pipeline.STAGES][-1] == "packing" and os.environ["TOKENIZER_DIR"]
