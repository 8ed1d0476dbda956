"""The text operators applied to the tables of a location, with production parameters.

Every job takes ``(spark, location)``, works on all rows and whole texts, and returns
one compact row per document (or per piece, for packing): ids, counts and digests that
are easy to store and compare. The operators themselves return texts, spans and tokens.
"""

from __future__ import annotations

import os
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitlens.llm import (decontamination, jaccard_join, language_model, packing, personal_data, phrase_dedup, quality,
                           ranked_search, sharding, suffix_dedup, toxicity, whitening)
from habitlens.session import run_dir


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def _fold(doc_id: int | None, folds: int) -> int:
    return crc32(str(doc_id).encode()) % folds


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score every document with a bigram model learned from four fifths of the corpus."""
    return language_model.score_documents(_table(spark, location, "documents"), run_dir(spark, "language-model"),
                                          held_out=lambda doc_id: _fold(doc_id, 5) == 1)


def quality_filter(spark: SparkSession, location: str) -> DataFrame:
    """Rule counts and a keep-or-drop verdict for every document."""
    return quality.filter_documents(_table(spark, location, "documents"), _table(spark, location, "labels"), run_dir(spark, "quality"))


def _learnable(rows: DataFrame) -> DataFrame:
    return rows.where(F.crc32(F.col("doc_id").cast("string")) % 4 != 2)


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score every document for toxicity; a quarter of the labels is kept out of training."""
    docs = _table(spark, location, "documents")
    model = toxicity.train(_learnable(docs), _learnable(_table(spark, location, "labels")))
    return toxicity.score_documents(docs.select("doc_id", "text"), model).select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, location: str, tokenizer: str | None = None) -> DataFrame:
    """Every document cut into training sequences of at most 2048 tokens, with a checksum per piece.

    ``tokenizer`` is the path of a vocabulary without its endings, ``.tiktoken`` for the ranks
    and ``.json`` for the added tokens.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    pieces = packing.pack_documents(_table(spark, location, "documents"), f"{tokenizer}.tiktoken", added=packing.added_tokens(f"{tokenizer}.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def suffix_deduplicated(spark: SparkSession, location: str) -> DataFrame:
    """Remove every 50-byte repeat of an earlier document, with a digest of what is left."""
    found = suffix_dedup.remove_repeats(_table(spark, location, "documents"), run_dir(spark, "suffix-dedup"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def phrase_deduplicated(spark: SparkSession, location: str) -> DataFrame:
    """Remove every 13-word repeat of an earlier document, with a digest of what is left."""
    found = phrase_dedup.remove_repeats(_table(spark, location, "documents"), run_dir(spark, "phrase-dedup"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """Eight shards of near equal bytes with copies kept together, and documents of one source as far as they fit."""
    placed = sharding.assign_shards(_table(spark, location, "documents"), run_dir(spark, "sharding"), link="source")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Every document's words that lie in a ten-word passage of the benchmark."""
    found = decontamination.contamination(_table(spark, location, "documents").select("doc_id", "text"), _table(spark, location, "benchmark"), run_dir(spark, "decontamination"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Every document's group of near duplicates: five-word shingles, Jaccard similarity of 0.8."""
    return jaccard_join.near_duplicates(_table(spark, location, "documents"), run_dir(spark, "jaccard-join"))


def _digest(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def personal_data_spans(spark: SparkSession, location: str) -> DataFrame:
    """Where each document holds mail addresses, IP addresses, card and phone numbers, and secrets."""
    docs = _table(spark, location, "documents").select("doc_id", "text")
    found = personal_data.find_spans(docs, personal_data.train(docs)).select("doc_id", "spans")
    fixed = F.filter("spans", lambda s: s["kind"] != "secret")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS[:4]),
                        F.sha2(_digest(fixed), 256).alias("base_sha256"), _digest(F.col("spans")).alias("spans"))


def whitened_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Every embedding in its eight strongest independent directions, a row for each."""
    return whitening.whiten(_table(spark, location, "embeddings").select("vec_id", "embedding"))


def benchmark_search(spark: SparkSession, location: str) -> DataFrame:
    """The twenty documents closest to each benchmark item by the terms they share."""
    return ranked_search.rank_documents(_table(spark, location, "documents"), _table(spark, location, "benchmark"), run_dir(spark, "ranked-search"))
