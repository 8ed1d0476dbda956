"""From raw documents to packed training sequences, in five stages.

``run`` applies the stages to a location's documents. Each works on what the one before
kept, and its output is stored before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from habitlens.llm import decontamination, jaccard_join, packing, personal_data, toxicity
from habitlens.session import run_dir


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def _slim(docs: DataFrame) -> DataFrame:
    """doc_id and text, with all other columns in ``rest``, where no operator replaces them."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", (F.struct(*rest) if rest else F.lit(0)).alias("rest"))


def _whole(slim: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return slim.select(*[F.col(c) if c in ("doc_id", "text") else F.col("rest")[c].alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not.

    NULL and empty texts stay, as do repeated rows of a document that does.
    """
    model = toxicity.train(docs, _table(spark, sf_dir, "labels"))
    return _whole(toxicity.score_documents(_slim(docs), model).where("score < 0.5"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; of repeated rows, one.

    Texts without words are no duplicates of each other, and rows without an id all stay.
    """
    groups = jaccard_join.near_duplicates(docs, run_dir(spark, "pipeline-near-duplicates"))
    kept = groups.where("doc_id <=> component_id").select(F.col("doc_id").alias("kept")).distinct()
    rows = _slim(docs).join(kept, F.col("doc_id").eqNullSafe(F.col("kept"))).withColumn("same", F.xxhash64("text"))
    copy = F.row_number().over(Window.partitionBy("doc_id", "same").orderBy("same"))
    return _whole(rows.withColumn("copy", F.when(F.col("doc_id").isNull(), 1).otherwise(copy)).where("copy = 1"), docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a ten-word passage of the benchmark, or a whole shorter item.

    NULL and empty texts hold none. With an empty benchmark all documents stay.
    """
    found = decontamination.contamination(_slim(docs), _table(spark, sf_dir, "benchmark"), run_dir(spark, "pipeline-decontamination"))
    return _whole(found.where("n_hit = 0"), docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind in square brackets, and count the characters anew.

    No document goes. NULL and empty texts stay as they are.
    """
    masked = _whole(personal_data.mask(personal_data.find_spans(_slim(docs), personal_data.train(docs))), docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents' tokens into sequences of at most 2048. NULL text is an empty document: its end token alone."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    return packing.pack_documents(docs, f"{tokenizer}.tiktoken", added=packing.added_tokens(f"{tokenizer}.json"))


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates), ("benchmark decontamination", drop_benchmark_text),
          ("personal data", mask_personal_data), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the packed pieces."""
    docs, folder = _table(spark, sf_dir, "documents"), run_dir(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
