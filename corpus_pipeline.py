"""Prepare a document corpus for training: filter, deduplicate, decontaminate, encode.

Each stage takes (spark, docs, data_dir) and works on all that the stage before kept.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterflow.llm import (decontamination, ngram_join, quality_rules, sentencepiece_text,
                             substring_dedup)
from shelterflow.llm.queries import tokenizer_model
from shelterflow.session import new_run_path, table_path


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality_rules.passing(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies (5-word shingles, similarity 0.8)."""
    return ngram_join.one_of_each(docs, width=5, percent=80)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages out of texts that occurred in an earlier document."""
    return substring_dedup.without_repeats(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    return decontamination.clean(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn the texts into SentencePiece ids."""
    rows = sentencepiece_text.encode(docs, tokenizer_model(), ["doc_id", "lang", "source"])
    return rows.select("document.*", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("decontamination", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder before the next reads it."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    root = new_run_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
