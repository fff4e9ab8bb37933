"""The operators applied to a folder of tables, each as a function (spark, data_dir).

Every function reads whole tables and returns a row for each document, page or packed
row. Digests stand in for long texts, so that results can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterflow.llm import (decontamination, embedding_links, html_text, infill, licence_scan,
                             ngram_join, quality_classifier, quality_rules, sentencepiece_text,
                             substring_dedup, token_packing, whitening)
from shelterflow.session import table_path

MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in a folder, by default the one that TOKENIZER_DIR names."""
    return sentencepiece_text.read_model(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and whether it is contaminated."""
    found = decontamination.find_phrases(_table(spark, data_dir, "documents"),
                                         _table(spark, data_dir, "benchmark"), ["doc_id"])
    return found.select(
        "document.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"))


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and failed rules of each document, and the verdict of the policies."""
    rows = quality_rules.ledger(_table(spark, data_dir, "documents"), ["doc_id"])
    return rows.select("document.doc_id", *quality_rules.MEASURES, "failed",
                       quality_rules.rejected("base").alias("base_failed"),
                       (~quality_rules.rejected("v1")).alias("kept"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document occurred earlier, and a digest of what is left."""
    rows = substring_dedup.deduplicate(_table(spark, data_dir, "documents"), ["doc_id"])
    left = F.btrim(F.regexp_replace(F.coalesce("kept", F.lit("")), r"[\x20\x09-\x0D]+", " "),
                   F.lit(" "))
    return rows.select("document.doc_id", "n_words", "n_removed",
                       F.sha2(left, 256).alias("kept_sha256"))


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as rows of 2048 token ids."""
    return token_packing.pack(_table(spark, data_dir, "documents"), tokenizer_model())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classifier's score of each document. A fifth of the ids is held out of training."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    weights = quality_classifier.train(docs, _table(spark, data_dir, "labels").where(~held_out))
    scored = quality_classifier.score(docs, weights, ["doc_id"]).select("document.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of each document under a 4-word shingle similarity of 0.85 or more."""
    return ngram_join.link(_table(spark, data_dir, "documents"), width=4, percent=85)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    found = html_text.extract(_table(spark, data_dir, "pages"), ["page_id", "url"])
    return found.select("document.*", "text", F.length("text").cast("long").alias("n_chars"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SentencePiece ids of each document, and whether decoding gives its text back."""
    rows = sentencepiece_text.encode(_table(spark, data_dir, "documents"), tokenizer_model(),
                                     ["doc_id"], verify=True)
    return rows.select("document.doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
                       "same")


def licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences whose notice or text each document contains."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return licence_scan.scan(docs).select("doc_id", "licences")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links and the component of each vector under a cosine of 0.95 or more."""
    return embedding_links.link(_table(spark, data_dir, "embeddings"))


def infilling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged for fill-in-the-middle training, with digests."""
    rows = infill.transform(_table(spark, data_dir, "documents"), ["doc_id"])
    return rows.select("document.doc_id", "n", "form", "prefix_chars", "middle_chars",
                       "output_sha256", "restored_sha256")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 strongest components of each vector, whitened."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"))
