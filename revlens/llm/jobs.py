"""Corpus jobs over a folder of tables, each taking (spark, folder) and returning its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import (
    decontamination,
    embedding_dedup,
    language_model,
    line_dedup,
    mixing,
    packing,
    quality,
    simhash,
    substring_dedup,
    toxicity,
    whitening,
)
from revlens.llm.labelled import held_out
from revlens.llm.tokens import read_ranks


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-identical documents: four-word shingles, fingerprints at most four bits apart."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=4, bits=4)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from labelled documents outside the held-out third."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    apart = held_out(1, of=3)
    model = quality.train(docs, _table(spark, folder, "labels").where(~apart))
    scored = quality.score(docs, model)
    return scored.select(
        "doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score and the toxic passages of every document, learned outside the held-out third."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    apart = held_out(1, of=3)
    model = toxicity.train(docs, _table(spark, folder, "labels").where(~apart))
    scored = toxicity.score(docs, model)
    flagged = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return scored.select("doc_id", apart.alias("held_out"), "score", flagged, "toxic_passages")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once lines that three or more share stay in the last one only."""
    left = line_dedup.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in training sequences of 1024."""
    return packing.pack(_table(spark, folder, "documents"), read_ranks())


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats ten or more consecutive words of a benchmark item.

    Items whose words only stand near each other there are in ``near_item_ids``.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    marked = decontamination.find_contamination(docs, _table(spark, folder, "benchmark"), length=10, within=12)
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "near_item_ids",
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of vectors with the same label and a cosine of 0.98 or more."""
    return embedding_dedup.near_duplicates(_table(spark, folder, "embeddings"), cosine=0.98)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model of all documents outside the held-out seventh."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    apart = held_out(2, of=7)
    model = language_model.train(docs.where(~apart))
    return language_model.score(docs, model).select(
        "doc_id",
        apart.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 20 or more words that occur earlier."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    left = substring_dedup.drop_repeated_passages(docs, window=20)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their first four principal components, each with variance one."""
    return whitening.whiten(_table(spark, folder, "embeddings"), components=4)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix takes each document when sources weigh 5, 2 and 1 in turn."""
    return mixing.mix(_table(spark, folder, "documents"), weights=(5, 2, 1), most=3)
