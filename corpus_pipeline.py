"""From raw documents to training sequences: judge, clean, deduplicate, decontaminate, pack.

Each stage takes (spark, documents, folder of tables) and works on everything its predecessor
kept. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import decontamination, line_dedup, packing, quality, simhash
from revlens.llm.labelled import held_out
from revlens.llm.storage import save
from revlens.llm.tokens import read_ranks


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs`` from ``changed``, with the length of the new text."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that compress more like the examples of bad text."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(1, of=3))
    model = quality.train(docs, labels)
    return quality.score(docs, model).where("score >= 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that three or more documents share, except from the last of them."""
    return _with_text(docs, line_dedup.drop_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, that with the smallest id.

    Rows are told apart by a hash of all they hold, so those without an id or with a shared one
    leave only if their text is a near-duplicate. Rows without an id come after all others.
    """
    rows = docs.withColumn("_row", F.xxhash64(*docs.columns))
    groups = simhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), shingle=4, bits=4)
    groups = groups.select(F.col("doc_id").alias("_row"), "component_id").distinct()
    members = rows.select("_row", "doc_id").distinct().join(groups, "_row")
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_row")
    first = members.groupBy("component_id").agg(F.min(order).alias("first")).select("first._row")
    return rows.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat ten or more consecutive words of a benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontamination.find_contamination(docs, items, length=10).where("not contaminated").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place what is left in training sequences of 1024 tokens."""
    return packing.pack(docs, read_ranks())


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
