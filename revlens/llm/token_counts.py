"""Token totals by source, language and tokenizer version, kept current by signed batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.tokens import encoder
from revlens.sources.raw import path_exists

_KEYS = ["source", "lang", "tokenizer"]
_TOTALS = "source string, lang string, tokenizer string, n_docs long, n_tokens long"


def _counted(ranks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                counts = [len(ids) // 4 for ids in encoder(ranks.value).encode(part.column("text").to_pylist())]
                yield part.drop_columns(["text"]).append_column("n_tokens", pa.array(counts, pa.int64()))

    return run


def signed_counts(changes: DataFrame, ranks: bytes, tokenizer: str) -> DataFrame:
    """Changes of the totals that a batch of document changes makes.

    ``changes`` has ``text``, ``source``, ``lang`` and ``sign``: 1 for a document that comes in,
    -1 for one that goes. A revised document is two rows, its old text with -1 and its new text
    with 1. Null texts have no tokens but count as documents; null sources and languages are
    groups of their own; rows without a sign change nothing.
    """
    shared = changes.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary file of about 1 MB
    rows = changes.where("sign is not null").select(
        *(F.col(c).cast("string").alias(c) for c in ("text", "source", "lang")), F.col("sign").cast("long").alias("sign")
    )
    counted = rows.mapInArrow(_counted(shared), "source string, lang string, sign long, n_tokens long")
    return counted.groupBy("source", "lang", F.lit(tokenizer).alias("tokenizer")).agg(
        F.sum("sign").alias("n_docs"), F.sum(F.col("sign") * F.col("n_tokens")).alias("n_tokens")
    )


class TokenRollup:
    """Totals in a shared folder, as the sum of committed batches.

    Each batch is a folder of its own that becomes visible when it is complete. Committing a
    batch of the same name again changes nothing; after a failure it writes the folder anew.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def commit(self, batch: str, deltas: DataFrame) -> None:
        """Add a batch, named by the caller, once."""
        if path_exists(self.spark, f"{self.folder}/batch={batch}/_SUCCESS"):
            return
        deltas.write.mode("overwrite").parquet(f"{self.folder}/batch={batch}")

    def totals(self) -> DataFrame:
        """``source``, ``lang``, ``tokenizer``, ``n_docs`` and ``n_tokens``; groups without documents are left out."""
        rows = self.spark.read.schema(_TOTALS).parquet(self.folder)
        sums = rows.groupBy(*_KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
        return sums.where("n_docs != 0 or n_tokens != 0")
