"""Removal of lines that many documents repeat, with an index of line hashes kept in sorted runs."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import save, widened
from revlens.llm.words import ASCII_SPACE

_STRIPPED = ASCII_SPACE.decode()


def line_key(line: str, min_length: int) -> bytes | None:
    """A 128-bit hash of the line without outer white space and case of A-Z; None for short lines."""
    line = line.strip(_STRIPPED)
    return xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= min_length else None


class LineRuns:
    """How many documents hold each line, and the largest id among them, over batches of documents.

    A batch adds one run, sorted by line hash, at the lowest level. When a level has ``fanout``
    runs they are merged into one run of the next level, so n batches leave about log(n) runs
    and each row is rewritten about log(n) times.
    """

    def __init__(self, fanout: int = 4) -> None:
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = [[]]

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        union = runs[0]
        for run in runs[1:]:
            union = union.union(run)
        return union.groupBy("key").agg(F.sum("n_docs").alias("n_docs"), F.max("last_id").alias("last_id"))

    def add(self, lines: DataFrame) -> None:
        """Count a batch of ``doc_id``, ``key`` rows. A document must not be split over batches."""
        run = lines.distinct().groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_id"))
        self.levels[0].append(save(run.sortWithinPartitions("key"), "line-run"))
        for level, runs in enumerate(self.levels):
            if len(runs) < self.fanout:
                break
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(save(self._merged(runs).sortWithinPartitions("key"), "line-run"))
            runs.clear()

    def repeated(self, min_docs: int) -> DataFrame:
        """Lines held by at least ``min_docs`` documents."""
        return self._merged([run for runs in self.levels for run in runs]).where(F.col("n_docs") >= min_docs)


def _lines(min_length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")), strict=True):
                found = {line_key(line, min_length) for line in (text or "").split("\n")} - {None}
                keys.extend(found)
                ids.extend([doc_id] * len(found))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], ["doc_id", "key"])

    return run


def _rebuild(min_length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, dropped = [], [], []
            rows = zip(batch.column("text").to_pylist(), batch.column("_held").to_pylist(), strict=True)
            at = batch.schema.get_field_index("text")
            for text, held in rows:
                lines = (text or "").split("\n")
                gone = set(held or ())
                left = [x for x in lines if line_key(x, min_length) not in gone] if gone else lines
                texts.append("\n".join(left))
                before.append(len(lines))
                dropped.append(len(lines) - len(left))
            out = batch.set_column(at, "text", pa.array(texts, pa.string())).drop_columns(["_held"])
            yield out.append_column("n_lines", pa.array(before)).append_column("n_dropped", pa.array(dropped))

    return run


def drop_repeated_lines(docs: DataFrame, min_length: int = 20, min_docs: int = 3, batches: int = 4) -> DataFrame:
    """Drop lines that at least ``min_docs`` documents hold from all but the largest of their ids.

    Lines are compared without outer white space and case of A-Z; those shorter than
    ``min_length`` characters always stay. First every batch of documents adds its run to the
    index; then each document's lines are anti-joined with the runs, and only lines without a
    later holder stay. All columns of ``docs`` are kept, ``text`` with the lines that are left,
    and ``n_lines`` and ``n_dropped`` are added (or replaced). A null text is one empty line.
    Rows that share an id are one document; rows without an id are left as they are.
    """
    docs = docs.drop("n_lines", "n_dropped", "_held", "_id").withColumn("text", F.col("text").cast("string"))
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    lines = save(ids.mapInArrow(_lines(min_length), "doc_id long, key binary"), "lines")
    runs = LineRuns()
    for number in range(batches):
        runs.add(lines.where(batch == number))
    # Saved first: a join right above the grouping by line could not split one that very many share.
    index = save(runs.repeated(min_docs).select(F.col("key").alias("_key"), "last_id"), "repeated-lines")
    later = (lines["key"] == index["_key"]) & (lines["doc_id"] < index["last_id"])
    gone = lines.join(index, later, "left_semi").groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_set("key").alias("_held")
    )
    joined = docs.join(gone, F.col("doc_id") == F.col("_id"), "left").drop("_id")
    return joined.mapInArrow(_rebuild(min_length), widened(docs, "n_lines long, n_dropped long"))
