"""Removal of passages that occur earlier in the corpus, through the first place of every word window.

All windows of a fixed number of words are compared by hash. The rarest-looking word triple
of a window (the one with the smallest hash) names its bucket, so equal windows meet, and
neighbouring windows mostly travel together as one run. A triple that very many windows share
would fill its bucket; such buckets are dealt again by the windows' own hashes. Windows that repeat inside the texts
a task has just read are settled there, so a passage that very many documents share reaches
its bucket once for each such stretch of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm import words
from revlens.llm.storage import save, widened

#: Words settled together in a task before what is left is dealt to the buckets.
STRETCH = 1_000_000
#: About as many bytes of text go to each bucket.
BUCKET_BYTES = 8 << 20

_FACTOR = np.uint64(0xD1342543DE82EF95)
_RUNS = "bucket long, docs binary, starts binary, sizes binary, hashes binary"
_KINDS = {"docs": np.int64, "starts": np.int32, "sizes": np.int32, "hashes": np.uint64}


def _rolling(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive words."""
    count = max(len(hashes) - n + 1, 0)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out = out * _FACTOR + hashes[k : k + count]
    return words.mix(out)


def _later(hashes: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """True for windows that also start in a document with a smaller id, or earlier in their own."""
    order = np.lexsort((starts, docs, hashes))
    new = np.concatenate([[True], np.diff(hashes[order]) != 0])[: len(order)]
    first = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    out = np.empty(len(hashes), bool)
    out[order] = (docs[order] != docs[first]) | (starts[order] != starts[first])
    return out


def _runs(docs: np.ndarray, starts: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of neighbouring windows that agree in ``same``."""
    joined = (np.diff(docs) == 0) & (np.diff(starts) == 1)
    for values in same:
        joined &= np.diff(values) == 0
    first = np.flatnonzero(np.concatenate([[True], ~joined])[: len(docs)])
    return first, np.diff(np.concatenate([first, [len(docs)]]))


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Word hashes of some texts at a time, each with its document and its place there."""
    held, size = [], 0
    for batch in batches:
        for part in words.slices(batch, "text"):
            data, borders = words.text_bytes(part.column("text"))
            starts, ends = words.word_borders(data, borders)
            text = np.searchsorted(borders, starts, side="right") - 1
            place = np.arange(len(starts)) - np.searchsorted(starts, borders[:-1])[text]
            ids = part.column("doc_id").to_numpy(zero_copy_only=False)
            held.append((words.word_hashes(data, starts, ends), ids[text], place))
            size += len(starts)
            if size > STRETCH:
                yield tuple(np.concatenate(x) for x in zip(*held, strict=True))
                held, size = [], 0
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held, strict=True))


def _buckets_of(found: np.ndarray, docs: np.ndarray, starts: np.ndarray, window: int, buckets: int):
    """The bucket of each window of a stretch, and which of them lie in one text."""
    n = max(len(found) - window + 1, 0)
    if not n:
        return np.empty(0, np.int64), np.empty(0, bool)
    triples = _rolling(found, min(3, window))
    lowest = np.lib.stride_tricks.sliding_window_view(triples, window - min(3, window) + 1).min(axis=1)
    # A window lies in one text if its last word has the same text's next place.
    whole = (docs[:n] == docs[window - 1 :]) & (starts[window - 1 :] - starts[:n] == window - 1)
    return (words.mix(lowest) % np.uint64(buckets)).astype(np.int64), whole


def _sizes(window: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stretch in _stretches(batches):
            bucket, whole = _buckets_of(*stretch, window, buckets)
            found, n = np.unique(bucket[whole], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(n, pa.int64())], ["bucket", "n"])

    return run


def large_buckets(ids: DataFrame, window: int, buckets: int) -> dict[int, int]:
    """Parts to deal each bucket into that would get several times its share of windows.

    A bucket is large only if it holds BUCKET_BYTES / 2 windows, which bounds their number.
    """
    sizes = ids.mapInArrow(_sizes(window, buckets), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    return {r.bucket: r.n // (BUCKET_BYTES // 4) for r in sizes.where(F.col("n") > BUCKET_BYTES // 2).collect()}


def _deal(window: int, buckets: int, large: dict[int, int]):
    parts = np.array(list(large.items()) or [(-1, 1)], np.int64)
    parts = parts[np.argsort(parts[:, 0])]

    def settle(found: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> Iterator[dict]:
        bucket, whole = _buckets_of(found, docs, starts, window, buckets)
        if not len(bucket):
            return
        n = len(bucket)
        hashes, bucket, docs, starts = _rolling(found, window)[whole], bucket[whole], docs[:n][whole], starts[:n][whole]
        at = np.minimum(np.searchsorted(parts[:, 0], bucket), len(parts) - 1)
        split = np.where(parts[at, 0] == bucket, parts[at, 1], 1).astype(np.uint64)
        bucket = bucket + buckets * (hashes % split).astype(np.int64)
        later = _later(hashes, docs, starts)
        first, sizes = _runs(docs[later], starts[later])
        if len(first):  # already settled: no hashes
            yield {"bucket": int(found[0] % np.uint64(buckets)), "docs": docs[later][first], "starts": starts[later][first], "sizes": sizes, "hashes": []}
        hashes, docs, starts, bucket = hashes[~later], docs[~later], starts[~later], bucket[~later]
        first, sizes = _runs(docs, starts, bucket)
        order = np.argsort(bucket[first], kind="stable")
        first, sizes = first[order], sizes[order]
        place = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        hashes, ends = hashes[place], np.cumsum(sizes)
        cuts = np.flatnonzero(np.diff(bucket[first], prepend=-1))
        for a, b in zip(cuts, [*cuts[1:], len(first)], strict=True):
            part = slice(ends[a] - sizes[a], ends[b - 1])
            yield {"bucket": int(bucket[first[a]]), "docs": docs[first[a:b]], "starts": starts[first[a:b]], "sizes": sizes[a:b], "hashes": hashes[part]}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stretch in _stretches(batches):
            made = list(settle(*stretch))
            columns = [pa.array([r["bucket"] for r in made], pa.int64())]
            columns += [pa.array([np.asarray(r[c], k).tobytes() for r in made], pa.binary()) for c, k in _KINDS.items()]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", *_KINDS])

    return run


def _settle(table: pa.Table) -> pa.Table:
    """Of one bucket's windows, those that are not the first of their kind, as runs."""
    settled, open_ = [], []
    for row in table.drop_columns(["bucket"]).to_pylist():
        docs, starts, sizes, hashes = (np.frombuffer(row[c], k) for c, k in _KINDS.items())
        (open_ if len(hashes) else settled).append((docs, starts, sizes, hashes))
    out = [x[:3] for x in settled]
    if open_:
        docs, starts, sizes, hashes = (np.concatenate(x) for x in zip(*open_, strict=True))
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        docs, starts = np.repeat(docs, sizes), np.repeat(starts, sizes) + within
        later = _later(hashes, docs, starts)
        docs, starts = docs[later], starts[later]
        order = np.lexsort((starts, docs))
        first, sizes = _runs(docs[order], starts[order])
        out.append((docs[order][first], starts[order][first], sizes))
    columns = [np.concatenate(x) for x in zip(*out, strict=True)]
    return pa.table([pa.array(c.astype(np.int64)) for c in columns], ["id", "start", "size"])


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, removed = [], [], []
            for text, gone in zip(batch.column("text").to_pylist(), batch.column("_gone").to_pylist(), strict=True):
                found = (text or "").encode().split()
                keep = np.ones(len(found), bool)
                for run_ in gone or ():
                    keep[run_["start"] : run_["start"] + run_["size"] + window - 1] = False
                texts.append(b" ".join([found[i] for i in np.flatnonzero(keep)] if gone else found).decode())
                before.append(len(found))
                removed.append(len(found) - int(keep.sum()))
            batch = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
            batch = batch.drop_columns(["_gone"]).append_column("n_words", pa.array(before, pa.int64()))
            yield batch.append_column("n_removed", pa.array(removed, pa.int64()))

    return run


def drop_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word inside ``window`` consecutive words that also start earlier in the corpus.

    Earlier means in a document with a smaller id, or before in the same one. Windows are
    judged on the texts as they come in. All columns are kept, ``text`` with the words that are
    left, joined by one space; ``n_words`` and ``n_removed`` are added or replaced. Null and
    empty texts have no words. Rows that share an id are judged as one document, so equal rows
    stay equal. Rows without an id keep their words and don't count as earlier.
    """
    docs = docs.drop("n_words", "n_removed", "_gone", "_id").withColumn("text", F.col("text").cast("string"))
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    size = ids.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    runs = ids.mapInArrow(_deal(window, buckets, large_buckets(ids, window, buckets)), _RUNS)
    repeated = save(runs.groupBy("bucket").applyInArrow(_settle, "id long, start long, size long"), "repeated-runs")
    gone = repeated.groupBy(F.col("id").alias("_id")).agg(F.collect_list(F.struct("start", "size")).alias("_gone"))
    joined = docs.join(gone, F.col("doc_id") == F.col("_id"), "left").drop("_id")
    return joined.mapInArrow(_cut(window), widened(docs, "n_words long, n_removed long"))
