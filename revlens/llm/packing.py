"""Packing of tokenised documents into training sequences by vector best fit."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import save
from revlens.llm.tokens import encoder

#: About as many pieces are packed together; each such group leaves one sequence unfilled or so.
GROUP = 20_000

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass(frozen=True)
class Capacity:
    """What a sequence may hold: tokens, pieces, and attention cost (the sum of squared piece lengths).

    ``pieces`` and ``cost`` default to what ``tokens`` allows anyway. ``weights`` say how much
    each of the three counts when sequences are compared.
    """

    tokens: int = 1024
    pieces: int | None = None
    cost: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.pieces or self.tokens, self.cost or self.tokens**2], float)


def best_fit(lengths: np.ndarray, capacity: Capacity, rule: str = "norm") -> np.ndarray:
    """The sequence number of each piece.

    Longest first, each piece goes to an open sequence that has room for it in every
    dimension. Rule "norm" takes the one with the smallest weighted norm of what would be left,
    "dot" the one whose rest has the smallest weighted dot product with the piece. A piece that
    fits nowhere opens a sequence.
    """
    limits, weights = capacity.limits(), np.array(capacity.weights)
    needs = np.column_stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2]) / limits
    if len(needs) and needs.max() > 1 + 1e-12:
        raise ValueError("a piece is larger than a whole sequence may be")
    out = np.empty(len(lengths), np.int64)
    rest, names, used, made = np.empty((3, 1024)), np.empty(1024, np.int64), 0, 0
    order = np.argsort(-lengths, kind="stable")
    smallest = needs.min(axis=0) if len(needs) else None
    for turn, i in enumerate(order.tolist()):
        need = needs[i][:, None]
        if turn % 512 == 0 and used:  # forget sequences that nothing fits any more
            open_ = np.flatnonzero((rest[:, :used] >= smallest[:, None] - 1e-12).all(axis=0))
            rest[:, : len(open_)], names[: len(open_)], used = rest[:, open_], names[open_], len(open_)
        left = rest[:, :used] - need
        value = weights @ (left**2 if rule == "norm" else rest[:, :used] * need)
        value[(left < -1e-12).any(axis=0)] = np.inf
        at = int(np.argmin(value)) if used else 0
        if not used or value[at] == np.inf:
            if used == len(names):
                rest, names = np.hstack([rest, np.empty_like(rest)]), np.concatenate([names, names])
            at, used = used, used + 1
            rest[:, at], names[at], made = 1.0, made, made + 1
        rest[:, at] -= needs[i]
        out[i] = names[at]
    return out


def _pieces(ranks, size: int, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.uint32(end).tobytes()
        names = [f.split()[0] for f in _PIECES.split(", ")]
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = []
                ids = encoder(ranks.value).encode(part.column("text").to_pylist())
                for doc_id, data in zip(part.column("doc_id").to_pylist(), ids, strict=True):
                    data += last
                    n = len(data) // 4
                    cuts = [0, *range((n - 1) % size + 1, n + 1, size)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        rows.append((doc_id, k, a, b - a, zlib.crc32(data[4 * a : 4 * b])))
                columns = zip(*rows, strict=True)
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

    return run


def _place(capacity: Capacity, rule: str):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        lengths = table["length"].to_numpy()
        bins = best_fit(lengths, capacity, rule)
        order = np.argsort(bins, kind="stable")
        sums = np.cumsum(lengths[order]) - lengths[order]
        first = np.concatenate([[True], np.diff(bins[order]) != 0]) if len(order) else np.empty(0, bool)
        offsets = np.empty_like(lengths)
        offsets[order] = sums - np.maximum.accumulate(np.where(first, sums, 0))
        group = table["_group"].to_numpy().astype(np.int64)
        table = table.drop_columns(["_group"])
        return table.append_column("sequence_id", pa.array(group << 32 | bins)).append_column("offset", pa.array(offsets))

    return run


def pack(docs: DataFrame, ranks: bytes, capacity: Capacity | None = None, end: int = 2, rule: str = "norm") -> DataFrame:
    """Place every document's tokens, and the id ``end`` after them, in sequences.

    Takes ``doc_id`` and ``text``. A document longer than a sequence is cut into full pieces,
    the first of which may be shorter. Returns a row for each piece: ``doc_id``, ``piece``
    (from 0), ``start`` (tokens of the document before it), ``length``, ``ids_crc32`` (checksum
    of its ids), ``sequence_id`` and ``offset``, its place there. Null and empty texts are
    one piece with the end id. Rows without an id are packed too.
    """
    capacity = capacity or Capacity()
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary file of about 1 MB
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = save(ids.mapInArrow(_pieces(shared, capacity.tokens, end), _PIECES), "pieces")
    groups = pieces.count() // GROUP + 1
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(_place(capacity, rule), f"{_PIECES}, sequence_id long, offset long")
