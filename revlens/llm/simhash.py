"""Near-duplicate documents by SimHash fingerprints that meet at the anchors of a covering code.

Every 23-bit word lies within 3 bits of exactly one word of the binary Golay code. Two
blocks of a fingerprint, each matched to its nearest code words, name the anchors around
it. Two fingerprints that differ in at most d bits have a midpoint within d/2 bits (rounded
up) of both; the midpoint's own anchor is then within the covering radius plus that
distance of both. So each fingerprint is copied to every anchor in that reach, and
fingerprints are compared only with those at the same anchor. No linked pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.components import connected_components
from revlens.llm.storage import save

BLOCK = 23
RADIUS = 3
#: Generator polynomial of the binary Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011


def fingerprint(text: str | None, shingle: int, seed: int = 42) -> bytes:
    """The 8 bytes of a text's SimHash over runs of ``shingle`` words, lower-cased in A-Z.

    A bit is set if it is set in more than half of the shingles' XXH64 values. A text with
    fewer words is one shingle; a text without words, or null, has the fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return bytes(8)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(len(words) - shingle, 0)
    digest = xxhash.xxh64_digest
    ends = ends[min(shingle, len(words)) - 1 :]
    total, n = np.zeros(64, np.int64), last + 1
    for at in range(0, n, 1 << 16):
        spans = zip(starts[at : min(n, at + (1 << 16))].tolist(), ends[at : at + (1 << 16)].tolist(), strict=True)
        hashes = b"".join([digest(joined[s:e], seed) for s, e in spans])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        total += bits.sum(axis=0, dtype=np.int64)
    return np.packbits(total * 2 > n).tobytes()


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = b"".join([fingerprint(t.as_py(), shingle) for t in batch.column("text")])
            values = np.frombuffer(data, ">i8").astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values)], ["doc_id", "fingerprint"])

    return run


def _syndromes(words: np.ndarray) -> np.ndarray:
    rest = words.copy()
    for bit in range(BLOCK - 1, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


@cache
def _errors(extra: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each syndrome, the bit changes that lead to a code word, and how far beyond the radius each is."""
    words = np.arange(1 << BLOCK, dtype=np.int64)
    weight = np.bitwise_count(words)
    near = words[weight <= RADIUS + extra]
    syndrome = _syndromes(near)
    order = np.argsort(syndrome, kind="stable")
    near, beyond = near[order], np.maximum(weight[near[order]].astype(np.int64) - RADIUS, 0)
    cuts = np.searchsorted(syndrome[order], np.arange(1, 1 << 11))
    return list(zip(np.split(near, cuts), np.split(beyond, cuts), strict=True))


def anchors(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """For each fingerprint, every anchor where it meets all others that differ in ``bits`` bits or fewer."""
    extra = (bits + 1) // 2
    mask = (1 << BLOCK) - 1
    low, high = values & mask, values >> BLOCK & mask
    errors = _errors(extra)
    out = []
    for a, b, i, j in zip(low.tolist(), high.tolist(), _syndromes(low).tolist(), _syndromes(high).tolist(), strict=True):
        (low_error, low_beyond), (high_error, high_beyond) = errors[i], errors[j]
        reach = np.add.outer(low_beyond, high_beyond) <= extra
        out.append(np.bitwise_or.outer(low_error ^ a, (high_error ^ b) << BLOCK)[reach])
    return out


def _copies(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy(zero_copy_only=False)
            for at in range(0, len(values), 2000):
                part = values[at : at + 2000]
                reached = anchors(part, bits)
                again = np.repeat(np.arange(len(part)), [len(r) for r in reached])
                names = ["anchor", "fingerprint"]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(reached)), pa.array(part[again])], names)

    return run


def _spread_links(value: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that join one anchor's fingerprints, found by spreading from one to those near it.

    Each fingerprint is compared only with those not reached yet, so a dense group of copies
    takes few steps over few rows instead of all its pairs.
    """
    unseen = np.arange(len(value))
    while len(unseen):
        first, unseen = int(unseen[0]), unseen[1:]
        waiting = [first]
        while waiting and len(unseen):
            near = np.bitwise_count(value[unseen] ^ value[waiting.pop()]) <= bits
            if near.any():
                reached, unseen = unseen[near], unseen[~near]
                waiting.extend(reached.tolist())
                yield first, reached


def _links_at_anchors(anchor: np.ndarray, value: np.ndarray, bits: int, dense: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what steps of at most ``bits`` bits reach at each anchor.

    Rows of an anchor stand together. At anchors with up to ``dense`` fingerprints each is
    compared with those after it, for all anchors at once.
    """
    cuts = np.flatnonzero(np.diff(anchor)) + 1
    begins, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(anchor)]])
    large = ends - begins > dense
    left, right = [value[:0]], [value[:0]]
    for begin, end in zip(begins[large].tolist(), ends[large].tolist(), strict=True):
        for first, reached in _spread_links(value[begin:end], bits):
            right.append(value[begin + reached])
            left.append(np.full(len(reached), value[begin + first]))
    at, step = np.flatnonzero(np.repeat(~large, ends - begins)[: len(anchor)]), 1
    while len(at := at[at + step < len(anchor)]) and len(at := at[anchor[at] == anchor[at + step]]):
        near = at[np.bitwise_count(value[at] ^ value[at + step]) <= bits]
        left.append(value[near])
        right.append(value[near + step])
        step += 1
    return np.concatenate(left), np.concatenate(right)


def _compare(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty(0, np.int64), np.empty(0, np.int64)

        def found(anchor: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
            a, b = _links_at_anchors(anchor, value, bits)
            pairs = np.unique(np.stack([a, b], axis=1), axis=0)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["f1", "f2"])

        for batch in batches:
            rows = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("anchor", "fingerprint"))
            anchor, value = (np.concatenate(x) for x in zip(held, rows, strict=True))
            if not len(anchor):
                continue
            cut = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on in the next batch
            held = anchor[cut:], value[cut:]
            yield found(anchor[:cut], value[:cut])
        yield found(*held)

    return run


def near_duplicates(docs: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most ``bits`` bits.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns a row for each input
    row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest document id that links lead to. Null and empty texts have the fingerprint zero
    and link like any other. A row without an id gets the group of its fingerprint, and null
    if no row of that group has an id. An empty table gives an empty table.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    prints = save(ids.mapInArrow(_fingerprints(shingle), "doc_id long, fingerprint long"), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    pairs = (
        distinct.select("fingerprint")
        .mapInArrow(_copies(bits), "anchor long, fingerprint long")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_compare(bits), "f1 long, f2 long")
        .distinct()
    )
    groups = connected_components(pairs, "f1", "f2")
    labelled = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = labelled.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
