"""Language-model scores from n-gram counts held in a log-frequency Bloom filter.

An n-gram seen c times is entered with the numbers 1 to q(c), a logarithmic level of its
count. Asking for 1, 2, ... until one is missing gives the level back, never too low and
rarely too high. The filter is built in blocks, each as large as its own n-grams need, and
sent to the tasks in shards of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm import words
from revlens.llm.storage import save, widened

#: Counts from one power of STEP to the next share a level.
STEP = 1.5
#: Bits set for each entry; an absent one is taken as present about once in 2 ** PROBES times.
PROBES = 8
BITS_PER_ENTRY = PROBES / np.log(2)
#: N-grams counted for each block, and the largest shard of the filter sent to the tasks at once.
BLOCK = 500_000
SHARD_BYTES = 160 << 20
#: Words and pairs that a task counts together before it sends them on.
HELD = 1_500_000
#: Words with at least this share of all tokens have their exact counts sent: as many words at most.
FREQUENT = 1 << 22
#: Chance, at each token, to change between the word model and the word-pair model.
SWITCH = 0.02

_TEXT_START, _TEXT_END = np.uint64(0x5BD1E995), np.uint64(0x1B873593)
_PAIR, _LEVEL = np.uint64(0xD6E8FEB86659FD93), np.uint64(0x9FB21C651E98DF25)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words, A-Z lower-cased, with an end after each text; and the texts' borders."""
    data, borders = words.text_bytes(texts)
    data = words.LOWER[data]
    starts, ends = words.word_borders(data, borders)
    found = words.word_hashes(data, starts, ends)
    stops = np.searchsorted(starts, borders[1:])
    return np.insert(found, stops, _TEXT_END), np.concatenate([[0], stops + np.arange(1, len(stops) + 1)])


def pairs(found: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """A hash for each token together with the one before it in its text."""
    before = np.concatenate([[_TEXT_START], found[:-1]]) if len(found) else found
    before[borders[:-1]] = _TEXT_START
    return words.mix(before * _PAIR + found)


def level(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(counts) / np.log(STEP) + 1e-9).astype(np.int64)


#: The count that a level stands for: the middle of the whole numbers that have it, 0 for level 0.
_BY_LEVEL = np.concatenate([[0.0], np.maximum(np.arange(1, 120) == 1, STEP ** (np.arange(1, 120) - 0.5))])
_BY_LEVEL[1:5] = [1, 2, 3, 4.5]


_HALF = np.uint64(0xFFFFFFFF)


def _spread(keys: np.ndarray, number: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Two numbers for each entry, an n-gram with a level, from which its bits follow."""
    mixed = words.mix(keys + np.asarray(number, np.uint64) * _LEVEL)
    return mixed & _HALF, mixed >> np.uint64(32) | np.uint64(1)


def _bit(first: np.ndarray, second: np.ndarray, probe: int, size: np.ndarray) -> np.ndarray:
    """An entry's bit in a block of ``size`` bits, fewer than 2 ** 32."""
    return ((first + np.uint64(probe) * second & _HALF) * size) >> np.uint64(32)


def build_block(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The bytes of one block from its n-grams' hashes and counts, which may come in parts."""
    keys, place = np.unique(keys, return_inverse=True)
    levels = level(np.bincount(place, counts))
    entries, numbers = np.repeat(keys, levels), np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels) + 1
    size = int(len(entries) * BITS_PER_ENTRY) // 8 + 1
    bits = np.zeros(size * 8, bool)
    first, second = _spread(entries, numbers)
    for probe in range(PROBES):
        bits[_bit(first, second, probe, np.uint64(size * 8))] = True
    return np.packbits(bits, bitorder="little")


@dataclass
class Shard:
    """Consecutive blocks of the filter: their bytes in a row, and where each begins."""

    blocks: int
    first: int
    data: np.ndarray
    begins: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each n-gram; 0 for unseen ones and those of other shards."""
        keys, place = np.unique(keys, return_inverse=True)
        out = np.zeros(len(keys), np.uint8)
        block = (keys % np.uint64(self.blocks)).astype(np.int64) - self.first
        left = np.flatnonzero((block >= 0) & (block < len(self.begins) - 1))
        begin, size = self.begins[block[left]], np.diff(self.begins)[block[left]].astype(np.uint64) * np.uint64(8)
        left, begin, size = left[size > 0], begin[size > 0], size[size > 0]
        number = 0
        while len(left):
            number += 1
            first, second = _spread(keys[left], number)
            for probe in range(PROBES):
                bit = _bit(first, second, probe, size).astype(np.int64)
                there = np.flatnonzero(self.data[begin + (bit >> 3)] >> (bit & 7).astype(np.uint8) & 1)
                if len(there) < len(left):
                    left, begin, size, first, second = (x[there] for x in (left, begin, size, first, second))
            out[left] = number
        return out[place]


def _stretches(batches: Iterator[pa.RecordBatch], with_pairs: bool) -> Iterator[np.ndarray]:
    """Hashes of some HELD words (and pairs) at a time."""
    held: list[np.ndarray] = []
    for batch in batches:
        for part in words.slices(batch, "text"):
            found, borders = tokens(part.column("text"))
            held += [found, pairs(found, borders)] if with_pairs else [found]
            if sum(map(len, held)) > HELD:
                yield np.concatenate(held)
                held = []
    if held:
        yield np.concatenate(held)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for found in _stretches(batches, with_pairs=False):
        keys, n = np.unique(found, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["word", "n"])


def _counted(blocks: int):
    """Counts of words and word pairs, one row for each block that a run of texts reaches."""

    def flush(found: np.ndarray) -> pa.RecordBatch:
        keys, n = np.unique(found, return_counts=True)
        block = (keys % np.uint64(blocks)).astype(np.int64)
        order = np.argsort(block, kind="stable")
        cuts = np.flatnonzero(np.diff(block[order])) + 1
        columns = [np.split(x[order], cuts) for x in (keys, n.astype(np.uint32))]
        rows = [block[order][np.concatenate([[0], cuts])], *([x.tobytes() for x in c] for c in columns)]
        return pa.RecordBatch.from_arrays([pa.array(r) for r in rows], ["block", "keys", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(flush, _stretches(batches, with_pairs=True))

    return run


def _build(table: pa.Table) -> pa.Table:
    keys, counts = (
        np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in (("keys", np.uint64), ("counts", np.uint32))
    )
    return pa.table({"block": table["block"][:1], "data": pa.array([build_block(keys, counts).tobytes()], pa.binary())})


def _switching(ratio: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """For each token, how much likelier it is under both models together than under the word model.

    ``ratio`` is how much likelier the pair model alone makes it. A text starts with the word
    model; what it has shown so far decides the pair model's share. All texts advance together.
    """
    out = np.empty(len(ratio))
    sizes = np.diff(borders)
    order = np.argsort(-sizes, kind="stable")
    at, active = borders[:-1][order], np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
    share = np.zeros(len(sizes))
    for step, n in enumerate(active.tolist()):
        place = at[:n] + step
        r = ratio[place]
        share = SWITCH + (1 - 2 * SWITCH) * share[:n]
        gain = share * r
        mixed = 1 - share + gain
        out[place] = mixed
        share = gain / mixed
    return out


@dataclass(frozen=True)
class LanguageModel:
    """Exact counts of all words (a table) and of the frequent ones (arrays), and the filter's blocks."""

    words: DataFrame
    frequent: tuple[np.ndarray, np.ndarray]
    filter: DataFrame
    blocks: int
    shards: list[tuple[int, int]]
    tokens: int
    vocabulary: int
    texts: int


def train(docs: DataFrame) -> LanguageModel:
    """Count all words and word pairs of ``text`` and build the filter."""
    texts = docs.select(F.col("text").cast("string").alias("text"))
    counted = texts.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    table = save(counted, "word-counts")
    end = int(_TEXT_END)
    total = table.agg(F.sum("n"), F.count("*"), F.max(F.when(F.col("word") == end, F.col("n")))).first()
    n, vocabulary, ends = (int(x or 0) for x in total)
    # At most FREQUENT words can have this share of the tokens.
    rows = table.where(F.col("n") * FREQUENT >= n).toPandas()
    keys = rows["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    frequent = keys[order], rows["n"].to_numpy(float)[order]
    blocks = 2 * n // BLOCK + 1
    parts = texts.mapInArrow(_counted(blocks), "block long, keys binary, counts binary")
    built = save(parts.groupBy("block").applyInArrow(_build, "block long, data binary"), "ngram-filter")
    shards, first, size = [], 0, 0
    for row in built.select("block", F.octet_length("data").alias("size")).orderBy("block").toLocalIterator():
        if size and size + row["size"] > SHARD_BYTES:
            shards.append((first, row["block"]))
            first, size = row["block"], 0
        size += row["size"]
    return LanguageModel(table, frequent, built, blocks, [*shards, (first, blocks)], n, vocabulary, ends)


def _load(model: LanguageModel, first: int, end: int) -> Shard:
    """Bring a shard of at most SHARD_BYTES (or one block) to the driver."""
    data, sizes = [], np.zeros(end - first, np.int64)
    for row in model.filter.where(F.col("block").between(first, end - 1)).orderBy("block").toLocalIterator():
        data.append(np.frombuffer(row["data"], np.uint8))
        sizes[row["block"] - first] = len(data[-1])
    return Shard(model.blocks, first, np.concatenate(data or [np.empty(0, np.uint8)]), np.concatenate([[0], np.cumsum(sizes)]))


def _probe(shared):
    """Add what a shard knows of each word and pair to the levels found so far."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                found, borders = tokens(part.column("text"))
                for name, keys in (("_word", found), ("_pair", pairs(found, borders))):
                    known = np.frombuffer(b"".join(part.column(name).to_pylist()), np.uint8)
                    levels = shared.value.levels(keys)
                    levels = np.maximum(levels, known) if len(known) else levels
                    rows = [x.tobytes() for x in np.split(levels, borders[1:-1])]
                    part = part.set_column(part.schema.get_field_index(name), name, pa.array(rows, pa.binary()))
                yield part

    return run


def _evaluate(shared, total: int, vocabulary: int, texts: int):
    """Score texts from the levels of their words and pairs."""
    spread = np.log(vocabulary + 1) / np.log(total + 2)
    names = [f.split()[0] for f in _SCORED.split(", ")]

    def scored(found: np.ndarray, borders: np.ndarray, word: np.ndarray, pair: np.ndarray) -> list[pa.Array]:
        keys, counts = shared.value
        at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
        exact = keys[at] == found if len(keys) else np.zeros(len(found), bool)
        count = np.where(exact, counts[at], _BY_LEVEL[word]) if len(keys) else np.zeros(len(found))
        base = (count + 1) / (total + vocabulary + 1)
        before = np.concatenate([[0.0], count[:-1]])
        before[borders[:-1]] = texts
        # Witten-Bell smoothing; by Heaps' law a word seen c times has some c ** spread different followers.
        others = np.maximum(before, 1) ** spread
        ratio = (np.minimum(_BY_LEVEL[pair], before) / base + others) / (before + others)
        text = np.repeat(np.arange(len(borders) - 1), np.diff(borders))

        def sums(values: np.ndarray) -> np.ndarray:
            return np.bincount(text, values, minlength=len(borders) - 1)

        known = sums(exact).astype(np.int64)
        rare = np.split(found.view(np.int64)[~exact], np.cumsum(np.diff(borders) - known)[:-1])
        model = sums(np.log10(base) + np.log10(_switching(ratio, borders)))
        columns = np.diff(borders), known, sums(np.where(exact, np.log10(count + 1), 0)), model
        return [*map(pa.array, columns), pa.array(rare, pa.list_(pa.int64()))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                found, borders = tokens(part.column("text"))
                levels = [np.frombuffer(b"".join(part.column(c).to_pylist()), np.uint8) for c in ("_word", "_pair")]
                part = part.drop_columns(["text", "_word", "_pair"])
                for name, column in zip(names, scored(found, borders, *levels), strict=True):
                    part = part.append_column(name, column)
                yield part

    return run


_SCORED = "n_tokens long, n_known long, base_score double, score double, _rare array<bigint>"


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Log10 probabilities of whole texts under the model and under a plain word model.

    Takes ``doc_id`` and ``text``; returns for each row ``doc_id``, ``n_tokens`` (words and one
    end), ``n_known`` (those seen in training), ``base_score`` (exact add-one word model) and
    ``score``. Null and empty texts have only their end. A filter larger than one shard is used
    in several passes over the texts.
    """
    context = docs.sparkSession.sparkContext
    text = F.col("text").cast("string")
    rows = docs.select(
        "doc_id", F.xxhash64("doc_id", text).alias("_row"), text.alias("text"), *(F.lit(b"").alias(c) for c in ("_word", "_pair"))
    )
    *earlier, last = model.shards
    for first, end in earlier:
        rows = save(rows.mapInArrow(_probe(context.broadcast(_load(model, first, end))), rows.schema), "levels")
    probe = _probe(context.broadcast(_load(model, *last)))
    evaluate = _evaluate(context.broadcast(model.frequent), model.tokens, model.vocabulary, model.texts)
    kept = rows.drop("text", "_word", "_pair")
    # One Python worker does both steps, so that a task holds one shard and one batch of texts.
    scored = save(rows.mapInArrow(lambda batches: evaluate(probe(batches)), widened(kept, _SCORED)), "scores")
    # Words that were not sent with exact counts: look those up by a join.
    rare = scored.dropDuplicates(["doc_id", "_row"]).select(F.col("doc_id").alias("_id"), "_row", F.explode("_rare").alias("word"))
    found = rare.join(model.words, "word").groupBy("_id", "_row").agg(
        F.count("*").alias("_known"), F.sum(F.log10(F.col("n") + 1)).alias("_base")
    )
    same = scored["doc_id"].eqNullSafe(found["_id"]) & (scored["_row"] == found["_row"])
    unit = float(np.log10(model.tokens + model.vocabulary + 1))
    return scored.join(found, same, "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + F.coalesce("_base", F.lit(0.0)) - F.col("n_tokens") * unit).alias("base_score"),
        "score",
    )
