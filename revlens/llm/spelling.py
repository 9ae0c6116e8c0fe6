"""Spelling variants: words one edit apart, found with k-d trees over letter counts.

One inserted or deleted letter changes a word's letter counts by one, a replaced letter by two.
Words of one length are indexed by a k-d tree over their counts. A word searches the trees of its
own length and of the next one for boxes that near; what it meets there is compared letter by
letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import save
from revlens.llm.words import slices

#: Words in a box of the upper tree, whose boxes are dealt over tasks, and in one of the trees inside.
BOX, BUCKET = 10_000, 48
#: Words whose letter counts place the cuts of the upper tree; all words are indexed.
SAMPLE = 200_000
#: Pairs of words, or their letters, held at a time.
BLOCK = 1 << 20

#: What becomes of each Latin-1 character in a text: A-Z become lower case, a-z and À-ÿ stay, all else is space.
LETTERS = bytes(c if c in range(97, 123) or c >= 0xC0 else 32 for c in bytes(range(256)).lower())

_BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)

Box = tuple[int, int]  # the counts that a box fixes, as bits, and their values


def split_words(text: str | None) -> list[bytes]:
    """Runs of the letters A-Z, a-z and À-ÿ, in Latin-1, with only A-Z made lower case."""
    return text.encode("latin-1", "replace").translate(LETTERS).split() if text else []


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", 16 << 20):
            counts: Counter[bytes] = Counter()
            for text in part["text"].to_pylist():
                counts.update(split_words(text))
            words = pa.array([word.decode("latin-1") for word in counts], pa.string())
            yield pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), pa.int64())], ["word", "n"])


def count_words(docs: DataFrame) -> DataFrame:
    """``word``, ``n``: how often each run of the letters A-Z, a-z and À-ÿ occurs in all texts.

    Only A-Z become lower case. Null and empty texts have no words; columns other than ``text``
    don't matter.
    """
    texts = docs.select(F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all words in a row, where each word starts, and its length."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
    return points, np.cumsum(sizes) - sizes, sizes


def letter_counts(words: list[str]) -> np.ndarray:
    """Each word's letter counts, up to two, as 64 bits: "has letter k", then "has it twice".

    Letters from a to z have a place of their own and all others share six. The number of bits
    in which two words differ is the distance of these counts, so it never exceeds that of all.
    """
    points, _, sizes = _letters(words)
    place = np.where((points >= 97) & (points <= 122), points - 97, 26 + points % 6).astype(np.int64)
    owner = np.repeat(np.arange(len(words)), sizes)
    counts = np.bincount(owner * 32 + place, minlength=len(words) * 32).reshape(-1, 32)
    return np.packbits(np.hstack([counts > 0, counts > 1]), axis=1, bitorder="little").view("<u8").ravel()


def _distance(counts: np.ndarray, box: Box) -> np.ndarray:
    return np.bitwise_count((counts ^ np.uint64(box[1])) & np.uint64(box[0]))


def _halve(counts: np.ndarray, box: Box) -> tuple[Box, Box] | None:
    """Cut a box at the count that divides its words most evenly; None if they are all alike."""
    ones = np.unpackbits(counts.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    smaller = np.minimum(ones, len(counts) - ones)
    cut = int(_BITS[smaller.argmax()])
    return ((box[0] | cut, box[1]), (box[0] | cut, box[1] | cut)) if smaller.max() else None


def upper_tree(counts: np.ndarray, words: float, box: Box = (0, 0)) -> list[Box]:
    """Boxes of at most about BOX of ``words`` words, placed by the letter counts of a sample of them."""
    halves = _halve(counts, box) if words > BOX and len(counts) > 1 else None
    if halves is None:
        return [box]
    parts = [(half, counts[_distance(counts, half) == 0]) for half in halves]
    return [b for half, part in parts for b in upper_tree(part, words * len(part) / len(counts), half)]


def _route(trees):
    """Send each word to its own box and, to ask there, to all others that may hold a near word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["word"].to_pylist()
            counts = letter_counts(words)
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            for size in np.unique(sizes):
                mine = np.flatnonzero(sizes == size)
                for tree, reach in ((size, 2), (size + 1, 1)):
                    own = np.full(len(mine), -1)
                    for k, box in enumerate(trees.value.get(int(tree), [(0, 0)])):
                        apart = _distance(counts[mine], box)
                        if reach == 2:
                            own[apart == 0] = k
                        # Of two boxes of one tree, the words of the first ask in the second.
                        sent = (apart <= reach) & ((reach == 1) | (own >= 0))
                        if sent.any():
                            rows = batch.take(pa.array(mine[sent]))
                            n = rows.num_rows
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(np.full(n, tree)), pa.array(np.full(n, k)),
                                 pa.array((own[sent] == k) & (reach == 2)), *rows.columns],
                                ["size", "box", "indexed", *rows.schema.names],
                            )

    return run


def _meet(points: np.ndarray, asks: np.ndarray, counts: np.ndarray, reach: int, box: Box = (0, 0)):
    """Pairs of ``asks`` and ``points`` with letter counts at most ``reach`` apart, by a k-d tree built on the way."""
    asks = asks[_distance(counts[asks], box) <= reach]
    if not len(asks):
        return
    halves = _halve(counts[points], box) if len(points) > BUCKET else None
    if halves:
        for half in halves:
            yield from _meet(points[_distance(counts[points], half) == 0], asks, counts, reach, half)
        return
    step = max(1, BLOCK // len(asks))
    for at in range(0, len(points), step):
        some = points[at : at + step]
        a, b = np.nonzero(np.bitwise_count(counts[asks][:, None] ^ counts[some]) <= reach)
        yield asks[a], some[b]


def one_edit(points: np.ndarray, starts: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether word ``a[i]`` becomes ``b[i]`` by one replaced or one inserted letter; all ``a``, and all ``b``, are equally long."""
    out = np.zeros(len(a), bool)
    if not len(a):
        return out
    short, long = int(sizes[a[0]]), int(sizes[b[0]])
    step = max(1, BLOCK // max(1, long))
    for at in range(0, len(a), step):
        left = points[starts[a[at : at + step], None] + np.arange(short)]
        right = points[starts[b[at : at + step], None] + np.arange(long)]
        if short == long:
            out[at : at + step] = (left != right).sum(1) == 1
        else:
            head = np.logical_and.accumulate(left == right[:, :-1], axis=1).sum(1)
            tail = np.logical_and.accumulate((left == right[:, 1:])[:, ::-1], axis=1).sum(1)
            out[at : at + step] = head + tail >= short
    return out


def _search(table: pa.Table) -> pa.Table:
    """Near words of one box: how many each word has there, and the most frequent one."""
    words, n = table["word"].to_pylist(), table["n"].to_numpy()
    indexed = table["indexed"].to_numpy(zero_copy_only=False)
    counts = letter_counts(words)
    letters = _letters(words)
    sizes, size = letters[2], table["size"][0].as_py()
    found = [(np.empty(0, np.int64),) * 2]
    for asks, reach in ((np.flatnonzero(sizes == size), 2), (np.flatnonzero(sizes < size), 1)):
        for a, b in _meet(np.flatnonzero(indexed), asks, counts, reach):
            once = ~indexed[a] | (a < b)
            a, b = a[once], b[once]
            near = one_edit(*letters, a, b)
            found.append((a[near], b[near]))
    a, b = (np.concatenate(side) for side in zip(*found, strict=True))
    word, other = np.concatenate([a, b]), np.concatenate([b, a])
    n_near = np.bincount(word, minlength=len(words))
    place = np.empty(len(words), np.int64)
    place[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((place[other], -n[other], word))
    first = order[np.unique(word[order], return_index=True)[1]]
    best = np.full(len(words), -1)
    best[word[first]] = other[first]
    rows = np.flatnonzero(indexed | (n_near > 0))
    none = best[rows] < 0
    return pa.table(
        {
            "word": table["word"].combine_chunks().take(pa.array(rows)),
            "n": n[rows],
            "n_near": n_near[rows],
            "form": pa.array([None if i < 0 else words[i] for i in best[rows].tolist()], pa.string()),
            "form_n": pa.array(n[best[rows]], pa.int64(), mask=none),
        }
    )


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """``word`` and ``root``, the last word that its forms lead to, by doubling the steps taken at once."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(steps):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = save(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return roots


def spelling_variants(counts: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Group rare spellings with the frequent word that they are one edit away from.

    ``counts`` has ``word`` and its occurrences ``n``, as from :func:`count_words`; a word's rows
    add up, rows with a null don't count, and neither do other columns. Words of at least ``min_length`` code points that occur ``min_count`` times or more
    are compared. Returns for each of them ``word``; ``form``, the most frequent word exactly one
    inserted, deleted or replaced code point away (of equally frequent ones the first in
    code-point order) if it is at least ``ratio`` (two or more) times as frequent, else null;
    ``root``, where forms lead in the end, or the word itself; ``n``, its occurrences; ``n_near``,
    the number of words one edit away; and ``form_n``. An empty table gives no rows.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, so that forms never lead in a circle")
    spark = counts.sparkSession
    counted = counts.groupBy(F.col("word").cast("string").alias("word")).agg(F.sum("n").cast("long").alias("n"))
    counted = save(counted.where((F.char_length("word") >= min_length) & (F.col("n") >= min_count)), "words")
    total, top = counted.agg(F.count("*"), F.max("n")).first()
    drawn = counted.where(F.pmod(F.xxhash64("word"), F.lit(max(total, 1))) < SAMPLE).select("word").limit(2 * SAMPLE)
    sample = np.array(drawn.toPandas()["word"], object)
    sizes = np.fromiter(map(len, sample), np.int64, len(sample))
    trees = {
        int(size): upper_tree(letter_counts(sample[sizes == size].tolist()), total * np.mean(sizes == size))
        for size in np.unique(sizes)
    }
    # Two numbers for every box of some BOX words.
    shared = spark.sparkContext.broadcast(trees)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    routed = counted.repartition(tasks).mapInArrow(_route(shared), "size long, box long, indexed boolean, word string, n long")
    found = (
        routed.repartition(tasks, "size", "box")
        .groupBy("size", "box")
        .applyInArrow(_search, "word string, n long, n_near long, form string, form_n long")
    )
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form")))
    near = found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.less") >= F.col("n") * ratio
    near = save(
        near.select(
            "word", "n", "n_near",
            F.when(frequent, F.col("best.form")).alias("form"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        ),
        "near-words",
    )
    # Each step multiplies the count by ratio, which bounds the steps between a word and its root.
    longest = max(1.0, log(max(top or 1, 1), ratio) + 1)
    roots = _roots(near.where("form is not null"), ceil(log(longest, 2)))
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
