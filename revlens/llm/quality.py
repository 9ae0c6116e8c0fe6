"""Document quality from how well a text compresses with dictionaries of good and of bad text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.labelled import fit_logistic, held_out, probability, training_sample
from revlens.llm.storage import widened

#: Texts are compressed in pieces of this many bytes, so a long text can't become its own dictionary.
PIECE = 4096
LEVEL = 3
#: Dictionaries are trained on about this many bytes at a time, whatever the length of the texts.
BATCH = 16 << 20


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of bad and good text, and the weights that turn sizes into a score."""

    bad: bytes
    good: bytes
    weights: tuple[float, ...]


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    options = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
    if not dictionary:
        return zstandard.ZstdCompressor(level=LEVEL, **options)
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, **options)


def _pieces(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[at : at + PIECE] for at in range(0, len(data), PIECE)]


def compressed_sizes(text: str | None, bad: bytes, good: bytes) -> tuple[float, float]:
    """How much smaller, for each byte of text, the good dictionary makes it; and the smaller size itself."""
    pieces = _pieces(text)
    if not pieces:
        return 0.0, 0.0
    length = sum(map(len, pieces))
    with_bad, with_good = (sum(len(_compressor(d).compress(p)) for p in pieces) for d in (bad, good))
    return (with_bad - with_good) / length, min(with_bad, with_good) / length


def _features(texts: list[str | None], bad: bytes, good: bytes) -> np.ndarray:
    sizes = np.array([compressed_sizes(t, bad, good) for t in texts], float).reshape(-1, 2)
    lengths = np.log1p([len(t or "") for t in texts])
    return np.column_stack([sizes * 10, lengths, sizes[:, 0] * 10 * lengths])


def _trained(pieces: list[bytes], size: int) -> bytes:
    """A trained dictionary; with too little text to train on, the text itself."""
    pieces = [p for p in pieces if len(p) >= 8]
    # Training ends early where a stretch has nothing new, as inside a long text that repeats itself.
    Random(0).shuffle(pieces)
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(pieces)[-size:]


def _dictionary(texts: Iterable[str], size: int, batch: int = BATCH) -> bytes:
    """A dictionary trained on all pieces of the texts.

    Texts are read one after another. Each ``batch`` bytes of them make a dictionary, and if
    there are several, what these hold is trained into one.
    """
    made, waiting, held = [], [], 0
    for text in texts:
        for piece in _pieces(text):
            if held >= batch:
                made.append(_trained(waiting, size))
                waiting, held = [], 0
            waiting.append(piece)
            held += len(piece)
    last = _trained(waiting, size)
    if not made:
        return last
    return _trained([d[at : at + PIECE] for d in [*made, last] for at in range(0, len(d), PIECE)], size)


def _measured(bad: bytes, good: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = pa.array(_features(batch.column("text").to_pylist(), bad, good).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("label"), features], ["label", "features"])

    return run


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 4000) -> QualityModel:
    """Fit on the whole texts of at most ``per_class`` labelled documents of each class.

    Half of the sample trains the dictionaries; the other half calibrates the score, as a
    dictionary fits the texts it was made from too well. The classes' shares of all labelled
    documents set the balance of the score.
    """
    apart = held_out(0, of=2)
    first = training_sample(docs, labels.where(~apart), label, per_class - per_class // 2)
    second = training_sample(docs, labels.where(apart), label, per_class // 2)
    # The driver reads the texts one partition at a time and keeps one batch of them.
    rows = first.orderBy("label", F.xxhash64("text")).toLocalIterator()
    made = {q: _dictionary((r.text for r in group), 112_640) for q, group in groupby(rows, lambda r: r.label)}
    bad, good = made.get(0, b""), made.get(1, b"")
    # Sizes are measured where the texts are; at most ``per_class`` short rows come back.
    found = sorted(second.mapInArrow(_measured(bad, good), "label int, features array<double>").collect())
    features = np.array([r.features for r in found], float).reshape(-1, 4)
    marks = np.array([r.label for r in found], float)
    weights = fit_logistic(features, marks)
    shares = {r.value: r.n for r in labels.groupBy(F.col(label).alias("value")).agg(F.count("*").alias("n")).collect()}
    seen = np.bincount(marks.astype(int), minlength=2)
    if shares.get(0) and shares.get(1) and seen.all():
        weights[-1] += np.log(shares[1] / shares[0]) - np.log(seen[1] / seen[0])
    return QualityModel(bad, good, tuple(weights.tolist()))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``: 0 to 1, higher for text more like the good examples.

    Whole texts are compressed. A null or empty text has no bytes to compare and gets the
    score of a text of length zero. Columns named ``score`` are replaced.
    """
    docs = docs.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.array(model.weights)
        for batch in batches:
            values = probability(_features(batch.column("text").to_pylist(), model.bad, model.good), weights)
            yield batch.append_column("score", pa.array(values, pa.float64()))

    return docs.mapInArrow(run, widened(docs, "score double"))
