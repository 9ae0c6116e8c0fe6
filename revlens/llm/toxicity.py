"""Toxic passages: maximal-scoring segments over word log-odds, judged by extreme-value statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm import words
from revlens.llm.labelled import fit_logistic, probability, training_sample
from revlens.llm.storage import save, widened

#: What every word costs, so that unrelated findings don't join into one passage.
DRIFT = 0.1
#: A passage counts if clean text of the same length has one like it less often than this.
RARE = 0.05

_PASSAGE = "array<struct<first_word: int, last_word: int, score: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Word hashes in ascending order with their log-odds, the decay of clean maxima, and score weights."""

    hashes: np.ndarray
    odds: np.ndarray
    decay: float
    weights: np.ndarray


def log_odds(toxic: np.ndarray, clean: np.ndarray, prior: float, z: float) -> np.ndarray:
    """Log-odds of words between two classes under a Dirichlet prior, each moved ``z`` errors towards zero.

    ``toxic`` and ``clean`` count the documents with a word; the prior spreads ``prior`` of all
    counts as the words are spread over both classes. Unproven differences come out as zero.
    """
    alpha = prior * (toxic + clean)
    totals = toxic.sum() + alpha.sum(), clean.sum() + alpha.sum()
    odds = np.log((toxic + alpha) / (totals[0] - toxic - alpha)) - np.log((clean + alpha) / (totals[1] - clean - alpha))
    error = np.sqrt(1 / (toxic + alpha) + 1 / (clean + alpha))
    return np.sign(odds) * np.maximum(np.abs(odds) - z * error, 0)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Every maximal-scoring run as (first, last, score), in one scan.

    Runs are disjoint; each has the highest sum of any run around it. Only positive scores
    start a step, and each looks back along links that skip what can't be joined.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    at = np.flatnonzero(scores > 0)
    found: list[list] = []  # first, last, sum before, sum after, link to the nearest lower start
    for i, before, after in zip(at.tolist(), sums[at].tolist(), sums[at + 1].tolist(), strict=True):
        new = [i, i, before, after, -1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= new[2]:
                j = found[j][4]
            if j < 0 or found[j][3] >= new[3]:
                new[4] = j
                found.append(new)
                break
            new = [found[j][0], new[1], found[j][2], new[3], -1]
            del found[j:]
    return [(first, last, after - before) for first, last, before, after, _ in found]


def _word_scores(texts: pa.Array, hashes: np.ndarray, odds: np.ndarray) -> Iterator[np.ndarray]:
    """For each text, a score for each of its words."""
    data, borders = words.text_bytes(texts)
    data = words.LOWER[data]
    starts, ends = words.word_borders(data, borders, words.PUNCTUATION)
    found = words.word_hashes(data, starts, ends)
    at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
    scores = np.where(hashes[at] == found, odds[at], 0.0) - DRIFT if len(hashes) else np.full(len(found), -DRIFT)
    return iter(np.split(scores, np.searchsorted(starts, borders[1:-1])))


def passages(scores: np.ndarray, decay: float) -> tuple[list[tuple[int, int, float]], float, float]:
    """Significant passages of a text, the surprise of the best one, and that of all together.

    In clean text the best of n words' segments is Gumbel-distributed: a score s turns up by
    chance about n * exp(-decay * s) times.
    """
    segments = maximal_segments(scores)
    chance = np.log(len(scores) + 1.0)
    surprise = np.array([decay * s - chance for *_, s in segments])
    keep = surprise > -np.log(RARE)
    best = max(surprise.max(initial=-chance), -chance)
    return [s for s, k in zip(segments, keep, strict=True) if k], float(best), float(surprise[keep].sum())


def _features(best: list[float], total: list[float]) -> np.ndarray:
    return np.column_stack([np.clip(best, -20, 60) / 10, np.log1p(total)])


def _decay(odds: np.ndarray, clean: np.ndarray, length: float) -> float:
    """The rate at which the best segment's score falls off in clean text.

    It solves sum(p * exp(rate * score)) = 1 over the clean word scores; one toxic word is
    taken to have been seen even where clean text had none.
    """
    seen = clean + np.where(odds == odds.max(), 1.0 / max(1, (odds == odds.max()).sum()), 0.0)
    share = seen / max(length, seen.sum())
    rest, low, high = 1 - share.sum(), 0.0, 20.0
    for _ in range(60):
        rate = (low + high) / 2
        total = (share * np.exp(np.minimum(rate * (odds - DRIFT), 300))).sum() + rest * np.exp(-rate * DRIFT)
        low, high = (rate, high) if total < 1 else (low, rate)
    return max(low, 0.05)


def _evidence(hashes: np.ndarray, odds: np.ndarray, decay: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                found = [passages(s, decay) for s in _word_scores(part.column("text"), hashes, odds)]
                spans = [[{"first_word": a, "last_word": b, "score": s} for a, b, s in f] for f, _, _ in found]
                kind = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("score", pa.float64())]))
                columns = [pa.array(spans, kind), *(pa.array([f[i] for f in found], pa.float64()) for i in (1, 2))]
                for name, column in zip(("toxic_passages", "_best", "_total"), columns, strict=True):
                    part = part.append_column(name, column)
                yield part

    return run


def _with_evidence(docs: DataFrame, hashes: np.ndarray, odds: np.ndarray, decay: float) -> DataFrame:
    schema = widened(docs, f"toxic_passages {_PASSAGE}, _best double, _total double")
    return docs.mapInArrow(_evidence(hashes, odds, decay), schema)


def train(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 6000, prior: float = 0.01
) -> ToxicityModel:
    """Learn word log-odds and the score's calibration from at most ``per_class`` documents of each class.

    Words are counted once for each document, so a text that repeats a word doesn't outweigh
    others, and only if three documents have them. The classes' shares of all labelled
    documents set the balance of the score. With one class only, every text gets its share.
    """
    sample = save(training_sample(docs, labels, label, per_class), "toxicity-sample")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    pieces = F.split(F.translate("text", upper, lower), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    counts = (
        sample.select("label", F.explode(F.array_distinct(pieces)).alias("word"))
        .where("word != ''")
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .where("toxic + clean >= 3")
        .toPandas()
    )
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    hashes, odds, decay = np.empty(0, np.uint64), np.empty(0), 1.0
    if len(counts) and sizes.get(0) and sizes.get(1):
        toxic, clean = (counts[c].to_numpy(float) for c in ("toxic", "clean"))
        odds = log_odds(toxic, clean, prior, z=1.64)
        data, borders = words.text_bytes(pa.array(counts["word"]))
        hashes = words.word_hashes(data, borders[:-1], borders[1:])
        known = np.flatnonzero(odds)
        known = known[np.argsort(hashes[known])]
        hashes, odds, clean = hashes[known], odds[known], clean[known]
        if len(odds) and odds.max() > 0:
            decay = _decay(odds, clean, float(counts["clean"].sum()))
    rows = _with_evidence(sample, hashes, odds, decay).select("label", "_best", "_total").toPandas()
    weights = fit_logistic(_features(rows["_best"], rows["_total"]), rows["label"].to_numpy(float))
    shares = {r.value: r.n for r in labels.groupBy(F.col(label).alias("value")).agg(F.count("*").alias("n")).collect()}
    if sizes.get(0) and sizes.get(1):
        weights[-1] += np.log(shares[1] / shares[0]) - np.log(sizes[1] / sizes[0])
    return ToxicityModel(hashes, odds, decay, weights)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher for toxic text) and ``toxic_passages`` (word spans with their scores).

    Whole texts are scanned. Null and empty texts have no passages and get the score of a text
    without findings; equal texts get equal scores. Columns of those names are replaced.
    """
    kept = docs.drop("score", "toxic_passages", "_best", "_total")
    weights = [float(w) for w in model.weights]
    found = _with_evidence(kept, model.hashes, model.odds, model.decay)
    best = F.greatest(F.lit(-20.0), F.least(F.lit(60.0), F.col("_best"))) / 10
    line = best * weights[0] + F.log1p("_total") * weights[1] + weights[2]
    return found.withColumn("score", 1 / (1 + F.exp(-line))).drop("_best", "_total")
