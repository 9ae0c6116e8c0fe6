"""Mix sources of documents to target weights, by whole copies and Pareto order samples."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import save
from revlens.llm.words import slices, text_bytes, word_borders
from revlens.operators.ranking import ordered_index, prefix_before

#: A document is large if it holds more than this part of its source's words.
LARGE = 1 / 1000


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            data, borders = text_bytes(part["text"])
            starts, _ = word_borders(data, borders)
            sizes = np.diff(np.searchsorted(starts, borders)).astype(np.int64)
            yield part.drop_columns(["text"]).append_column("size", pa.array(sizes))


def source_targets(sizes: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """``source``, ``source_size`` and ``target``: the words that the mix shall take from each source.

    Sources in code-point order, null last, weigh ``weights`` in turn. They share all words by
    weight, but none gives more than ``most`` times its own; the others share what that leaves.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = ordered_index(sources, [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.lit([float(w) for w in weights]), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = save(ranked.withColumn("weight", weight), "sources")
    bound = F.col("source_size") * most
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:  # each step finds further sources that can't give their share
        above = bound < F.col("weight") * level
        taken, open_weight, count = ranked.agg(
            F.sum(F.when(above, bound)), F.sum(F.when(~above, F.col("weight"))), F.count_if(above)
        ).first()
        if count == full or not open_weight:
            break
        level, full = (total - (taken or 0)) / open_weight, count
    target = F.least(bound.cast("double"), F.col("weight") * level)
    return ranked.select("source", "source_size", target.alias("target"))


def _pick_large(large: DataFrame) -> DataFrame:
    """Go through a source's large documents by rank and take each that fits what is still to be taken.

    If half of the smallest one left over fits too, it is taken as well, which ends nearer to the
    goal. Fewer than 1 / LARGE documents of a source are large, so they fit in one row.
    """
    listed = large.groupBy("source").agg(
        F.sort_array(F.collect_list(F.struct("rank", "doc_id", "size", "source_size", "target", "copies"))).alias("docs"),
        F.sum(F.col("share") * F.col("size")).alias("goal"),
    )
    taken = listed.selectExpr(
        "source",
        "docs",
        "aggregate(docs, struct(goal AS left, array(false) AS picked), (acc, d) -> IF(d.size <= acc.left, "
        "struct(acc.left - d.size AS left, concat(acc.picked, array(true)) AS picked), "
        "struct(acc.left AS left, concat(acc.picked, array(false)) AS picked))) AS taken",
    )
    over = taken.selectExpr(
        "*", "array_min(transform(docs, (d, i) -> IF(get(taken.picked, i + 1), NULL, struct(d.size AS size, i AS at)))) AS smallest"
    )
    each = over.select("source", F.posexplode("docs"), "taken", "smallest")
    also = F.coalesce((F.col("pos") == F.col("smallest.at")) & (F.col("smallest.size") / 2 <= F.col("taken.left")), F.lit(False))
    return each.select("source", "col.*", (F.get("taken.picked", F.col("pos") + 1) | also).alias("picked"))


def mix(
    docs: DataFrame, weights: Sequence[float] = (1.0,), most: int = 3, preference: str | None = None, seed: int = 17
) -> DataFrame:
    """How often a mix takes each document, so that every source gives its share of all words.

    Takes ``doc_id``, ``text`` and ``source``. A source's target (see :func:`source_targets`) is
    some whole number of times its size, which every document gives as whole copies, and a rest.
    The rest is a Pareto order sample: documents rank by the odds of a random number divided by
    the odds of their inclusion, and are taken in this order until their words fill the rest. The
    random number is a hash of id, text and ``seed``, so reruns agree. Inclusion is equally likely
    within a source, or in proportion to the positive column ``preference``. Large documents are
    settled first, so that small ones make up for what these take too much or too little.

    Returns for each row ``doc_id``, ``size`` (its words), ``source_size``, ``target``, ``copies``
    (at most ``most``) and ``taken`` (size times copies). Null and empty texts have no words and
    are never taken; rows without a source are a source; rows without an id, and repeated rows,
    count like all others; other columns don't matter. An empty table gives no rows.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11)
    rows = docs.select(
        "doc_id",
        F.col("source").cast("string").alias("source"),
        F.col("text").cast("string").alias("text"),
        ((draw + 0.5) / 2.0**53).alias("draw"),
        (F.col(preference) if preference else F.lit(1.0)).cast("double").alias("liking"),
    )
    kind = rows.schema["doc_id"].dataType.simpleString()
    sized = save(rows.mapInArrow(_count, f"doc_id {kind}, source string, draw double, liking double, size long"), "sizes")
    targets = source_targets(sized, weights, most).withColumnRenamed("source", "_source")
    mean = F.try_divide(F.sum(F.col("size") * F.col("liking")), F.sum("size"))
    usual = sized.groupBy(F.col("source").alias("_source")).agg(mean.alias("usual"))
    targets = targets.join(usual, targets["_source"].eqNullSafe(usual["_source"])).select(
        targets["_source"],
        "source_size",
        "target",
        "usual",
        F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).alias("copies"),
    )
    rest = F.col("target") - F.col("copies") * F.col("source_size")
    targets = save(targets.withColumn("rest", rest), "targets")

    share = F.try_divide("rest", "source_size")
    chance = F.least(F.greatest(share * F.try_divide("liking", "usual"), F.lit(1e-12)), F.lit(1 - 1e-12))
    every = sized.join(targets, sized["source"].eqNullSafe(targets["_source"])).drop("_source")
    drawn = (F.col("rest") > 0) & (F.col("size") > 0)
    settled = every.where(~drawn).withColumn("picked", F.lit(False))
    ranked = every.where(drawn).withColumn("share", share)
    ranked = ranked.withColumn("rank", F.col("draw") / (1 - F.col("draw")) / (chance / (1 - chance)))

    is_large = F.col("size") > F.col("source_size") * LARGE
    large = save(_pick_large(ranked.where(is_large)), "large")
    given = large.groupBy(F.col("source").alias("_source")).agg(F.sum(F.when(F.col("picked"), F.col("size"))).alias("given"))
    small = save(
        prefix_before(
            ranked.where(~is_large).select("source", "rank", "doc_id", "size", "source_size", "target", "copies", "rest"),
            ["source", "rank", "doc_id"], "size", "before",
        ),
        "small",
    )
    first = small.groupBy(F.col("source").alias("_source")).agg(F.min("before").alias("first"))
    first = first.join(given.withColumnRenamed("_source", "_given"), F.col("_source").eqNullSafe(F.col("_given")), "left")
    goal = F.col("rest") - F.coalesce("given", F.lit(0))
    small = small.join(first, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "picked", F.col("before") - F.col("first") + F.col("size") / 2 <= goal
    )
    columns = ["doc_id", "size", "source_size", "target", "copies", "picked"]
    out = settled.select(columns).union(large.select(columns)).union(small.select(columns))
    copies = F.col("copies") + F.col("picked").cast("int")
    return out.select(
        "doc_id", "size", "source_size", "target", copies.cast("int").alias("copies"), (F.col("size") * copies).alias("taken")
    )
