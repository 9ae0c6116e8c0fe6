"""Near-duplicate vectors by counting collisions in windows over many one-dimensional projections."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.components import connected_components, group_roots
from revlens.llm.storage import save

#: Random directions on which vectors are sorted, and half a window's width as a multiple of the
#: spread that a pair at the threshold has there.
PROJECTIONS = 16
WINDOW = 2.0
#: Vectors of one label are cut along the first direction into runs of about this many, and runs
#: are compared that may hold pairs closer than REACH times that spread.
RUN = 2048
REACH = 4.5


def collisions_needed(recall: float) -> int:
    """The highest count that a pair at the threshold reaches with probability ``recall``."""
    hit = erf(WINDOW / sqrt(2))
    tail = 0.0
    for count in range(PROJECTIONS, 0, -1):
        tail += comb(PROJECTIONS, count) * hit**count * (1 - hit) ** (PROJECTIONS - count)
        if tail >= recall:
            return count
    return 0


def directions(size: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((size, PROJECTIONS))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = flat.flatten().to_numpy(zero_copy_only=False).astype(float)
    return values.reshape(len(flat), -1)


def _place(seed: int):
    """Unit length, in double precision, and the place on the first direction."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("vector").to_pylist()
            units = [v / np.linalg.norm(v) for v in map(np.array, rows)]
            at = [float(u @ directions(len(u), seed)[:, 0]) for u in units]
            batch = batch.drop_columns(["vector"]).append_column("unit", pa.array([u.tolist() for u in units]))
            yield batch.append_column("at", pa.array(at, pa.float64()))

    return run


def near_pairs(queries: np.ndarray, others: np.ndarray, cosine: float, recall: float, seed: int):
    """Index pairs of unit vectors with at least the given cosine, found by their collisions."""
    ways = directions(queries.shape[1], seed)
    width = WINDOW * sqrt(2 - 2 * cosine)
    needed = collisions_needed(recall)
    left, right = queries @ ways, others @ ways
    order = np.argsort(right, axis=0)
    counts = np.zeros((len(queries), len(others)), np.int8)
    for k in range(PROJECTIONS):
        ranked = right[order[:, k], k]
        # A window over the sorted projection, centred at each query, as its first and last place.
        first = np.searchsorted(ranked, left[:, k] - width)
        last = np.searchsorted(ranked, left[:, k] + width, side="right")
        place = np.empty(len(others), np.int32)
        place[order[:, k]] = np.arange(len(others), dtype=np.int32)
        counts += (place >= first[:, None]) & (place < last[:, None])
    a, b = np.nonzero(counts >= needed)
    near = np.concatenate(
        [
            np.einsum("ij,ij->i", queries[a[i : i + 50_000]], others[b[i : i + 50_000]]) >= cosine
            for i in range(0, len(a), 50_000)
        ]
        or [np.empty(0, bool)]
    )
    return a[near], b[near]


def _compare(cosine: float, recall: float, seed: int):
    def run(table: pa.Table) -> pa.Table:
        ids, copies = table["vec_id"].to_numpy(), table["copies"].to_numpy()
        asks = table["asks"].to_numpy(zero_copy_only=False)
        units = _matrix(table["unit"])
        mine, others = np.flatnonzero(asks), np.flatnonzero(~asks)
        a, b = near_pairs(units[mine], units[others], cosine, recall, seed)
        a, b = mine[a], others[b]
        a, b = a[ids[a] != ids[b]], b[ids[a] != ids[b]]
        n_links = np.bincount(a, copies[b], minlength=len(ids)).astype(np.int64)
        order = np.argsort(ids, kind="stable")  # a group's first member is the one with the smallest id
        place = np.argsort(order)
        root = ids[order][group_roots(len(ids), place[a], place[b])][place]
        found = np.flatnonzero((n_links > 0) | (root != ids))
        return pa.table({"vec_id": ids[found], "n_links": n_links[found], "root": root[found]})

    return run


def _usable(vector: Column) -> Column:
    """Vectors that have a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicates(vectors: DataFrame, cosine: float = 0.98, recall: float = 0.99999, seed: int = 11) -> DataFrame:
    """Links between vectors of the same label whose cosine is at least ``cosine``.

    Takes ``vec_id``, ``embedding`` and ``label``. Each label's vectors are sorted on random
    directions; a window around each one shows which others are close there, and pairs that
    collide often enough are verified in double precision. A pair at the threshold collides
    that often with probability ``recall``, a closer one more often. Returns a row for each
    input row: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest id that links lead to) and ``kept`` (whether that is its own). Vectors without a
    label or a direction, or without an id, link with nothing. Equal vectors are compared once.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("vector")
    )
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & _usable(F.col("vector"))
    rows = save(rows.withColumn("vector", F.when(usable, F.col("vector"))), "vectors")
    distinct = (
        rows.where("vector is not null")
        .groupBy("label", "vector")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    )
    kind = distinct.schema["label"].dataType.simpleString()
    placed = save(
        distinct.withColumn("size", F.size("vector")).mapInArrow(
            _place(seed), f"label {kind}, vec_id long, copies long, size int, unit array<double>, at double"
        ),
        "units",
    )
    # Up to 1000 runs are cut by place; a label with more is split further by a hash of the id.
    shares = F.percentile_approx("at", [i / 1000 for i in range(1, 1000)], 10_000)
    cuts = placed.groupBy("label", "size").agg(F.ceil(F.count("*") / RUN).alias("needed"), shares.alias("at_share"))
    cuts = cuts.withColumn("runs", F.least(F.lit(1000), F.col("needed")).cast("int")).select(
        "label",
        "size",
        F.ceil(F.col("needed") / 1000).cast("int").alias("parts"),
        F.expr("transform(filter(sequence(1, runs), i -> i < runs), i -> at_share[cast(1000 * i / runs as int) - 1])").alias("cuts"),
    )
    reach = REACH * sqrt(2 - 2 * cosine)
    run_of = lambda at: F.size(F.filter("cuts", lambda c: c <= at)) * F.col("parts")
    near = placed.join(cuts, ["label", "size"]).select(
        *placed.columns,
        (run_of(F.col("at")) + F.pmod(F.hash("vec_id"), F.col("parts"))).alias("own"),
        F.explode(
            F.sequence(run_of(F.col("at") - reach), run_of(F.col("at") + reach) + F.col("parts") - 1)
        ).alias("other"),
    )
    asking = near.select("*", F.lit(True).alias("asks"), F.col("own").alias("left"), F.col("other").alias("right"))
    asked = near.select("*", F.lit(False).alias("asks"), F.col("other").alias("left"), F.col("own").alias("right"))
    found = save(
        asking.union(asked)
        .groupBy("label", "size", "left", "right")
        .applyInArrow(_compare(cosine, recall, seed), "vec_id long, n_links long, root long"),
        "vector-links",
    )
    links = found.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("n_links").alias("linked"))
    groups = connected_components(found, "vec_id", "root")
    named = (
        distinct.withColumnRenamed("vec_id", "first_id")
        .join(links, "first_id", "left")
        .join(groups, F.col("first_id") == F.col("node"), "left")
    )
    named = named.select("label", "vector", "copies", "linked", F.coalesce("component", "first_id").alias("group_id"))
    out = rows.join(named, ["label", "vector"], "left").select(
        "vec_id",
        F.coalesce(F.coalesce("linked", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("group_id", "vec_id").alias("component_id"),
    )
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
