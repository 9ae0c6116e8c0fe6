"""Distributed numbering, tiles and prefix sums against brute force."""

import random

from revlens.operators.ranking import ntile_counts, ordered_index, prefix_before


def test_ordered_index_is_dense_and_partition_independent(spark):
    random.seed(7)
    data = [(random.randint(0, 5), f"k{i:04d}") for i in range(500)]
    expected = {k: i + 1 for i, (_, k) in enumerate(sorted(data))}
    for parts in (1, 3, 11):
        df = spark.createDataFrame(data, "v int, k string").repartition(parts)
        got = {r.k: r.row_index for r in ordered_index(df, ["v", "k"]).collect()}
        assert got == expected


def test_ntile_sizes(spark):
    for n_rows in (0, 3, 10, 101):
        df = spark.createDataFrame([(i % 4, i) for i in range(n_rows)], "v int, id int")
        tiles = [r.tile for r in ntile_counts(df, ["v", "id"], 4).orderBy("v", "id").collect()]
        q, r = divmod(n_rows, 4)
        sizes = [tiles.count(t) for t in range(1, 5)]
        assert sizes == [q + 1] * r + [q] * (4 - r) or n_rows == 0
        assert tiles == sorted(tiles)


def test_prefix_sum_and_max(spark):
    random.seed(3)
    data = [(i, random.randint(-5, 20)) for i in range(300)]
    df = spark.createDataFrame(data, "id int, x int").repartition(5)
    got = {r.id: r.s for r in prefix_before(df, ["id"], "x", "s").collect()}
    assert got == {i: sum(x for j, x in data if j < i) for i, _ in data}
    got_max = {r.id: r.m for r in prefix_before(df, ["id"], "x", "m", how="max").collect()}
    assert got_max == {i: (max(x for j, x in data if j < i) if i > 0 else None) for i, _ in data}
