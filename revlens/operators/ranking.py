"""Global row numbering and equal-count tiles without a single-partition window.

An unpartitioned window (``row_number().over(Window.orderBy(...))``) pulls every row
into one task. Here the rows are range-partitioned and sorted by a total order, each
row gets its position inside its partition, and the partition sizes (one small row per
partition) are turned into offsets that are broadcast back. The tagged rows are
checkpointed first so that the size pass and the numbering pass see the very same
layout, even if executors are lost and tasks rerun.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_POS_BITS = 33  # monotonically_increasing_id(): partition index above bit 33, row position below


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the cluster's ``spark.checkpoint.dir``; only a local session without one gets a private folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="revlens-checkpoint-"))
        return
    raise RuntimeError("set spark.checkpoint.dir to a shared folder; global numbering checkpoints its input")


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once, to a new folder under ``spark.checkpoint.dir``, and read from there.

    Unlike a checkpoint it is compressed, and Spark knows its size when it chooses joins.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    path = f"{spark.sparkContext.getCheckpointDir().rstrip('/')}/revlens-rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sorted_layout(df: DataFrame, order_cols: list) -> DataFrame:
    """``df`` sorted by ``order_cols`` across partitions, checkpointed, tagged with
    ``_part`` (partition number, in sort order) and ``_pos`` (0-based position inside it)."""
    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order_cols).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    return tagged.select(
        "*",
        F.shiftright(F.col("_mid"), _POS_BITS).alias("_part"),
        F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)).alias("_pos"),
    ).drop("_mid")


def ordered_index(df: DataFrame, order_cols: list, index_col: str = "row_index") -> DataFrame:
    """Add a dense 1-based ``index_col`` following ``order_cols``, which must be a total order."""
    tagged = sorted_layout(df, order_cols)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the partition count, safe to broadcast.
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = tagged.join(F.broadcast(offsets), "_part")
    return out.withColumn(index_col, F.col("_off") + F.col("_pos") + 1).drop("_part", "_pos", "_off")


def prefix_before(df: DataFrame, order_cols: list, value_col: str, out_col: str, how: str = "sum") -> DataFrame:
    """Add ``out_col``: the sum (or max) of ``value_col`` over rows strictly earlier in
    ``order_cols`` order, which must be a total order.

    The totals of every earlier partition (one row per partition, broadcast) are combined
    with a running total inside the partition, so no task ever holds more than its own
    partition.
    """
    agg = F.sum if how == "sum" else F.max
    tagged = sorted_layout(df, order_cols)
    part_tot = tagged.groupBy("_part").agg(agg(value_col).alias("_ptot"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    prefix = part_tot.select("_part", agg("_ptot").over(before).alias("_prev_parts"))
    inside = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    running = agg(value_col).over(inside)
    if how == "sum":
        combined = F.coalesce(F.col("_prev_parts"), F.lit(0)) + F.coalesce(running, F.lit(0))
    else:
        combined = F.greatest(F.col("_prev_parts"), running)
    out = tagged.join(F.broadcast(prefix), "_part").withColumn(out_col, combined)
    return out.drop("_part", "_pos", "_prev_parts")


def running_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among rows with a smaller (unique) ``order_col``."""
    return prefix_before(df, [order_col], value_col, out_col, how="max")


def ntile_counts(df: DataFrame, order_cols: list, n: int, tile_col: str = "tile") -> DataFrame:
    """Assign tiles 1..n of equal size along ``order_cols``; the first ``N mod n`` tiles get one extra row."""
    indexed = ordered_index(df, order_cols, "_idx")
    total = indexed.agg(F.count(F.lit(1)).alias("N")).scalar()
    q = F.floor(total / F.lit(n)).cast("bigint")
    r = (total - q * n).cast("bigint")
    idx = F.col("_idx")
    big = r * (q + 1)
    tile = F.when(idx <= big, F.floor((idx - 1) / (q + 1)) + 1).otherwise(
        r + F.floor(F.try_divide(idx - big - 1, q)) + 1
    )
    return indexed.withColumn(tile_col, tile.cast("int")).drop("_idx")


def medians(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The exact ``median`` of non-NULL values for each combination of ``keys``.

    Equal values are counted first and found by their place in the global order, so no task holds
    all values of one group.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    placed = prefix_before(counts, [*keys, value], "_n", "_before")
    groups = placed.groupBy(*keys).agg(F.sum("_n").alias("_all"), F.min("_before").alias("_start"))
    first = F.col("_before") - F.col("_start")
    at = lambda place: F.max(F.when((first <= place) & (place < first + F.col("_n")), F.col(value)))
    middle = at(F.floor((F.col("_all") - 1) / 2)) + at(F.floor(F.col("_all") / 2))
    return placed.join(groups, keys).groupBy(*keys).agg((middle.cast("double") / 2).alias("median"))
