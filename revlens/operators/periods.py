"""Reports with a row for every calendar period, also for those without facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def every_period(totals: DataFrame, at: str, first: str, last: str, unit: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """Sum the totals of each period from the least ``first`` to the greatest ``last``, none skipped.

    ``totals`` has a few rows per period: dates ``at``, ``first`` and ``last``, any ``keys`` and
    sums. Within each key's range every period of the ``unit`` (MONTH or DAY) gets a row, with NULL
    sums where there are no facts. Rows outside the range are dropped. The totals of a key fit one
    row, as they are bounded by the calendar; so their input is read only once.
    """
    values = [f for f in totals.schema.fields if f.name not in (at, first, last, *keys)]
    listed = totals.groupBy(*keys).agg(
        F.collect_list(F.struct(at, *[f.name for f in values])).alias("facts"),
        F.min(first).alias("lo"),
        F.max(last).alias("hi"),
    )
    nothing = ", ".join([f"p AS {at}", *[f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in values]])
    empty = f"transform(sequence(lo, hi, INTERVAL 1 {unit}), p -> struct({nothing}))"
    every = listed.where("lo <= hi").selectExpr(*keys, "lo", "hi", f"inline(concat(facts, {empty}))")
    return every.where(f"{at} BETWEEN lo AND hi").groupBy(*keys, at).agg(*[F.sum(f.name).alias(f.name) for f in values])
