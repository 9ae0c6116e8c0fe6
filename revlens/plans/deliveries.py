"""Load exports that arrive in successive deliveries, without redoing earlier ones.

Each delivery adds rows to the five cleaned tables as a partition of its own; what earlier
deliveries wrote is never rewritten. Children whose parent hasn't come yet wait in a table beside
and enter with it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

from ..operators import cleaning as cl
from ..schemas import EXPORT_SPECS, FOREIGN_KEYS, SPEC_BY_NAME, TableSpec
from ..sources.raw import path_exists, read_raw_csv

_CLEAN = {
    "accounts": cl.type_accounts,
    "subscriptions": lambda df: cl.repair_subscriptions(cl.type_subscriptions(df)),
    "feature_usage": lambda df: cl.repair_feature_usage(cl.type_feature_usage(df)),
    "support_tickets": lambda df: cl.repair_support_tickets(cl.type_support_tickets(df)),
    "churn_events": cl.type_churn_events,
}
_PARENT = {child: (fk, parent, key) for child, fk, parent, key in FOREIGN_KEYS}
_RECORD = "delivery int, table_name string, rows_read bigint, rows_total bigint"


class DeliveredTables:
    """The five cleaned tables of a folder, filled by deliveries.

    ``<name>/delivery=<n>`` holds what delivery n changed: rows that entered the table with it, and
    apart from them the children still without parent after it. ``loaded/delivery=<n>`` records a
    delivery and is written last. A load that was cut short has no record: it changes nothing for
    readers and can simply be repeated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def loaded(self) -> DataFrame:
        """One row per delivery and table: raw rows read and rows of the cleaned table after it."""
        path = f"{self.folder}/loaded"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], _RECORD)
        # Each record is a folder that exists once it is complete.
        return self.spark.read.schema(_RECORD).option("recursiveFileLookup", True).parquet(path)

    def _rows(self, name: str, deliveries: list[int], entered: bool = True) -> DataFrame:
        """Rows that entered a table with the given deliveries, or that were left waiting by them."""
        rows = StructType([*SPEC_BY_NAME[name].typed_schema.fields, StructField("line_no", LongType())])
        if not deliveries:
            return self.spark.createDataFrame([], rows)
        parts = StructType([*rows.fields, StructField("delivery", IntegerType()), StructField("entered", BooleanType())])
        stored = self.spark.read.schema(parts).parquet(f"{self.folder}/{name}")
        return stored.where(F.col("delivery").isin(deliveries) & (F.col("entered") == entered)).select(rows.names)

    def table(self, name: str) -> DataFrame:
        """A cleaned table as of the last delivery, with exactly its declared columns."""
        done = sorted(r.delivery for r in self.loaded().select("delivery").distinct().collect())
        return cl.typed_only(self._rows(name, done), SPEC_BY_NAME[name])

    def load(self, delivery: int, exports: Mapping[str, str]) -> DataFrame:
        """Add one delivery; returns its record.

        ``exports`` names, by table, a headed CSV file or a folder of such part files, all of which
        are read. An export that isn't named, or isn't there, has no rows. Of lines with one key the
        first stays: that of the earliest delivery, and within it the lowest ``line_no``. Deliveries
        are loaded in rising order; loading one again changes nothing.
        """
        record = self.loaded()
        before = {(r.delivery, r.table_name): r.rows_total for r in record.collect()}
        done = sorted({d for d, _ in before})
        if delivery not in done:
            if done and delivery < done[-1]:
                raise ValueError(f"delivery {delivery} comes after {done[-1]}, which is already loaded")
            rows = [(delivery, *self._load_table(spec, delivery, exports, done, before)) for spec in EXPORT_SPECS]
            new = self.spark.createDataFrame(rows, _RECORD)
            new.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/loaded/delivery={delivery}")
            record = self.loaded()
        return record.where(F.col("delivery") == delivery)

    def _load_table(self, spec: TableSpec, delivery: int, exports, done: list[int], before) -> tuple[str, int, int]:
        name, path, rows_read = spec.name, exports.get(spec.name), 0
        waiting = self._rows(name, done[-1:], entered=False)
        new = self._rows(name, [])
        if path and path_exists(self.spark, path):
            raw = read_raw_csv(self.spark, path, name, multiline=True)
            rows_read = raw.count()
            known = self._rows(name, done).select(spec.key).union(waiting.select(spec.key))
            new = _CLEAN[name](cl.dedup_export(raw, spec)).join(known, spec.key, "left_anti").select(new.columns)
        rows = new.union(waiting)
        if name in _PARENT:
            fk, parent, key = _PARENT[name]
            parents = cl.parent_keys(self._rows(parent, [*done, delivery]), key, "_parent")
            rows = rows.join(parents, F.col(fk) == F.col("_parent"), "left")
            rows = rows.withColumn("entered", F.col("_parent").isNotNull()).drop("_parent")
        else:
            rows = rows.withColumn("entered", F.lit(True))
        rows.write.mode("overwrite").partitionBy("entered").parquet(f"{self.folder}/{name}/delivery={delivery}")
        held = before.get((done[-1], name), 0) if done else 0
        return name, rows_read, held + self._rows(name, [delivery]).count()
