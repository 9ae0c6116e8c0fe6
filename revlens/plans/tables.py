"""Load the cleaned domain tables from a folder of raw exports.

``DomainTables`` builds lazy plans only, and only for the tables a report touches:
nothing is read until the report runs an action, and Catalyst prunes unused columns
down to the Parquet scan.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import cleaning as cl
from ..operators.ranking import ensure_checkpoint_dir
from ..schemas import EXPORT_SPECS, SPEC_BY_NAME
from ..sources.raw import find_csv_export, path_exists, read_product_events, read_raw_csv, read_raw_export


class RawExports(Mapping):
    """The raw exports of a folder by table name, each read on first use.

    ``source_format`` is ``'parquet'`` (``<table>.parquet``, text columns plus ``line_no``)
    or ``'csv'`` (headed text files found by table keyword, see :func:`find_csv_export`).
    """

    def __init__(self, spark: SparkSession, source_dir: str, source_format: str = "parquet", multiline: bool = True):
        self._spark = spark
        self._dir = source_dir
        self._format = source_format
        self._multiline = multiline
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in SPEC_BY_NAME or name == "product_events":
                raise KeyError(name)
            if self._format == "csv":
                path = find_csv_export(self._spark, self._dir, name)
                self._frames[name] = read_raw_csv(self._spark, path, name, self._multiline)
            else:
                self._frames[name] = read_raw_export(self._spark, self._dir, name)
        return self._frames[name]

    def __iter__(self):
        return iter(s.name for s in EXPORT_SPECS)

    def __len__(self) -> int:
        return len(EXPORT_SPECS)


# Marker folder that ``ingest_clean_tables`` writes next to the typed tables it produces.
TYPED_LAYOUT_MARKER = "_revlens_typed_tables"
# Table of the export line of each churn event, which decides an account's first churn reason.
CHURN_LINES = "churn_event_lines"


class DomainTables:
    """The six tables of one data set: five cleaned exports and the event feed."""

    @staticmethod
    def open(spark: SparkSession, source_dir: str, source_format: str = "parquet") -> "DomainTables":
        """Tables of ``source_dir``: raw exports, or the typed tables written by the ingest job."""
        if path_exists(spark, f"{source_dir.rstrip('/')}/{TYPED_LAYOUT_MARKER}"):
            return TypedTables(spark, source_dir)
        return DomainTables(spark, source_dir, source_format)

    def __init__(self, spark: SparkSession, source_dir: str, source_format: str = "parquet"):
        self.spark = spark
        self.source_dir = source_dir
        self.raw = RawExports(spark, source_dir, source_format)
        self._materialized: set[str] = set()

    def _dedup(self, name: str) -> DataFrame:
        return cl.dedup_export(self.raw[name], SPEC_BY_NAME[name])

    @cached_property
    def accounts(self) -> DataFrame:
        return cl.type_accounts(self._dedup("accounts"))

    @cached_property
    def subscriptions_typed(self) -> DataFrame:
        return cl.type_subscriptions(self._dedup("subscriptions"))

    @cached_property
    def subscriptions(self) -> DataFrame:
        return cl.drop_orphans(cl.repair_subscriptions(self.subscriptions_typed), self.accounts, "account_id", "account_id")

    @cached_property
    def feature_usage_typed(self) -> DataFrame:
        return cl.type_feature_usage(self._dedup("feature_usage"))

    @cached_property
    def feature_usage(self) -> DataFrame:
        return cl.drop_orphans(
            cl.repair_feature_usage(self.feature_usage_typed), self.subscriptions, "subscription_id", "subscription_id"
        )

    @cached_property
    def support_tickets_typed(self) -> DataFrame:
        return cl.type_support_tickets(self._dedup("support_tickets"))

    @cached_property
    def support_tickets(self) -> DataFrame:
        return cl.drop_orphans(cl.repair_support_tickets(self.support_tickets_typed), self.accounts, "account_id", "account_id")

    @cached_property
    def churn_events_typed(self) -> DataFrame:
        return cl.type_churn_events(self._dedup("churn_events"))

    @cached_property
    def churn_events(self) -> DataFrame:
        return cl.drop_orphans(self.churn_events_typed, self.accounts, "account_id", "account_id")

    @property
    def churn_events_in_order(self) -> DataFrame:
        """Churn events with ``line_no``, their order in the export."""
        return self.churn_events

    @cached_property
    def clean(self) -> cl.CleanTables:
        return cl.CleanTables(
            accounts=self.accounts,
            subscriptions=self.subscriptions,
            feature_usage=self.feature_usage,
            support_tickets=self.support_tickets,
            churn_events=self.churn_events,
            subscriptions_typed=self.subscriptions_typed,
            feature_usage_typed=self.feature_usage_typed,
            support_tickets_typed=self.support_tickets_typed,
            churn_events_typed=self.churn_events_typed,
        )

    @cached_property
    def product_events(self) -> DataFrame:
        return read_product_events(self.spark, self.source_dir)

    def materialize(self, *names: str) -> "DomainTables":
        """Write the named cleaned tables once, for reports that read them several times.

        Column pruning gives every use of a table its own plan, so Spark cannot reuse the
        shuffles between them; an account view would otherwise clean subscriptions once per
        use. The tables are written as Parquet under the session's ``spark.checkpoint.dir`` (a
        fresh folder per call), which also cuts lineage; later reads stay columnar, so each
        use still reads only the columns it needs.
        """
        ensure_checkpoint_dir(self.spark)
        base = f"{self.spark.sparkContext.getCheckpointDir().rstrip('/')}/revlens-tables-{uuid.uuid4().hex}"
        for name in names:
            if name not in self._materialized:
                path = f"{base}/{name}"
                getattr(self, name).write.parquet(path)
                self.__dict__[name] = self.spark.read.parquet(path)
                self._materialized.add(name)
        return self

    def typed(self, name: str) -> DataFrame:
        """A cleaned table with exactly its declared columns."""
        if name == "product_events":
            return self.product_events
        return cl.typed_only(getattr(self, name), SPEC_BY_NAME[name])


class TypedTables(DomainTables):
    """Tables already cleaned and written by the ingest job, with exactly their declared columns.

    Reports read them directly, so a nightly run cleans the raw text once. Audits of the
    raw exports (issue log, checks before repair) need the raw folder instead.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        super().__init__(spark, source_dir)

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.source_dir.rstrip('/')}/{name}")

    def _raw_only(self, what: str):
        raise ValueError(f"{what} needs the raw exports, not the typed tables in {self.source_dir}")

    @cached_property
    def accounts(self) -> DataFrame:
        return self._read("accounts")

    @cached_property
    def subscriptions(self) -> DataFrame:
        return self._read("subscriptions")

    @cached_property
    def feature_usage(self) -> DataFrame:
        return self._read("feature_usage")

    @cached_property
    def support_tickets(self) -> DataFrame:
        return self._read("support_tickets")

    @cached_property
    def churn_events(self) -> DataFrame:
        return self._read("churn_events")

    @property
    def churn_events_in_order(self) -> DataFrame:
        """Churn events with their export line, which the ingest job keeps in a table of its own."""
        return self.churn_events.join(self._read(CHURN_LINES), "churn_event_id")

    @cached_property
    def product_events(self) -> DataFrame:
        """The feed that the ingest job was given; it is read where it lies."""
        origin = self.spark.read.json(f"{self.source_dir.rstrip('/')}/{TYPED_LAYOUT_MARKER}").first()["source"]
        return read_product_events(self.spark, origin)

    @property
    def subscriptions_typed(self) -> DataFrame:
        self._raw_only("unrepaired subscriptions")

    @property
    def feature_usage_typed(self) -> DataFrame:
        self._raw_only("unrepaired feature usage")

    @property
    def support_tickets_typed(self) -> DataFrame:
        self._raw_only("unrepaired support tickets")

    @property
    def churn_events_typed(self) -> DataFrame:
        self._raw_only("typed churn events before orphan removal")

    def materialize(self, *names: str) -> "DomainTables":
        """Already materialised: the typed tables are files."""
        return self
