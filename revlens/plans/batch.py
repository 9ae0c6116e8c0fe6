"""Whole jobs that write outputs: ingestion, publishing, loading, exports, streams and the nightly run.

Each job takes the folder of raw exports and an output folder. When no output folder is
given, a folder named after the job is used under the session's shared storage: the
warehouse directory (``spark.sql.warehouse.dir``), never a machine-local temp folder.
Outputs are overwritten, so a rerun on the same input gives the same rows.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import accounts as acc_ops
from ..operators import churn, product, quality, rejects, retention, revenue, support
from ..operators import events as event_ops
from ..operators.cleaning import (
    CleanTables,
    dedup_export,
    drop_orphans,
    repair_feature_usage,
    repair_subscriptions,
    repair_support_tickets,
    type_accounts,
    type_churn_events,
    type_feature_usage,
    type_subscriptions,
    type_support_tickets,
    typed_only,
)
from ..operators.ranking import saved
from ..schemas import ACCOUNTS, CHURN_EVENTS, EXPORT_SPECS, FEATURE_USAGE, FOREIGN_KEYS, SPEC_BY_NAME, SUBSCRIPTIONS, SUPPORT_TICKETS
from ..sources import sinks
from ..streaming import events as streams
from . import jobs
from .churn_model import ChurnRun
from .tables import CHURN_LINES, TYPED_LAYOUT_MARKER, DomainTables


def output_root(spark: SparkSession, job: str, output_dir: str | None = None, source_dir: str | None = None) -> str:
    """``output_dir`` if given, else ``<warehouse dir>/revlens/<job>-<source key>``.

    The key is derived from the source folder, so two data sets never share outputs or
    streaming progress, while a rerun on the same source finds its own.
    """
    if output_dir:
        return output_dir
    base = spark.conf.get("spark.sql.warehouse.dir")
    if base.startswith("file:"):
        base = base[len("file:"):]
    key = hashlib.sha1(os.path.abspath(source_dir or "").encode("utf-8")).hexdigest()[:12]
    return os.path.join(base, "revlens", f"{job}-{key}")


# ---------------------------------------------------------------- cleaning job


def ingest_clean_tables(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, source_format: str = "parquet"
) -> DataFrame:
    """Read the five raw exports with their declared text schema, clean, write typed tables and the issue log.

    ``source_format`` is ``'parquet'`` (text columns plus ``line_no``) or ``'csv'`` (headed files).

    Tables are written parents first and each child is cleaned against the parent as
    written, which cuts lineage between stages (a lost executor recomputes one stage,
    not the whole chain). Rows before repair are saved, as the issue log reads them as well. Returns ``table_name, rows_out`` read back from the output.
    """
    out = output_root(spark, "clean_tables", output_dir, source_dir)
    t = DomainTables(spark, source_dir, source_format)
    raw = t.raw

    def write(name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(out, name)
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return write(name, typed_only(df, SPEC_BY_NAME[name]))

    acc = write_table("accounts", type_accounts(dedup_export(raw["accounts"], ACCOUNTS)))
    sub_t = saved(type_subscriptions(dedup_export(raw["subscriptions"], SUBSCRIPTIONS)))
    sub = write_table("subscriptions", drop_orphans(repair_subscriptions(sub_t), acc, "account_id", "account_id"))
    fu_t = saved(type_feature_usage(dedup_export(raw["feature_usage"], FEATURE_USAGE)))
    fu = write_table("feature_usage", drop_orphans(repair_feature_usage(fu_t), sub, "subscription_id", "subscription_id"))
    st_t = saved(type_support_tickets(dedup_export(raw["support_tickets"], SUPPORT_TICKETS)))
    st = write_table("support_tickets", drop_orphans(repair_support_tickets(st_t), acc, "account_id", "account_id"))
    ce_t = saved(type_churn_events(dedup_export(raw["churn_events"], CHURN_EVENTS)))
    ce = write_table("churn_events", drop_orphans(ce_t, acc, "account_id", "account_id"))
    write(CHURN_LINES, ce_t.select("churn_event_id", "line_no"))

    clean = CleanTables(acc, sub, fu, st, ce, sub_t, fu_t, st_t, ce_t)
    log = quality.issue_log(raw, clean)
    log.write.mode("overwrite").option("header", True).csv(os.path.join(out, "issue_log"))
    # A marker lets every report open the folder and find the event feed, which needs no cleaning.
    marker = spark.createDataFrame([("typed", source_dir)], "layout string, source string")
    marker.write.mode("overwrite").json(os.path.join(out, TYPED_LAYOUT_MARKER))

    rows = [(s.name, clean.table(s.name).count()) for s in EXPORT_SPECS]
    return spark.createDataFrame(rows, "table_name string, rows_out bigint")


def _write_clean(spark: SparkSession, source_dir: str, output_dir: str | None, name: str) -> DataFrame:
    out = output_root(spark, f"clean_{name}", output_dir, source_dir)
    DomainTables.open(spark, source_dir).typed(name).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def write_clean_accounts(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write one typed, deduplicated row per account as a table and return it."""
    return _write_clean(spark, source_dir, output_dir, "accounts")


def write_clean_subscriptions(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write typed, repaired subscription periods of known accounts as a table and return it."""
    return _write_clean(spark, source_dir, output_dir, "subscriptions")


def write_clean_feature_usage(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write typed usage records of surviving subscriptions as a table and return it."""
    return _write_clean(spark, source_dir, output_dir, "feature_usage")


def write_clean_support_tickets(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write typed, repaired tickets of known accounts as a table and return it."""
    return _write_clean(spark, source_dir, output_dir, "support_tickets")


def write_clean_churn_events(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write typed churn records of known accounts as a table and return it."""
    return _write_clean(spark, source_dir, output_dir, "churn_events")


def write_issue_log(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Save what each cleaning rule removed or changed as a headed text file and return it."""
    out = output_root(spark, "issue_log", output_dir, source_dir)
    log = jobs.issue_log(spark, source_dir)
    log.write.mode("overwrite").option("header", True).csv(out)
    return spark.read.schema(log.schema).option("header", True).csv(out)


def write_rejected_rows(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Save every raw row that cleaning removes, by table, and return where it was and why it went."""
    out = output_root(spark, "rejected_rows", output_dir, source_dir)
    t = DomainTables(spark, source_dir).materialize("accounts", "subscriptions")
    parents = {child: (getattr(t, parent), fk, key) for child, fk, parent, key in FOREIGN_KEYS}
    result = None
    for spec in EXPORT_SPECS:
        path = os.path.join(out, spec.name)
        rejects.rejected_rows(t.raw[spec.name], spec, *parents.get(spec.name, ())).write.mode("overwrite").parquet(path)
        rows = spark.read.parquet(path).select(F.lit(spec.name).alias("table_name"), "line_no", "issue", "first_line_no")
        result = rows if result is None else result.union(rows)
    return result


# ---------------------------------------------------------------- publishing and loading


def _six_tables(t: DomainTables) -> dict[str, DataFrame]:
    return {s.name: t.typed(s.name) for s in EXPORT_SPECS} | {"product_events": t.product_events}


def publish_tables(spark: SparkSession, source_dir: str, database: str = "revlens") -> DataFrame:
    """Replace the six typed tables in a catalog database; returns rows per table."""
    return sinks.publish_tables(spark, _six_tables(DomainTables.open(spark, source_dir)), database)


def customer_data_erasure(
    spark: SparkSession, source_dir: str, as_of=None, months: int = 24, database: str | None = None
) -> DataFrame:
    """Publish the six tables without former customers whose retention period is over.

    Their ids are added to the database's record of erasures, so later loads leave them out as well.
    Returns the rows removed from and kept of each table. Folders of versions published earlier still
    hold the erased rows: delete them once no query reads them. The default database is one of its
    own for each source folder.
    """
    database = database or f"revlens_erasure_{hashlib.sha256(source_dir.encode()).hexdigest()[:12]}"
    t = DomainTables.open(spark, source_dir).materialize(*(s.name for s in EXPORT_SPECS))
    today = acc_ops.as_of_column(as_of, t.accounts, t.subscriptions)
    sinks.record_erasures(spark, churn.erasure_due(t.accounts, t.churn_events, today, months), database)
    tables = _six_tables(t)
    kept = {r.table_name: r.rows_written for r in sinks.publish_tables(spark, tables, database).collect()}
    rows = [(name, df.count() - kept[name], kept[name]) for name, df in tables.items()]
    return spark.createDataFrame(rows, "table_name string, rows_removed bigint, rows_kept bigint")


def load_relational_database(
    spark: SparkSession, source_dir: str, url: str = "jdbc:derby:memory:revlens;create=true", properties=None
) -> DataFrame:
    """Append the six typed tables to a relational database over JDBC, parents first.

    The default URL is an in-process embedded database (no server), useful for checks;
    pass a real database URL and driver properties in production.
    """
    props = properties or {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    t = DomainTables.open(spark, source_dir).materialize(*(s.name for s in EXPORT_SPECS))
    return sinks.write_jdbc(spark, _six_tables(t), url, props)


def register_bi_views(spark: SparkSession, source_dir: str, as_of=None, database: str = "revlens") -> DataFrame:
    """Publish the typed tables and register four views over them.

    The views are account_360, monthly_mrr, churn_reason_breakdown and feature_adoption. They
    read the tables of the catalog, so a query on a view never cleans raw text.
    """
    source = DomainTables.open(spark, source_dir)
    sinks.publish_tables(spark, {s.name: source.typed(s.name) for s in EXPORT_SPECS}, database)
    acc, sub, usage, tickets, churned = (
        spark.table(f"`{database}`.`{name}`")
        for name in ("accounts", "subscriptions", "feature_usage", "support_tickets", "churn_events")
    )
    today = acc_ops.as_of_column(as_of, acc, sub)
    views = {
        "account_360": acc_ops.account_360(acc, sub, usage, tickets, churned, today),
        "monthly_mrr": revenue.monthly_mrr(sub),
        "churn_reason_breakdown": churn.churn_reason_breakdown(churned, acc),
        "feature_adoption": product.feature_adoption(usage, sub),
    }
    return sinks.register_views(spark, views)


# ---------------------------------------------------------------- reports export


def report_set(spark: SparkSession, source_dir: str, run: ChurnRun | None = None) -> dict[str, DataFrame]:
    """Every exported dataset by name; event reports only with events, model outputs only with a model.

    Raw exports are cleaned once, and the account features are built once, for all reports and the model.
    """
    run = run or ChurnRun(DomainTables.open(spark, source_dir))
    t = run.tables.materialize(*(s.name for s in EXPORT_SPECS))
    features = run.account_features
    today = acc_ops.as_of_column(None, t.accounts, t.subscriptions)
    reports = {
        "kpi_summary": churn.kpi_summary(features, t.support_tickets),
        "churn_by_plan": churn.churn_by_plan(features),
        "churn_by_industry": churn.churn_by_industry(features),
        "churn_by_referral": churn.churn_by_referral(features),
        "mrr_trend": revenue.mrr_trend(t.subscriptions),
        "churn_reasons": churn.churn_reasons(t.churn_events, None),
        "feature_summary": product.feature_summary(t.feature_usage, t.subscriptions, None),
        "support_by_priority": support.support_by_priority(t.support_tickets),
        "cohort_retention_days": retention.cohort_retention_days(features, today),
    }
    if not t.product_events.isEmpty():
        reports["event_reach"] = product.event_reach(t.product_events)
        reports["early_activation"] = product.early_activation(t.product_events, features)
    if run.model is not None:
        reports["risk_scores"] = run.risk_table.drop("risk_tier")
        reports["model_summary"] = run.summary()
        reports["risk_scores_all"] = run.risk_table
    reports["account_360"] = acc_ops.account_360(
        t.accounts, t.subscriptions, t.feature_usage, t.support_tickets, t.churn_events, today
    )
    return reports


def export_reports(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every report and model output as headed CSV datasets; returns rows per dataset."""
    out = output_root(spark, "reports", output_dir, source_dir)
    return sinks.export_reports(spark, report_set(spark, source_dir), out)


# ---------------------------------------------------------------- model job


def churn_model_run(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Train, evaluate, score every account and export scores (uncapped) and the model summary.

    With a single label class nothing is written and no rows are returned.
    """
    run = ChurnRun(DomainTables.open(spark, source_dir))
    if run.model is None:
        return run.scores().select(
            "account_id", "account_name", "plan_tier", "industry", "current_mrr", "churn_flag", "churn_probability",
            F.lit(None).cast("string").alias("risk_tier"), F.lit(None).cast("double").alias("mrr_at_risk"),
        )
    out = output_root(spark, "churn_model", output_dir, source_dir)
    scored = run.risk_table
    sinks.export_reports(spark, {"risk_scores_all": scored, "model_summary": run.summary(), "model_auc": run.auc()}, out)
    return spark.read.option("header", True).schema(
        "account_id string, account_name string, plan_tier string, industry string, current_mrr decimal(22,2), "
        "churn_flag tinyint, churn_probability double, risk_tier string, mrr_at_risk double"
    ).option("multiLine", True).option("escape", '"').csv(os.path.join(out, "risk_scores_all"))


# ---------------------------------------------------------------- event jobs


def account_activity_windows(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Per account, the span it can be active in and its seat-based activity weight."""
    t = DomainTables.open(spark, source_dir)
    return event_ops.account_activity_windows(t.accounts, t.churn_events, acc_ops.as_of_column(as_of, t.accounts, t.subscriptions))


def assemble_event_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product events plus one signup per account, numbered chronologically."""
    t = DomainTables.open(spark, source_dir)
    return event_ops.assemble_event_log(t.product_events, t.accounts)


def late_arrival_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per event day, events that arrived more than an hour behind the feed."""
    return event_ops.late_arrival_audit(DomainTables.open(spark, source_dir).product_events)


def _event_source(source_dir: str) -> str:
    return os.path.join(source_dir, "product_events.parquet")


def product_event_stream_ingest(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream the event feed into the event table (once per event id) and return the table."""
    out = output_root(spark, "event_ingest", output_dir, source_dir)
    table = os.path.join(out, "events")
    streams.ingest_event_stream(
        spark, _event_source(source_dir), table, os.path.join(out, "quarantine"), os.path.join(out, "checkpoint")
    )
    return streams.read_event_table(spark, table)


def streaming_daily_activity(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream the event feed into the maintained daily activity table and return it."""
    out = output_root(spark, "daily_activity", output_dir, source_dir)
    streams.daily_activity_stream(spark, _event_source(source_dir), out)
    return streams.read_daily_activity(spark, out)


# ---------------------------------------------------------------- the nightly run


def analytics_batch_run(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw exports in; cleaned tables, issue log, checks, views, every report, the model and exports out.

    Returns one row per written output with its row count.
    """
    out = output_root(spark, "batch_run", output_dir, source_dir)
    clean_dir = os.path.join(out, "clean_tables")
    ingested = ingest_clean_tables(spark, source_dir, clean_dir)
    # Everything downstream reads the typed tables just written, not the raw text.
    checks = jobs.sql_quality_checks(spark, clean_dir)
    checks.write.mode("overwrite").option("header", True).csv(os.path.join(out, "quality_checks"))
    views = register_bi_views(spark, clean_dir)
    exported = sinks.export_reports(spark, report_set(spark, clean_dir), os.path.join(out, "reports"))
    parts = [
        ingested.select(F.concat(F.lit("clean_tables/"), "table_name").alias("output"), F.col("rows_out").alias("rows")),
        checks.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("quality_checks").alias("output"), "rows"),
        views.select(F.concat(F.lit("view/"), "view_name").alias("output"), "rows"),
        exported.select(F.concat(F.lit("reports/"), "dataset").alias("output"), F.col("rows_written").alias("rows")),
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


