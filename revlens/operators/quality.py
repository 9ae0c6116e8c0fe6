"""Data-quality audits: the cleaning issue log, the SQL checks and declared constraints.

Counts are aggregations over the same plans the cleaning uses, so an audit never
materialises a table of offending rows; each check reduces to one small row.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import FOREIGN_KEYS, SPEC_BY_NAME, TEXT_LIMITS, TableSpec
from .cleaning import (
    CleanTables,
    csat_out_of_range,
    drop_header_rows,
    normalize_cells,
    parent_keys,
    reversed_interval,
    type_accounts,
    type_churn_events,
    type_feature_usage,
    type_subscriptions,
    type_support_tickets,
)

_TYPERS = {
    "accounts": type_accounts,
    "subscriptions": type_subscriptions,
    "feature_usage": type_feature_usage,
    "support_tickets": type_support_tickets,
    "churn_events": type_churn_events,
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# ---------------------------------------------------------------- issue log


_DEDUP_ISSUES = (
    ("duplicate header rows removed", "header"),
    ("exact duplicate rows removed", "exact"),
    ("duplicate key removed", "dup_key"),
    ("missing key removed", "null_key"),
)


def dedup_issue_counts(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """One row: header echoes, exact repeats, repeated keys and missing keys, in cleaning order.

    Two small aggregations: rows per distinct row (NULL equals NULL), then distinct rows
    per key (all NULL keys forming one group), reduced to a single row of counts.
    """
    key = spec.key
    norm = normalize_cells(raw, spec)
    per_row = norm.groupBy(*spec.columns).agg(F.count(F.lit(1)).alias("c"))
    per_key = per_row.groupBy(key).agg(F.sum("c").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    is_header = F.col(key).eqNullSafe(F.lit(key))
    body = ~is_header
    totals = per_key.agg(
        F.sum(F.when(is_header, F.col("rows")).otherwise(0)).alias("header"),
        F.sum(F.when(body, F.col("rows")).otherwise(0)).alias("rows"),
        F.sum(F.when(body, F.col("distinct_rows")).otherwise(0)).alias("distinct_rows"),
        F.count_if(body).alias("keys"),
        F.count_if(F.col(key).isNull()).alias("null_key"),
    )
    return totals.select(
        F.coalesce(F.col("header"), F.lit(0)).alias("header"),
        F.coalesce(F.col("rows") - F.col("distinct_rows"), F.lit(0)).alias("exact"),
        F.coalesce(F.col("distinct_rows") - F.col("keys"), F.lit(0)).alias("dup_key"),
        "null_key",
    )


def _count_if(df: DataFrame, cond: Column) -> DataFrame:
    return df.agg(F.count_if(cond).alias("n"))


def _with_parent_flag(child: DataFrame, parent: DataFrame, fk: str, pk: str) -> DataFrame:
    """Child rows with ``_orphan``: true when the key is missing from the parent (a left join on distinct keys)."""
    keys = parent_keys(parent, pk, fk).withColumn("_known", F.lit(True))
    return child.join(keys, fk, "left").withColumn("_orphan", F.col("_known").isNull())


def _long(table: str, wide: DataFrame, issues) -> DataFrame:
    """Unpivot one row of counts into (table_name, issue, count) rows."""
    cols = [F.col(c).cast("bigint").alias(issue) for issue, c in issues]
    return (
        wide.select(*cols)
        .unpivot([], [issue for issue, _ in issues], "issue", "count")
        .select(F.lit(table).alias("table_name"), "issue", "count")
    )


def flagged_no_event(accounts: DataFrame, churn_events: DataFrame) -> DataFrame:
    """One row ``n``: accounts with flag 1 and no churn event."""
    return (
        accounts.filter(F.col("churn_flag") == 1)
        .join(churn_events.select("account_id"), "account_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def event_with_flag(accounts: DataFrame, churn_events: DataFrame, include_null: bool) -> DataFrame:
    """One row ``n``: distinct accounts with a churn event whose flag is 0 (or NULL, if asked)."""
    cond = F.col("churn_flag") == 0
    if include_null:
        cond = cond | F.col("churn_flag").isNull()
    return (
        accounts.filter(cond)
        .join(churn_events.select("account_id"), "account_id", "left_semi")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def issue_log(raw: Mapping[str, DataFrame], clean: CleanTables) -> DataFrame:
    """Rows affected by each cleaning rule per table, plus the two churn audits; zero counts omitted.

    Each table contributes one aggregate row (deduplication counts, repairs and orphans
    counted in a single pass over its typed rows), unpivoted into issue rows.
    """
    def dedup(name: str) -> DataFrame:
        return dedup_issue_counts(raw[name], SPEC_BY_NAME[name])

    sub = _with_parent_flag(clean.subscriptions_typed, clean.accounts, "account_id", "account_id").agg(
        F.count_if(reversed_interval("start_date", "end_date")).alias("rev"),
        F.count_if(F.col("mrr_amount") < 0).alias("neg"),
        F.count_if("_orphan").alias("orphan"),
    )
    fu = _with_parent_flag(clean.feature_usage_typed, clean.subscriptions, "subscription_id", "subscription_id").agg(
        F.count_if(F.col("usage_count") < 0).alias("neg"), F.count_if("_orphan").alias("orphan")
    )
    st = _with_parent_flag(clean.support_tickets_typed, clean.accounts, "account_id", "account_id").agg(
        F.count_if(reversed_interval("submitted_at", "closed_at")).alias("rev"),
        F.count_if(csat_out_of_range()).alias("csat"),
        F.count_if("_orphan").alias("orphan"),
    )
    ce = _with_parent_flag(clean.churn_events_typed, clean.accounts, "account_id", "account_id").agg(
        F.count_if("_orphan").alias("orphan")
    )
    audits = flagged_no_event(clean.accounts, clean.churn_events).select(F.col("n").alias("flagged")).crossJoin(
        event_with_flag(clean.accounts, clean.churn_events, include_null=True).select(F.col("n").alias("unflagged"))
    )
    parts = [
        _long("accounts", dedup("accounts").crossJoin(audits), _DEDUP_ISSUES + (
            ("flagged churned but no churn event", "flagged"), ("churn event but flag = 0", "unflagged"))),
        _long("subscriptions", dedup("subscriptions").crossJoin(sub), _DEDUP_ISSUES + (
            ("end_date before start_date (set to NULL)", "rev"), ("negative MRR (set to NULL)", "neg"),
            ("orphan removed", "orphan"))),
        _long("feature_usage", dedup("feature_usage").crossJoin(fu), _DEDUP_ISSUES + (
            ("negative usage_count (set to NULL)", "neg"), ("orphan removed", "orphan"))),
        _long("support_tickets", dedup("support_tickets").crossJoin(st), _DEDUP_ISSUES + (
            ("closed before submitted (set to NULL)", "rev"), ("CSAT outside 1-5 (set to NULL)", "csat"),
            ("orphan removed", "orphan"))),
        _long("churn_events", dedup("churn_events").crossJoin(ce), _DEDUP_ISSUES + (("orphan removed", "orphan"),)),
    ]
    return _union(parts).filter(F.col("count") > 0)


# ---------------------------------------------------------------- the SQL checks


def dq_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table, keyed by table name (``tbl``, ``n``)."""
    return _union([df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("tbl"), "n") for name, df in tables.items()])


def dq_flagged_no_event(accounts: DataFrame, churn_events: DataFrame) -> DataFrame:
    return flagged_no_event(accounts, churn_events).select(F.col("n").alias("flagged_churn_no_event"))


def dq_event_no_flag(accounts: DataFrame, churn_events: DataFrame) -> DataFrame:
    return event_with_flag(accounts, churn_events, include_null=False).select(F.col("n").alias("event_but_flag_zero"))


def dq_bad_date_range(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions ending strictly before they start (meaningful before the end-date repair)."""
    return _count_if(subscriptions, reversed_interval("start_date", "end_date")).select(F.col("n").alias("bad_date_range"))


def dq_bad_ticket_dates(support_tickets: DataFrame) -> DataFrame:
    """Tickets closed strictly before submission (meaningful before the repair)."""
    return _count_if(support_tickets, reversed_interval("submitted_at", "closed_at")).select(
        F.col("n").alias("bad_ticket_dates")
    )


def dq_paying_zero_mrr(subscriptions: DataFrame) -> DataFrame:
    """Non-trial subscriptions with missing or non-positive MRR."""
    cond = (F.col("is_trial") == 0) & (F.col("mrr_amount").isNull() | (F.col("mrr_amount") <= 0))
    return _count_if(subscriptions, cond).select(F.col("n").alias("paying_but_zero_mrr"))


def sql_quality_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """The six checks as (check_name, value) rows, on fully cleaned tables."""
    acc, sub, st, ce = (tables[n] for n in ("accounts", "subscriptions", "support_tickets", "churn_events"))
    rows = [
        df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(f"row_count_{name}").alias("check_name"), "n")
        for name, df in tables.items()
    ]
    named = [
        ("flagged_churn_no_event", flagged_no_event(acc, ce)),
        ("event_but_flag_zero", event_with_flag(acc, ce, include_null=False)),
        ("bad_date_range", _count_if(sub, reversed_interval("start_date", "end_date"))),
        ("bad_ticket_dates", _count_if(st, reversed_interval("submitted_at", "closed_at"))),
        ("paying_but_zero_mrr", dq_paying_zero_mrr(sub).select(F.col("paying_but_zero_mrr").alias("n"))),
    ]
    rows += [df.select(F.lit(name).alias("check_name"), "n") for name, df in named]
    return _union(rows).select("check_name", F.col("n").cast("bigint").alias("value"))


# ---------------------------------------------------------------- declared constraints


def typed_before_dedup(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Trimmed, null tokens NULL, header echoes dropped, values typed; repeats and orphans kept."""
    return _TYPERS[spec.name](drop_header_rows(normalize_cells(raw, spec), spec.key))


def dq_constraints(typed: dict[str, DataFrame]) -> DataFrame:
    """Violations of primary keys, foreign keys, NOT NULL and text lengths, one row per (tbl, rule)."""
    rows: list[DataFrame] = []
    fk_of = {child: (col, parent, pk) for child, col, parent, pk in FOREIGN_KEYS}
    for name, df in typed.items():
        key = SPEC_BY_NAME[name].key
        limits = TEXT_LIMITS.get(name, {})
        too_long = reduce(lambda a, b: a | b, [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in limits.items()])
        aggs = [
            F.count_if(F.col(key).isNull()).alias("primary_key_null"),
            (F.count(key) - F.count_distinct(key)).alias("primary_key_repeat"),
            F.count_if(too_long).alias("too_long"),
        ]
        not_null_col = fk_of[name][0] if name in fk_of else ("account_id" if name == "product_events" else None)
        if not_null_col:
            aggs.append(F.count_if(F.col(not_null_col).isNull()).alias("not_null"))
        stats = df.agg(*aggs)
        if name in fk_of:
            col, parent, pk = fk_of[name]
            parent_keys = typed[parent].select(F.col(pk).alias(col)).filter(F.col(col).isNotNull()).distinct()
            missing = (
                df.filter(F.col(col).isNotNull())
                .join(parent_keys, col, "left_anti")
                .agg(F.count(F.lit(1)).alias("foreign_key_missing"))
            )
            stats = stats.crossJoin(missing)
        rules = [c for c in stats.columns]
        rows.append(
            stats.unpivot([], rules, "rule", "violations").select(
                F.lit(name).alias("tbl"), "rule", F.col("violations").cast("bigint").alias("violations")
            )
        )
    return _union(rows)
