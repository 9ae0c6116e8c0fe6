"""Cleaning of the five raw text exports into typed, deduplicated tables.

Steps, per export, in this order:

1. trim every cell of Unicode white space; ``''``, ``nan``, ``NaN``, ``None`` become NULL;
2. drop header echoes (rows whose key equals the key column's name);
3. drop exact repeats and later lines of a repeated key, keeping the lowest ``line_no``;
4. drop rows without a key;
5. type the columns (flags, whole numbers, decimals, strict dates), standardise categories;
6. repair: reversed intervals lose their end, out-of-range values become NULL;
7. drop orphans against the already cleaned parent (subscriptions before usage).

Steps 2-4 collapse into one choice: the row with the lowest ``line_no`` of a key is
always the survivor of exact-repeat removal, so keeping it directly gives the same rows.
Each task first keeps one row per key, so heavily repeated keys do not pile up in one task.

Every cleaned frame keeps ``line_no`` as its last column; it gives file order to rules
such as "first churn reason". Use :func:`typed_only` to drop it before writing a table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.coerce import (
    to_date_strict_sql,
    to_decimal_sql,
    to_flag_sql,
    to_timestamp_ntz_strict_sql,
    to_whole_sql,
    to_wide_decimal_sql,
)
from ..functions.text import clean_cell_sql, null_tokens_sql, quote, strip_unicode_sql, title_case_sql
from ..schemas import TableSpec


def normalize_cells(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Trim every business cell and turn the null tokens into NULL; ``line_no`` is untouched."""
    trimmed = raw.selectExpr(*[f"{strip_unicode_sql(c)} AS {quote(c)}" for c in spec.columns], "line_no")
    return trimmed.selectExpr(*[f"{null_tokens_sql(quote(c))} AS {quote(c)}" for c in spec.columns], "line_no")


def drop_header_rows(df: DataFrame, key: str) -> DataFrame:
    """Drop stray header rows (key equal to the key column's name); NULL keys stay."""
    return df.filter(~F.col(key).eqNullSafe(F.lit(key)))


def keep_first_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per non-NULL key: the one with the lowest ``line_no``."""
    lines = Window.partitionBy(key).orderBy(F.col("line_no").asc_nulls_last())
    return df.filter(F.col(key).isNotNull()).withColumn("_line", F.row_number().over(lines)).filter("_line = 1").drop("_line")


def dedup_export(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Steps 1-4: normalised text, one row per key, in declared column order.

    Only keys are normalised before the shuffle that brings them together. The other cells follow
    after it, where the work is spread evenly even if the export is one file that can't be split.
    """
    keyed = raw.withColumn(spec.key, F.expr(clean_cell_sql(spec.key)))
    return normalize_cells(keep_first_per_key(drop_header_rows(keyed, spec.key), spec.key), spec)


# ---------------------------------------------------------------- typing rules per table


def _title_or_unknown(c: str) -> str:
    return f"coalesce({title_case_sql(c)}, 'Unknown') AS {c}"


def _as(expr: str, c: str) -> str:
    return f"{expr} AS {c}"


def _flag(c: str) -> str:
    return _as(to_flag_sql(c), c)


def type_accounts(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "account_id",
        "account_name",
        _title_or_unknown("industry"),
        "coalesce(country, 'Unknown') AS country",
        _as(to_date_strict_sql("signup_date"), "signup_date"),
        _title_or_unknown("referral_source"),
        _title_or_unknown("plan_tier"),
        _as(to_whole_sql("seats"), "seats"),
        _flag("is_trial"),
        _flag("churn_flag"),
        "line_no",
    )


def type_subscriptions(df: DataFrame) -> DataFrame:
    """Typed subscriptions, before repairs (``mrr_amount`` may be negative, ends may precede starts)."""
    return df.selectExpr(
        "subscription_id",
        "account_id",
        _as(to_date_strict_sql("start_date"), "start_date"),
        _as(to_date_strict_sql("end_date"), "end_date"),
        _title_or_unknown("plan_tier"),
        _as(to_whole_sql("seats"), "seats"),
        _as(to_decimal_sql("mrr_amount", 12, 2), "mrr_amount"),
        _as(to_decimal_sql("arr_amount", 12, 2), "arr_amount"),
        *[_flag(c) for c in ("is_trial", "upgrade_flag", "downgrade_flag", "churn_flag")],
        "billing_frequency",
        _flag("auto_renew_flag"),
        "line_no",
    )


def type_feature_usage(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "usage_id",
        "subscription_id",
        _as(to_date_strict_sql("usage_date"), "usage_date"),
        "feature_name",
        *[_as(to_whole_sql(c), c) for c in ("usage_count", "usage_duration_secs", "error_count")],
        _flag("is_beta_feature"),
        "line_no",
    )


def type_support_tickets(df: DataFrame) -> DataFrame:
    """Typed tickets, before repairs; ``satisfaction_score`` is kept wide for the range check."""
    return df.selectExpr(
        "ticket_id",
        "account_id",
        _as(to_timestamp_ntz_strict_sql("submitted_at"), "submitted_at"),
        _as(to_timestamp_ntz_strict_sql("closed_at"), "closed_at"),
        _as(to_decimal_sql("resolution_time_hours", 10, 2), "resolution_time_hours"),
        _title_or_unknown("priority"),
        _as(to_decimal_sql("first_response_time_minutes", 10, 2), "first_response_time_minutes"),
        _as(to_wide_decimal_sql("satisfaction_score"), "satisfaction_score"),
        _flag("escalation_flag"),
        "line_no",
    )


def type_churn_events(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "churn_event_id",
        "account_id",
        _as(to_date_strict_sql("churn_date"), "churn_date"),
        "lower(coalesce(reason_code, 'unknown')) AS reason_code",
        _as(to_decimal_sql("refund_amount_usd", 12, 2), "refund_amount_usd"),
        *[_flag(c) for c in ("preceding_upgrade_flag", "preceding_downgrade_flag", "is_reactivation")],
        "feedback_text",
        "line_no",
    )


# ---------------------------------------------------------------- repairs


def reversed_interval(start: str, end: str) -> Column:
    """True when the end is strictly before the start (NULL sides do not count)."""
    return F.coalesce(F.col(end) < F.col(start), F.lit(False))


def repair_subscriptions(df: DataFrame) -> DataFrame:
    """A reversed end becomes NULL (the row stays, now open); negative MRR becomes NULL."""
    return df.withColumns(
        {
            "end_date": F.when(~reversed_interval("start_date", "end_date"), F.col("end_date")),
            "mrr_amount": F.when(~(F.col("mrr_amount") < 0), F.col("mrr_amount")),
        }
    )


def repair_feature_usage(df: DataFrame) -> DataFrame:
    """A negative ``usage_count`` becomes NULL; negative error counts are kept."""
    return df.withColumn("usage_count", F.when(F.col("usage_count") >= 0, F.col("usage_count")))


def csat_out_of_range(c: str = "satisfaction_score") -> Column:
    return F.coalesce(~F.col(c).between(1, 5), F.lit(False))


def repair_support_tickets(df: DataFrame) -> DataFrame:
    """A close before submission becomes NULL; CSAT outside 1-5, judged before narrowing, becomes NULL."""
    return df.withColumns(
        {
            "closed_at": F.when(~reversed_interval("submitted_at", "closed_at"), F.col("closed_at")),
            "satisfaction_score": F.when(~csat_out_of_range(), F.col("satisfaction_score")).cast("decimal(3,1)"),
        }
    )


def parent_keys(parent: DataFrame, parent_key: str, fk: str) -> DataFrame:
    """The parent's keys, named ``fk``, for a join with its children.

    A parent just deduplicated is already grouped by its key. Spark would join right after that
    grouping, where it can't split a large key. As a new expression the keys are shuffled for
    the join alone, and then it can.
    """
    return parent.select(F.concat(F.col(parent_key), F.lit("")).alias(fk))


def drop_orphans(child: DataFrame, parent: DataFrame, fk: str, parent_key: str) -> DataFrame:
    """Keep child rows whose ``fk`` is a key of ``parent``.

    Spark splits a key with very many rows over several tasks (see :func:`parent_keys`).

    The key leaves the join as a new expression. A later grouping by it then can't reuse the
    join's partitioning: rows are first totalled where they are, and only totals are shuffled,
    so a key that holds a large share of all rows is never gathered in one task.
    """
    keys = parent_keys(parent, parent_key, fk)
    return child.join(keys, on=fk, how="left_semi").withColumn(fk, F.concat(F.col(fk), F.lit("")))


def typed_only(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The declared typed columns, in order, without ``line_no``."""
    return df.select(*spec.columns)


# ---------------------------------------------------------------- the whole cleaning job


@dataclass
class CleanTables:
    """The five cleaned tables (each with a trailing ``line_no``) and their unrepaired stages."""

    accounts: DataFrame
    subscriptions: DataFrame
    feature_usage: DataFrame
    support_tickets: DataFrame
    churn_events: DataFrame
    # Typed and deduplicated, before repairs and before orphan removal.
    subscriptions_typed: DataFrame
    feature_usage_typed: DataFrame
    support_tickets_typed: DataFrame
    churn_events_typed: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
