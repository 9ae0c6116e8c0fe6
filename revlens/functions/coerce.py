"""Typed values from trimmed text cells; anything unparseable becomes NULL.

ANSI mode raises on bad casts, so every conversion goes through ``try_cast`` or a
``try_`` parser, and strict patterns decide what counts as a date or a time. As in
:mod:`revlens.functions.text`, each rule is a SQL expression builder plus a Column form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import quote

# Flag spellings, compared after lower-casing.
TRUE_TOKENS = ("true", "1", "yes", "y", "1.0")
FALSE_TOKENS = ("false", "0", "no", "n", "0.0")

_RANGES = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


def _tokens(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def to_flag_sql(c: str) -> str:
    """1 for a true spelling, 0 for a false one, NULL for anything else (TINYINT).

    Not a boolean cast: that accepts ``t`` and rejects ``1.0``.
    """
    low = f"lower({quote(c)})"
    return f"CAST(CASE WHEN {low} IN ({_tokens(TRUE_TOKENS)}) THEN 1 WHEN {low} IN ({_tokens(FALSE_TOKENS)}) THEN 0 END AS TINYINT)"


def to_whole_sql(c: str, type_name: str = "int") -> str:
    """A finite, whole number (``'12.0'``, ``'1e2'``) as an integer type, else NULL.

    Parsed as a wide decimal, which rejects ``nan``, ``inf``, ``'$'`` and ``','``;
    ``try_cast('3.0' AS INT)`` alone would be NULL.
    """
    d = f"try_cast({quote(c)} AS DECIMAL(38,18))"
    lo, hi = _RANGES[type_name]
    return f"CASE WHEN {d} = floor({d}) AND {d} BETWEEN {lo} AND {hi} THEN CAST({d} AS {type_name}) END"


def to_decimal_sql(c: str, precision: int, scale: int) -> str:
    """Decimal text (sign, digits, point, exponent) as DECIMAL(precision, scale), else NULL."""
    return f"try_cast({quote(c)} AS DECIMAL({precision},{scale}))"


def to_wide_decimal_sql(c: str) -> str:
    """Decimal text at full precision, for range checks made before narrowing."""
    return to_decimal_sql(c, 38, 10)


def to_date_strict_sql(c: str) -> str:
    """An existing ``yyyy-MM-dd`` date, else NULL (``2023-02-30`` and ``31/12/2022`` are NULL)."""
    return f"CASE WHEN {quote(c)} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' THEN try_to_date({quote(c)}, 'yyyy-MM-dd') END"


def to_timestamp_ntz_strict_sql(c: str) -> str:
    """An existing ``yyyy-MM-dd HH:mm:ss`` instant as TIMESTAMP_NTZ, else NULL.

    The check with ``try_to_timestamp`` guards the ANSI parser, which would raise on
    impossible values such as February 30 or hour 24.
    """
    q = quote(c)
    fmt = "'yyyy-MM-dd HH:mm:ss'"
    return (
        f"CASE WHEN {q} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$' "
        f"AND try_to_timestamp({q}, {fmt}) IS NOT NULL THEN to_timestamp_ntz({q}, {fmt}) END"
    )


def to_flag(c: str) -> Column:
    return F.expr(to_flag_sql(c))


def to_whole(c: str, type_name: str = "int") -> Column:
    return F.expr(to_whole_sql(c, type_name))


def to_decimal(c: str, precision: int, scale: int) -> Column:
    return F.expr(to_decimal_sql(c, precision, scale))


def to_date_strict(c: str) -> Column:
    return F.expr(to_date_strict_sql(c))


def to_timestamp_ntz_strict(c: str) -> Column:
    return F.expr(to_timestamp_ntz_strict_sql(c))
