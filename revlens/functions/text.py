"""Column helpers for raw text cells: trimming, null tokens and title case.

Each rule exists as a SQL expression builder (``*_sql``, taking a column name) and as a
Column function. Cleaning applies whole stages with one ``selectExpr`` built from the
SQL forms, which keeps plan construction cheap however many columns a table has. All
expressions are JVM-side and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that mean "missing" after trimming. The match is case-sensitive:
# 'NULL', 'NA' and 'N/A' are kept as text on purpose.
NULL_TOKENS = ("", "nan", "NaN", "None")
# All characters with the Unicode property White_Space.
WHITE_SPACE = "".join(
    map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def strip_unicode_sql(c: str) -> str:
    """Remove leading and trailing Unicode white space (tabs, no-break and ideographic spaces included)."""
    return f"trim(BOTH '{WHITE_SPACE}' FROM {quote(c)})"


def clean_cell_sql(c: str) -> str:
    """Trim a raw cell and turn the null tokens into SQL NULL."""
    return null_tokens_sql(strip_unicode_sql(c))


def null_tokens_sql(trimmed: str) -> str:
    """A trimmed cell, given as an expression, or SQL NULL for a null token."""
    tokens = ", ".join(f"'{x}'" for x in NULL_TOKENS)
    return f"CASE WHEN {trimmed} IN ({tokens}) THEN NULL ELSE {trimmed} END"


def title_case_sql(c: str) -> str:
    """Upper-case every letter that follows a non-letter (or starts the text), lower-case the rest.

    ``'dev-tools b2b'`` becomes ``'Dev-Tools B2B'``; Spark's ``initcap`` would give ``'Dev-tools B2b'``.
    The text is split just after each non-letter, so every piece starts with the letter that
    must be capitalised. Plain words between spaces, the usual case, don't need the split.
    """
    pieces = (
        rf"array_join(transform(split(lower({quote(c)}), r'(?<=\P{{L}})', -1), "
        r"p -> concat(upper(substring(p, 1, 1)), substring(p, 2))), '')"
    )
    return f"CASE WHEN {quote(c)} RLIKE '^[A-Za-z ]*$' THEN initcap({quote(c)}) ELSE {pieces} END"


def clean_cell(c: str) -> Column:
    return F.expr(clean_cell_sql(c))


def title_case(c: str) -> Column:
    return F.expr(title_case_sql(c))


def normalize_column_name(name: str) -> str:
    """Trim and lower-case a header; each space becomes an underscore."""
    return name.strip().lower().replace(" ", "_")
