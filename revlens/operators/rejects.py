"""What cleaning takes away: whole rows, each with the rule that removed it, and single values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.text import clean_cell_sql, quote
from ..schemas import TableSpec
from .cleaning import parent_keys
from .ranking import saved

HEADER, EXACT, KEY, MISSING, ORPHAN = (
    "duplicate header rows removed",
    "exact duplicate rows removed",
    "duplicate key removed",
    "missing key removed",
    "orphan removed",
)


def rejected_rows(raw: DataFrame, spec: TableSpec, parent: DataFrame | None = None, fk: str = "", parent_key: str = "") -> DataFrame:
    """The raw rows that cleaning removes, cells unchanged, with ``issue`` and ``first_line_no``.

    ``issue`` is the first rule that applies, in cleaning order; ``first_line_no`` the line kept
    instead of a repeated one, if that has a key. ``parent`` is the cleaned parent table.

    First only keys and line numbers are compared. They leave the rows that share a key, lack one or
    lack a parent; whole rows are compared, by a digest of their cleaned cells, among these alone.
    Groups of equal rows or keys are reduced to their first line before rows meet it, so a group of
    any size is split over tasks.
    """
    marks = raw.selectExpr("line_no", f"{clean_cell_sql(spec.key)} AS key", *([f"{clean_cell_sql(fk)} AS parent"] if fk else []))
    lines = marks.groupBy("key").agg(F.min("line_no").alias("first_of_key"), F.count("*").alias("lines"))
    # New expressions, so that Spark shuffles the first lines for the join and can split large groups.
    keyed = lines.select(F.concat("key", F.lit("")).alias("_key"), "first_of_key", "lines")
    found = marks.join(keyed, F.col("key").eqNullSafe(F.col("_key")))
    orphan = F.lit(False)
    if parent is not None:
        found = found.join(parent_keys(parent, parent_key, "_parent"), F.col("parent") == F.col("_parent"), "left")
        orphan = F.col("_parent").isNull()
    found = found.select("line_no", F.col("key").alias("_key"), "first_of_key", "lines", orphan.alias("_orphan"))
    suspects = saved(found.where((F.col("lines") > 1) | F.col("_key").isNull() | (F.col("_key") == spec.key) | F.col("_orphan")))
    cells = ", ".join(f"{clean_cell_sql(c)} AS c{i}" for i, c in enumerate(spec.columns))
    rows = raw.select(*[quote(c) for c in spec.columns], "line_no").join(suspects, "line_no")
    rows = saved(rows.withColumn("digest", F.expr(f"md5(to_json(struct({cells})))")))
    equal = rows.groupBy("digest").agg(F.min("line_no").alias("first_equal"))
    judged = rows.join(equal.select(F.concat("digest", F.lit("")).alias("_digest"), "first_equal"), F.col("digest") == F.col("_digest"))
    issue = (
        F.when(F.col("_key") == spec.key, HEADER)
        .when(F.col("line_no") != F.col("first_equal"), EXACT)
        .when(F.col("line_no") != F.col("first_of_key"), KEY)
        .when(F.col("_key").isNull(), MISSING)
        .when(F.col("_orphan"), ORPHAN)
    )
    repeats = F.col("issue").isin(EXACT, KEY) & F.col("_key").isNotNull()
    return judged.withColumn("issue", issue).where("issue IS NOT NULL").select(
        *[quote(c) for c in spec.columns], "line_no", "issue", F.when(repeats, F.col("first_of_key")).alias("first_line_no")
    )


def emptied_values(kept: DataFrame, cleaned: DataFrame, spec: TableSpec) -> DataFrame:
    """Values of the export that are NULL in the cleaned table: unreadable, or removed by a repair.

    ``kept`` has the trimmed text of one row per key, ``cleaned`` the cleaned table. Each different
    text of a column is one row, with its number of ``cells`` and the first line that has it. Text
    columns keep what they hold, so only the others are read.
    """
    columns = [f.name for f in spec.typed_schema.fields if not isinstance(f.dataType, StringType)]
    text = kept.select(spec.key, "line_no", *[F.col(c).alias(f"raw_{c}") for c in columns])
    both = text.join(cleaned.select(spec.key, *columns), spec.key)
    cells = [
        F.when(F.col(c).isNull() & F.col(f"raw_{c}").isNotNull(), F.struct(F.lit(c).alias("column_name"), F.col(f"raw_{c}").alias("raw_value")))
        for c in columns
    ]
    emptied = both.select("line_no", F.inline(F.array_compact(F.array(*cells))))
    return emptied.groupBy("column_name", "raw_value").agg(F.count("*").alias("cells"), F.min("line_no").alias("first_line_no"))
