"""Readers for the raw text exports and the typed event feed.

Every reader applies a declared schema and never infers types. A missing key column
is an error; a missing other column is added as NULL; extra columns are dropped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.text import normalize_column_name
from ..schemas import PRODUCT_EVENTS, SPEC_BY_NAME, TableSpec


class MissingKeyColumn(ValueError):
    """A raw export lacks its key column."""


def table_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def conform(df: DataFrame, spec: TableSpec, raw: bool = True) -> DataFrame:
    """Project ``df`` onto the declared columns: absent ones as NULL, extras dropped."""
    schema = spec.raw_schema if raw else spec.typed_schema
    present = set(df.columns)
    if spec.key not in present:
        raise MissingKeyColumn(f"{spec.name}: key column '{spec.key}' is missing")
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_raw_export(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw text export stored as Parquet: text columns plus ``line_no``.

    Only the file footer is consulted to find which declared columns exist; the scan
    itself reads exactly the declared columns, so pruning reaches the Parquet reader.
    """
    spec = SPEC_BY_NAME[name]
    path = table_path(source_dir, name)
    on_disk = spark.read.parquet(path)
    wanted = [f for f in spec.raw_schema.fields if f.name in set(on_disk.columns)]
    if spec.key not in {f.name for f in wanted}:
        raise MissingKeyColumn(f"{name}: key column '{spec.key}' is missing in {path}")
    scan = spark.read.schema(StructType(wanted)).parquet(path)
    return conform(scan, spec)


# Keyword that identifies each export among a folder's CSV files.
CSV_KEYWORDS = {
    "accounts": "account",
    "subscriptions": "subscription",
    "feature_usage": "feature",
    "support_tickets": "ticket",
    "churn_events": "churn",
}


def find_csv_export(spark: SparkSession, folder: str, name: str) -> str:
    """The first ``*.csv`` of ``folder`` in sorted order whose lower-cased stem contains the table's keyword.

    Without such a file, the first folder named so that holds CSV part files; all its parts are read.
    Listing goes through the Hadoop file system of the session, so any supported
    storage works. No match is an error.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    found = list(fs.listStatus(path))
    names = sorted(str(st.getPath().getName()) for st in found if st.isFile())
    for file_name in names:
        stem, ext = os.path.splitext(file_name)
        if ext.lower() == ".csv" and CSV_KEYWORDS[name] in stem.lower():
            return folder.rstrip("/") + "/" + file_name
    for part_folder in sorted((st.getPath() for st in found if st.isDirectory()), key=lambda p: str(p.getName())):
        if CSV_KEYWORDS[name] in str(part_folder.getName()).lower():
            if any(".csv" in str(st.getPath().getName()).lower() for st in fs.listStatus(part_folder)):
                return folder.rstrip("/") + "/" + str(part_folder.getName())
    raise FileNotFoundError(f"no CSV export containing '{CSV_KEYWORDS[name]}' in {folder}")


def read_raw_csv(spark: SparkSession, path: str, name: str, multiline: bool = False) -> DataFrame:
    """A headed CSV export, every cell read as text.

    Headers are trimmed, lower-cased and spaces become underscores. ``line_no`` is the file's
    own column of that name, or else an orderable position in file order: (file, split start,
    row within split), taken on the scan itself. Set ``multiline`` when quoted cells hold line breaks; such files
    cannot be split.
    """
    spec = SPEC_BY_NAME[name]
    df = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("inferSchema", False)
        .csv(path)
    )
    renamed = df.toDF(*[normalize_column_name(c) for c in df.columns])
    position = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    if "line_no" in renamed.columns:
        with_pos = renamed.withColumn("line_no", F.col("line_no").cast("bigint"))
    else:
        with_pos = renamed.select("*", position.alias("line_no"))
    spec_cols = set(spec.columns)
    present = [c for c in with_pos.columns if c in spec_cols]
    if spec.key not in present:
        raise MissingKeyColumn(f"{name}: key column '{spec.key}' is missing in {path}")
    cols = [F.col(c).cast("string").alias(c) if c in present else F.lit(None).cast("string").alias(c) for c in spec.columns]
    return with_pos.select(*cols, "line_no")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is there, in whatever store Spark reads it from."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def read_product_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed product event feed, with its declared schema; empty if the source has none."""
    path = table_path(source_dir, PRODUCT_EVENTS.name)
    if not path_exists(spark, path):
        return spark.createDataFrame([], PRODUCT_EVENTS.typed_schema).select(*PRODUCT_EVENTS.columns)
    return conform(spark.read.schema(PRODUCT_EVENTS.typed_schema).parquet(path), PRODUCT_EVENTS, raw=False)
