"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from revlens.operators.ranking import ensure_checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the session's checkpoint folder that nothing else uses."""
    ensure_checkpoint_dir(spark)
    return f"{spark.sparkContext.getCheckpointDir()}/{name}-{uuid.uuid4().hex}"


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the session's checkpoint folder and read it from there.

    Later steps read files instead of repeating the work, also after executors are lost.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def widened(df: DataFrame, fields: str) -> StructType:
    """The schema of ``df`` with further ``fields``, given as "name type, ..."."""
    return StructType([*df.schema.fields, *StructType.fromDDL(fields).fields])
