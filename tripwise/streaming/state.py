"""Progress of streams that keep versioned state in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The table at ``path``, or an empty one if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def latest_progress(spark: SparkSession, state_path: str, before: int | None) -> Row | None:
    """The newest complete version, or the newest one older than batch ``before``."""
    try:
        progress = spark.read.parquet(f"{state_path}/progress")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    if before is not None:
        progress = progress.where(F.col("batch") < before)
    return progress.orderBy(F.col("batch").desc()).first()
