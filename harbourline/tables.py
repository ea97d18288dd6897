"""Reading the warehouse extracts by table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one extract, ``<folder>/<name>.parquet``.

    Parquet keeps the column types, and column pruning and filters reach
    the scan, so jobs never list more columns than they use.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
