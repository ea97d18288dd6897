"""Dated snapshots and bound-date query results written as tables."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def snapshot_path(root: str, as_of: str | dt.date) -> str:
    day = str(as_of)[:10]
    return f"{root.rstrip('/')}/year={day[:4]}/day={day}"


def snapshot_exists(spark: SparkSession, path: str) -> bool:
    """A written table exists once its commit marker does."""
    try:
        spark.read.text(f"{path}/_SUCCESS").limit(1).collect()
        return True
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def dated_snapshot(spark: SparkSession, df: DataFrame, root: str, as_of: str | dt.date) -> bool:
    """Keep one snapshot per day under ``year=/day=``; an existing one is left alone.

    Returns whether this call wrote the snapshot.
    """
    path = snapshot_path(root, as_of)
    if snapshot_exists(spark, path):
        return False
    df.write.mode("overwrite").parquet(path)
    return True


def materialize_sql(
    spark: SparkSession,
    sql: str,
    start: str,
    end: str,
    table_path: str | None = None,
    day_col: str | None = None,
) -> DataFrame:
    """Run SQL with bound ``:start_date`` and ``:end_date`` and return or store the result.

    With ``table_path`` the result overwrites that table (only its days
    when ``day_col`` partitions it) and the stored rows are returned.
    """
    result = spark.sql(sql, args={"start_date": dt.date.fromisoformat(start[:10]), "end_date": dt.date.fromisoformat(end[:10])})
    if table_path is None:
        return result
    writer = result.write.mode("overwrite")
    if day_col:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(day_col)
    writer.parquet(table_path)
    return spark.read.schema(result.schema).parquet(table_path).select(*result.columns)
