"""Tables laid out by a key, so that grouping by it and joining on it read them without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_by_key(rows: DataFrame, table: str, key: str, buckets: int | None = None) -> DataFrame:
    """Append rows to a catalog table that lies in buckets by ``key``, and return the table.

    The first call creates it.  The number of buckets is fixed then; by default
    it is the session's ``spark.sql.shuffle.partitions``, since Spark shuffles
    both sides of a join again when the layout has fewer parts than that.
    """
    spark = rows.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # One task per bucket, so that an append adds one file to each.
    rows.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).mode("append").saveAsTable(table)
    return spark.table(table)
