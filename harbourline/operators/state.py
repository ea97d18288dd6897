"""Table-state updates: replace by key, merge-upsert, sync marks, change tests.

Each operator returns the next state as a DataFrame.  A state that is kept
for long lies in buckets by a hash of its key: ``update_buckets`` applies an
operator to the buckets that hold the batch's keys and rewrites only those,
so the work follows the batch and not the history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harbourline.operators.joins import first_rows
from harbourline.session import discard, path_exists, work_path

#: Column (and folder name) that tells a state table's buckets apart.
BUCKET = "_bucket"
BUCKETS = 64


def in_buckets(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """The rows with their bucket, together in tasks by it; a large bucket spreads over several."""
    return rows.withColumn(BUCKET, F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")).hint("rebalance", BUCKET)


def read_buckets(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A state table with the given columns; one that never got a row has no file to tell them."""
    return spark.read.schema(schema).parquet(path).drop(BUCKET)


def update_buckets(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    key: str,
    update: Callable[[DataFrame | None, DataFrame], DataFrame],
    buckets: int = BUCKETS,
) -> DataFrame:
    """Bring the state table at ``path`` up to date with ``update(state, batch)`` and return it.

    The batch has the table's columns.  ``update`` changes rows with the
    batch's keys only and never removes all of a key's rows.  Buckets without such keys keep their files.  The new
    buckets are written elsewhere first, so a run that fails before its end
    leaves the table as it was.  A table that does not exist yet starts from
    the batch; ``buckets`` stays the same for the life of a table.
    """
    new, staged = work_path(spark, "state_batch", fresh=True), work_path(spark, "state_buckets", fresh=True)
    in_buckets(batch, key, buckets).write.partitionBy(BUCKET).parquet(new)
    batch = spark.read.schema(batch.withColumn(BUCKET, F.lit(0)).schema).parquet(new)
    state = None
    if path_exists(spark, path):
        touched = [row[0] for row in batch.select(BUCKET).distinct().collect()]  # one number per bucket at most
        state = spark.read.schema(batch.schema).parquet(path).filter(F.col(BUCKET).isin(touched)).drop(BUCKET)
    in_buckets(update(state, batch.drop(BUCKET)), key, buckets).write.parquet(staged)
    spark.read.parquet(staged).hint("rebalance", BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path)
    discard(spark, new)
    discard(spark, staged)
    return read_buckets(spark, path, batch.drop(BUCKET).schema)


def replace_by_key(target: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """Drop target rows whose key occurs in the batch, then add the batch.

    The removal is an anti join, so a NULL key on either side never blocks
    the removal of other rows.  Applying the same batch twice gives the
    same state.
    """
    if target is None:
        return batch
    keep = target.join(batch.select(key).distinct(), on=key, how="left_anti")
    return keep.unionByName(batch.select(*target.columns))


def dedupe_keep_first(df: DataFrame, keys: Sequence[str], order_col: str = "row_id") -> DataFrame:
    """Keep the first row in source order per key; NULL keys form one group.

    A partial aggregation (see ``first_rows``), so a key holding many rows
    is reduced on the map side.
    """
    return first_rows(df, keys, [F.col(order_col)], pick="min")


def merge_upsert(
    target: DataFrame,
    batch: DataFrame,
    key_exact: Sequence[str],
    key_folded: Sequence[str],
    update_cols: Sequence[str],
) -> DataFrame:
    """``MERGE``: matching target rows take the batch values, unmatched batch rows are inserted.

    ``key_exact`` columns compare exactly, ``key_folded`` ones ignoring
    case; NULL keys match nothing.  Repeated target rows stay repeated; the
    batch must be unique on the key.  The result is the whole next state,
    and merging the same batch again leaves it unchanged.
    """
    new = batch.select(*[F.col(c).alias(f"_new_{c}") for c in target.columns], F.lit(True).alias("_hit"))
    old = target.withColumn("_old", F.lit(True))
    same = F.lit(True)
    for c in key_exact:
        same = same & (F.col(c) == F.col(f"_new_{c}"))
    for c in key_folded:
        same = same & (F.lower(c) == F.lower(f"_new_{c}"))
    joined = old.join(new, on=same, how="full")
    hit, there = F.col("_hit").isNotNull(), F.col("_old").isNotNull()
    updated = {c: F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)) for c in update_cols}
    kept = {c: F.when(there, F.col(c)).otherwise(F.col(f"_new_{c}")) for c in target.columns if c not in update_cols}
    return joined.select(*[(updated | kept)[c].alias(c) for c in target.columns])


def snapshot_changed(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Count-based change test between two extracts of a master table.

    Additions are new rows whose key is not in ``old``.  The master counts
    as changed when there is an addition, the row counts differ, or the
    number of distinct keys present in both differs from the old row
    count.  Edits to non-key columns alone do not count, and a key
    repeated on both sides always counts as a change.  Both sides are
    tagged and combined per key in one aggregation, then reduced to a
    single row.
    """
    tagged = old.select(F.col(key), F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        new.select(F.col(key), F.lit(0).alias("_old"), F.lit(1).alias("_new"))
    )
    per_key = tagged.groupBy(key).agg(F.sum("_old").alias("o"), F.sum("_new").alias("n"))
    row = per_key.agg(
        F.coalesce(F.sum("o"), F.lit(0)).cast("bigint").alias("OldRows"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("NewRows"),
        F.count_if((F.col("o") > 0) & (F.col("n") > 0)).alias("SharedKeys"),
        F.coalesce(F.sum(F.when(F.col("o") == 0, F.col("n")).otherwise(F.lit(0))), F.lit(0)).cast("bigint").alias("Additions"),
    )
    return row.withColumn(
        "Changed",
        (F.col("Additions") > 0) | (F.col("OldRows") != F.col("NewRows")) | (F.col("SharedKeys") != F.col("OldRows")),
    )
