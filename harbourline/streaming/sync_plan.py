"""Account sync plan maintained incrementally from a stream of outbox rows.

Each micro-batch plans its own pending rows against the static remote
snapshot and merges them into the plan table, which keeps one entry per
account: that of its latest change.  The table lies in buckets by account,
and a batch reads and rewrites only the buckets of its accounts, so a run's
work follows the accounts and not the changes of the past.  A batch that is
replayed after a restart replaces its own entries.

The remote snapshot is reduced to one row per key once per run and
written to the shared folder; every micro-batch joins that small table
instead of re-aggregating the whole snapshot, and the run deletes it when
the stream stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harbourline.operators.joins import first_rows
from harbourline.operators.state import read_buckets, update_buckets
from harbourline.plans.crm import PLAN_COLUMNS, pending_latest, remote_matches, route_pending
from harbourline.session import discard, work_path

PLAN_SCHEMA = "UniqueIdentifier string, OutboxID bigint, action string, remote_id string, matches bigint, ChangeTime timestamp_ntz"


def latest_entries(plan: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Per account, the entry of its latest change (ties: greatest outbox id, then the batch's entry)."""
    rows = batch.withColumn("_batch", F.lit(1))
    if plan is not None:
        rows = rows.unionByName(plan.withColumn("_batch", F.lit(0)))
    return first_rows(rows, ["UniqueIdentifier"], [F.col("ChangeTime"), F.col("OutboxID"), F.col("_batch")], pick="max").drop("_batch")


def plan_writer(matches: DataFrame, plan_path: str):
    """A ``foreachBatch`` function that plans one batch and merges it into the plan table.

    ``matches`` is the remote snapshot reduced by ``remote_matches``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        plan = route_pending(pending_latest(batch), matches, "UniqueIdentifier").select(*PLAN_COLUMNS, "ChangeTime")
        update_buckets(batch.sparkSession, plan_path, plan, "UniqueIdentifier", latest_entries)

    return write


def run_stream_sync_plan(
    spark: SparkSession,
    source: str,
    schema: T.StructType | str,
    remote: DataFrame,
    plan_path: str,
    checkpoint: str,
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Plan every outbox file available under ``source`` and stop; return the current plan."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    matches_path = work_path(spark, "remote_matches", fresh=True)
    remote_matches(remote).write.parquet(matches_path)
    matches = spark.read.parquet(matches_path)
    query = (
        stream.writeStream.foreachBatch(plan_writer(matches, plan_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        discard(spark, matches_path)
    return read_buckets(spark, plan_path, PLAN_SCHEMA).select(*PLAN_COLUMNS)
