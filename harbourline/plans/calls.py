"""Call transcripts: which recorded calls to transcribe, and their segments split by speaker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harbourline.functions.dates import ts_literal
from harbourline.session import work_path
from harbourline.sources.snapshots import snapshot_exists
from harbourline.tables import read_table

EXCLUDED_TEAM = "Medical Assist"
MIN_DURATION = 1000
RUN_AS_OF = "2024-09-16 08:00"


def call_transcript_queue(
    calls: DataFrame, as_of: str = RUN_AS_OF, done: DataFrame | None = None, excluded_team: str = EXCLUDED_TEAM
) -> DataFrame:
    """Calls since midnight two days back, long enough, outside the excluded team, not yet done."""
    since = F.to_timestamp_ntz(F.date_format(F.date_sub(F.to_date(ts_literal(as_of)), 2), "yyyy-MM-dd"))
    rows = calls.filter(
        (F.col("LocalStartTime") >= since)
        & (F.col("duration") > MIN_DURATION)
        & F.col("team").isNotNull()
        & (F.col("team") != F.lit(excluded_team))
        & F.col("results").isNotNull()
    )
    if done is not None:
        rows = rows.join(done.select("MetaDataID"), on="MetaDataID", how="left_anti")
    return rows


def transcript_segments(calls: DataFrame, as_of: str = RUN_AS_OF) -> DataFrame:
    """One row per recognized segment: first alternative, split into customer and employee text."""
    seg = calls.filter(F.col("results").isNotNull()).select(
        "MetaDataID", F.posexplode("results").alias("SegmentIndex", "seg")
    )
    first = F.get(F.col("seg.alternatives"), 0)
    has_alt = F.coalesce(F.size(F.col("seg.alternatives")), F.lit(0)) > 0
    text = F.when(has_alt, F.coalesce(first["transcript"], F.lit(""))).otherwise(F.lit(""))
    channel = F.col("seg.channel_tag")
    return seg.select(
        "MetaDataID",
        F.col("SegmentIndex").cast("int"),
        F.concat(F.lit("Transcript : "), text).alias("Transcript"),
        F.when(has_alt, first["confidence"]).cast("double").alias("confidence_level"),
        F.when(channel == 1, F.concat(F.lit("Customer Transcript :"), text)).otherwise(F.lit("")).alias("CustomerTranscript"),
        F.when(channel == 2, F.concat(F.lit("Employee Transcript :"), text)).otherwise(F.lit("")).alias("EmployeeTranscript"),
        ts_literal(as_of).alias("InsertDateTime"),
    )


def append_transcripts(spark: SparkSession, calls: DataFrame, table_path: str, as_of: str = RUN_AS_OF) -> int:
    """Append the segments of queued calls to the transcript table; calls already there are skipped.

    Calls already present count as done, so a rerun appends nothing new.
    """
    done = spark.read.parquet(table_path).select("MetaDataID").distinct() if snapshot_exists(spark, table_path) else None
    queue = call_transcript_queue(calls, as_of, done)
    segments = transcript_segments(queue, as_of)
    segments.write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path).count()


def run_call_transcript_queue(spark: SparkSession, folder: str) -> DataFrame:
    return call_transcript_queue(read_table(spark, folder, "call_recognitions")).select("MetaDataID", "LocalStartTime")


def run_transcript_segments(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Segments of every recognized call; queued calls are appended to the transcript table."""
    calls = read_table(spark, folder, "call_recognitions")
    append_transcripts(spark, calls, table_path or work_path(spark, "call_transcripts", fresh=True))
    return transcript_segments(calls)


CALL_TRANSCRIPT_QUEUE_SQL = """
SELECT MetaDataID, LocalStartTime FROM call_recognitions
WHERE LocalStartTime >= TIMESTAMP '2024-09-14' AND duration > 1000 AND team IS NOT NULL
  AND team <> 'Medical Assist' AND results IS NOT NULL
"""

TRANSCRIPT_SEGMENTS_SQL = """
WITH s AS (
  SELECT MetaDataID, generate_subscripts(results, 1) - 1 AS SegmentIndex, unnest(results) AS seg
  FROM call_recognitions WHERE results IS NOT NULL),
t AS (
  SELECT *, coalesce(len(seg.alternatives), 0) > 0 AS has_alt,
         CASE WHEN coalesce(len(seg.alternatives), 0) > 0 THEN coalesce(seg.alternatives[1].transcript, '') ELSE '' END AS txt
  FROM s)
SELECT MetaDataID, CAST(SegmentIndex AS INTEGER) AS SegmentIndex, 'Transcript : ' || txt AS Transcript,
       CASE WHEN has_alt THEN seg.alternatives[1].confidence END AS confidence_level,
       CASE WHEN seg.channel_tag = 1 THEN 'Customer Transcript :' || txt ELSE '' END AS CustomerTranscript,
       CASE WHEN seg.channel_tag = 2 THEN 'Employee Transcript :' || txt ELSE '' END AS EmployeeTranscript,
       TIMESTAMP '2024-09-16 08:00' AS InsertDateTime
FROM t
"""
