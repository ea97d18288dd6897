"""Daily policy volume per partner from a stream of arriving policy files.

Policies arrive in load order and may be late; a 15-day watermark on the
issue time bounds the state, and a day's count is appended once the
watermark passes the day.  The outlet dimension is a static side of a
stream-static join.  The file sink and the checkpoint together make a
restart neither lose nor double-count a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harbourline.operators.joins import current_rows

EPOCH = "1970-01-01 00:00:00"
DAY_MICROS = 86_400_000_000


def event_instant(wall_clock):
    """A wall-clock ``timestamp_ntz`` as the instant with that UTC reading.

    Watermarks and windows need an instant; going through epoch
    microseconds keeps day boundaries at wall-clock midnight whatever the
    session time zone is.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), wall_clock)
    return F.timestamp_micros(micros)


def instant_day(instant):
    """Calendar day of an instant made by ``event_instant``."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(DAY_MICROS)).cast("int"))


def daily_policy_volume_stream(policies: DataFrame, outlets: DataFrame, lateness: str = "15 days") -> DataFrame:
    """Closed days of policy counts per partner from a streaming policy frame."""
    partners = current_rows(outlets).select("OutletAlphaKey", F.col("GroupName").alias("Partner"))
    events = policies.select("PolicyNumber", "OutletAlphaKey", event_instant(F.col("IssueDateUTC")).alias("_at"))
    joined = events.join(partners, on="OutletAlphaKey", how="inner")
    counted = (
        joined.withWatermark("_at", lateness)
        .groupBy(F.window("_at", "1 day"), "Partner")
        .agg(F.count("PolicyNumber").alias("PolicyCount"))
    )
    return counted.select(instant_day(F.col("window.start")).alias("Day"), "Partner", "PolicyCount")


def run_daily_policy_volume_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType | str,
    outlets: DataFrame,
    sink: str,
    checkpoint: str,
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Process every file available under ``source`` and stop; closed days are appended to ``sink``."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    query = (
        daily_policy_volume_stream(stream, outlets)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(sink)
