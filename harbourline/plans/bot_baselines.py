"""Daily quote counts behind the bot baselines, kept as a table by day.

The baselines compare a day with months of earlier ones, of which a run changes
few: those that got quotes since, and those whose quotes were flagged or cleared.
Only these days are counted again and rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harbourline.functions.dates import ts_literal
from harbourline.plans import bots
from harbourline.session import discard, path_exists, work_path
from harbourline.tables import read_table

#: Load time from which the second part of the default run's quotes is new.
LATEST_LOADS = "2024-09-10"


def changed_flags(before: DataFrame | None, now: DataFrame) -> DataFrame:
    """Keys of quotes whose greatest bot flag differs between two score tables."""
    flags = lambda scores, name: scores.groupBy("QuoteKey").agg(F.max("BotFlag").alias(name))
    new = flags(now, "_new")
    if before is None:
        return new.filter(F.col("_new") == 1).select("QuoteKey")
    both = flags(before, "_old").join(new, on="QuoteKey", how="full")
    return both.filter(F.coalesce("_old", F.lit(0)) != F.coalesce("_new", F.lit(0))).select("QuoteKey")


def refresh_daily_counts(
    spark: SparkSession,
    path: str,
    quotes: DataFrame,
    outlets: DataFrame,
    travellers: DataFrame,
    start: str,
    end: str,
    loaded_since: str | None = None,
    scores: DataFrame | None = None,
    reflagged: DataFrame | None = None,
) -> DataFrame:
    """Bring the counts table at ``path`` up to date and return the run's history window of it.

    Counted again are the days with quotes loaded from ``loaded_since`` on and
    those of the quotes in ``reflagged``, with the flags that ``scores`` holds
    now.  A new table, or a run without ``loaded_since``, counts every day; do
    that when outlets change their group, or travellers their age.
    """
    window = bots.history_window(quotes, start, end)
    day = F.to_date("CreateDate")
    if loaded_since and path_exists(spark, path):
        changed = window.filter(F.col("LoadTime") >= ts_literal(loaded_since)).select(day.alias("Day"))
        if reflagged is not None:
            changed = changed.union(window.join(reflagged.select("QuoteKey"), on="QuoteKey", how="left_semi").select(day))
        days = [row.Day for row in changed.distinct().collect()]  # days of the window at most
        window = window.filter(day.isin(days))
    counts = bots.dimension_daily_counts(bots.quote_bot_features(window, outlets, travellers, start, end, scores))
    staged = work_path(spark, "daily_counts", fresh=True)
    counts.write.parquet(staged)
    counted = spark.read.schema(counts.schema).parquet(staged)
    counted.hint("rebalance", "Day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("Day").parquet(path)
    discard(spark, staged)
    table = spark.read.schema(counts.schema).parquet(path)
    return bots.history_window(table, start, end, "Day").select(*bots.SERIES_KEYS, "Day", "Quotes", "BotQuotes")


def run_bot_baselines_refresh(spark: SparkSession, folder: str, start: str = bots.RUN_START, end: str = bots.RUN_END) -> DataFrame:
    """Count the quotes loaded before the latest loads, then refresh the days that those change."""
    quotes, outlets, travellers = (read_table(spark, folder, name) for name in ("quotes", "outlet_versions", "quote_travellers"))
    path = work_path(spark, "bot_daily_counts", fresh=True)
    refresh_daily_counts(spark, path, quotes.filter(F.col("LoadTime") < ts_literal(LATEST_LOADS)), outlets, travellers, start, end)
    return refresh_daily_counts(spark, path, quotes, outlets, travellers, start, end, loaded_since=LATEST_LOADS)
